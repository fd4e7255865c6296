"""Declared schemas and readers for the mission tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sortiekit.session import table_path

# One keyed mission sheet as read from the archive, nothing cleaned.
MISSION_RECORD_SCHEMA = T.StructType([
    T.StructField("mission_id", T.LongType()),
    T.StructField("mission_date", T.StringType()),
    T.StructField("theater", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("unit_id", T.StringType()),
    T.StructField("aircraft_series", T.StringType()),
    T.StructField("target_country", T.StringType()),
    T.StructField("target_city", T.StringType()),
    T.StructField("target_type", T.StringType()),
    T.StructField("target_latitude", T.DoubleType()),
    T.StructField("target_longitude", T.DoubleType()),
    T.StructField("attacking_aircraft", T.IntegerType()),
    T.StructField("high_explosives_weight_tons", T.DoubleType()),
    T.StructField("incendiary_devices_weight_tons", T.DoubleType()),
    T.StructField("fragmentation_devices_weight_tons", T.DoubleType()),
    T.StructField("total_weight_tons", T.DoubleType()),
    T.StructField("entered_at", T.TimestampType()),
])

NAME_RULE_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("rule_set", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("replacement", T.StringType()),
])

ANOMALY_REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("mission_id", T.LongType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("corrected_total_tons", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

AIRCRAFT_TYPE_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("engines", T.IntegerType()),
    T.StructField("max_bomb_load_tons", T.DoubleType()),
    T.StructField("first_service_year", T.IntegerType()),
])

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def read_mission_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keyed mission rows, read against the declared schema."""
    return spark.read.schema(MISSION_RECORD_SCHEMA).parquet(table_path(data_dir, "mission_records"))


def read_name_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(NAME_RULE_SCHEMA).parquet(table_path(data_dir, "name_rules"))


def read_anomaly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ANOMALY_REVIEW_SCHEMA).parquet(table_path(data_dir, "anomaly_reviews"))


def read_aircraft_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(AIRCRAFT_TYPE_SCHEMA).parquet(table_path(data_dir, "aircraft_types"))


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EXPORT_LINE_SCHEMA).parquet(table_path(data_dir, "mission_export_lines"))
