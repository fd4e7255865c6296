"""The streaming jobs run to completion over a data directory's mission table,
with their checkpoints and outputs in fresh folders under the shared checkpoint
root; each returns the job's current output as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sortiekit.plans.missions import CLEAN_MISSIONS_SQL, clean_missions_sql, cleaning_rules
from sortiekit.session import scratch_path
from sortiekit.streaming import jobs
from sortiekit.plans.quality import LATEST_MISSION_VERSIONS_SQL
from sortiekit.plans.reports import MONTHLY_COMPONENT_TONNAGE_SQL


def mission_table_stream_path(data_dir: str) -> str:
    """Stream source for the mission table of a data directory. A table stored as
    one file is addressed by a glob, since file streams watch directories."""
    path = os.path.join(data_dir, "mission_records.parquet")
    if os.path.isfile(path):
        return path[:-1] + "[t]"
    return path


def streaming_monthly_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tonnage by component, maintained as mission rows stream in."""
    out, ckpt = scratch_path(spark, "monthly"), scratch_path(spark, "monthly-ckpt")
    stream = jobs.mission_stream(spark, mission_table_stream_path(data_dir))
    jobs.run_monthly_tonnage(stream, cleaning_rules(spark, data_dir), out, ckpt)
    return spark.read.parquet(out)


def streaming_mission_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table kept current by upserting the cleaned latest version of
    each mission id as rows stream in."""
    log, ckpt = scratch_path(spark, "upsert"), scratch_path(spark, "upsert-ckpt")
    stream = jobs.mission_stream(spark, mission_table_stream_path(data_dir))
    jobs.run_mission_upsert(stream, cleaning_rules(spark, data_dir), log, ckpt)
    return jobs.read_upserted_table(spark, log)


def streaming_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weight-mismatch alert per mission id, raised as keyed rows stream in."""
    log, ckpt = scratch_path(spark, "alerts"), scratch_path(spark, "alerts-ckpt")
    stream = jobs.mission_stream(spark, mission_table_stream_path(data_dir))
    jobs.run_anomaly_alerts(stream, cleaning_rules(spark, data_dir), log, ckpt)
    return jobs.read_alerts(spark, log)


def watermarked_daily_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tonnage by keying day over the stream, late rows dropped by a watermark."""
    out, ckpt = scratch_path(spark, "daily"), scratch_path(spark, "daily-ckpt")
    stream = jobs.mission_stream(spark, mission_table_stream_path(data_dir))
    jobs.run_daily_tonnage(stream, cleaning_rules(spark, data_dir), out, ckpt)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Equivalent statements in DuckDB SQL for the final state of each stream.
# ---------------------------------------------------------------------------

STREAMING_MONTHLY_TONNAGE_SQL = MONTHLY_COMPONENT_TONNAGE_SQL

STREAMING_MISSION_UPSERT_SQL = clean_missions_sql(f"({LATEST_MISSION_VERSIONS_SQL})") + """
SELECT mission_id, mission_date, country, target_country, aircraft_series, high_explosives_weight_tons,
       incendiary_devices_weight_tons, fragmentation_devices_weight_tons, total_weight_tons, mission_type
FROM clean
"""

STREAMING_ANOMALY_ALERTS_SQL = CLEAN_MISSIONS_SQL + """
SELECT mission_id, CAST(entered_at AS TIMESTAMP) AS entered_at, raw_target_country AS target_country,
       raw_aircraft_series AS aircraft_series, component_sum, total_weight_tons
FROM (SELECT *, row_number() OVER (PARTITION BY mission_id ORDER BY entered_at, raw_mission_date NULLS FIRST,
          theater NULLS FIRST, raw_country NULLS FIRST, unit_id NULLS FIRST, raw_aircraft_series NULLS FIRST,
          raw_target_country NULLS FIRST, target_city NULLS FIRST, target_type NULLS FIRST,
          target_latitude NULLS FIRST, target_longitude NULLS FIRST, attacking_aircraft NULLS FIRST,
          he_before NULLS FIRST, incendiary_devices_weight_tons NULLS FIRST,
          fragmentation_devices_weight_tons NULLS FIRST, total_before NULLS FIRST) AS rn
      FROM clean WHERE is_anomaly)
WHERE rn = 1
"""
