"""Publish the serving table after exports and reviews: what changes, and what is held back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortiekit.functions.dates import year_of
from sortiekit.functions.numeric import TOTAL, component_sum, exact_tons, round_binary
from sortiekit.operators.cleaning import CLEAN_COLUMNS
from sortiekit.operators.frames import filter_dated
from sortiekit.operators.joins import broadcast_if_small
from sortiekit.operators.tonnage import round_columns
from sortiekit.plans.exports import (
    MAX_BROADCAST_IDS,
    clean_export_rows,
    ingest_mission_exports,
    latest_export_rows,
    mission_export_upsert,
)
from sortiekit.plans.missions import cleaning_rules, clean_missions_table
from sortiekit.plans.reviews import MAX_BROADCAST_REVIEWS, apply_corrections, corrections
from sortiekit.session import cut_lineage, scratch_path
from sortiekit.sources.sinks import ServingTarget, replace_table, scan_table
from sortiekit.sources.tables import read_anomaly_reviews

STATES = ("published", "merged", "corrected")


def tonnage_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly tonnage and rank of each target as published, after merging the export files, and
    with reviewers' corrections on top.

    Each mission row is read once and counts in the states it belongs to: rows that an export
    replaces are only in the published one, their replacements only in the others.
    """
    parsed = cut_lineage(ingest_mission_exports(spark, data_dir))
    latest = cut_lineage(latest_export_rows(clean_export_rows(parsed, cleaning_rules(spark, data_dir))))
    return restated_tonnage(clean_missions_table(spark, data_dir), latest, corrections(read_anomaly_reviews(spark, data_dir)))


def restated_tonnage(published: DataFrame, exported: DataFrame, fixes: DataFrame) -> DataFrame:
    """The restatement of a published table by ``exported`` rows, one per mission id, and by
    ``fixes`` (mission_id, corrected_total_tons)."""
    replaced = broadcast_if_small(exported.select("mission_id"), MAX_BROADCAST_IDS).withColumn("_replaced", F.lit(True))
    rows = published.join(replaced, "mission_id", "left").select(
        *CLEAN_COLUMNS, F.lit(True).alias("in_published"), F.col("_replaced").isNull().alias("in_merged")).unionByName(
        exported.select(*CLEAN_COLUMNS, F.lit(False).alias("in_published"), F.lit(True).alias("in_merged")))
    rows = filter_dated(rows).join(
        broadcast_if_small(fixes, MAX_BROADCAST_REVIEWS), "mission_id", "left")
    tons = {"published": exact_tons(TOTAL), "merged": exact_tons(TOTAL),
            "corrected": exact_tons(F.coalesce("corrected_total_tons", TOTAL))}
    present = {"published": F.col("in_published"), "merged": F.col("in_merged"), "corrected": F.col("in_merged")}
    sums = rows.groupBy(year_of("mission_date").alias("mission_year"), "target_country").agg(
        *(F.sum(F.when(present[s], tons[s])).alias(f"{s}_tons") for s in STATES),
        *(F.max(present[s]).alias(f"_{s}") for s in ("published", "corrected")))

    def position(state: str):
        # Groups without rows in the state are numbered apart, and lose their number.
        order = Window.partitionBy("mission_year", f"_{state}").orderBy(
            F.col(f"{state}_tons").desc_nulls_last(), F.col("target_country").asc_nulls_last())
        return F.when(F.col(f"_{state}"), F.row_number().over(order)).alias(f"{state}_position")
    return round_columns(sums.select("mission_year", "target_country", *(f"{s}_tons" for s in STATES),
                                     position("published"), position("corrected")), [f"{s}_tons" for s in STATES])


def release_rows(merged: DataFrame, reviews: DataFrame) -> DataFrame:
    """Merged rows with reviewers' totals applied, whether their weights disagree (``mismatched``)
    and whether they wait for a reviewer (``held_back``).

    Weights are compared with the total before corrections. Any verdict on a mission releases it.
    """
    weights = component_sum()
    recorded = F.coalesce("original_total", F.lit(0.0))
    rows = apply_corrections(merged, corrections(reviews)).withColumn("mismatched", F.coalesce(
        (weights > 0) & (round_binary(weights) != round_binary(recorded)), F.lit(False)))
    decided = reviews.where(F.col("verdict").isNotNull()).select("mission_id").distinct()
    decided = broadcast_if_small(decided, MAX_BROADCAST_REVIEWS).withColumn("_decided", F.lit(True))
    return rows.join(decided, "mission_id", "left").withColumn(
        "held_back", F.col("mismatched") & F.col("_decided").isNull()).drop("_decided")


def run_mission_release(spark: SparkSession, data_dir: str, released: ServingTarget, held_back: ServingTarget,
                        serving: ServingTarget | None = None) -> None:
    """Write the released and the held-back rows as two tables, and to ``serving``, if given, the
    complete table with both.

    All targets are checked first. The rows are computed once and every table is replaced as a
    whole, so a rerun on the same inputs writes the same tables."""
    for target in filter(None, (released, held_back, serving)):
        target.validate()
    rows = cut_lineage(release_rows(mission_export_upsert(spark, data_dir), read_anomaly_reviews(spark, data_dir)))
    replace_table(rows.where(~F.col("held_back")), released)
    replace_table(rows.where("held_back"), held_back)
    if serving:
        replace_table(rows.select(*CLEAN_COLUMNS), serving)


def mission_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish into Parquet tables below the shared scratch folder, and read both parts back."""
    released, held_back = (ServingTarget("parquet", scratch_path(spark, part)) for part in ("released", "held-back"))
    run_mission_release(spark, data_dir, released, held_back)
    return scan_table(spark, released).unionByName(scan_table(spark, held_back))
