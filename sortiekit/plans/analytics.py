"""Analytics over clean missions: joint operations, campaigns, strike clusters,
approximate statistics and audit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sortiekit.functions.numeric import TOTAL, round_half_up
from sortiekit.operators.cleaning import CLEAN_COLUMNS
from sortiekit.operators.clustering import kmeans_fixed_point
from sortiekit.operators.graph import connected_members
from sortiekit.operators.sampling import stratified_sample
from sortiekit.operators.sessions import gap_sessions
from sortiekit.operators.tonnage import exact_sum
from sortiekit.plans.missions import CLEAN_MISSIONS_SQL, enriched_missions
from sortiekit.session import cut_lineage
from sortiekit.sources.tables import read_mission_records


def unit_joint_operation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units linked when they struck the same city on the same day, grouped into
    connected components; each unit with its group's smallest unit id and size."""
    rows = enriched_missions(spark, data_dir, names=False).where(
        F.col("mission_date").isNotNull() & F.col("unit_id").isNotNull() & F.col("target_city").isNotNull())
    comps = connected_members(rows.select("unit_id", "mission_date", "target_city"), "unit_id",
                              ["mission_date", "target_city"])
    return comps.select("unit_id", F.col("component").alias("group_id"),
                        F.col("component_size").alias("group_size"))


def unit_campaign_sessions(spark: SparkSession, data_dir: str, max_gap_days: int = 7) -> DataFrame:
    """Each unit's missions split into campaigns separated by more than
    ``max_gap_days`` days without a mission."""
    rows = enriched_missions(spark, data_dir, names=False).where(
        F.col("mission_date").isNotNull() & F.col("unit_id").isNotNull())
    daily = rows.groupBy("unit_id", "mission_date").agg(
        F.count(F.lit(1)).alias("_missions"), exact_sum(TOTAL).alias("_tons"))
    sessions = gap_sessions(daily, "unit_id", "mission_date", max_gap_days)
    g = sessions.groupBy("unit_id", F.col("session").alias("campaign")).agg(
        F.min("mission_date").alias("start_date"), F.max("mission_date").alias("end_date"),
        F.sum("_missions").alias("missions"), F.sum("_tons").alias("tons"))
    return g.select("unit_id", "campaign", "start_date", "end_date", "missions",
                    round_half_up("tons").alias("tons"))


def target_location_clusters(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Distinct valid strike coordinates grouped into ``k`` clusters with a stable
    nearest-centre assignment."""
    raw = read_mission_records(spark, data_dir)
    lat, lon = F.col("target_latitude"), F.col("target_longitude")
    pts = raw.where(lat.between(-90, 90) & lon.between(-180, 180) & ~F.isnan(lat) & ~F.isnan(lon)) \
        .select("target_latitude", "target_longitude")
    out = kmeans_fixed_point(pts, "target_latitude", "target_longitude", k)
    return out.select("target_latitude", "target_longitude", "cluster",
                      F.col("centre_target_latitude").alias("centre_latitude"),
                      F.col("centre_target_longitude").alias("centre_longitude"))


def approx_tonnage_quantiles_by_year(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of mission tonnage per year
    (rank error about 1 / ``accuracy`` of the year's rows), exact row counts."""
    df = enriched_missions(spark, data_dir, names=False).where(F.col("mission_date").isNotNull())
    q = F.percentile_approx(TOTAL, [0.5, 0.9, 0.99], accuracy)
    g = df.groupBy(F.year("mission_date").cast("bigint").alias("mission_year")).agg(
        F.count(F.lit(1)).alias("missions"), q.alias("_q"))
    return g.select("mission_year", "missions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_distinct_aircraft_by_theater(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct cleaned aircraft series per theater
    (HyperLogLog++, relative standard deviation ``rsd``), exact row counts."""
    g = enriched_missions(spark, data_dir).groupBy("theater").agg(
        F.count(F.lit(1)).alias("missions"),
        F.approx_count_distinct("aircraft_series", rsd).cast("double").alias("distinct_aircraft"))
    return g.select("theater", "missions", "distinct_aircraft")


def approx_frequent_targets(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Target countries named by at least ``share`` of clean missions, with their
    mission counts. Counted with a partial (map-side) aggregation, which is exact
    and cheap for a low-cardinality column; the per-target counts are
    materialized once, the total is their sum (no second scan), and only targets
    above the cut leave."""
    df = enriched_missions(spark, data_dir)
    counts = cut_lineage(df.groupBy("target_country").agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") >= F.lit(share * total)).select(
        "target_country", F.col("_n").cast("double").alias("approx_missions"))


def audit_sample_by_country(spark: SparkSession, data_dir: str, share: int = 100) -> DataFrame:
    """A random audit sample of clean missions: ``ceil(c / share)`` rows of every
    country with ``c`` rows, uniformly without replacement."""
    clean = enriched_missions(spark, data_dir).select(*CLEAN_COLUMNS)
    sample = stratified_sample(clean, "country", F.ceil(F.col("c") / F.lit(share)))
    return sample.select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------------------
# Equivalent statements in DuckDB SQL.
# ---------------------------------------------------------------------------

UNIT_CAMPAIGN_SESSIONS_SQL = CLEAN_MISSIONS_SQL + """,
daily AS (SELECT unit_id, mission_date, count(*) AS n, sum(CAST(total_weight_tons AS DECIMAL(28,6))) AS tons
          FROM clean WHERE mission_date IS NOT NULL AND unit_id IS NOT NULL GROUP BY unit_id, mission_date),
flagged AS (SELECT *, CASE WHEN lag(mission_date) OVER (PARTITION BY unit_id ORDER BY mission_date) IS NULL
                  OR mission_date - lag(mission_date) OVER (PARTITION BY unit_id ORDER BY mission_date) > 7
                  THEN 1 ELSE 0 END AS s FROM daily),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY unit_id ORDER BY mission_date) AS campaign FROM flagged)
SELECT unit_id, CAST(campaign AS INTEGER) AS campaign, min(mission_date) AS start_date,
       max(mission_date) AS end_date, CAST(sum(n) AS BIGINT) AS missions,
       CAST(round(sum(tons), 2) AS DOUBLE) AS tons
FROM numbered GROUP BY unit_id, campaign
"""

UNIT_JOINT_OPERATION_GROUPS_SQL = CLEAN_MISSIONS_SQL + """,
edges AS (SELECT DISTINCT unit_id, mission_date, target_city FROM clean
          WHERE mission_date IS NOT NULL AND unit_id IS NOT NULL AND target_city IS NOT NULL),
links AS (SELECT DISTINCT a.unit_id AS u, b.unit_id AS v FROM edges a
          JOIN edges b ON a.mission_date = b.mission_date AND a.target_city = b.target_city),
walk(u, v) AS (SELECT u, v FROM links UNION SELECT w.u, l.v FROM walk w JOIN links l ON l.u = w.v),
comp AS (SELECT u AS unit_id, min(v) AS group_id FROM walk GROUP BY u)
SELECT unit_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp
"""
