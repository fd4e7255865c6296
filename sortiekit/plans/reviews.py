"""Expert reviews of weight anomalies: latest verdicts, corrections, agreement,
backlog and referential checks.

Reviews are few compared with missions (a couple per hundred), so the review-side
tables are the ones broadcast, always behind a size check; the mission tables are
only ever streamed past them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sortiekit.functions.dates import month_bucket
from sortiekit.functions.numeric import TOTAL
from sortiekit.operators.cleaning import CLEAN_COLUMNS, anomaly_report
from sortiekit.operators.joins import broadcast_if_small
from sortiekit.operators.ordering import with_group_position
from sortiekit.plans.missions import CLEAN_MISSIONS_SQL, enriched_missions
from sortiekit.plans.quality import audited_rows
from sortiekit.session import cut_lineage
from sortiekit.sources.sinks import replace_table
from sortiekit.sources.tables import read_anomaly_reviews, read_mission_records

# Largest review-derived table (rows) broadcast against mission rows.
MAX_BROADCAST_REVIEWS = 2_000_000


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per mission id: review count and the latest review (greatest reviewed_at,
    ties to the greatest review_id), as one partial-aggregated ``max``."""
    latest = F.max(F.struct("reviewed_at", "review_id", "verdict", "reviewer", "corrected_total_tons"))
    g = reviews.groupBy("mission_id").agg(F.count(F.lit(1)).alias("reviews"), latest.alias("_l"))
    return g.select("mission_id", "reviews", F.col("_l.verdict").alias("verdict"),
                    F.col("_l.reviewer").alias("reviewer"), F.col("_l.reviewed_at").alias("reviewed_at"),
                    F.col("_l.corrected_total_tons").alias("corrected_total_tons"))


def _report_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_report(enriched_missions(spark, data_dir, names=False)) \
        .select(F.col("Mission ID").alias("mission_id")).distinct()


def reviewed_anomaly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reported mission with its review count and latest review (nulls when
    never reviewed)."""
    latest = latest_reviews(read_anomaly_reviews(spark, data_dir))
    out = _report_ids(spark, data_dir).join(latest, "mission_id", "left")
    return out.select("mission_id", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                      "verdict", "reviewer", "reviewed_at", "corrected_total_tons")


def anomaly_report_by_reviewer_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight anomaly report as work queues, one per theater and mission month.

    Undecided rows come first in a queue, the longest waiting before the others. Rows keep
    exact places even in a queue that holds most of the report."""
    flagged = enriched_missions(spark, data_dir, names=False).where("is_anomaly").select(
        "theater", month_bucket("mission_date").alias("mission_month"), "entered_at", "mission_id", "mission_date", "country",
        F.col("raw_target_country").alias("target_country"), F.col("raw_aircraft_series").alias("aircraft_series"),
        *CLEAN_COLUMNS[5:])
    decided = read_anomaly_reviews(spark, data_dir).where(F.col("verdict").isNotNull()).select("mission_id").distinct()
    decided = broadcast_if_small(decided, MAX_BROADCAST_REVIEWS).withColumn("decided", F.lit(True))
    rows = flagged.join(decided, "mission_id", "left").withColumn("decided", F.coalesce("decided", F.lit(False)))
    order = [F.col(c).asc_nulls_first() for c in ("decided", "entered_at", *CLEAN_COLUMNS)]
    queued = with_group_position(rows, ["theater", "mission_month"], order, "queue_position",
                                 {"queue_undecided": F.count_if(~F.col("decided"))})
    return queued.select("theater", "mission_month", "queue_position", "decided", "queue_undecided", "entered_at",
                         *CLEAN_COLUMNS)


def corrections(reviews: DataFrame) -> DataFrame:
    """Missions whose latest review is decided and carries a corrected total."""
    return latest_reviews(reviews).where(
        F.col("verdict").isNotNull() & F.col("corrected_total_tons").isNotNull()
    ).select("mission_id", "corrected_total_tons")


def apply_corrections(clean: DataFrame, fixes: DataFrame) -> DataFrame:
    """Clean rows with reviewers' corrected totals applied to every row of the
    mission, the clean total kept as ``original_total``. Recomputed from the clean
    table each time, so applying the same reviews again changes nothing."""
    joined = clean.join(broadcast_if_small(fixes, MAX_BROADCAST_REVIEWS), "mission_id", "left")
    fixed = F.col("corrected_total_tons").isNotNull()
    return joined.select(
        *[F.when(fixed, F.col("corrected_total_tons")).otherwise(F.col(TOTAL)).alias(TOTAL)
          if c == TOTAL else F.col(c) for c in CLEAN_COLUMNS],
        F.col(TOTAL).alias("original_total"), fixed.alias("corrected"),
    )


def apply_review_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table with reviewers' corrected totals applied."""
    clean = enriched_missions(spark, data_dir).select(*CLEAN_COLUMNS)
    return apply_corrections(clean, corrections(read_anomaly_reviews(spark, data_dir)))


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For missions with two or more decided reviews, first against last verdict."""
    decided = read_anomaly_reviews(spark, data_dir).where(F.col("verdict").isNotNull())
    key = F.struct("reviewed_at", "review_id", "verdict")
    g = decided.groupBy("mission_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.min(key).alias("_first"), F.max(key).alias("_last"))
    g = g.where(F.col("reviews") >= 2)
    return g.select("mission_id", "reviews", F.col("_first.verdict").alias("first_verdict"),
                    F.col("_last.verdict").alias("last_verdict"),
                    (F.col("_first.verdict") == F.col("_last.verdict")).alias("agree"))


def review_backlog_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows per mission month still waiting for a decided review."""
    report = anomaly_report(enriched_missions(spark, data_dir, names=False))
    decided = read_anomaly_reviews(spark, data_dir).where(F.col("verdict").isNotNull()) \
        .select(F.col("mission_id").alias("Mission ID")).distinct().withColumn("_decided", F.lit(True))
    joined = report.join(broadcast_if_small(decided, MAX_BROADCAST_REVIEWS), "Mission ID", "left")
    pending = F.col("_decided").isNull()
    g = joined.groupBy(month_bucket("mission_date").alias("mission_month")).agg(
        F.count(F.lit(1)).alias("reported"),
        F.count_if(pending).alias("pending"),
        F.count_distinct(F.when(pending, F.col("Mission ID"))).alias("pending_ids"),
    )
    return g.orderBy("mission_month")


def review_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews pointing at no mission (``unknown_mission``) or at a mission the report
    never flagged (``not_reported``).

    One pass over the mission rows: every row carries its drop reason and anomaly
    flag, rows of reviewed ids are kept by streaming them past the (broadcast)
    reviewed ids, and per id we learn whether it exists and whether any kept row
    was flagged."""
    reviews = read_anomaly_reviews(spark, data_dir).select("review_id", "mission_id")
    reviewed_ids = reviews.select("mission_id").distinct()
    flags = audited_rows(spark, data_dir).select("mission_id", "is_anomaly") \
        .join(broadcast_if_small(reviewed_ids, MAX_BROADCAST_REVIEWS), "mission_id", "left_semi") \
        .groupBy("mission_id").agg(F.max(F.col("is_anomaly").cast("int")).alias("_reported"))
    out = reviews.join(flags, "mission_id", "left")
    problem = F.when(F.col("_reported").isNull(), F.lit("unknown_mission")) \
        .when(F.col("_reported") == 0, F.lit("not_reported"))
    return out.select("review_id", "mission_id", problem.alias("problem")) \
        .where(F.col("problem").isNotNull())


def verdict_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of latest verdicts per attacking country, over reviewed reported
    missions (a mission reported under several countries counts once for each).
    The report's distinct (mission, country) pairs are materialized once; they
    give both the reported ids and their countries, so the mission table is
    scanned once."""
    pairs = cut_lineage(anomaly_report(enriched_missions(spark, data_dir, names=False))
                        .select(F.col("Mission ID").alias("mission_id"), "country").distinct())
    latest = latest_reviews(read_anomaly_reviews(spark, data_dir)).select("mission_id", "verdict")
    reviewed = pairs.join(latest, "mission_id")
    g = reviewed.groupBy("country", "verdict").agg(F.count_distinct("mission_id").alias("missions"))
    per_country = reviewed.groupBy("country").agg(F.count_distinct("mission_id").alias("_reviewed"))
    return g.join(per_country, "country").select(
        "country", "verdict", "missions", (F.col("missions") / F.col("_reviewed")).alias("share"))


def run_review_corrections(spark: SparkSession, data_dir: str, target) -> DataFrame:
    """Write the clean table with reviewers' corrections applied to ``target`` (a
    ``ServingTarget``), checking the target first. Corrections are applied to the
    clean totals, never to an already corrected table, so re-applying the same
    reviews writes the same table."""

    target.validate()
    corrected = apply_review_corrections(spark, data_dir)
    replace_table(corrected, target)
    return corrected


# ---------------------------------------------------------------------------
# Equivalent statements in DuckDB SQL.
# ---------------------------------------------------------------------------

_LATEST = """latest AS (SELECT mission_id, reviews, verdict, reviewer, CAST(reviewed_at AS TIMESTAMP) AS reviewed_at,
      corrected_total_tons FROM (
      SELECT *, count(*) OVER (PARTITION BY mission_id) AS reviews,
             row_number() OVER (PARTITION BY mission_id ORDER BY reviewed_at DESC, review_id DESC) AS rn
      FROM anomaly_reviews) WHERE rn = 1)"""

REVIEWED_ANOMALY_STATUS_SQL = CLEAN_MISSIONS_SQL + f""", {_LATEST}
SELECT r.mission_id, coalesce(l.reviews, 0) AS reviews, l.verdict, l.reviewer, l.reviewed_at,
       l.corrected_total_tons
FROM (SELECT DISTINCT "Mission ID" AS mission_id FROM report) r LEFT JOIN latest l USING (mission_id)
"""

APPLY_REVIEW_CORRECTIONS_SQL = CLEAN_MISSIONS_SQL + f""", {_LATEST},
fixes AS (SELECT mission_id, corrected_total_tons FROM latest
          WHERE verdict IS NOT NULL AND corrected_total_tons IS NOT NULL)
SELECT c.mission_id, c.mission_date, c.country, c.target_country, c.aircraft_series,
       c.high_explosives_weight_tons, c.incendiary_devices_weight_tons, c.fragmentation_devices_weight_tons,
       coalesce(f.corrected_total_tons, c.total_weight_tons) AS total_weight_tons, c.mission_type,
       c.total_weight_tons AS original_total, f.corrected_total_tons IS NOT NULL AS corrected
FROM clean c LEFT JOIN fixes f USING (mission_id)
"""

REVIEWER_AGREEMENT_SQL = """
WITH d AS (SELECT *, row_number() OVER (PARTITION BY mission_id ORDER BY reviewed_at, review_id) AS up,
                  row_number() OVER (PARTITION BY mission_id ORDER BY reviewed_at DESC, review_id DESC) AS down,
                  count(*) OVER (PARTITION BY mission_id) AS reviews
           FROM anomaly_reviews WHERE verdict IS NOT NULL)
SELECT a.mission_id, a.reviews, a.verdict AS first_verdict, b.verdict AS last_verdict,
       a.verdict = b.verdict AS agree
FROM d a JOIN d b ON a.mission_id = b.mission_id AND a.up = 1 AND b.down = 1
WHERE a.reviews >= 2
"""

REVIEW_BACKLOG_BY_MONTH_SQL = CLEAN_MISSIONS_SQL + """,
decided AS (SELECT DISTINCT mission_id FROM anomaly_reviews WHERE verdict IS NOT NULL),
r AS (SELECT strftime(mission_date, '%Y-%m') AS mission_month, "Mission ID" AS id,
             id NOT IN (SELECT mission_id FROM decided) AS pending FROM report)
SELECT mission_month, count(*) AS reported, count(*) FILTER (WHERE pending) AS pending,
       count(DISTINCT id) FILTER (WHERE pending) AS pending_ids
FROM r GROUP BY mission_month ORDER BY mission_month
"""

REVIEW_ORPHANS_SQL = CLEAN_MISSIONS_SQL + """
SELECT review_id, mission_id,
       CASE WHEN mission_id NOT IN (SELECT mission_id FROM mission_records) THEN 'unknown_mission'
            ELSE 'not_reported' END AS problem
FROM anomaly_reviews
WHERE mission_id NOT IN (SELECT mission_id FROM mission_records)
   OR mission_id NOT IN (SELECT "Mission ID" FROM report)
"""

VERDICT_MIX_BY_COUNTRY_SQL = CLEAN_MISSIONS_SQL + f""", {_LATEST},
status AS (SELECT r.mission_id, l.verdict FROM (SELECT DISTINCT "Mission ID" AS mission_id FROM report) r
           JOIN latest l USING (mission_id)),
pairs AS (SELECT s.mission_id, s.verdict, c.country FROM status s
          JOIN (SELECT DISTINCT "Mission ID" AS mission_id, country FROM report) c USING (mission_id)),
per_country AS (SELECT country, count(DISTINCT mission_id) AS n FROM pairs GROUP BY country)
SELECT p.country, p.verdict, count(DISTINCT p.mission_id) AS missions,
       count(DISTINCT p.mission_id) / any_value(pc.n) AS share
FROM pairs p JOIN per_country pc USING (country) GROUP BY p.country, p.verdict
"""

ANOMALY_REPORT_BY_REVIEWER_QUEUE_SQL = CLEAN_MISSIONS_SQL + """,
flagged AS (
    SELECT c.theater, strftime(c.mission_date, '%Y-%m') AS mission_month, c.entered_at,
           c.mission_id IN (SELECT mission_id FROM anomaly_reviews WHERE verdict IS NOT NULL) AS decided,
           c.mission_id, c.mission_date, c.country, c.raw_target_country AS target_country,
           c.raw_aircraft_series AS aircraft_series, c.high_explosives_weight_tons, c.incendiary_devices_weight_tons,
           c.fragmentation_devices_weight_tons, c.total_weight_tons, c.mission_type
    FROM clean c WHERE c.is_anomaly)
SELECT theater, mission_month, row_number() OVER (PARTITION BY theater, mission_month ORDER BY decided, entered_at,
           mission_id, mission_date NULLS FIRST, country NULLS FIRST, target_country NULLS FIRST,
           aircraft_series NULLS FIRST, high_explosives_weight_tons NULLS FIRST, incendiary_devices_weight_tons NULLS FIRST,
           fragmentation_devices_weight_tons NULLS FIRST, total_weight_tons NULLS FIRST, mission_type) AS queue_position,
       decided, CAST(count(*) FILTER (NOT decided) OVER (PARTITION BY theater, mission_month) AS BIGINT) AS queue_undecided,
       entered_at, mission_id, mission_date, country, target_country, aircraft_series, high_explosives_weight_tons,
       incendiary_devices_weight_tons, fragmentation_devices_weight_tons, total_weight_tons, mission_type
FROM flagged
"""
