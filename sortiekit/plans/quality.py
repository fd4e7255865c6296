"""Data-quality and audit queries around the cleaning: what it parsed, rewrote,
patched, backfilled, dropped and flagged, and what looks wrong in the raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sortiekit.functions.dates import month_bucket, parse_mission_date
from sortiekit.functions.names import canonical_aircraft, canonical_target, classify_mission_type
from sortiekit.functions.numeric import COMPONENTS, HE, TOTAL, exact_tons, round_half_up
from sortiekit.operators.cleaning import (
    BLOCKLISTED,
    CLEAN_COLUMNS,
    MISSING_AIRCRAFT,
    MISSING_WEIGHTS,
    anomaly_report,
    backfill_total,
    drop_reason,
    mismatch_predicate,
    patch_heavy_payloads,
    prepare,
)
from sortiekit.operators.dedup import identical_except, latest_per_key, repeated_keys
from sortiekit.operators.joins import broadcast_if_small
from sortiekit.operators.ordering import with_global_position
from sortiekit.operators.tonnage import grouped_tonnage
from sortiekit.plans.missions import CLEAN_MISSIONS_SQL, cleaning_rules, enriched_missions
from sortiekit.sources.tables import read_aircraft_types, read_mission_records


def mission_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw date text (null included) with its parsed date and row
    count. Parsing runs once per distinct text, after the counting."""
    raw = read_mission_records(spark, data_dir)
    g = raw.groupBy("mission_date").agg(F.count(F.lit(1)).alias("row_count"))
    return g.select("mission_date", parse_mission_date("mission_date").alias("parsed_date"), "row_count")


def target_name_canonicalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw target text with its canonical name, implied mission type
    and row count."""
    rules = cleaning_rules(spark, data_dir)
    g = read_mission_records(spark, data_dir).groupBy("target_country") \
        .agg(F.count(F.lit(1)).alias("row_count"))
    return g.select(
        "target_country",
        canonical_target("target_country", list(rules.target_rules)).alias("canonical"),
        classify_mission_type("target_country").alias("mission_type"),
        "row_count",
    )


def aircraft_name_canonicalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw aircraft text with its canonical designation and row count."""
    rules = cleaning_rules(spark, data_dir)
    g = read_mission_records(spark, data_dir).groupBy("aircraft_series") \
        .agg(F.count(F.lit(1)).alias("row_count"))
    return g.select(
        "aircraft_series",
        canonical_aircraft("aircraft_series", list(rules.aircraft_rules)).alias("canonical"),
        "row_count",
    )


def heavy_payload_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows changed by the fixed 1945 single-aircraft payload corrections."""
    df = enriched_missions(spark, data_dir, names=False).where(F.col("patched"))
    return df.select(
        "mission_id", "mission_date",
        F.col("he_before"), F.col("total_before"),
        F.col(HE).alias("he_after"), F.col("total_before_backfill").alias("total_after"),
    )


def total_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows whose missing or zero total is replaced by the component sum."""
    df = enriched_missions(spark, data_dir, names=False).where(F.col("backfilled"))
    return df.select(
        "mission_id", F.col("total_before_backfill").alias("total_before"),
        "component_sum", F.col(TOTAL).alias("total_after"),
    )


def _exact_component_sum():
    total = None
    for c in COMPONENTS:
        term = F.coalesce(exact_tons(c), F.lit(0).cast("decimal(28,6)"))
        total = term if total is None else total + term
    return total


def float_rounding_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows flagged only through binary floating-point error: in exact
    decimals the component sum and the total round to the same cents."""
    df = enriched_missions(spark, data_dir, names=False).where(F.col("is_anomaly"))
    exact = _exact_component_sum()
    df = df.withColumn("_exact", exact).where(
        F.round(F.col("_exact"), 2) == F.round(exact_tons(TOTAL), 2))
    return df.select("mission_id", F.col("_exact").cast("double").alias("component_sum"), TOTAL)


def pounds_for_tons_candidates(spark: SparkSession, data_dir: str, factor: float = 2000.0,
                               tolerance: float = 1.0) -> DataFrame:
    """Report rows whose component sum is about ``factor`` times the total, as when
    components were keyed in pounds, with the total that would fit."""
    df = enriched_missions(spark, data_dir, names=False).where(F.col("is_anomaly"))
    s, t = F.col("component_sum"), F.col(TOTAL)
    df = df.where((t > 0) & (s >= t * (factor - tolerance)) & (s <= t * (factor + tolerance)))
    return df.select("mission_id", "component_sum", TOTAL, (s / t).alias("ratio"),
                     (s / F.lit(factor)).alias("suggested_total"))


def identical_except_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of report rows identical in every field but the mission id."""
    report = anomaly_report(enriched_missions(spark, data_dir, names=False)).withColumnRenamed("Mission ID", "mission_id")
    return identical_except(report, "mission_id", list(CLEAN_COLUMNS[1:]))


def duplicate_mission_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mission ids keyed more than once, telling exact repeats from conflicting versions."""
    g = repeated_keys(read_mission_records(spark, data_dir), "mission_id", "entered_at")
    return g.select("mission_id", "row_count", "versions", "conflicting", "first_entered_at",
                    "last_entered_at")


def latest_mission_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current raw row per mission id: the most recently keyed version."""
    return latest_per_key(read_mission_records(spark, data_dir), "mission_id", "entered_at")


def audited_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its drop reason and, for kept rows, the anomaly flag."""
    rules = cleaning_rules(spark, data_dir)
    df = prepare(read_mission_records(spark, data_dir), rules).withColumn("reason", drop_reason(rules))
    df = backfill_total(patch_heavy_payloads(df, rules))
    return df.withColumn("is_anomaly", F.col("reason").isNull() & mismatch_predicate())


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row counting what the cleaning read, dropped by each rule, kept and
    flagged; a dropped row counts under the first rule it fails. One scan."""
    reason = F.col("reason")
    return audited_rows(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(reason == MISSING_AIRCRAFT).alias("missing_aircraft"),
        F.count_if(reason == BLOCKLISTED).alias("blocklisted"),
        F.count_if(reason == MISSING_WEIGHTS).alias("missing_weights"),
        F.count_if(reason.isNull()).alias("rows_out"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
    )


def unusable_mission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the cleaning drops, each with the first rule it fails."""
    rules = cleaning_rules(spark, data_dir)
    df = read_mission_records(spark, data_dir).withColumn("reason", drop_reason(rules))
    return df.where(F.col("reason").isNotNull()).select("mission_id", "aircraft_series", "reason")


def chronological_mission_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table in chronological order (date, nulls last, then mission id),
    with its position in the listing, numbered in parallel. Rows tied on both are
    ordered by their remaining columns so the listing is repeatable."""
    clean = enriched_missions(spark, data_dir).select(*CLEAN_COLUMNS)
    order = [F.col("mission_date").asc_nulls_last(), F.col("mission_id").asc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in CLEAN_COLUMNS[2:]]
    listed = with_global_position(clean, order, "list_position")
    return listed.select("list_position", *CLEAN_COLUMNS)


def late_keyed_missions(spark: SparkSession, data_dir: str, max_days: int = 180) -> DataFrame:
    """Rows keyed more than ``max_days`` days after the first keying of their
    mission month. Months of real dates are few (at most twelve per four-digit
    year), so the per-month minimum is a bounded broadcast."""
    raw = read_mission_records(spark, data_dir)
    dated = raw.withColumn("mission_month", month_bucket(parse_mission_date("mission_date"))) \
        .where(F.col("mission_month").isNotNull())
    firsts = dated.groupBy("mission_month").agg(F.min("entered_at").alias("month_first_entered_at"))
    joined = dated.join(F.broadcast(firsts), "mission_month")
    lag_us = F.unix_micros("entered_at") - F.unix_micros("month_first_entered_at")
    late = joined.where(lag_us > F.lit(max_days * 86_400 * 1_000_000))
    return late.select(
        "mission_id", "mission_month", "entered_at", "month_first_entered_at",
        F.floor(lag_us / F.lit(86_400 * 1_000_000)).cast("int").alias("days_late"),
    )


def daily_keying_counts(spark: SparkSession, data_dir: str, max_days: int = 180) -> DataFrame:
    """Per UTC keying day: rows keyed, kept by the cleaning, flagged as weight
    anomalies, and keyed late (as in :func:`late_keyed_missions`). One pass over
    the rows plus the bounded per-month first keying, broadcast."""
    rows = audited_rows(spark, data_dir).withColumn("mission_month", month_bucket("mission_date"))
    firsts = rows.where(F.col("mission_month").isNotNull()).groupBy("mission_month") \
        .agg(F.min("entered_at").alias("_first"))
    joined = rows.join(F.broadcast(firsts), "mission_month", "left")
    lag_us = F.unix_micros("entered_at") - F.unix_micros("_first")
    day = F.date_from_unix_date(F.floor(F.unix_micros("entered_at") / F.lit(86_400 * 1_000_000)).cast("int"))
    return joined.groupBy(day.alias("entry_day")).agg(
        F.count(F.lit(1)).alias("keyed_rows"),
        F.count_if(F.col("reason").isNull()).alias("kept"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.count_if(lag_us > F.lit(max_days * 86_400 * 1_000_000)).alias("late"),
    )


def coordinate_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose target coordinates are half missing or out of range (or NaN)."""
    raw = read_mission_records(spark, data_dir)
    lat, lon = F.col("target_latitude"), F.col("target_longitude")
    half = lat.isNull() != lon.isNull()
    bad = (~lat.between(-90, 90)) | (~lon.between(-180, 180)) | F.isnan(lat) | F.isnan(lon)
    problem = F.when(half, F.lit("half_missing")).when(lat.isNotNull() & lon.isNotNull() & bad,
                                                        F.lit("out_of_range"))
    return raw.select("mission_id", "target_latitude", "target_longitude", problem.alias("problem")) \
        .where(F.col("problem").isNotNull())


def payload_capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose total exceeds what the attacking aircraft could carry
    (aircraft count times the type's maximum bomb load)."""
    types = read_aircraft_types(spark, data_dir).where(F.col("max_bomb_load_tons").isNotNull()) \
        .select(F.col("series").alias("aircraft_series"), "max_bomb_load_tons")
    df = enriched_missions(spark, data_dir).where(F.col("attacking_aircraft") > 0)
    joined = df.join(broadcast_if_small(types), "aircraft_series")
    capacity = F.col("attacking_aircraft") * F.col("max_bomb_load_tons")
    flagged = joined.withColumn("capacity", capacity).where(F.col(TOTAL) > F.col("capacity"))
    return flagged.select("mission_id", "aircraft_series", "attacking_aircraft", "capacity", TOTAL,
                          (F.col(TOTAL) / F.col("capacity")).alias("excess_ratio"))


def unknown_aircraft_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned aircraft names missing from the aircraft list, with missions and tonnage."""
    types = read_aircraft_types(spark, data_dir).select(F.col("series").alias("aircraft_series"))
    df = enriched_missions(spark, data_dir).join(broadcast_if_small(types), "aircraft_series", "left_anti")
    g = grouped_tonnage(df, ["aircraft_series"], {"tons": TOTAL})
    return g.select("aircraft_series", "missions", round_half_up("tons").alias("tons"))


# ---------------------------------------------------------------------------
# Equivalent statements in DuckDB SQL.
# ---------------------------------------------------------------------------

_PARSE = ("CASE WHEN regexp_full_match(mission_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
          "THEN CAST(try_strptime(mission_date, '%m/%d/%Y') AS DATE) "
          "WHEN regexp_full_match(mission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
          "THEN CAST(try_strptime(mission_date, '%Y-%m-%d') AS DATE) END")

MISSION_DATE_PARSING_SQL = f"""
SELECT mission_date, {_PARSE} AS parsed_date, count(*) AS row_count
FROM mission_records GROUP BY mission_date
"""

TARGET_NAME_CANONICALIZATION_SQL = CLEAN_MISSIONS_SQL + """
SELECT m.target_country, tm.canonical,
       CASE WHEN lower(m.target_country) LIKE '%mining%' THEN 'MINING' ELSE 'BOMBING' END AS mission_type,
       count(*) AS row_count
FROM mission_records m LEFT JOIN target_map tm ON tm.raw = m.target_country
GROUP BY m.target_country, tm.canonical
"""

AIRCRAFT_NAME_CANONICALIZATION_SQL = CLEAN_MISSIONS_SQL + """
SELECT m.aircraft_series, am.canonical, count(*) AS row_count
FROM mission_records m LEFT JOIN aircraft_map am ON am.raw = m.aircraft_series
GROUP BY m.aircraft_series, am.canonical
"""

HEAVY_PAYLOAD_CORRECTION_SQL = CLEAN_MISSIONS_SQL + """
SELECT mission_id, mission_date, he_before, total_before, high_explosives_weight_tons AS he_after,
       total_before_backfill AS total_after
FROM clean WHERE patched
"""

TOTAL_BACKFILL_SQL = CLEAN_MISSIONS_SQL + """
SELECT mission_id, total_before_backfill AS total_before, component_sum, total_weight_tons AS total_after
FROM clean WHERE coalesce(total_before_backfill, 0) = 0
"""

_EXACT_SUM = ("(coalesce(CAST(high_explosives_weight_tons AS DECIMAL(28,6)), 0) "
              "+ coalesce(CAST(incendiary_devices_weight_tons AS DECIMAL(28,6)), 0) "
              "+ coalesce(CAST(fragmentation_devices_weight_tons AS DECIMAL(28,6)), 0))")

FLOAT_ROUNDING_ANOMALIES_SQL = CLEAN_MISSIONS_SQL + f"""
SELECT mission_id, CAST({_EXACT_SUM} AS DOUBLE) AS component_sum, total_weight_tons
FROM clean
WHERE is_anomaly AND round({_EXACT_SUM}, 2) = round(CAST(total_weight_tons AS DECIMAL(28,6)), 2)
"""

POUNDS_FOR_TONS_CANDIDATES_SQL = CLEAN_MISSIONS_SQL + """
SELECT mission_id, component_sum, total_weight_tons, component_sum / total_weight_tons AS ratio,
       component_sum / 2000.0 AS suggested_total
FROM clean
WHERE is_anomaly AND total_weight_tons > 0
  AND component_sum >= total_weight_tons * 1999.0 AND component_sum <= total_weight_tons * 2001.0
"""

IDENTICAL_EXCEPT_KEY_GROUPS_SQL = CLEAN_MISSIONS_SQL + """
SELECT mission_date, country, target_country, aircraft_series, high_explosives_weight_tons,
       incendiary_devices_weight_tons, fragmentation_devices_weight_tons, total_weight_tons, mission_type,
       list_sort(list(DISTINCT "Mission ID")) AS mission_ids, count(*) AS row_count
FROM report
GROUP BY ALL
HAVING count(DISTINCT "Mission ID") >= 2
"""

DUPLICATE_MISSION_IDS_SQL = """
WITH v AS (SELECT mission_id, entered_at, count(*) AS copies FROM
           (SELECT DISTINCT ON (COLUMNS(*)) *, 1 AS one FROM mission_records) d
           GROUP BY ALL),
rows_per_id AS (SELECT mission_id, count(*) AS row_count, min(entered_at) AS first_entered_at,
                       max(entered_at) AS last_entered_at FROM mission_records GROUP BY mission_id),
versions AS (SELECT mission_id, count(*) AS versions FROM (SELECT DISTINCT * FROM mission_records)
             GROUP BY mission_id)
SELECT r.mission_id, r.row_count, v.versions, v.versions > 1 AS conflicting,
       CAST(r.first_entered_at AS TIMESTAMP) AS first_entered_at,
       CAST(r.last_entered_at AS TIMESTAMP) AS last_entered_at
FROM rows_per_id r JOIN versions v USING (mission_id)
WHERE r.row_count >= 2
"""

LATEST_MISSION_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) REPLACE (CAST(entered_at AS TIMESTAMP) AS entered_at) FROM (
  SELECT *, row_number() OVER (PARTITION BY mission_id ORDER BY entered_at DESC,
    mission_id, mission_date NULLS FIRST, theater NULLS FIRST, country NULLS FIRST, unit_id NULLS FIRST,
    aircraft_series NULLS FIRST, target_country NULLS FIRST, target_city NULLS FIRST,
    target_type NULLS FIRST, target_latitude NULLS FIRST, target_longitude NULLS FIRST,
    attacking_aircraft NULLS FIRST, high_explosives_weight_tons NULLS FIRST,
    incendiary_devices_weight_tons NULLS FIRST, fragmentation_devices_weight_tons NULLS FIRST,
    total_weight_tons NULLS FIRST) AS rn
  FROM mission_records) WHERE rn = 1
"""

_REASON = ("CASE WHEN aircraft_series IS NULL THEN 'missing_aircraft' "
           "WHEN aircraft_series IN ('100 SQ', '35 FG', '43 BG', 'HVY', 'MED', 'LGT', 'BOM', 'BATT', 'UNKNOWN') "
           "THEN 'blocklisted' "
           "WHEN high_explosives_weight_tons IS NULL AND incendiary_devices_weight_tons IS NULL "
           "AND fragmentation_devices_weight_tons IS NULL AND total_weight_tons IS NULL "
           "THEN 'missing_weights' END")

CLEANING_AUDIT_SQL = CLEAN_MISSIONS_SQL + f""",
r AS (SELECT {_REASON} AS reason FROM mission_records)
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE reason = 'missing_aircraft') AS missing_aircraft,
       count(*) FILTER (WHERE reason = 'blocklisted') AS blocklisted,
       count(*) FILTER (WHERE reason = 'missing_weights') AS missing_weights,
       count(*) FILTER (WHERE reason IS NULL) AS rows_out,
       (SELECT count(*) FROM report) AS anomalies
FROM r
"""

UNUSABLE_MISSION_ROWS_SQL = f"""
SELECT mission_id, aircraft_series, reason FROM (SELECT *, {_REASON} AS reason FROM mission_records)
WHERE reason IS NOT NULL
"""

LATE_KEYED_MISSIONS_SQL = f"""
WITH d AS (SELECT mission_id, strftime({_PARSE}, '%Y-%m') AS mission_month,
                  CAST(entered_at AS TIMESTAMP) AS entered_at FROM mission_records),
f AS (SELECT *, min(entered_at) OVER (PARTITION BY mission_month) AS month_first_entered_at
      FROM d WHERE mission_month IS NOT NULL)
SELECT mission_id, mission_month, entered_at, month_first_entered_at,
       CAST(floor(epoch_us(entered_at - month_first_entered_at) / 86400000000) AS INTEGER) AS days_late
FROM f WHERE epoch_us(entered_at - month_first_entered_at) > 180 * 86400000000
"""

DAILY_KEYING_COUNTS_SQL = CLEAN_MISSIONS_SQL + f""",
d AS (SELECT mission_id, CAST(entered_at AS TIMESTAMP) AS entered_at,
             strftime({_PARSE}, '%Y-%m') AS mission_month FROM mission_records),
f AS (SELECT mission_month, min(entered_at) AS first_at FROM d WHERE mission_month IS NOT NULL
      GROUP BY mission_month),
late AS (SELECT CAST(d.entered_at AS DATE) AS day, count(*) AS n FROM d JOIN f USING (mission_month)
         WHERE epoch_us(d.entered_at - f.first_at) > 180 * 86400000000 GROUP BY day),
k AS (SELECT CAST(CAST(entered_at AS TIMESTAMP) AS DATE) AS day, count(*) AS kept,
             count(*) FILTER (WHERE is_anomaly) AS anomalies FROM clean GROUP BY day),
a AS (SELECT CAST(entered_at AS DATE) AS day, count(*) AS keyed_rows FROM d GROUP BY day)
SELECT a.day AS entry_day, a.keyed_rows, coalesce(k.kept, 0) AS kept, coalesce(k.anomalies, 0) AS anomalies,
       coalesce(late.n, 0) AS late
FROM a LEFT JOIN k USING (day) LEFT JOIN late USING (day)
"""

COORDINATE_RANGE_CHECK_SQL = """
SELECT mission_id, target_latitude, target_longitude,
       CASE WHEN (target_latitude IS NULL) <> (target_longitude IS NULL) THEN 'half_missing'
            ELSE 'out_of_range' END AS problem
FROM mission_records
WHERE (target_latitude IS NULL) <> (target_longitude IS NULL)
   OR (target_latitude IS NOT NULL AND target_longitude IS NOT NULL
       AND (NOT (target_latitude BETWEEN -90 AND 90) OR NOT (target_longitude BETWEEN -180 AND 180)
            OR isnan(target_latitude) OR isnan(target_longitude)))
"""

PAYLOAD_CAPACITY_CHECK_SQL = CLEAN_MISSIONS_SQL + """
SELECT c.mission_id, c.aircraft_series, c.attacking_aircraft,
       c.attacking_aircraft * t.max_bomb_load_tons AS capacity, c.total_weight_tons,
       c.total_weight_tons / (c.attacking_aircraft * t.max_bomb_load_tons) AS excess_ratio
FROM clean c JOIN aircraft_types t ON t.series = c.aircraft_series
WHERE t.max_bomb_load_tons IS NOT NULL AND c.attacking_aircraft > 0
  AND c.total_weight_tons > c.attacking_aircraft * t.max_bomb_load_tons
"""

UNKNOWN_AIRCRAFT_SERIES_SQL = CLEAN_MISSIONS_SQL + """
SELECT aircraft_series, count(*) AS missions,
       CAST(round(sum(CAST(total_weight_tons AS DECIMAL(28,6))), 2) AS DOUBLE) AS tons
FROM clean WHERE aircraft_series NOT IN (SELECT series FROM aircraft_types)
GROUP BY aircraft_series
"""

CHRONOLOGICAL_MISSION_LISTING_SQL = CLEAN_MISSIONS_SQL + """
SELECT row_number() OVER (ORDER BY mission_date ASC NULLS LAST, mission_id, country NULLS FIRST,
         target_country NULLS FIRST, aircraft_series NULLS FIRST, high_explosives_weight_tons NULLS FIRST,
         incendiary_devices_weight_tons NULLS FIRST, fragmentation_devices_weight_tons NULLS FIRST,
         total_weight_tons NULLS FIRST, mission_type NULLS FIRST) AS list_position,
       mission_id, mission_date, country, target_country, aircraft_series, high_explosives_weight_tons,
       incendiary_devices_weight_tons, fragmentation_devices_weight_tons, total_weight_tons, mission_type
FROM clean
"""
