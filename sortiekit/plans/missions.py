"""Clean missions from a data directory: the input of nearly every report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortiekit.operators.cleaning import (
    CleaningRules,
    anomaly_report,
    clean_missions,
    clean_table,
)
from sortiekit.sources.tables import read_mission_records, read_name_rules


def cleaning_rules(spark: SparkSession, data_dir: str) -> CleaningRules:
    """The name rules of a data directory, with the standard drops and patches."""
    return CleaningRules.from_table(read_name_rules(spark, data_dir))


def enriched_missions(spark: SparkSession, data_dir: str, names: bool = True) -> DataFrame:
    """Kept mission rows with clean values, the raw columns of their input row and
    the reconciliation working columns (see ``clean_missions``). ``names=False``
    skips the canonical target and aircraft names for work that does not use them."""
    return clean_missions(read_mission_records(spark, data_dir), cleaning_rules(spark, data_dir), names)


def clean_missions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean serving-table rows (ten columns, key first)."""
    return clean_table(enriched_missions(spark, data_dir))


def weight_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose component sum disagrees with the recorded total, as the report
    holds them: filled country, raw target and aircraft names, key ``Mission ID``."""
    return anomaly_report(enriched_missions(spark, data_dir, names=False))


# The cleaning stated in DuckDB SQL, over the tables registered as
# views under their own names. It defines ``clean`` (kept rows with clean values,
# the raw columns of their input row, ``component_sum`` and ``is_anomaly``) and
# ``report`` (the weight anomaly report). Queries append further CTEs and a SELECT.
# Name rules apply in ``seq`` order, each gated on the original text, through a
# recursive CTE over the distinct raw names.
_CLEAN_MISSIONS_TEMPLATE = r"""
WITH RECURSIVE
target_steps(raw, cur, seq) AS (
    SELECT target_country, target_country, 0
    FROM (SELECT DISTINCT target_country FROM {source} WHERE target_country IS NOT NULL)
    UNION ALL
    SELECT s.raw,
           CASE WHEN regexp_matches(s.raw, r.pattern)
                THEN regexp_replace(s.cur, r.pattern, r.replacement, 'g') ELSE s.cur END,
           r.seq
    FROM target_steps s JOIN name_rules r ON r.rule_set = 'target' AND r.seq = s.seq + 1
),
target_map AS (
    SELECT raw, regexp_replace(cur, '^\s+|\s+$', '', 'g') AS canonical
    FROM target_steps
    WHERE seq = (SELECT coalesce(max(seq), 0) FROM name_rules WHERE rule_set = 'target')
),
aircraft_steps(raw, cur, seq) AS (
    SELECT aircraft_series, aircraft_series, 0
    FROM (SELECT DISTINCT aircraft_series FROM {source} WHERE aircraft_series IS NOT NULL)
    UNION ALL
    SELECT s.raw,
           CASE WHEN regexp_matches(s.raw, r.pattern)
                THEN regexp_replace(s.cur, r.pattern, r.replacement, 'g') ELSE s.cur END,
           r.seq
    FROM aircraft_steps s JOIN name_rules r ON r.rule_set = 'aircraft' AND r.seq = s.seq + 1
),
aircraft_map AS (
    SELECT raw,
           regexp_replace(regexp_replace(cur, '^\s+|\s+$', '', 'g'), '([A-Z])([0-9])', '\1-\2', 'g')
               AS canonical
    FROM aircraft_steps
    WHERE seq = (SELECT coalesce(max(seq), 0) FROM name_rules WHERE rule_set = 'aircraft')
),
kept AS (
    SELECT m.*,
           CASE WHEN lower(m.target_country) LIKE '%mining%' THEN 'MINING' ELSE 'BOMBING' END AS mtype,
           CASE WHEN regexp_full_match(m.mission_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                     THEN CAST(try_strptime(m.mission_date, '%m/%d/%Y') AS DATE)
                WHEN regexp_full_match(m.mission_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN CAST(try_strptime(m.mission_date, '%Y-%m-%d') AS DATE) END AS parsed_date,
           coalesce(m.country, 'UNKNOWN') AS filled_country
    FROM {source} m
    WHERE m.aircraft_series IS NOT NULL
      AND m.aircraft_series NOT IN ('100 SQ', '35 FG', '43 BG', 'HVY', 'MED', 'LGT', 'BOM', 'BATT', 'UNKNOWN')
      AND NOT (m.high_explosives_weight_tons IS NULL AND m.incendiary_devices_weight_tons IS NULL
               AND m.fragmentation_devices_weight_tons IS NULL AND m.total_weight_tons IS NULL)
),
patched AS (
    SELECT *,
           coalesce(filled_country = 'USA' AND target_country = 'JAPAN'
                    AND ((parsed_date = DATE '1945-08-06' AND high_explosives_weight_tons = 15000)
                         OR (parsed_date = DATE '1945-08-09' AND high_explosives_weight_tons = 20000)),
                    false) AS is_patched
    FROM kept
),
summed AS (
    SELECT *,
           CASE WHEN is_patched THEN 5.0 ELSE high_explosives_weight_tons END AS he2,
           CASE WHEN is_patched THEN 5.0 ELSE total_weight_tons END AS total2,
           coalesce(CASE WHEN is_patched THEN 5.0 ELSE high_explosives_weight_tons END, 0.0)
             + coalesce(incendiary_devices_weight_tons, 0.0)
             + coalesce(fragmentation_devices_weight_tons, 0.0) AS csum
    FROM patched
),
filled AS (
    SELECT *, CASE WHEN coalesce(total2, 0.0) = 0 THEN csum ELSE total2 END AS total3
    FROM summed
),
clean AS (
    SELECT f.mission_id, f.parsed_date AS mission_date, f.filled_country AS country,
           tm.canonical AS target_country, am.canonical AS aircraft_series,
           f.he2 AS high_explosives_weight_tons, f.incendiary_devices_weight_tons,
           f.fragmentation_devices_weight_tons, f.total3 AS total_weight_tons, f.mtype AS mission_type,
           f.theater, f.unit_id, f.target_city, f.target_type, f.target_latitude, f.target_longitude,
           f.attacking_aircraft, f.entered_at, f.mission_date AS raw_mission_date,
           f.country AS raw_country, f.target_country AS raw_target_country,
           f.aircraft_series AS raw_aircraft_series,
           f.csum AS component_sum, f.is_patched AS patched,
           f.high_explosives_weight_tons AS he_before, f.total_weight_tons AS total_before,
           f.total2 AS total_before_backfill,
           (f.csum > 0 AND round_even(f.csum, 2) <> round_even(coalesce(f.total3, 0.0), 2)) AS is_anomaly
    FROM filled f
    LEFT JOIN target_map tm ON tm.raw = f.target_country
    LEFT JOIN aircraft_map am ON am.raw = f.aircraft_series
),
report AS (
    SELECT mission_id AS "Mission ID", mission_date, country, raw_target_country AS target_country,
           raw_aircraft_series AS aircraft_series, high_explosives_weight_tons,
           incendiary_devices_weight_tons, fragmentation_devices_weight_tons, total_weight_tons,
           mission_type
    FROM clean WHERE is_anomaly
)
"""


def clean_missions_sql(source: str = "mission_records") -> str:
    """The cleaning, stated in DuckDB SQL, over any relation with the mission-record columns."""
    return _CLEAN_MISSIONS_TEMPLATE.format(source=source)


CLEAN_MISSIONS_SQL = clean_missions_sql()

# The clean serving table.
MISSION_ETL_SQL = CLEAN_MISSIONS_SQL + """
SELECT mission_id, mission_date, country, target_country, aircraft_series, high_explosives_weight_tons,
       incendiary_devices_weight_tons, fragmentation_devices_weight_tons, total_weight_tons, mission_type
FROM clean
"""

# The weight anomaly report.
WEIGHT_ANOMALY_REPORT_SQL = CLEAN_MISSIONS_SQL + "SELECT * FROM report"


def mission_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean serving table as the cleaning job produces it (see
    ``sortiekit.plans.etl.run_mission_etl`` for the job with its sinks)."""
    return clean_missions_table(spark, data_dir)
