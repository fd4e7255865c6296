"""The cleaning job with its sinks: read, clean, report, load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sortiekit.operators.cleaning import SOURCE_COLUMNS, CleaningRules, anomaly_report, clean_missions, clean_table
from sortiekit.plans.missions import CLEAN_MISSIONS_SQL, MISSION_ETL_SQL, cleaning_rules, enriched_missions
from sortiekit.session import cut_lineage, scratch_path
from sortiekit.sources.exports import EXPORT_COLUMNS, ingest_exports, read_csv_tolerant, whole_records
from sortiekit.sources.sinks import (
    ServingTarget,
    csv_lines,
    replace_table,
    report_order,
    scan_table,
    write_exception_report,
)
from sortiekit.sources.tables import MISSION_RECORD_SCHEMA, NAME_RULE_SCHEMA, read_export_lines

# Headers of the columns that the cleaning needs.
SOURCE_HEADERS = {header: column for header, column in EXPORT_COLUMNS.items() if column[0] in SOURCE_COLUMNS}


@dataclass(frozen=True)
class EtlResult:
    clean: DataFrame
    report_written: bool


def run_mission_etl(spark: SparkSession, raw_path: str, rules_path: str, report_path: str,
                    serving: ServingTarget) -> EtlResult:
    """Read raw missions with the declared schema, clean them, write the weight
    anomaly report (only when it has rows) and replace the serving table.

    Sink settings and credentials are checked first. The report and the table
    come from the same lazy plan; each sink is one action over it, and the report
    action reads only the columns it needs. The table is replaced as a whole, so a
    rerun after a stop yields the same table.
    """
    _check_sinks(report_path, serving)
    raw = spark.read.schema(MISSION_RECORD_SCHEMA).parquet(raw_path)
    return _clean_and_load(raw, rules_path, report_path, serving)


def run_mission_csv_etl(spark: SparkSession, csv_path: str, rules_path: str, report_path: str,
                        serving: ServingTarget) -> EtlResult:
    """The same job started from the raw CSV files under ``csv_path``.

    Fails before anything is written if a file lacks its header line or one of the nine
    source columns."""
    _check_sinks(report_path, serving)
    raw = cut_lineage(read_csv_tolerant(spark, csv_path, SOURCE_HEADERS))
    return _clean_and_load(raw, rules_path, report_path, serving)


def mission_csv_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean serving table made from the raw export files, repeats included."""
    lines = whole_records(read_export_lines(spark, data_dir))
    raw = cut_lineage(ingest_exports(lines, columns=SOURCE_HEADERS))
    return clean_table(clean_missions(raw, cleaning_rules(spark, data_dir)))


def _check_sinks(report_path: str, serving: ServingTarget) -> None:
    serving.validate()
    if not report_path:
        raise ValueError("a report path is required")


def _clean_and_load(raw: DataFrame, rules_path: str, report_path: str, serving: ServingTarget) -> EtlResult:
    rules = CleaningRules.from_table(raw.sparkSession.read.schema(NAME_RULE_SCHEMA).parquet(rules_path))
    enriched = clean_missions(raw, rules)
    written = write_exception_report(anomaly_report(enriched), report_path)
    clean = clean_table(enriched)
    replace_table(clean, serving)
    return EtlResult(clean=clean, report_written=written)


def anomaly_report_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight anomaly report as the CSV text a reviewer opens, one row per
    line: header first, then rows by date (nulls last) and mission id.

    The report rows (a few per hundred missions) are materialized once in the
    shared checkpoint folder; the ordering, the per-partition line counts and the
    header all read them instead of rescanning the mission table."""
    report = cut_lineage(anomaly_report(enriched_missions(spark, data_dir, names=False)))
    return csv_lines(report, report_order(report, "mission_date", "Mission ID"))


def serving_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean rows into a Parquet serving table under the shared scratch
    folder and read it back."""
    target = ServingTarget("parquet", scratch_path(spark, "serving"))
    replace_table(clean_table(enriched_missions(spark, data_dir)), target)
    return scan_table(spark, target)


# ---------------------------------------------------------------------------
# Equivalent statements in DuckDB SQL.
# ---------------------------------------------------------------------------


def _text_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '[,\"\\r\\n]') THEN '\"' || replace({col}, '\"', '\"\"') || '\"' "
            f"ELSE {col} END")


_REPORT_LINE = " || ',' || ".join([
    'coalesce(CAST("Mission ID" AS VARCHAR), \'\')',
    "coalesce(strftime(mission_date, '%Y-%m-%d'), '')",
    f"coalesce({_text_sql('country')}, '')",
    f"coalesce({_text_sql('target_country')}, '')",
    f"coalesce({_text_sql('aircraft_series')}, '')",
    "coalesce(CAST(high_explosives_weight_tons AS VARCHAR), '')",
    "coalesce(CAST(incendiary_devices_weight_tons AS VARCHAR), '')",
    "coalesce(CAST(fragmentation_devices_weight_tons AS VARCHAR), '')",
    "coalesce(CAST(total_weight_tons AS VARCHAR), '')",
    f"coalesce({_text_sql('mission_type')}, '')",
])

ANOMALY_REPORT_FILE_SQL = CLEAN_MISSIONS_SQL + f""",
lines AS (
    SELECT CAST(1 + row_number() OVER (ORDER BY mission_date ASC NULLS LAST, "Mission ID",
               country NULLS FIRST, target_country NULLS FIRST, aircraft_series NULLS FIRST,
               high_explosives_weight_tons NULLS FIRST, incendiary_devices_weight_tons NULLS FIRST,
               fragmentation_devices_weight_tons NULLS FIRST, total_weight_tons NULLS FIRST,
               mission_type NULLS FIRST) AS INTEGER) AS line_no,
           {_REPORT_LINE} AS line
    FROM report)
SELECT 1 AS line_no, 'Mission ID,mission_date,country,target_country,aircraft_series,high_explosives_weight_tons,'
       || 'incendiary_devices_weight_tons,fragmentation_devices_weight_tons,total_weight_tons,mission_type' AS line
WHERE EXISTS (SELECT 1 FROM report)
UNION ALL SELECT * FROM lines
"""

SERVING_TABLE_ROUND_TRIP_SQL = MISSION_ETL_SQL
