"""Where the rows of the serving table come from: versions over time, merged sheets, and
what became of every export line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortiekit.operators.cleaning import CLEAN_COLUMNS, clean_missions, drop_reason
from sortiekit.operators.dedup import dealt_out, latest_per_key
from sortiekit.operators.joins import broadcast_if_small
from sortiekit.plans.exports import MAX_BROADCAST_IDS, clean_export_rows
from sortiekit.plans.missions import clean_missions_sql, cleaning_rules
from sortiekit.session import cut_lineage
from sortiekit.sources.exports import classify_lines, ingest_exports
from sortiekit.sources.tables import read_export_lines, read_mission_records

# Serving-table values besides the key.
VALUES = CLEAN_COLUMNS[1:]


def serving_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each mission that the serving table held, in order.

    A mission passes through its keyed rows by time, then through the export files by name.
    The state after a step is the cleaned row, or none where cleaning drops a keyed row. A
    version begins with a state unlike the one before it, so applying the same rows or files
    again adds none. Versions are numbered per mission id; only that id's steps meet in a task.
    """
    rules = cleaning_rules(spark, data_dir)
    raw = read_mission_records(spark, data_dir)
    first = dealt_out(raw, "mission_id", "entered_at").groupBy("mission_id", "entered_at").agg(
        F.min(F.struct(*raw.columns)).alias("r"))
    keyed = cut_lineage(first.select("r.*"))
    state = F.struct(*VALUES).alias("state")
    kept = clean_missions(keyed, rules).select("mission_id", "entered_at", state)
    dropped = keyed.where(drop_reason(rules).isNotNull()).select("mission_id", "entered_at")
    keyed_steps = kept.unionByName(dropped, allowMissingColumns=True)

    parsed = cut_lineage(ingest_exports(read_export_lines(spark, data_dir)))
    exported = clean_export_rows(parsed, rules).groupBy("mission_id", "source_file").agg(
        F.max_by(F.struct(*VALUES), F.struct("line_no", *VALUES)).alias("state"))
    steps = keyed_steps.unionByName(exported, allowMissingColumns=True)
    return versions(steps).select(
        "mission_id", "version_no", F.when(F.col("source_file").isNull(), "keyed").otherwise("export").alias("source"),
        "entered_at", "source_file", "state.*", "is_current")


def versions(steps: DataFrame) -> DataFrame:
    """Steps (mission_id, entered_at, source_file, state) that begin a version, with
    ``version_no`` and ``is_current``. Steps without a file come first; a null state means
    that the mission has no row."""
    order = Window.partitionBy("mission_id").orderBy(F.col("source_file").asc_nulls_first(), "entered_at")
    marked = steps.withColumn("_changed", ~F.col("state").eqNullSafe(F.lag("state").over(order)))
    # Steps that change nothing leave, so the next one tells whether a version was ended.
    changes = marked.where("_changed").withColumn("is_current", F.lead(F.lit(1)).over(order).isNull())
    return changes.where(F.col("state").isNotNull()).withColumn("version_no", F.row_number().over(order).cast("bigint"))


def mission_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean mission table with each mission sheet once, under its smallest number.

    Of every mission id the latest keyed row counts. Ids whose rows agree in everything else
    are one sheet; ``merged_ids`` lists them and ``source_rows`` counts all their raw rows."""
    raw = read_mission_records(spark, data_dir)
    latest = latest_per_key(raw, "mission_id", "entered_at", rows="_rows")
    sheets = latest.groupBy(*(c for c in raw.columns if c != "mission_id")).agg(
        F.min("mission_id").alias("mission_id"), F.array_sort(F.collect_list("mission_id")).alias("merged_ids"),
        F.sum("_rows").alias("source_rows"))
    clean = clean_missions(cut_lineage(sheets), cleaning_rules(spark, data_dir))
    return clean.select(*CLEAN_COLUMNS, "merged_ids", "source_rows")


def export_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every line of the export files on its way into the serving table.

    A line is blank, skipped for too many fields, without an id, dropped by a cleaning rule,
    superseded by a later line of the same mission, or merged as a correction or a new mission.
    ``unreadable`` names number and date columns whose text could not be read."""
    lines = read_export_lines(spark, data_dir)
    status = F.col("status")
    unread = classify_lines(lines).where(status.isin("blank", "long")).select(
        "file_name", "line_no", F.when(status == "blank", "blank").otherwise("skipped").alias("outcome"),
        F.array().cast("array<string>").alias("unreadable"))
    reason = F.when(F.col("mission_id").isNull(), "no_id").otherwise(drop_reason(cleaning_rules(spark, data_dir)))
    rows = cut_lineage(ingest_exports(lines, name_unreadable=True).select(
        F.col("source_file").alias("file_name"), "line_no", "mission_id", "unreadable", reason.alias("outcome")))

    merged = rows.where(F.col("outcome").isNull())
    winners = merged.groupBy("mission_id").agg(F.max(F.struct("file_name", "line_no")).alias("winner"))
    known = read_mission_records(spark, data_dir).select("mission_id").join(
        broadcast_if_small(winners.select("mission_id"), MAX_BROADCAST_IDS), "mission_id", "left_semi").distinct()
    winners = winners.join(known.withColumn("_known", F.lit(True)), "mission_id", "left")
    won = F.struct("file_name", "line_no") == F.col("winner")
    merged = merged.drop("outcome").join(winners, "mission_id").select(
        "file_name", "line_no", F.when(~won, "superseded").when(F.col("_known"), "correction").otherwise("new").alias("outcome"),
        "mission_id", F.when(~won, F.col("winner.file_name")).alias("winner_file"),
        F.when(~won, F.col("winner.line_no")).alias("winner_line"), "unreadable")
    return merged.unionByName(rows.where(F.col("outcome").isNotNull()), allowMissingColumns=True).unionByName(
        unread, allowMissingColumns=True)


# ---------------------------------------------------------------------------
# Equivalent statements in DuckDB SQL.
# ---------------------------------------------------------------------------

_RAW_VALUES = ("mission_date, theater, country, unit_id, aircraft_series, target_country, target_city, target_type, "
               "target_latitude, target_longitude, attacking_aircraft, high_explosives_weight_tons, "
               "incendiary_devices_weight_tons, fragmentation_devices_weight_tons, total_weight_tons, entered_at")

MISSION_DEDUPLICATION_SQL = clean_missions_sql("sheets").replace("WITH RECURSIVE", f"""WITH RECURSIVE
latest AS (
    SELECT *, count(*) OVER (PARTITION BY mission_id) AS n_rows FROM mission_records
    QUALIFY row_number() OVER (PARTITION BY mission_id ORDER BY entered_at DESC,
        {", ".join(f"{c} NULLS FIRST" for c in _RAW_VALUES.split(", "))}) = 1
),
sheets AS (
    SELECT min(mission_id) AS mission_id, {_RAW_VALUES}, list_sort(list(mission_id)) AS merged_ids,
           CAST(sum(n_rows) AS BIGINT) AS source_rows
    FROM latest GROUP BY {_RAW_VALUES}
),""") + """
SELECT c.mission_id, c.mission_date, c.country, c.target_country, c.aircraft_series, c.high_explosives_weight_tons,
       c.incendiary_devices_weight_tons, c.fragmentation_devices_weight_tons, c.total_weight_tons, c.mission_type,
       s.merged_ids, s.source_rows
FROM clean c JOIN sheets s USING (mission_id)
"""
