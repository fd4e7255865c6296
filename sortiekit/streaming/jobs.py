"""Streaming jobs: monthly tonnage, latest-version upsert, weight-mismatch alerts
and watermarked daily tonnage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortiekit.functions.dates import month_bucket
from sortiekit.functions.numeric import FRAG, HE, INC, TOTAL, round_half_up
from sortiekit.operators.cleaning import (
    CLEAN_COLUMNS,
    CleaningRules,
    backfill_total,
    canonicalize_names,
    keep_predicate,
    mismatch_predicate,
    patch_heavy_payloads,
    prepare,
)
from sortiekit.operators.tonnage import exact_sum
from sortiekit.sources.tables import MISSION_RECORD_SCHEMA

RAW_COLUMNS = tuple(f.name for f in MISSION_RECORD_SCHEMA.fields)


def mission_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw mission rows arriving as Parquet files under ``path`` (a directory or a
    glob), read against the declared schema."""
    reader = spark.readStream.schema(MISSION_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def clean_rows(rows: DataFrame, rules: CleaningRules, names: str = "inline") -> DataFrame:
    """Row-by-row cleaning, usable on a stream: every step is a narrow projection
    or filter. ``names`` is ``inline`` (rules per row, works on a stream),
    ``lookup`` (rules once per distinct name; static data such as a micro-batch)
    or ``none`` (canonical names left out)."""
    df = prepare(rows, rules).where(keep_predicate(rules))
    df = backfill_total(patch_heavy_payloads(df, rules))
    df = df.withColumn("is_anomaly", mismatch_predicate())
    if names == "none":
        return df.drop("target_country", "aircraft_series")
    return canonicalize_names(df, rules, lookup=(names == "lookup"))


def _run(query_writer, checkpoint: str) -> StreamingQuery:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# --- monthly tonnage -------------------------------------------------------

MONTHLY_COLUMNS = ("mission_month", "missions", "he_tons", "incendiary_tons", "fragmentation_tons",
                   "total_tons")


def monthly_tonnage_state(stream: DataFrame, rules: CleaningRules) -> DataFrame:
    """Running monthly count and exact sums of cleaned dated rows (stateful)."""
    dated = clean_rows(stream, rules, names="none").where(F.col("mission_date").isNotNull())
    return dated.groupBy(month_bucket("mission_date").alias("mission_month")).agg(
        F.count(F.lit(1)).alias("missions"),
        exact_sum(HE).alias("he_tons"), exact_sum(INC).alias("incendiary_tons"),
        exact_sum(FRAG).alias("fragmentation_tons"), exact_sum(TOTAL).alias("total_tons"),
    )


def run_monthly_tonnage(stream: DataFrame, rules: CleaningRules, output: str, checkpoint: str) -> StreamingQuery:
    """Keep ``output`` (Parquet) equal to the monthly tonnage of all rows so far.
    Each micro-batch rewrites the small month table from the checkpointed state."""
    state = monthly_tonnage_state(stream, rules)

    def write(batch: DataFrame, batch_id: int) -> None:
        rounded = batch.select("mission_month", "missions",
                               *[round_half_up(c).alias(c) for c in MONTHLY_COLUMNS[2:]])
        rounded.write.mode("overwrite").parquet(output)

    return _run(state.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


# --- latest-version upsert -----------------------------------------------------

def latest_version_state(stream: DataFrame) -> DataFrame:
    """Per mission id, the raw row with the latest ``entered_at`` (ties to the
    smallest row by every column, nulls first), kept in streaming state. A late
    arriving older version cannot displace a newer one."""
    key = F.struct((-F.unix_micros("entered_at")).alias("_newest"), *[F.col(c) for c in RAW_COLUMNS])
    best = stream.groupBy("mission_id").agg(F.min(key).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in RAW_COLUMNS])


def upsert_batch(latest: DataFrame, rules: CleaningRules, batch_id: int) -> DataFrame:
    """Cleaned rows for the ids updated in one micro-batch, with a tombstone
    (``present`` false) for ids whose latest version the cleaning drops."""
    cleaned = clean_rows(latest, rules, names="lookup").select(*CLEAN_COLUMNS).withColumn("present", F.lit(True))
    ids = latest.select("mission_id").distinct()
    out = ids.join(cleaned, "mission_id", "left")
    return out.select(*CLEAN_COLUMNS, F.coalesce("present", F.lit(False)).alias("present"),
                      F.lit(batch_id).cast("bigint").alias("batch_id"))


def run_mission_upsert(stream: DataFrame, rules: CleaningRules, log_path: str, checkpoint: str) -> StreamingQuery:
    """Upsert cleaned latest versions by mission id. Each micro-batch writes the
    changed ids under ``log_path/batch_id=N`` (overwritten on replay, so exactly
    once); :func:`read_upserted_table` serves the current table from it."""
    state = latest_version_state(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, rules, batch_id).drop("batch_id") \
            .write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    return _run(state.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_upserted_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The serving table behind an upsert log: per mission id, the row of the
    newest batch, ids whose newest entry is a tombstone left out."""
    log = spark.read.parquet(log_path)
    best = log.groupBy("mission_id").agg(
        F.max(F.struct("batch_id", "present", *[F.col(c) for c in CLEAN_COLUMNS])).alias("_b"))
    return best.where(F.col("_b.present")).select(*[F.col(f"_b.{c}").alias(c) for c in CLEAN_COLUMNS])


# --- weight-mismatch alerts ----------------------------------------------------

ALERT_COLUMNS = ("mission_id", "entered_at", "target_country", "aircraft_series", "component_sum",
                 "total_weight_tons")


def alert_state(stream: DataFrame, rules: CleaningRules) -> DataFrame:
    """Per mission id, the flagged row with the smallest ``entered_at`` (ties by
    every raw column, nulls first), kept in streaming state."""
    rows = stream.withColumn("raw_country", F.col("country"))
    flagged = clean_rows(rows, rules, names="none").where(F.col("is_anomaly"))
    raw = {c: f"raw_{c}" for c in ("mission_date", "country", "target_country", "aircraft_series")}
    raw |= {HE: "he_before", TOTAL: "total_before"}
    raw_cols = [F.col(raw.get(c, c)) for c in RAW_COLUMNS if c != "entered_at"]
    key = F.struct(F.col("entered_at"), *raw_cols, F.col("raw_target_country").alias("_target"),
                   F.col("raw_aircraft_series").alias("_aircraft"), F.col("component_sum").alias("_sum"),
                   F.col(TOTAL).alias("_total"))
    best = flagged.groupBy("mission_id").agg(F.min(key).alias("_a"))
    return best.select("mission_id", F.col("_a.entered_at").alias("entered_at"),
                       F.col("_a._target").alias("target_country"),
                       F.col("_a._aircraft").alias("aircraft_series"),
                       F.col("_a._sum").alias("component_sum"), F.col("_a._total").alias(TOTAL))


def run_anomaly_alerts(stream: DataFrame, rules: CleaningRules, log_path: str, checkpoint: str) -> StreamingQuery:
    """Raise one alert per mission id, ever: ``log_path/raised`` gets an id in the
    micro-batch that first flags it (:func:`read_raised_alerts`). A row keyed earlier may
    arrive later and revise an alert; its current details are the newest entry under
    ``log_path/details`` (:func:`read_alerts`). A replayed batch overwrites its own entries."""
    state = alert_state(stream, rules)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, details = batch.sparkSession, f"{log_path}/details/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(details)
        new = spark.read.schema(batch.schema).parquet(details).select("mission_id")
        if batch_id > 0:
            earlier = read_raised_alerts(spark, log_path).where(F.col("batch_id") < batch_id)
            new = new.join(earlier, "mission_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{log_path}/raised/batch_id={batch_id}")

    return _run(state.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_raised_alerts(spark: SparkSession, log_path: str) -> DataFrame:
    """Every alert raised so far, once: mission_id and the batch_id that raised it."""
    return spark.read.parquet(f"{log_path}/raised")


def read_alerts(spark: SparkSession, log_path: str) -> DataFrame:
    """Current details of all alerts: per mission id, the entry of the newest batch."""
    log = spark.read.parquet(f"{log_path}/details")
    best = log.groupBy("mission_id").agg(
        F.max(F.struct("batch_id", *[F.col(c) for c in ALERT_COLUMNS[1:]])).alias("_a"))
    return best.select("mission_id", *[F.col(f"_a.{c}").alias(c) for c in ALERT_COLUMNS[1:]])


# --- watermarked daily tonnage -------------------------------------------------

def daily_tonnage_windows(stream: DataFrame, rules: CleaningRules, watermark: str = "30 days") -> DataFrame:
    """Event-time daily tonnage by keying day (``entered_at``). Rows keyed more
    than ``watermark`` behind the latest keying seen are dropped, and a day is
    emitted once the watermark passes its end."""
    rows = clean_rows(stream, rules, names="none").withWatermark("entered_at", watermark)
    g = rows.groupBy(F.window("entered_at", "1 day").alias("day")).agg(
        F.count(F.lit(1)).alias("missions"), F.count_if(F.col("is_anomaly")).alias("anomalies"),
        exact_sum(TOTAL).alias("tons"))
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("day.start")) / F.lit(86_400_000_000)).cast("int"))
    return g.select(utc_day.alias("entry_day"), "missions", "anomalies", round_half_up("tons").alias("tons"))


def run_daily_tonnage(stream: DataFrame, rules: CleaningRules, output: str, checkpoint: str,
                      watermark: str = "30 days") -> StreamingQuery:
    """Append finished keying days to ``output`` (Parquet file sink, exactly once)."""
    days = daily_tonnage_windows(stream, rules, watermark)
    return _run(days.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)
