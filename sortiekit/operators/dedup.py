"""Repeated keys: latest version per key and exact-repeat analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt_out(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """The rows dealt out by ``key`` and ``time_col``, for aggregates that sort whole rows.

    A task then sorts one shuffle partition instead of its whole part of the input files. The
    versions of a hot key go to different tasks.
    """
    return df.repartition(key, time_col)


def latest_per_key(df: DataFrame, key: str, newest_first_by: str, rows: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``newest_first_by`` value;
    among rows sharing it, the first when ordered by every column in table order
    ascending with nulls first.

    Expressed as one ``min`` over a struct whose first field is the negated
    timestamp: partial per task before the shuffle by key, which keeps a hot key
    from landing whole in one task. If given, ``rows`` names a column that counts
    all rows of the key.
    """
    cols = df.columns
    order_key = F.struct(
        (-F.unix_micros(F.col(newest_first_by))).alias("_newest"),
        *[F.col(c) for c in cols],
    )
    best = dealt_out(df, key, newest_first_by).groupBy(key).agg(
        F.min(order_key).alias("_best"), F.count(F.lit(1)).alias("_rows"))
    found = [F.col(f"_best.{c}").alias(c) for c in cols]
    return best.select(*found) if rows is None else best.select(*found, F.col("_rows").alias(rows))


def repeated_keys(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Keys occurring in two or more rows, with how many rows and how many distinct
    versions (rows compared on every column, null equal to null) they have, and
    the first and last ``time_col``. Two aggregations, both partial before their
    shuffle: distinct rows with counts, then per key."""
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("versions"),
        F.min(time_col).alias(f"first_{time_col}"),
        F.max(time_col).alias(f"last_{time_col}"),
    )
    return per_key.where(F.col("row_count") >= 2).withColumn("conflicting", F.col("versions") > 1)


def identical_except(df: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Groups of rows equal in ``value_cols`` (null equal to null) holding at least
    two distinct ``key`` values: the values, the sorted distinct keys and the row
    count. Distinct (values, key) pairs are formed first, in parallel, so the
    final per-group list only ever holds distinct keys."""
    pairs = df.groupBy(*value_cols, key).agg(F.count(F.lit(1)).alias("_rows"))
    groups = pairs.groupBy(*value_cols).agg(
        F.count(F.lit(1)).alias("_keys"),
        F.sum("_rows").alias("row_count"),
        F.collect_list(key).alias("_ids"),
    ).where(F.col("_keys") >= 2)
    return groups.select(*value_cols, F.array_sort("_ids").alias(f"{key}s"), "row_count")
