"""Gap-based sessions (campaigns) over per-key dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(daily: DataFrame, key: str, date_col: str, max_gap_days: int) -> DataFrame:
    """Number the sessions of each key: a new one starts at the key's first date and
    at every date more than ``max_gap_days`` after the previous date.

    ``daily`` must already hold one row per (key, date): the window then sorts at
    most one row per calendar day for a key, so even the busiest key stays small.
    Adds ``session`` (1-based).
    """
    w = Window.partitionBy(key).orderBy(date_col)
    gap = F.datediff(F.col(date_col), F.lag(date_col).over(w))
    starts = F.when(gap.isNull() | (gap > max_gap_days), 1).otherwise(0)
    running = Window.partitionBy(key).orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("_start", starts).withColumn("session", F.sum("_start").over(running).cast("int")) \
        .drop("_start")
