"""Grouped tonnage, running totals and rankings over clean missions.

Sums are exact: every weight is cast to ``decimal(28,6)`` before ``SUM`` so a
result never depends on partitioning or addition order, and rounding half away
from zero to 2 places happens once, at the end. Like SQL ``SUM``, a group whose
values are all null sums to null.

Grouping always happens before any window, so windows only ever see one row per
group (a month, a year, a target), never raw mission rows; a hot key is absorbed
by the partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortiekit.functions.numeric import exact_tons, round_half_up


def exact_sum(value: Column | str) -> Column:
    """``SUM`` of a weight as an exact decimal (null when every value is null)."""
    return F.sum(exact_tons(value))


def grouped_tonnage(df: DataFrame, keys: Sequence[Column | str], sums: dict[str, str],
                    count_as: str | None = "missions", extra: dict[str, Column] | None = None) -> DataFrame:
    """Group by ``keys`` and add exact, unrounded sums named by ``sums`` (output name
    -> weight column), an optional row count and any extra aggregates."""
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs += [exact_sum(col).alias(name) for name, col in sums.items()]
    aggs += [agg.alias(name) for name, agg in (extra or {}).items()]
    return df.groupBy(*keys).agg(*aggs)


def round_columns(df: DataFrame, names: Sequence[str], scale: int = 2) -> DataFrame:
    """Round exact sums half away from zero and expose them as doubles."""
    return df.withColumns({n: round_half_up(n, scale) for n in names})


def running_total(df: DataFrame, partition_by: Sequence[str], order_by: str, measure: str,
                  name: str) -> DataFrame:
    """Cumulative sum of ``measure`` over ``order_by`` (``RANGE`` frame up to the
    current row), within each partition. Meant for already grouped rows."""
    w = (Window.partitionBy(*partition_by) if partition_by else Window).orderBy(order_by)
    w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(measure).over(w))


def rank_within(df: DataFrame, partition_by: Sequence[str], measure: str, tiebreak: str,
                name: str) -> DataFrame:
    """Number rows 1, 2, ... within each partition by descending ``measure`` (a
    null measure last), ties to the smaller ``tiebreak`` in code-point order with
    null last. Every row gets a distinct number."""
    w = Window.partitionBy(*partition_by).orderBy(
        F.col(measure).desc_nulls_last(), F.col(tiebreak).asc_nulls_last()
    )
    return df.withColumn(name, F.row_number().over(w))


def top_per_group(df: DataFrame, partition_by: Sequence[str], measure: str, tiebreak: str,
                  name: str, n: int) -> DataFrame:
    """Keep the first ``n`` rows of :func:`rank_within` in each partition. The filter
    on a literal lets Catalyst plan a ``WindowGroupLimit`` below the shuffle."""
    return rank_within(df, partition_by, measure, tiebreak, name).where(F.col(name) <= n)


def top_overall(df: DataFrame, measure: str, tiebreak: str, n: int) -> DataFrame:
    """The first ``n`` rows by descending ``measure``, ties to the smaller
    ``tiebreak`` (null last). A top-k: each task keeps its own ``n`` best before
    the final merge, so only ``n`` rows per task move."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(tiebreak).asc_nulls_last()).limit(n)
