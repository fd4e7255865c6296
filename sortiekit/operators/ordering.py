"""Global ordering without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortiekit.operators.joins import broadcast_if_small
from sortiekit.session import cut_lineage

# Bits of monotonically_increasing_id() that hold the row index within a partition.
_ROW_BITS = 33


def with_global_position(df: DataFrame, order_by: Sequence[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in the global order ``order_by``, in parallel.

    Rows are range-partitioned on the sort keys and sorted within partitions, so
    partition ``p`` holds a contiguous slice of the order. Each row's position is
    its index within the partition plus the number of rows in all earlier
    partitions. Only the per-partition counts (one row per partition) are brought
    together; a window over all rows in one task is never needed. Rows equal in
    every sort key may take their positions in any order.

    The range-partitioned, tagged rows are materialized once in the shared
    checkpoint folder, so the counts and the numbering read the very same
    partitions: range bounds come from sampling, and a second evaluation over an
    input whose row order can vary (after a shuffle, or a lost executor) could
    otherwise cut the partitions differently.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = cut_lineage(tagged.withColumns({
        "_part": F.shiftright("_mid", _ROW_BITS),
        "_idx": F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
    }))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_part", "_offset")
    # One row per partition: a bounded broadcast.
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("bigint")) \
        .drop("_mid", "_part", "_idx", "_offset")


def with_group_position(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], name: str,
                        totals: dict[str, Column] | None = None) -> DataFrame:
    """Number the rows of each group 1, 2, ... in the order ``order_by``, in parallel.

    All rows are numbered together, group after group; a group's first number then leads
    back to places within it. A group that holds most rows is spread over many tasks, where
    a window would put it into one. Null is a group of its own. ``totals`` adds aggregates
    of the whole group.
    """
    placed = with_global_position(df, [*(F.col(c).asc_nulls_first() for c in group_by), *order_by], "_at")
    groups = placed.groupBy(*(F.col(c).alias(f"_{c}") for c in group_by)).agg(
        F.min("_at").alias("_first"), *(total.alias(c) for c, total in (totals or {}).items()))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group_by]
    return placed.join(broadcast_if_small(groups), same).withColumn(name, F.col("_at") - F.col("_first") + 1).drop(
        "_at", "_first", *(f"_{c}" for c in group_by))
