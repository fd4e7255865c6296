"""Exact-size stratified random samples without gathering a stratum in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortiekit.operators.joins import broadcast_if_small

# Random values are bucketed this finely; only the one boundary bucket of each
# stratum is ever sorted, so a stratum of n rows sorts about n / BUCKETS rows.
BUCKETS = 1 << 20


def stratified_sample(df: DataFrame, stratum: str, size: Column, seed: int = 20240601) -> DataFrame:
    """Exactly ``size`` rows of every stratum, uniformly at random without
    replacement (``size`` is an expression of the stratum's row count ``c``,
    e.g. ``ceil(c / 100)``).

    Every row draws ``u = rand(seed)``; a stratum keeps its ``size`` smallest
    draws. Instead of sorting a whole stratum (one may hold a third of all rows),
    draws are counted per (stratum, bucket of u); a running count over the
    buckets finds the bucket holding the cut, rows below it are kept outright and
    only the rows of that one bucket are ranked. Repeated input rows are distinct
    draws, so a row repeated k times can be chosen up to k times.

    The draws are read twice (for the counts and for the selection), and
    ``rand(seed)`` repeats its values only when each input partition yields its
    rows in the same order every time, as a file scan followed by narrow steps
    does. Materialize an input that comes out of a shuffle (``checkpoint()``)
    before sampling it.
    """
    drawn = df.withColumn("_u", F.rand(seed)).withColumn("_b", F.floor(F.col("_u") * BUCKETS).cast("int"))
    hist = drawn.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = Window.partitionBy(stratum)
    cum = hist.withColumns({"_upto": F.sum("_n").over(w), "c": F.sum("_n").over(totals)})
    cum = cum.withColumn("_want", size.cast("bigint"))
    cut = cum.where((F.col("_upto") >= F.col("_want")) & (F.col("_upto") - F.col("_n") < F.col("_want"))) \
        .select(stratum, F.col("_b").alias("_cut"), (F.col("_want") - (F.col("_upto") - F.col("_n"))).alias("_need"))
    cut = cut.withColumnRenamed(stratum, "_stratum")
    tagged = drawn.join(broadcast_if_small(cut), drawn[stratum].eqNullSafe(cut["_stratum"]), "inner")
    below = tagged.where(F.col("_b") < F.col("_cut"))
    edge = tagged.where(F.col("_b") == F.col("_cut"))
    rank = Window.partitionBy("_stratum").orderBy("_u")
    edge = edge.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= F.col("_need")).drop("_r")
    return below.unionByName(edge).select(*[F.col(f"`{c}`") for c in df.columns])
