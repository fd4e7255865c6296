"""Bounded samples of labelled texts to fit classifiers on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by_hash(id_col: str, wanted: int, rows: Column | int) -> Column:
    """True for somewhat more than ``wanted`` of so many rows: those with the least hashes of their id.

    Tells without a sort which rows can be among the first ``wanted``. All rows pass where
    there are few."""
    share = F.least(F.lit(1.0), (F.lit(float(wanted)) + 10 * wanted ** 0.5 + 10) / rows)
    return F.xxhash64(id_col).cast("double") <= (share * 2 - 1) * 2.0 ** 63


def labelled_examples(texts: DataFrame, labels: DataFrame, per_label: int) -> pa.Table:
    """At most ``per_label`` whole texts of each label, the first by hash of their id.

    ``texts`` holds (id, text), ``labels`` holds (id, label) with few distinct labels. Rows with
    a null are left out. Returns the columns text and label.
    """
    known = labels.select("id", "label").dropna()
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    few = known.join(F.broadcast(sizes), "label").where(first_by_hash("id", per_label, F.col("rows")))
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = few.select("id", "label", F.row_number().over(order).alias("n")).where(F.col("n") <= per_label)
    rows = texts.select("id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "id")
    return rows.select("text", "label").toArrow()
