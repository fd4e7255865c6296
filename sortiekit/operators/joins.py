"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) this library broadcasts after checking its size.
DEFAULT_BROADCAST_ROWS = 100_000
# Bits in which keys are marked: 4 MB, however many keys there are.
KEY_BITS = 1 << 25


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it provably has at most ``max_rows`` rows.

    The check runs a bounded count (``limit(max_rows + 1)``) on the small side
    only. Above the bound the frame is returned unmarked, and Spark plans an
    ordinary shuffle join (with adaptive skew handling) instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def possible_matches(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` may occur in ``other``: all that do, and few that do not.

    Put before a join, this keeps wide rows without a match from being shuffled. Only a bitmap of
    hashed keys is sent to the tasks, of bounded size. ``key`` must have the same type in both.
    """
    if dict(df.dtypes)[key] != dict(other.dtypes)[key]:
        raise TypeError(f"{key} has different types: {dict(df.dtypes)[key]} and {dict(other.dtypes)[key]}")
    slot = F.pmod(F.xxhash64(key), F.lit(KEY_BITS))
    marks = other.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_marks"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.where(F.col(key).isNotNull()).withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(marks), "_bucket")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(df.columns)
