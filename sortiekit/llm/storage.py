"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sortiekit.session import scratch_path


def stored(df: DataFrame, purpose: str, row_group_bytes: int = 64 << 20) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    What follows scans the written columns it needs instead of computing them again, and
    a lost executor costs a file read only.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").option("parquet.block.size", row_group_bytes).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
