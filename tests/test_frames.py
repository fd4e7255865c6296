"""General DataFrame steps."""

import os

import pytest
from pyspark.sql import functions as F

from sortiekit.operators.frames import (
    designate_key,
    drop_all_missing,
    drop_blocklisted,
    drop_missing,
    fill_missing,
    filter_slice,
    normalize_headers,
    patch_rows,
    select_columns,
)


def test_blocklist_keeps_nulls(spark):
    df = spark.createDataFrame([("HVY",), ("hvy",), (None,), (" HVY",), ("B17",)], "a string")
    got = [r["a"] for r in drop_blocklisted(df, "a", ["HVY"]).collect()]
    assert got == ["hvy", None, " HVY", "B17"]


def test_drops_and_fill(spark):
    df = spark.createDataFrame([(1, None, None), (2, 0.0, None), (None, None, 1.0)], "k int, a double, b double")
    assert [r["k"] for r in drop_all_missing(df, ["a", "b"]).collect()] == [2, None]
    assert [r["k"] for r in drop_missing(df, ["k"]).collect()] == [1, 2]
    assert [r["a"] for r in fill_missing(df, {"a": 9.0}).collect()] == [9.0, 0.0, 9.0]


def test_headers_and_key(spark):
    df = spark.createDataFrame([(1, "x")], "`Mission ID` int, ` Target Country ` string")
    out = designate_key(normalize_headers(df), "mission_id", "id")
    assert out.columns == ["id", "target_country"]
    with pytest.raises(ValueError):
        normalize_headers(spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int"))
    with pytest.raises(ValueError):
        select_columns(df, ["Mission ID", "nope"])


def test_patches_see_unpatched_values(spark):
    df = spark.createDataFrame([(15000.0, 15000.0), (5.0, 7.0)], "he double, total double")
    cond = F.col("he") == 15000.0
    out = patch_rows(df, [(cond, {"he": 5.0, "total": 5.0})]).collect()
    assert [(r["he"], r["total"]) for r in out] == [(5.0, 5.0), (5.0, 7.0)]


def test_slice_with_year(spark):
    import datetime as dt

    df = spark.createDataFrame([("USA", dt.date(1945, 1, 1)), ("USA", dt.date(1944, 12, 31)),
                                ("UK", dt.date(1945, 5, 5))], "c string, d date")
    assert filter_slice(df, {"c": "USA"}, "d", 1945).count() == 1


def test_scale_settings():
    from sortiekit.session import scale_settings

    conf = scale_settings(100 * 2**40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) >= 16000
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(scale_settings(10 << 20, 8)["spark.sql.shuffle.partitions"]) == 16


def test_command_line_runs_a_query(spark, sf0001, scratch):
    import os

    from sortiekit.__main__ import main, query_functions

    assert "primary_target_by_year" in query_functions() and "cleaning_rules" not in query_functions()
    out = os.path.join(scratch, "q")
    assert main(["query", "cleaning_audit", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
