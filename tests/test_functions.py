"""Column functions: dates, name rules, rounding, exact ratios, CSV fields."""

import datetime as dt

from pyspark.sql import functions as F

from sortiekit.functions.names import strip_whitespace
from sortiekit.functions.dates import parse_mission_date
from sortiekit.functions.names import (
    RewriteRule,
    apply_rewrite_rules,
    canonical_aircraft,
    canonical_target,
    classify_mission_type,
    normalize_header_name,
)
from sortiekit.functions.numeric import round_binary, round_ratio_half_up
from sortiekit.sources.sinks import double_text

# The target-name rules of the mission data, in order (pattern, replacement).
TARGET_RULES = [RewriteRule(p, r) for p, r in [
    (r"(?i)\s+MINING", ""),
    (r"(?i)THAILAND.*|SIAM.*", "THAILAND"),
    (r"(?i)THAILAND OR SIAM.*", "THAILAND"),
    (r"(?i)KOREA OR CHOSEN.*", "KOREA"),
    (r"(?i)HOLLAND OR NETHERLANDS.*", "NETHERLANDS"),
    (r"(?i)ETHIOPIA/ABSINNYA.*", "ETHIOPIA"),
    (r"(?i)PHILIPPINE ISLANDS.*", "PHILIPPINES"),
    (r"(?i)SICILY|SARDINIA|PANTELLARIA", "ITALY"),
    (r"(?i)UNKNOWN OR NOT INDICATED", "UNKNOWN"),
    (r"(?i).*PAPUA.*|.*MANUS ISLAND.*|.*NEW GUINEA.*", "PAPUA NEW GUINEA"),
    (r"(?i)FORMOSA.*", "TAIWAN"),
]]

# A subset of the aircraft-name rules, in their relative order.
AIRCRAFT_RULES = [RewriteRule(p, r) for p, r in [
    (r"(?i)LIB", "B24"),
    (r"(?i)TOM", "P40"),
    (r"(?i)OB24", "B24"),
    (r"(?i)WELL", "WELLINGTON"),
]]


def one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_parse_mission_date(spark):
    cases = {
        "8/6/1945": dt.date(1945, 8, 6), "01/02/1944": dt.date(1944, 1, 2), "1944-02-29": dt.date(1944, 2, 29),
        "2/30/1944": None, "13/1/1942": None, "3/4/43": None, " 7/4/1943": None, "not a date": None,
        "1943-02-29": None, "1944-2-3": None, "12/31/19444": None, None: None,
    }
    rows = one_col(spark, list(cases)).select("v", parse_mission_date("v").alias("d")).collect()
    assert {r["v"]: r["d"] for r in rows} == cases


def test_target_rules_follow_original_text(spark):
    cases = {"KOREA OR CHOSEN mining": ("KOREA", "MINING"), " BURMA ": ("BURMA", "BOMBING"),
             "SIAM": ("THAILAND", "BOMBING"), "germany": ("germany", "BOMBING"),
             "JAPAN MINING": ("JAPAN", "MINING"), "NEW GUINEA": ("PAPUA NEW GUINEA", "BOMBING"),
             "Sicily": ("ITALY", "BOMBING"), None: (None, "BOMBING")}
    rows = one_col(spark, list(cases)).select(
        "v", canonical_target("v", TARGET_RULES).alias("c"), classify_mission_type("v").alias("t")).collect()
    assert {r["v"]: (r["c"], r["t"]) for r in rows} == cases


def test_aircraft_rules_are_gated_and_applied_once(spark):
    cases = {"WELL": "WELLINGTON", "WELLINGTON": "WELLINGTONINGTON", "OLIB": "OB-24", "TOMAHAWK": "P-40AHAWK",
             " F4U ": "F-4U", "b25": "b25", "B17\t": "B-17", None: None}
    rows = one_col(spark, list(cases)).select("v", canonical_aircraft("v", AIRCRAFT_RULES).alias("c")).collect()
    assert {r["v"]: r["c"] for r in rows} == cases


def test_replacement_is_literal(spark):
    rules = [RewriteRule("(?i)x", "$1\\")]
    got = one_col(spark, ["axb"]).select(apply_rewrite_rules("v", rules).alias("c")).first()["c"]
    assert got == "a$1\\b"


def test_binary_rounding_differs_from_decimal(spark):
    rows = one_col(spark, [0.125, 1.015, 4.235, 3.3 + 0.935], "double").select(
        round_binary("v").alias("b")).collect()
    assert [r["b"] for r in rows] == [0.12, 1.01, 4.24, 4.23]


def test_exact_ratio_rounding(spark):
    df = spark.createDataFrame(
        [("1.0", "8.0"), ("1.0", "3.0"), ("2.0", "3.0"), ("-1.0", "8.0"), ("5.0", "0"), (None, "1.0")],
        "n string, d string").select(F.col("n").cast("decimal(28,6)").alias("n"),
                                      F.col("d").cast("decimal(28,6)").alias("d"))
    got = [r["r"] for r in df.select(round_ratio_half_up("n", "d", 2, multiplier=100).alias("r")).collect()]
    assert got == [12.5, 33.33, 66.67, -12.5, None, None]
    got = [r["r"] for r in df.select(round_ratio_half_up("n", "d", 2).alias("r")).collect()]
    assert got == [0.13, 0.33, 0.67, -0.13, None, None]


def test_header_normalization(spark):
    df = one_col(spark, [" High Explosives Weight (Tons) ", "Mission ID", "A  B", "x-y"])
    got = [r["n"] for r in df.select(normalize_header_name("v").alias("n")).collect()]
    assert got == ["high_explosives_weight_tons", "mission_id", "a__b", "xy"]


def test_double_text(spark):
    df = one_col(spark, [15000.0, 0.365, 12345678.0, 0.0001, 3.0, None], "double")
    got = [r["t"] for r in df.select(double_text(F.col("v")).alias("t")).collect()]
    assert got == ["15000.0", "0.365", "12345678.0", "0.0001", "3.0", None]


def test_outer_unicode_spaces_are_removed(spark):
    df = spark.createDataFrame([("\u00a0\u2003 B 17\t\u00a0",)], "raw string")
    assert df.select(strip_whitespace("raw")).first()[0] == "B 17"
