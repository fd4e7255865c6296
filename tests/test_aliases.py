"""Suggestions for aircraft names that the aircraft list does not know, on invented rows."""

import datetime as dt

from sortiekit.plans.models import aircraft_alias_suggestions
from sortiekit.sources.tables import AIRCRAFT_TYPE_SCHEMA, MISSION_RECORD_SCHEMA, NAME_RULE_SCHEMA


def mission(i, aircraft, unit, load):
    return (i, "3/4/1944", None, "USA", unit, aircraft, "JAPAN", None, None, None, None, 1, load, None, None, load, dt.datetime(2024, 1, 1))


def test_every_unknown_name_is_listed(spark, scratch):
    rows = [mission(1, "LANC", "9 SQ", 5.0), mission(2, "LANCASTR", "9 SQ", 5.0), mission(3, "HALIFX", None, 4.0),
            mission(4, "HALIFX", "77 SQ", 4.0), mission(5, "???", None, 1.0), mission(6, "HALIFAX", "35 SQ", 4.0)]
    types = [("LANC", "heavy bomber", 4, 7.0, 1942), ("HALIFAX", "heavy bomber", 4, 6.0, 1940), ("YYY", "fighter", 1, 0.5, 1941)]
    spark.createDataFrame(rows, MISSION_RECORD_SCHEMA).write.parquet(f"{scratch}/mission_records.parquet")
    spark.createDataFrame(types, AIRCRAFT_TYPE_SCHEMA).write.parquet(f"{scratch}/aircraft_types.parquet")
    spark.createDataFrame([(1, "target", 1, "SIAM", "THAILAND"), (2, "aircraft", 1, "ZZZZ", "")], NAME_RULE_SCHEMA).write.parquet(
        f"{scratch}/name_rules.parquet")
    found = {(r.raw_aircraft_series, r.suggestion_rank): r for r in aircraft_alias_suggestions(spark, scratch).collect()}
    assert {k: r.suggested_series for k, r in found.items()} == {
        ("LANCASTR", 1): "LANC", ("HALIFX", 1): "HALIFAX", ("HALIFX", 2): "LANC", ("???", None): None}
    assert found["HALIFX", 1].missions == 2 and found["HALIFX", 1].unit_similarity == 0.0
    assert found["HALIFX", 1].load_similarity == 1.0 and found["LANCASTR", 1].unit_similarity == 1.0
