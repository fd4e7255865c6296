"""Hand-built mission rows covering every cleaning rule, run through the real
queries from a small data folder the test writes."""

import datetime as dt
import os

import pytest

from sortiekit.plans import missions, quality, reports
from sortiekit.sources.tables import MISSION_RECORD_SCHEMA

# Made-up mission rows for the test: (id, raw date, country, raw target, raw aircraft, HE, INC, FRAG, total).
EDGE_ROWS = [
    (-1, "8/6/1945", "USA", "JAPAN", "B29", 15000.0, None, None, 15000.0),
    (-2, "8/9/1945", "USA", "JAPAN", "B29", 20000.0, None, None, 20000.0),
    (-3, "8/6/1945", "USA", "JAPAN MINING", "B29", 15000.0, None, None, 15000.0),
    (-4, "8/9/1945", "USA", "JAPAN", "B29", 15000.0, None, None, 15000.0),
    (-5, "11/20/1942", "USA", "CHINA", "B25", 3.3, 0.0, 0.935, 4.235),
    (-6, "10/1/1945", "USA", "JAPAN", "B29", 0.0, 0.0, None, 0.0),
    (-7, "11/1/1945", "USA", "JAPAN", "B29", None, None, None, 4.0),
    (-8, "12/1/1945", "USA", "JAPAN", "B29", None, 6.0, None, 3.0),
    (-9, "9/5/1939", None, "POLAND", "WELLINGTON", 2.0, 1.0, None, None),
    (-10, "9/6/1939", "GREAT BRITAIN", "GERMANY", "hvy", 3.0, None, None, 0.0),
    (-11, "1/2/1946", "USA", None, " F4U ", 9.0, None, None, 9.0),
    (-12, "1/3/1946", "USA", "UNKNOWN OR NOT INDICATED", "OLIB", 1.0, None, None, 1.0),
    (-13, "2/30/1944", "USA", "SICILY", "LIB", 1.0, None, None, 2.0),
    (-14, "5/1/1944", "USA", "ITALY", None, 1.0, None, None, 2.0),
    (-15, "5/1/1944", "USA", "ITALY", "HVY", 1.0, None, None, 2.0),
    (-16, "5/1/1944", "USA", "ITALY", "B17", None, None, None, None),
]


@pytest.fixture(scope="module")
def edge_dir(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    rows = []
    for i, d, c, t, a, he, inc, frag, tot in EDGE_ROWS:
        rows.append((i, d, None, c, None, a, t, None, None, None, None, None, he, inc, frag, tot,
                     dt.datetime(2024, 1, 1)))
    spark.createDataFrame(rows, MISSION_RECORD_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "mission_records.parquet"))
    spark.read.parquet(os.path.join(sf0001, "name_rules.parquet")).coalesce(1).write.parquet(
        os.path.join(folder, "name_rules.parquet"))
    return folder


def by_id(rows, key="mission_id"):
    return {r[key]: r for r in rows}


def test_clean_table(spark, edge_dir):
    clean = by_id(missions.clean_missions_table(spark, edge_dir).collect())
    assert sorted(clean) == sorted(i for i in range(-13, 0))
    assert (clean[-1]["high_explosives_weight_tons"], clean[-1]["total_weight_tons"]) == (5.0, 5.0)
    assert (clean[-2]["high_explosives_weight_tons"], clean[-2]["total_weight_tons"]) == (5.0, 5.0)
    assert clean[-3]["high_explosives_weight_tons"] == 15000.0
    assert (clean[-3]["mission_type"], clean[-3]["target_country"]) == ("MINING", "JAPAN")
    assert clean[-4]["high_explosives_weight_tons"] == 15000.0
    assert clean[-6]["total_weight_tons"] == 0.0
    assert clean[-8]["total_weight_tons"] == 3.0
    assert (clean[-9]["country"], clean[-9]["total_weight_tons"], clean[-9]["aircraft_series"]) == \
        ("UNKNOWN", 3.0, "WELLINGTONINGTON")
    assert clean[-10]["total_weight_tons"] == 3.0
    assert (clean[-11]["target_country"], clean[-11]["mission_type"], clean[-11]["aircraft_series"]) == \
        (None, "BOMBING", "F-4U")
    assert (clean[-12]["target_country"], clean[-12]["aircraft_series"]) == ("UNKNOWN", "OB-24")
    assert (clean[-13]["mission_date"], clean[-13]["target_country"], clean[-13]["aircraft_series"]) == \
        (None, "ITALY", "B-24")


def test_report_rows(spark, edge_dir):
    report = by_id(missions.weight_anomaly_report(spark, edge_dir).collect(), "Mission ID")
    assert sorted(report) == [-13, -8, -5]
    assert (report[-13]["target_country"], report[-13]["aircraft_series"]) == ("SICILY", "LIB")


def test_audit_and_drops(spark, edge_dir):
    audit = quality.cleaning_audit(spark, edge_dir).first().asDict()
    assert audit == {"rows_in": 16, "missing_aircraft": 1, "blocklisted": 1, "missing_weights": 1,
                     "rows_out": 13, "anomalies": 3}
    drops = {r["mission_id"]: r["reason"] for r in quality.unusable_mission_rows(spark, edge_dir).collect()}
    assert drops == {-14: "missing_aircraft", -15: "blocklisted", -16: "missing_weights"}


def test_monthly_share_report(spark, edge_dir):
    rows = [tuple(r) for r in reports.japan_incendiary_share_1945(spark, edge_dir).collect()]
    assert rows == [("1945-08", 30010.0, None, None), ("1945-10", 0.0, 0.0, None),
                    ("1945-11", None, None, None), ("1945-12", None, 6.0, 200.0)]


def test_cumulative_report(spark, edge_dir):
    rows = [tuple(r) for r in reports.usa_cumulative_tonnage(spark, edge_dir).collect()]
    assert rows == [("1942-11", 4.24, 4.24), ("1945-08", 30010.0, 30014.24), ("1945-10", 0.0, 30014.24),
                    ("1945-11", 4.0, 30018.24), ("1945-12", 3.0, 30021.24), ("1946-01", 10.0, 30031.24)]


def test_primary_target_report(spark, edge_dir):
    rows = [tuple(r) for r in reports.primary_target_by_year(spark, edge_dir).collect()]
    assert rows == [(1939, "GERMANY", 3.0), (1942, "CHINA", 4.24), (1945, "JAPAN", 30017.0), (1946, None, 9.0)]


def test_patch_and_backfill_listings(spark, edge_dir):
    patched = sorted(r["mission_id"] for r in quality.heavy_payload_correction(spark, edge_dir).collect())
    assert patched == [-2, -1]
    backfilled = by_id(quality.total_backfill(spark, edge_dir).collect())
    assert sorted(backfilled) == [-10, -9, -6]
    assert backfilled[-9]["total_after"] == 3.0
    floats = [r["mission_id"] for r in quality.float_rounding_anomalies(spark, edge_dir).collect()]
    assert floats == [-5]


def test_names_joined_by_shuffle_when_the_lookup_is_large(spark, edge_dir, monkeypatch):
    import sortiekit.operators.cleaning as cleaning

    expected = sorted(map(tuple, missions.clean_missions_table(spark, edge_dir).collect()), key=repr)
    monkeypatch.setattr(cleaning, "broadcast_if_small", lambda df: df)
    got = sorted(map(tuple, missions.clean_missions_table(spark, edge_dir).collect()), key=repr)
    assert got == expected
