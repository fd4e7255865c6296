"""Streaming jobs: restarts neither lose nor double count, late old versions never
win, and results do not depend on how rows are split into arrivals."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sortiekit.plans import missions, reports
from sortiekit.sources.tables import MISSION_RECORD_SCHEMA, read_mission_records
from sortiekit.streaming import jobs


def rules(spark, sf0001):
    return missions.cleaning_rules(spark, sf0001)


def write_part(spark, rows, folder, name):
    spark.createDataFrame(rows, MISSION_RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_monthly_tonnage_survives_restart(spark, sf0001, scratch):
    raw = read_mission_records(spark, sf0001)
    a, b = raw.randomSplit([0.5, 0.5], seed=3)
    src = os.path.join(scratch, "src")
    a.write.parquet(os.path.join(src, "part-a"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    r = rules(spark, sf0001)
    jobs.run_monthly_tonnage(jobs.mission_stream(spark, src + "/*"), r, out, ckpt)
    b.write.parquet(os.path.join(src, "part-b"))
    # A restart with the same checkpoint picks up only the new file.
    jobs.run_monthly_tonnage(jobs.mission_stream(spark, src + "/*"), r, out, ckpt)
    jobs.run_monthly_tonnage(jobs.mission_stream(spark, src + "/*"), r, out, ckpt)
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    want = sorted(map(tuple, reports.monthly_component_tonnage(spark, sf0001).collect()))
    assert got == want


def test_upsert_keeps_newest_version_whatever_the_order(spark, sf0001, scratch):
    base = dict(mission_date="8/1/1944", theater="ETO", country="USA", unit_id="1 BG", aircraft_series="B17",
                target_country="GERMANY", target_city=None, target_type=None, target_latitude=None,
                target_longitude=None, attacking_aircraft=3, high_explosives_weight_tons=2.0,
                incendiary_devices_weight_tons=None, fragmentation_devices_weight_tons=None)
    cols = [f.name for f in MISSION_RECORD_SCHEMA.fields]

    def row(i, total, when, aircraft="B17"):
        d = dict(base, mission_id=i, total_weight_tons=total, entered_at=when, aircraft_series=aircraft)
        return tuple(d[c] for c in cols)

    # Made-up keyed versions: id 1 re-keyed later, the newer version arriving first;
    # id 2's newest version is dropped by the cleaning, so id 2 must disappear.
    newer = [row(1, 9.0, dt.datetime(2025, 5, 1)), row(2, 2.0, dt.datetime(2025, 1, 1), aircraft="HVY")]
    older = [row(1, 2.0, dt.datetime(2024, 1, 1)), row(2, 2.0, dt.datetime(2024, 1, 1))]
    src, log, ckpt = (os.path.join(scratch, n) for n in ("src", "log", "ckpt"))
    write_part(spark, newer, src, "p1")
    r = rules(spark, sf0001)
    jobs.run_mission_upsert(jobs.mission_stream(spark, src + "/*"), r, log, ckpt)
    write_part(spark, older, src, "p2")
    jobs.run_mission_upsert(jobs.mission_stream(spark, src + "/*"), r, log, ckpt)
    table = {x["mission_id"]: x for x in jobs.read_upserted_table(spark, log).collect()}
    assert list(table) == [1]
    assert table[1]["total_weight_tons"] == 9.0


def test_alerts_one_per_mission(spark, sf0001, scratch):
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    path = os.path.join(sf0001, "mission_records.parquet")
    stream = jobs.mission_stream(spark, path[:-1] + "[t]")
    jobs.run_anomaly_alerts(stream, rules(spark, sf0001), log, ckpt)
    jobs.run_anomaly_alerts(jobs.mission_stream(spark, path[:-1] + "[t]"), rules(spark, sf0001), log, ckpt)
    alerts = jobs.read_alerts(spark, log)
    ids = [x[0] for x in alerts.select("mission_id").collect()]
    report = missions.weight_anomaly_report(spark, sf0001).select(F.col("Mission ID")).distinct().count()
    assert len(ids) == len(set(ids)) == report


def test_alert_is_raised_once_and_ties_compare_raw_values(spark, sf0001, scratch):
    cols = [f.name for f in MISSION_RECORD_SCHEMA.fields]

    def row(i, country, target, when):
        d = dict.fromkeys(cols) | dict(mission_id=i, mission_date="8/1/1944", country=country, aircraft_series="B17",
                                       target_country=target, high_explosives_weight_tons=2.0,
                                       total_weight_tons=9.0, entered_at=when)
        return tuple(d[c] for c in cols)

    # Made-up rows that all disagree with their total. Two tie on the keying time, and a
    # missing country comes before any other.
    may, april = dt.datetime(2025, 5, 1), dt.datetime(2025, 4, 1)
    src, log, ckpt = (os.path.join(scratch, n) for n in ("src", "log", "ckpt"))
    r = rules(spark, sf0001)
    write_part(spark, [row(1, "CHINA", "JAPAN", may), row(1, None, "GERMANY", may)], src, "p1")
    jobs.run_anomaly_alerts(jobs.mission_stream(spark, src + "/*"), r, log, ckpt)
    assert [x["target_country"] for x in jobs.read_alerts(spark, log).collect()] == ["GERMANY"]
    # After a restart, an earlier-keyed row revises the alert without raising it again.
    write_part(spark, [row(1, "USA", "ITALY", april), row(2, "USA", "FRANCE", may)], src, "p2")
    jobs.run_anomaly_alerts(jobs.mission_stream(spark, src + "/*"), r, log, ckpt)
    jobs.run_anomaly_alerts(jobs.mission_stream(spark, src + "/*"), r, log, ckpt)
    found = {x["mission_id"]: x["target_country"] for x in jobs.read_alerts(spark, log).collect()}
    assert found == {1: "ITALY", 2: "FRANCE"}
    assert sorted(x["mission_id"] for x in jobs.read_raised_alerts(spark, log).collect()) == [1, 2]


def test_watermark_drops_late_rows(spark, sf0001, scratch):
    cols = [f.name for f in MISSION_RECORD_SCHEMA.fields]

    def row(i, when):
        d = dict(mission_id=i, mission_date="8/1/1944", theater=None, country="USA", unit_id=None,
                 aircraft_series="B17", target_country="GERMANY", target_city=None, target_type=None,
                 target_latitude=None, target_longitude=None, attacking_aircraft=None,
                 high_explosives_weight_tons=1.0, incendiary_devices_weight_tons=None,
                 fragmentation_devices_weight_tons=None, total_weight_tons=1.0, entered_at=when)
        return tuple(d[c] for c in cols)

    # Made-up keying stream: day 1 and day 40 arrive first; a row for day 2 arrives after the
    # watermark has moved past it and must be dropped.
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    write_part(spark, [row(1, dt.datetime(2024, 1, 1, 12)), row(2, dt.datetime(2024, 2, 9, 12))], src, "p1")
    r = rules(spark, sf0001)
    jobs.run_daily_tonnage(jobs.mission_stream(spark, src + "/*", 1), r, out, ckpt, "7 days")
    write_part(spark, [row(3, dt.datetime(2024, 1, 2, 12)), row(4, dt.datetime(2024, 3, 30, 12))], src, "p2")
    jobs.run_daily_tonnage(jobs.mission_stream(spark, src + "/*", 1), r, out, ckpt, "7 days")
    days = {x["entry_day"]: x["missions"] for x in spark.read.parquet(out).collect()}
    assert days.get(dt.date(2024, 1, 1)) == 1
    assert dt.date(2024, 1, 2) not in days
