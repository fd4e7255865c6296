"""Report file, serving table and the cleaning job with its sinks."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from sortiekit.operators.cleaning import REPORT_COLUMNS
from sortiekit.plans import etl, missions
from sortiekit.sources.sinks import ServingTarget, double_text, replace_table, scan_table, write_exception_report


def test_report_written_only_with_rows(spark, sf0001, scratch):
    report = missions.weight_anomaly_report(spark, sf0001)
    empty = os.path.join(scratch, "empty")
    assert write_exception_report(report.limit(0), empty) is False
    assert not os.path.exists(empty)
    path = os.path.join(scratch, "report")
    assert write_exception_report(report, path) is True
    text = ""
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, newline="", encoding="utf-8") as f:
            text += f.read()
    expected = etl.anomaly_report_file(spark, sf0001).orderBy("line_no").collect()
    assert text == "".join(r["line"] + "\n" for r in expected)
    assert text.count("Mission ID") == 1


def test_double_text_keeps_every_digit(spark):
    values = [0.0012345678901234567, 12345678.0, 0.365, 15000.0, 1.5e-4]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [float(r[0]) for r in df.select(double_text(F.col("v"))).collect()] == values


def test_report_file_lines_read_back(spark, sf0001):
    lines = etl.anomaly_report_file(spark, sf0001).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))
    parsed = list(csv.reader([r["line"] for r in lines]))
    assert parsed[0] == list(REPORT_COLUMNS)
    report = missions.weight_anomaly_report(spark, sf0001).collect()
    assert len(parsed) - 1 == len(report)
    dates = [p[1] or "9999" for p in parsed[1:]]
    assert dates == sorted(dates)


def test_serving_round_trip_replaces(spark, sf0001, scratch):
    clean = missions.clean_missions_table(spark, sf0001)
    target = ServingTarget("parquet", os.path.join(scratch, "serving"))
    replace_table(clean, target)
    replace_table(clean, target)
    back = scan_table(spark, target)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in clean.schema]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, clean.collect()), key=repr)


def test_jdbc_load_refused_without_password(spark, sf0001, scratch, monkeypatch):
    monkeypatch.delenv("SORTIEKIT_TEST_PASSWORD", raising=False)
    target = ServingTarget("jdbc", "clean_missions", url="jdbc:postgresql://db/missions",
                           password_env="SORTIEKIT_TEST_PASSWORD")
    report = os.path.join(scratch, "report")
    with pytest.raises(PermissionError):
        etl.run_mission_etl(spark, os.path.join(sf0001, "mission_records.parquet"),
                            os.path.join(sf0001, "name_rules.parquet"), report, target)
    assert not os.path.exists(report)


def test_etl_job_writes_both_sinks(spark, sf0001, scratch):
    target = ServingTarget("parquet", os.path.join(scratch, "serving"))
    report = os.path.join(scratch, "report")
    result = etl.run_mission_etl(spark, os.path.join(sf0001, "mission_records.parquet"),
                                 os.path.join(sf0001, "name_rules.parquet"), report, target)
    assert result.report_written and glob.glob(os.path.join(report, "part-*"))
    first = sorted(map(tuple, scan_table(spark, target).collect()), key=repr)
    etl.run_mission_etl(spark, os.path.join(sf0001, "mission_records.parquet"),
                        os.path.join(sf0001, "name_rules.parquet"), report, target)
    assert sorted(map(tuple, scan_table(spark, target).collect()), key=repr) == first
    assert len(first) == missions.clean_missions_table(spark, sf0001).count()


def test_corrections_apply_idempotently(spark, sf0001):
    from sortiekit.plans import reviews

    once = reviews.apply_review_corrections(spark, sf0001)
    assert once.where(F.col("corrected")).count() > 0
    assert once.where(~F.col("corrected") & (F.col("total_weight_tons") != F.col("original_total"))).count() == 0


def test_corrections_job_is_repeatable(spark, sf0001, scratch):
    from sortiekit.plans import reviews

    target = ServingTarget("parquet", os.path.join(scratch, "corrected"))
    reviews.run_review_corrections(spark, sf0001, target)
    first = sorted(map(tuple, scan_table(spark, target).collect()), key=repr)
    reviews.run_review_corrections(spark, sf0001, target)
    assert sorted(map(tuple, scan_table(spark, target).collect()), key=repr) == first


def test_partitioned_serving_table_prunes(spark, sf0001, scratch):
    clean = missions.clean_missions_table(spark, sf0001).withColumn("mission_year", F.year("mission_date"))
    target = ServingTarget("parquet", os.path.join(scratch, "by_year"), partition_by=("mission_year",))
    replace_table(clean, target)
    assert any(name.startswith("mission_year=1945") for name in os.listdir(target.location))
    one_year = scan_table(spark, target).where(F.col("mission_year") == 1945)
    assert "PartitionFilters: [isnotnull(mission_year" in one_year._jdf.queryExecution().executedPlan().toString()
    assert one_year.count() == clean.where(F.col("mission_year") == 1945).count()


def test_reports_off_the_serving_table(spark, sf0001, scratch):
    from sortiekit.plans import reports

    target = ServingTarget("parquet", os.path.join(scratch, "serving"))
    replace_table(missions.clean_missions_table(spark, sf0001), target)
    table = scan_table(spark, target)
    pairs = [
        (reports.monthly_component_share(table), reports.japan_incendiary_share_1945(spark, sf0001)),
        (reports.cumulative_monthly_total(table), reports.usa_cumulative_tonnage(spark, sf0001)),
        (reports.primary_target_per_year(table), reports.primary_target_by_year(spark, sf0001)),
        (reports.ranked_top_targets(table), reports.top_targets_by_year(spark, sf0001)),
    ]
    for from_table, from_folder in pairs:
        assert [tuple(r) for r in from_table.collect()] == [tuple(r) for r in from_folder.collect()]
