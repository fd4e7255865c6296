"""Physical plans: no Python row functions, filters reach the scan, top-1 per
group is limited before the shuffle, names are looked up, not regex-scanned per row."""

from sortiekit.plans import missions, quality, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_functions_in_report_plans(spark, sf0001):
    for df in (missions.clean_missions_table(spark, sf0001), reports.usa_cumulative_tonnage(spark, sf0001),
               quality.cleaning_audit(spark, sf0001)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    text = plan_text(reports.japan_incendiary_share_1945(spark, sf0001))
    assert "PushedFilters: [IsNotNull(aircraft_series)" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "mission_records" in line][0]
    assert "unit_id" not in scan and "target_city" not in scan


def test_top_one_per_year_is_limited_early(spark, sf0001):
    text = plan_text(reports.primary_target_by_year(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_names_come_from_a_broadcast_lookup(spark, sf0001):
    text = plan_text(missions.clean_missions_table(spark, sf0001))
    assert text.count("BroadcastHashJoin") == 2
    probe = text.split("BroadcastExchange")[0]
    assert "regexp_replace" not in probe.lower()


def test_cleaning_moves_no_mission_rows(spark, sf0001):
    text = plan_text(missions.clean_missions_table(spark, sf0001))
    exchanges = [line for line in text.splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
    assert exchanges == []


def test_no_query_evaluates_python_per_row(spark, sf0001):
    from sortiekit.__main__ import query_functions

    for name, fn in sorted(query_functions().items()):
        text = plan_text(fn(spark, sf0001))
        assert "EvalPython" not in text and "PythonUDF" not in text, name
