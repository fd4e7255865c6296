"""Each query with an equivalent DuckDB statement returns exactly the statement's rows
(as a multiset) when DuckDB runs it over the same tables."""

import os

import pytest

from sortiekit.plans import analytics, etl, lineage, missions, quality, reports, reviews, trends
from sortiekit.streaming import queries as streams
from tests.oracle import compare

PAIRS = [
    (missions, "clean_missions_table", "MISSION_ETL_SQL"),
    (missions, "weight_anomaly_report", "WEIGHT_ANOMALY_REPORT_SQL"),
    *[(reports, name, f"{name.upper()}_SQL") for name in (
        "japan_incendiary_share_1945", "usa_cumulative_tonnage", "primary_target_by_year",
        "top_targets_by_year", "top10_targets_each_year", "target_rank_by_year", "monthly_component_tonnage",
        "cumulative_tonnage_by_country", "yearly_target_tonnage", "incendiary_share_by_target_year",
        "anomaly_rate_by_country_year", "aircraft_yearly_tonnage", "theater_monthly_tonnage",
        "yearly_tonnage_change_by_country", "monthly_tonnage_moving_average", "unit_monthly_activity",
        "top_target_cities", "mission_type_monthly_tonnage", "target_first_last_strike",
        "undated_tonnage_by_country")],
    *[(quality, name, f"{name.upper()}_SQL") for name in (
        "mission_date_parsing", "target_name_canonicalization", "aircraft_name_canonicalization",
        "heavy_payload_correction", "total_backfill", "float_rounding_anomalies", "pounds_for_tons_candidates",
        "identical_except_key_groups", "duplicate_mission_ids", "latest_mission_versions", "cleaning_audit",
        "unusable_mission_rows", "chronological_mission_listing", "late_keyed_missions",
        "coordinate_range_check", "payload_capacity_check", "unknown_aircraft_series", "daily_keying_counts")],
    *[(reviews, name, f"{name.upper()}_SQL") for name in (
        "reviewed_anomaly_status", "apply_review_corrections", "reviewer_agreement", "review_backlog_by_month",
        "review_orphans", "verdict_mix_by_country", "anomaly_report_by_reviewer_queue")],
    *[(trends, name, f"{name.upper()}_SQL") for name in (
        "tonnage_drilldown", "record_coverage_gaps", "incendiary_pivot_months", "primary_target_periods",
        "tonnage_escalation_onset")],
    (lineage, "mission_deduplication", "MISSION_DEDUPLICATION_SQL"),
    (etl, "anomaly_report_file", "ANOMALY_REPORT_FILE_SQL"),
    (etl, "serving_table_round_trip", "SERVING_TABLE_ROUND_TRIP_SQL"),
    (streams, "streaming_monthly_tonnage", "STREAMING_MONTHLY_TONNAGE_SQL"),
    (streams, "streaming_mission_upsert", "STREAMING_MISSION_UPSERT_SQL"),
    (streams, "streaming_anomaly_alerts", "STREAMING_ANOMALY_ALERTS_SQL"),
    (analytics, "unit_campaign_sessions", "UNIT_CAMPAIGN_SESSIONS_SQL"),
    (analytics, "unit_joint_operation_groups", "UNIT_JOINT_OPERATION_GROUPS_SQL"),
]


@pytest.mark.parametrize("module,name,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_matches_duckdb_statement(spark, sf0001, module, name, sql):
    ok, message = compare(getattr(module, name)(spark, sf0001), sf0001, getattr(module, sql))
    assert ok, message


ODD = ["clean_missions_table", "weight_anomaly_report", "latest_mission_versions", "duplicate_mission_ids",
       "identical_except_key_groups", "cleaning_audit", "chronological_mission_listing",
       "tonnage_drilldown", "record_coverage_gaps", "incendiary_pivot_months", "mission_deduplication",
       "primary_target_periods", "tonnage_escalation_onset",
       "anomaly_report_by_reviewer_queue", "reviewed_anomaly_status", "streaming_mission_upsert", "anomaly_report_file", "mission_date_parsing"]


@pytest.mark.parametrize("module,name,sql", [p for p in PAIRS if p[1] in ODD],
                         ids=[p[1] for p in PAIRS if p[1] in ODD])
def test_matches_on_odd_rows(spark, module, name, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ok, message = compare(getattr(module, name)(spark, odd), odd, getattr(module, sql))
    assert ok, message
