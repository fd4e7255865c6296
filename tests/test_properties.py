"""Queries without a single fixed answer, checked by their defining properties or
against brute force over small rows."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sortiekit.operators.graph import connected_members
from sortiekit.operators.sampling import stratified_sample
from sortiekit.plans import analytics, missions, models, quality


def test_audit_counts_add_up(spark, sf001):
    a = quality.cleaning_audit(spark, sf001).first()
    assert a["rows_in"] == a["missing_aircraft"] + a["blocklisted"] + a["missing_weights"] + a["rows_out"]
    assert a["rows_out"] == missions.clean_missions_table(spark, sf001).count()
    assert a["anomalies"] == missions.weight_anomaly_report(spark, sf001).count()


def test_report_ids_are_clean_ids(spark, sf001):
    clean = {r[0] for r in missions.clean_missions_table(spark, sf001).select("mission_id").collect()}
    report = {r[0] for r in missions.weight_anomaly_report(spark, sf001).select("Mission ID").collect()}
    assert report <= clean
    nulls = missions.clean_missions_table(spark, sf001).where(F.col("total_weight_tons").isNull()).count()
    assert nulls == 0


def test_partitioning_changes_nothing(spark, sf0001):
    from sortiekit.operators.cleaning import CleaningRules, clean_missions, clean_table
    from sortiekit.sources.tables import read_mission_records, read_name_rules

    rules = CleaningRules.from_table(read_name_rules(spark, sf0001))
    raw = read_mission_records(spark, sf0001)
    a = Counter(map(tuple, clean_table(clean_missions(raw, rules)).collect()))
    b = Counter(map(tuple, clean_table(clean_missions(raw.repartition(7), rules)).collect()))
    assert a == b


def test_stratified_sample_sizes_are_exact(spark):
    # Made-up rows: a hot stratum holding most rows, small ones, repeats and a null stratum.
    rows = [("hot", i % 50) for i in range(5000)] + [("b", i) for i in range(120)] + [("c", 1)] * 3 \
        + [(None, i) for i in range(7)]
    df = spark.createDataFrame(rows, "s string, v int")
    got = stratified_sample(df, "s", F.ceil(F.col("c") / F.lit(100))).collect()
    counts = Counter(r["s"] for r in got)
    assert counts == {"hot": 50, "b": 2, "c": 1, None: 1}
    source = Counter(map(tuple, rows))
    assert all(source[tuple(r)] >= n for r, n in Counter(map(tuple, got)).items())


def test_audit_sample_per_country(spark, sf001):
    clean = missions.clean_missions_table(spark, sf001)
    want = {r["country"]: math.ceil(r["count"] / 100) for r in clean.groupBy("country").count().collect()}
    got = Counter(r["country"] for r in analytics.audit_sample_by_country(spark, sf001).collect())
    assert dict(got) == want


def test_components_match_brute_force(spark):
    # Made-up memberships: units sharing (day, city) events, including a chain and loners.
    rows = [("A", 1, "x"), ("B", 1, "x"), ("B", 2, "y"), ("C", 2, "y"), ("D", 3, "z"), ("E", 4, "x"),
            ("F", 4, "x"), ("G", 5, "w")]
    df = spark.createDataFrame(rows, "unit string, day int, city string")
    got = {r["unit"]: (r["component"], r["component_size"]) for r in
           connected_members(df, "unit", ["day", "city"]).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 2), "F": ("E", 2),
                   "G": ("G", 1)}


def test_clusters_are_a_fixed_point(spark, sf001):
    rows = analytics.target_location_clusters(spark, sf001).collect()
    by = defaultdict(list)
    for r in rows:
        by[r["cluster"]].append(r)
    assert sorted(by) == list(range(12))
    centres = {}
    for c, pts in by.items():
        lat = sum(p["target_latitude"] for p in pts) / len(pts)
        lon = sum(p["target_longitude"] for p in pts) / len(pts)
        assert abs(lat - pts[0]["centre_latitude"]) < 1e-6 and abs(lon - pts[0]["centre_longitude"]) < 1e-6
        centres[c] = (pts[0]["centre_latitude"], pts[0]["centre_longitude"])
    for r in rows:
        d = {c: (r["target_latitude"] - a) ** 2 + (r["target_longitude"] - b) ** 2 for c, (a, b) in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9
    assert len({(r["target_latitude"], r["target_longitude"]) for r in rows}) == len(rows)


def test_approximate_quantiles_within_rank_bounds(spark, sf001):
    clean = missions.clean_missions_table(spark, sf001).where(F.col("mission_date").isNotNull())
    values = defaultdict(list)
    for r in clean.select(F.year("mission_date").alias("y"), "total_weight_tons").collect():
        values[r["y"]].append(r["total_weight_tons"])
    for r in analytics.approx_tonnage_quantiles_by_year(spark, sf001).collect():
        v = sorted(values[r["mission_year"]])
        n = len(v)
        assert r["missions"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and any((q - 0.01) * n <= k <= (q + 0.01) * n for k in ranks)


def test_approximate_distinct_and_heavy_hitters(spark, sf001):
    clean = missions.enriched_missions(spark, sf001)
    exact = {r["theater"]: (r["n"], r["d"]) for r in clean.groupBy("theater").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("aircraft_series").alias("d")).collect()}
    for r in analytics.approx_distinct_aircraft_by_theater(spark, sf001).collect():
        n, d = exact[r["theater"]]
        assert r["missions"] == n and abs(r["distinct_aircraft"] - d) <= 0.05 * d
    n = clean.count()
    counts = {r["target_country"]: r["count"] for r in clean.groupBy("target_country").count().collect()}
    got = {r["target_country"]: r["approx_missions"] for r in analytics.approx_frequent_targets(spark, sf001).collect()}
    assert all(t in got for t, c in counts.items() if c >= 0.01 * n)
    assert all(counts[t] >= 0.009 * n and abs(v - counts[t]) <= 0.001 * n for t, v in got.items())


@pytest.mark.slow
def test_learned_queries_meet_quality_bars(spark, sf001):
    assert models.verdict_holdout_accuracy(spark, sf001) >= 0.80
    model_acc, baseline_acc = models.target_imputation_scores(spark, sf001)
    assert model_acc >= baseline_acc
    assert models.tonnage_holdout_error(spark, sf001) <= 0.25


def test_verdict_predictions_cover_report(spark, sf0001):
    preds = models.anomaly_verdict_classifier(spark, sf0001).collect()
    report = {r[0] for r in missions.weight_anomaly_report(spark, sf0001).select("Mission ID").distinct().collect()}
    assert {r["mission_id"] for r in preds} == report
    allowed = {"UNIT_ERROR", "TOTAL_TYPO", "ROUNDING", "COMPONENT_ERROR", "CONFIRMED"}
    assert all(r["predicted_verdict"] in allowed and 0 <= r["confidence"] <= 1 for r in preds)


def test_outlier_scores_cover_every_clean_mission(spark, sf0001):
    scores = models.payload_outlier_scores(spark, sf0001)
    assert scores.count() == missions.clean_missions_table(spark, sf0001).count()
    assert scores.where(F.col("outlier_score").isNull() | (F.col("outlier_score") < 0)).count() == 0


def test_alias_suggestions_point_at_known_series(spark, sf001):
    import pyarrow.parquet as pq

    from sortiekit.functions.names import matches_any_rule

    known = set(pq.read_table(f"{sf001}/aircraft_types.parquet").column("series").to_pylist())
    rows = models.aircraft_alias_suggestions(spark, sf001).collect()
    assert rows
    assert all(r["suggested_series"] in known and r["cleaned_series"] not in known for r in rows)
    assert all(1 <= r["suggestion_rank"] <= 3 for r in rows)
    raws = spark.createDataFrame([(r["raw_aircraft_series"],) for r in rows], "raw string")
    rules = missions.cleaning_rules(spark, sf001)
    assert raws.where(matches_any_rule("raw", list(rules.aircraft_rules))).count() == 0
