"""Restated tonnage and held-back missions against plain Python, on small invented rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from sortiekit.plans import releases
from sortiekit.plans.reviews import corrections
from sortiekit.sources.tables import ANOMALY_REVIEW_SCHEMA

CLEAN_SCHEMA = ("mission_id bigint, mission_date date, country string, target_country string, aircraft_series string, "
                "high_explosives_weight_tons double, incendiary_devices_weight_tons double, "
                "fragmentation_devices_weight_tons double, total_weight_tons double, mission_type string")
T0 = dt.datetime(2024, 1, 1)


def row(rng, i):
    date = rng.choice([None, dt.date(1943, 5, 1), dt.date(1944, 12, 31), dt.date(1945, 1, 1)])
    he, inc, frag = (rng.choice([None, 0.0, 1.005, 2.5]) for _ in range(3))
    parts = (he or 0.0) + (inc or 0.0) + (frag or 0.0)
    return i, date, "USA", rng.choice(["JAPAN", "ITALY", None]), "LANC", he, inc, frag, rng.choice([parts, parts, 7.125, 0.0]), "BOMBING"


def invented(seed):
    rng = random.Random(seed)
    published = [row(rng, rng.choice([*range(30), None])) for _ in range(80)]
    published += published[:10]
    exported = [row(rng, i) for i in (*range(0, 30, 4), 90, 91)]
    reviews = [(n, rng.choice([*range(30), 90, None]), "a", T0 + dt.timedelta(days=rng.randrange(4)),
                rng.choice(["confirmed", "rejected", None]), rng.choice([None, 3.335, 11.0]), None) for n in range(30)]
    return published, exported, reviews


def corrected_totals(reviews):
    latest = {}
    for n, i, _, at, verdict, total, _ in reviews:
        if i is not None:
            latest[i] = max(latest.get(i, ((T0, -1),)), ((at, n), verdict, total), key=lambda v: v[0])
    return {i: v[2] for i, v in latest.items() if v[1] is not None and v[2] is not None}


def rounded(total):
    return float(total.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_restated_tonnage(spark, seed):
    published, exported, reviews = invented(seed)
    ids, fixes = {r[0] for r in exported}, corrected_totals(reviews)
    merged = [r for r in published if r[0] not in ids] + exported
    states = {"published": published, "merged": merged, "corrected": [(*r[:8], fixes.get(r[0], r[8]), r[9]) for r in merged]}
    sums, places = {}, {}
    for state, rows in states.items():
        sums[state] = defaultdict(Decimal)
        for r in rows:
            if r[1]:
                sums[state][r[1].year, r[3]] += Decimal(repr(r[8]))
        for year in {y for y, _ in sums[state]}:
            order = sorted((k for k in sums[state] if k[0] == year), key=lambda k: (-sums[state][k], k[1] is None, k[1] or ""))
            places |= {(state, k): n for n, k in enumerate(order, 1)}
    expected = Counter(
        (*k, *(rounded(sums[s][k]) if k in sums[s] else None for s in states), places.get(("published", k)), places.get(("corrected", k)))
        for k in set().union(*map(set, sums.values())))
    got = releases.restated_tonnage(
        spark.createDataFrame(published, CLEAN_SCHEMA).repartition(3), spark.createDataFrame(exported, CLEAN_SCHEMA),
        corrections(spark.createDataFrame(reviews, ANOMALY_REVIEW_SCHEMA)))
    assert Counter(tuple(r) for r in got.collect()) == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_release_rows(spark, seed):
    merged, _, reviews = invented(seed)
    fixes, decided = corrected_totals(reviews), {r[1] for r in reviews if r[4] is not None}
    expected = []
    for r in merged:
        weights = (r[5] or 0.0) + (r[6] or 0.0) + (r[7] or 0.0)
        mismatched = weights > 0 and round(weights * 100) != round(r[8] * 100)
        expected.append((*r[:8], fixes.get(r[0], r[8]), r[9], r[8], r[0] in fixes, mismatched,
                         mismatched and (r[0] is None or r[0] not in decided)))
    got = releases.release_rows(spark.createDataFrame(merged, CLEAN_SCHEMA), spark.createDataFrame(reviews, ANOMALY_REVIEW_SCHEMA))
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected)
    assert any(r[-1] for r in expected) and any(r[-2] and not r[-1] for r in expected)
