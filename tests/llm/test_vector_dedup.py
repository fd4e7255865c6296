"""Near-duplicate vectors against a comparison of every pair, on small invented vectors."""

import numpy as np

from sortiekit.llm.vector_dedup import near_duplicates, passes_needed


def brute_force(vectors, threshold):
    ids = sorted(vectors)
    x = np.array([np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in ids])
    linked = x @ x.T >= threshold
    label = {i: i for i in ids}
    for a, b in zip(*np.nonzero(linked)):
        low, high = sorted((label[ids[a]], label[ids[b]]))
        if low != high:
            label = {k: low if v == high else v for k, v in label.items()}
    return {i: (int(linked[k].sum()) - 1, label[i], label[i] == i) for k, i in enumerate(ids)}


def test_same_links_as_all_pairs(spark):
    rng = np.random.default_rng(5)
    good = {}
    for group in range(300):
        base = rng.normal(size=16)
        for _ in range(1500 if group == 7 else rng.choice([1, 1, 2, 5])):
            good[len(good) * 2] = (base + rng.normal(scale=rng.choice([0, 0.1, 0.25]), size=16)).tolist()
    odd = [(10001, None), (10003, []), (10005, [0.0] * 16), (10007, [None] + [1.0] * 15), (10009, [float("nan")] * 16),
           (10011, [float("inf")] + [1.0] * 15)]
    pair = {20001: [1.0, 2.0], 20003: [2e200, 4e200]}
    rows = [*good.items(), *odd, *pair.items()]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "0 as id", "1 as v")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(df.repartition(4)).collect()}
    expected = brute_force(good, 0.9)
    expected |= {i: (0, i, True) for i, _ in odd} | {20001: (1, 20001, True), 20003: (1, 20001, False)}
    found = sum(n for n, *_ in got.values())
    wanted = sum(n for n, *_ in expected.values())
    assert set(got) == set(expected)
    assert found <= wanted and found >= 0.99 * wanted
    assert sum(got[i] == expected[i] for i in got) >= 0.98 * len(got)


def test_pairs_inside_a_dense_topic(spark):
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    n, size = 24_000, 64
    noise = unit(rng.normal(size=(n, size)))
    x = unit(np.sqrt(0.7) * unit(rng.normal(size=(1, size))) + np.sqrt(0.3) * noise)  # cosines around 0.7
    pairs = 1_000
    x[:pairs] = unit(x[pairs:2 * pairs] + 0.44 * unit(rng.normal(size=(pairs, size))))
    linked = [np.flatnonzero(row >= 0.9) for row in x[:pairs] @ x.T]
    wanted = {k for k, row in enumerate(linked) if len(row) > 1}
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id for r in near_duplicates(df.repartition(4)).where("n_links > 0").collect()}
    assert len(wanted) > 500
    assert len(wanted & got) >= 0.99 * len(wanted)


def test_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicates(df).collect() == []


def test_more_vectors_need_more_passes():
    assert passes_needed(1, 0.9) == 0
    assert passes_needed(10**4, 0.9) < passes_needed(10**8, 0.9)
