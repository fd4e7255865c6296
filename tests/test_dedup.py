"""The latest row of each key, and in what portions the rows are sorted."""

from pyspark.sql import functions as F

from sortiekit.operators.dedup import latest_per_key


def test_latest_rows_are_dealt_out_before_they_are_sorted(spark, scratch):
    rows = [(i % 50, i % 3, f"v{i}") for i in range(300)] + [(None, 1, "b"), (None, 2, "c"), (None, 2, "a")]
    df = spark.createDataFrame(rows, "id int, seconds int, text string").select(
        "id", F.timestamp_seconds("seconds").alias("at"), "text")
    df.write.parquet(f"{scratch}/rows")
    latest = latest_per_key(spark.read.parquet(f"{scratch}/rows"), "id", "at", rows="n")
    expected = {}
    for i, at, text in rows:
        expected[i] = min(expected.get(i, (1, "")), (-at, text))
    assert {r.id: r.text for r in latest.collect()} == {i: text for i, (_, text) in expected.items()}
    assert {r.id: r.n for r in latest.collect()} == {i: 6 for i in range(50)} | {None: 3}
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    below_sort = plan[plan.rindex("SortAggregate"):] if "SortAggregate" in plan else plan[plan.rindex("Aggregate"):]
    assert "Exchange" in below_sort
