"""Choosing a back-off chain: its predictions, and how often the examples are read."""

from pyspark.sql import functions as F

from sortiekit.operators.learning import select_backoff


def test_each_chain_reads_the_examples_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(city):
        read.add(1)
        return city

    rows = [("east", f"c{i % 7}", f"t{i % 7 % 3}", i % 5 == 0) for i in range(210)] + [("west", None, "t9", False)] * 3
    examples = spark.createDataFrame(rows, "theater string, city string, target string, held boolean")
    examples = examples.withColumn("city", counted("city"))
    chains = [[["theater"]], [["theater", "city"], ["theater"]]]
    model = select_backoff(examples, "held", chains, "target")
    new = spark.createDataFrame([("east", "c4"), ("east", "c5"), ("east", "new"), ("west", None)], "theater string, city string")
    found = {(r.theater, r.city): r.p for r in model.predict(new, "p").collect()}
    # Three of seven cities have t0; the three rows of the west are too few to count.
    assert found == {("east", "c4"): "t1", ("east", "c5"): "t2", ("east", "new"): "t0", ("west", None): "t0"}
    assert read.value <= len(rows) * len(chains)
