"""Running aggregates over calls that were delivered more than once."""

from pyspark.sql import functions as F

from changeflow.operators.scan import RunningAgg, running_aggregates


def test_copies_are_dropped_in_the_order_of_the_scan(spark):
    rows = [("a", 0, 1, 5, "x"), ("a", 0, 1, 5, "x"), ("a", 0, 2, 7, "y"), ("a", 1, 9, 6, "z"), (None, 0, 3, 1, "n"), (None, 0, 3, 1, "n")]
    calls = spark.createDataFrame(rows, "k STRING, c INT, seq INT, v INT, note STRING")
    seen = running_aggregates(calls, ["k"], ["seq"], "c", [RunningAgg("top", "max", F.col("v"))], dedupe_on=["seq"])
    assert sorted((r["seq"], r["note"], r["top"]) for r in seen.where("k = 'a'").collect()) == [(1, "x", 5), (2, "y", 7), (9, "z", 7)]
    # Whole rows are sorted once, not grouped first to drop the copies.
    assert "first(" not in seen._jdf.queryExecution().toString()
