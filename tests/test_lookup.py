"""Hot-key lookups give exactly the plain join's rows, hot keys or not."""

import pytest

from changeflow.operators.lookup import fitting_keys, lookup_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_split_equals_plain_join(spark, how):
    # Made-up facts: key 1 is hot (a third of the rows), NULL keys and keys missing from the dimension.
    facts = [(1, i) for i in range(300)] + [(k % 50 + 2, i) for i, k in enumerate(range(500))] + [(None, 1), (999, 2)]
    f = spark.createDataFrame(facts, "k long, v long")
    d = spark.createDataFrame([(k, f"d{k}") for k in range(1, 40)], "k long, name string")
    want = sorted(map(tuple, f.join(d, ["k"], how).collect()), key=repr)
    got = lookup_join(f, d, ["k"], how, hot_rows=50, max_hot=3)
    assert sorted(map(tuple, got.collect()), key=repr) == want


def test_hot_rows_are_broadcast_only_within_a_size(spark):
    # Made-up rows: key 2 alone is larger than the limit.
    dim = spark.createDataFrame([(1, "x" * 10), (2, "x" * 5000), (3, "x" * 10), (4, None)], "k long, name string")
    assert fitting_keys(dim, ["k"], [(1,), (3,), (2,), (4,)], 1000) == [(1,), (3,)]
    assert fitting_keys(dim, ["k"], [(2,), (1,)], 1000) == []
    facts = spark.createDataFrame([(k, i) for i in range(100) for k in (1, 2)], "k long, v int")
    joined = lookup_join(facts, dim, ["k"], hot_rows=50, max_bytes=1000)
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, facts.join(dim, ["k"]).collect()))
