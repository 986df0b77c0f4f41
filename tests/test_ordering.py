"""Pieces of an ordered log follow its order and stay small, however bunched the calls are."""

from changeflow.operators.ordering import cut_in_order
from changeflow.sources.snapshots import staged


def test_a_busy_moment_is_cut_into_pieces(spark, scratch):
    # Made-up log: nine tenths of the calls share one second.
    rows = [(5 if i % 10 else i, i) for i in range(20_000)]
    log = spark.createDataFrame(rows, "at int, seq int")
    cut = cut_in_order(log, ["at", "seq"], staged(spark, scratch), size=1000)
    found = sorted((r["at"], r["seq"], r["_chunk"]) for r in cut.collect())
    chunks = [c for _, _, c in found]
    assert chunks == sorted(chunks) and len(found) == len(rows)
    assert max(chunks.count(c) for c in set(chunks)) < 2500
