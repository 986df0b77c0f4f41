"""Streamed replays equal the batch replay, across restarts and re-delivered files."""

import datetime as dt

from changeflow.operators.plain import apply_plain_log
from changeflow.operators.replay import apply_changes
from changeflow.plans.goods import desk_op3
from changeflow.sources.tables import declared_schema
from changeflow.spec import AuditContext, spec_from_flags
from changeflow.streaming import batches, jobs

CTX = AuditContext(dt.datetime(2024, 6, 1), "clerk", 7)
GOODS = spec_from_flags(
    "goods",
    [
        ("id", "KSI"),
        ("name", "SIUNP"),
        ("unit", "SIU", None, "pcs"),
        ("price", "SIUNP"),
        ("qty", "SIUNP"),
        ("state", "SIUNP", None, "0"),
        ("moddt", "SIUNP"),
        ("log_user", "SIUNP", "DUSERNAME"),
        ("moduser", "SIUNP"),
    ],
)
STOCK = spec_from_flags("stock", [("shop_id", "KSI"), ("good_id", "KSI"), ("qty", "SIU"), ("note", "", None, "none")])
T = dt.datetime(2024, 3, 1)


def _goods(spark):
    rows = [(1, "bolt", "pcs", None, 5, 4, T, "seed", 1), (2, "nut", None, None, None, None, T, None, None)]
    return spark.createDataFrame(rows, declared_schema("goods"))


def _calls(spark):
    # Made-up change calls: inserts with and without keys, patches, deletes, images,
    # an unknown code, a desk image and a repeated delivery.
    rows = []
    for i in range(1, 41):
        op = [0, 1, 2, 3, 9, 1, 0, 3][i % 8]
        key = None if op == 0 and i % 3 else (i % 5) + 1
        chan = "desk" if i % 7 == 0 else "proc"
        rows.append((i, op, key, f"n{i}", None, None, i if i % 4 else None, (i * 3) % 16, T, "shop", 9, 2, chan, T))
    rows.append(rows[10])
    return spark.createDataFrame(rows, declared_schema("goods_changes"))


def _land(df, path):
    df.write.parquet(path)


def test_goods_stream_equals_batch_across_restarts_and_redelivery(spark, scratch):
    goods_path = f"{scratch}/goods"
    _goods(spark).write.parquet(goods_path)
    calls = _calls(spark)
    landing = f"{scratch}/landing"
    root = f"{scratch}/state"

    def run():
        return jobs.stream_goods_changes(spark, f"{landing}/*", goods_path, GOODS, CTX, root)

    _land(calls.filter("_seq <= 15"), f"{landing}/a")
    run()
    _land(calls.filter("_seq > 15 AND _seq <= 30"), f"{landing}/b")
    _land(calls.filter("_seq <= 12"), f"{landing}/b-again")
    run()
    _land(calls.filter("_seq > 30"), f"{landing}/c")
    got = run()
    want = apply_changes(spark.read.parquet(goods_path), calls, GOODS, CTX, reject=desk_op3()).table
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_a_batch_reads_only_results_that_overlap_its_calls(spark, scratch):
    stock_path = f"{scratch}/stock"
    spark.createDataFrame([(1, 1, 5, "x")], declared_schema("stock")).write.parquet(stock_path)

    def apply(cur, calls, lk):
        rp = apply_plain_log(cur, calls, STOCK)
        return batches.BatchOutput(rp.table, rp.results, lambda r: r.filter("outcome = 'duplicate_key'"), None)

    def ops(*seqs):
        return spark.createDataFrame([(s, "insert", 1, s, s, None, T) for s in seqs], declared_schema("stock_ops"))

    st = batches.StreamTable(f"{scratch}/state", stock_path, declared_schema("stock"), apply)
    for i in range(4):
        batches.apply_micro_batch(spark, st, ops(10 * i + 2, 10 * i + 3), i)
    done = batches.committed_batches(spark, st)
    assert [(c.batch_id, c.low, c.high) for c in done] == [(i, 10 * i + 2, 10 * i + 3) for i in range(4)]
    late = batches.unseen_calls(spark, ops(13, 14), (13, 14), done, st)
    read = {f.split("/batches/")[1].split("/")[0] for f in late.inputFiles() if "/batches/" in f}
    assert read == {"000000000001"}
    assert [r["_seq"] for r in late.collect()] == [14]
    assert batches.unseen_calls(spark, ops(50), (50, 50), done, st).inputFiles() == []
    # Calls between those of a batch are new: they pass as they are, without a join of whole rows.
    wide = batches.Committed(1, done[1].path, 12, 20, spark)
    fresh = ops(14, 15)
    assert batches.unseen_calls(spark, fresh, (14, 15), [wide], st) is fresh


def test_a_completed_batch_is_skipped(spark, scratch):
    stock_path = f"{scratch}/stock"
    spark.createDataFrame([(1, 1, 5, "x")], declared_schema("stock")).write.parquet(stock_path)
    ops = spark.createDataFrame(
        [(1, "insert", 1, 2, 7, None, T), (2, "update", 1, 1, None, None, T)], declared_schema("stock_ops")
    )

    def apply(cur, calls, lk):
        rp = apply_plain_log(cur, calls, STOCK)
        return batches.BatchOutput(rp.table, rp.results, lambda r: r.filter("outcome = 'duplicate_key'"), None)

    st = batches.StreamTable(f"{scratch}/state", stock_path, declared_schema("stock"), apply)
    first = batches.apply_micro_batch(spark, st, ops, 0)
    assert first is not None
    assert batches.apply_micro_batch(spark, st, ops, 0) is None
    second = batches.apply_micro_batch(spark, st, ops, 1)
    rows = sorted(map(tuple, batches.latest_table(spark, st).collect()), key=repr)
    assert rows == sorted([(1, 1, None, "x"), (1, 2, 7, "none")], key=repr)
    assert spark.read.parquet(second.results).count() == 0


def test_a_batch_is_applied_from_written_calls(spark, scratch):
    stock_path = f"{scratch}/stock"
    spark.createDataFrame([(1, 1, 5, "x")], declared_schema("stock")).write.parquet(stock_path)
    read = []

    def apply(cur, calls, lk):
        read.extend(calls.inputFiles())
        rp = apply_plain_log(cur, calls, STOCK)
        return batches.BatchOutput(rp.table, rp.results, lambda r: r.filter("outcome = 'duplicate_key'"), None)

    st = batches.StreamTable(f"{scratch}/state", stock_path, declared_schema("stock"), apply)
    batches.apply_micro_batch(spark, st, spark.createDataFrame([(1, "insert", 1, 2, 7, None, T)], declared_schema("stock_ops")), 0)
    assert read and all("/state/staged/" in f for f in read)
