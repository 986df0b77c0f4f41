"""Snapshots are written beside their source, never over it, and marked complete last."""

import os

import pytest

from changeflow.plans import goods
from changeflow.sources.snapshots import append_batch, content_id, current_snapshot, publish_snapshot, refuse_same_path, write_snapshot


def test_refuses_to_write_over_the_source(spark, scratch):
    src = f"{scratch}/goods"
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    df.write.parquet(src)
    before = sorted(os.listdir(src))
    for dest in (src, f"{src}/", f"{src}/inner", scratch):
        with pytest.raises(ValueError):
            write_snapshot(spark, df, dest, source=src)
    assert sorted(os.listdir(src)) == before
    refuse_same_path(f"{scratch}/other", src)


def test_publish_moves_the_current_pointer(spark, scratch):
    root = f"{scratch}/table"
    a = spark.createDataFrame([(1, "a")], "id long, name string")
    b = spark.createDataFrame([(1, "b"), (2, "c")], "id long, name string")
    s1 = publish_snapshot(spark, a, root, last_key=1)
    assert current_snapshot(spark, root).path == s1.path
    s2 = publish_snapshot(spark, b, root, last_key=2)
    cur = current_snapshot(spark, root)
    assert cur.path == s2.path and cur.last_key == 2
    assert sorted(tuple(r) for r in spark.read.parquet(cur.data).collect()) == [(1, "b"), (2, "c")]
    assert sorted(tuple(r) for r in spark.read.parquet(s1.data).collect()) == [(1, "a")]


def test_a_batch_is_appended_once(spark, scratch):
    feed = f"{scratch}/feed"
    a = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    b = spark.createDataFrame([(3, "c")], "id long, name string")
    assert content_id(a) == content_id(a.orderBy(a.id.desc())) != content_id(b)
    assert content_id(a.limit(0)) == content_id(b.limit(0))
    first = append_batch(a, feed, content_id(a))
    assert append_batch(a, feed, content_id(a)) == first
    append_batch(b, feed, content_id(b))
    assert sorted(r["id"] for r in spark.read.parquet(feed).collect()) == [1, 2, 3]


def test_outbox_and_published_table_keep_their_place(spark, data_dir, scratch):
    base, outbox, root = f"{data_dir}/sf0.001", f"{scratch}/outbox", f"{scratch}/goods"
    sent = goods.goods_outbox(spark, base, outbox=outbox).count()
    assert sent > 0
    goods.goods_outbox(spark, base, outbox=outbox)
    assert spark.read.parquet(outbox).count() == sent
    other = goods.goods_outbox(spark, base, outbox=outbox, last_key=10**9)
    assert other.where("out_id > 1000000000").count() > 0
    assert spark.read.parquet(outbox).count() == sent + other.count()
    with pytest.raises(ValueError):
        goods.goods_snapshot_publish(spark, base, root=f"{base}/goods.parquet")
    goods.goods_snapshot_publish(spark, base, root=root)
    first = current_snapshot(spark, root)
    rows = goods.goods_snapshot_publish(spark, base, root=root).count()
    second = current_snapshot(spark, root)
    assert second.path != first.path and spark.read.parquet(second.data).count() == rows
