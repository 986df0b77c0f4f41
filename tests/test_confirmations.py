"""Confirmations of outbound messages against a search through all pairs, and from streams in any order."""

import datetime as dt
import random

from changeflow.sources.tables import declared_schema
from changeflow.streaming.confirmations import confirmations, reach, stream_confirmations

START = dt.datetime(2024, 3, 1)
LIMIT = dt.timedelta(hours=5)
EVENT = "message boolean, _seq long, id long, shop_id long, at timestamp_ntz, known timestamp_ntz"


def hour(n):
    return START + dt.timedelta(hours=n)


def test_first_image_within_the_limit(spark):
    # Made-up events; most concern one busy good, and many share a time.
    rng = random.Random(4)
    messages = [(True, i, rng.choice([1, 1, 1, 2, None]), 5, t := hour(rng.randrange(60)), t) for i in range(150)]
    images = []
    for i in range(150):
        sent = hour(rng.randrange(60))
        known = min(sent - dt.timedelta(microseconds=1), sent - dt.timedelta(hours=rng.randrange(6)))
        images.append((False, i, rng.choice([1, 1, 2]), rng.randrange(3), sent, known))
    reached = min(max(m[4] for m in messages), max(i[4] for i in images))
    wanted = set()
    for _, seq, good, _, at, _ in messages:
        able = [(i[4], i[1], i[3]) for i in images if i[2] == good and i[5] >= at and at < i[4] <= at + LIMIT]
        sent, image, shop = min(able, default=(None, None, None))
        wanted.add((seq, good, at, image, shop, sent, at + LIMIT < reached))
    found = confirmations(spark.createDataFrame(messages + images, EVENT), LIMIT).collect()
    assert len(found) == 150 and {tuple(r) for r in found} == wanted
    assert confirmations(spark.createDataFrame([], EVENT)).count() == 0
    alone = confirmations(spark.createDataFrame(messages[:1], EVENT)).first()
    assert alone.image_seq is None and not alone.final


def test_new_events_change_only_recent_answers(spark):
    # Made-up events of two goods, some without a time or a good; a third comes later, a few of it late or for the second time.
    rng = random.Random(8)
    known, new = [], []
    for i in range(240):
        later = i >= 160
        at = None if i % 40 == 7 else hour(rng.randrange(60, 100) if later else rng.randrange(70))
        made = hour(rng.randrange(40, 100) if later else rng.randrange(70))
        event = (True, i, rng.choice([1, 2, None]), 5, at, at) if i % 2 else (False, i, rng.choice([1, 2]), 3, at, min(made, at or made))
        (new if later else known).append(event)
    new += [e for e in known if e[4] and e[4] >= hour(65)]
    before, added, every = (spark.createDataFrame(rows, EVENT) for rows in (known, new, known + new))
    since, *last = reach(added, LIMIT)
    assert last == [max(e[4] for e in new if e[0] is kind and e[4]) for kind in (True, False)]
    assert hour(20) < since < hour(66)
    wanted = sorted(map(str, confirmations(every, LIMIT).collect()))
    answers = confirmations(before, LIMIT).localCheckpoint()
    assert sorted(map(str, confirmations(every, LIMIT, answers, since).collect())) == wanted
    # What is older than that isn't matched again: without any older image the answers stay.
    late = every.where(f"message or known >= timestamp_ntz '{since}'")
    assert sorted(map(str, confirmations(late, LIMIT, answers, since).collect())) == wanted
    assert sorted(map(str, confirmations(late, LIMIT).collect())) != wanted
    assert reach(added.limit(0), LIMIT) == (dt.datetime.max, None, None)


def test_streams_may_run_ahead_and_repeat(spark, scratch):
    # Made-up calls and images of good 7: image 1 knows of call 1 only, image 2 of both.
    def results(stage, *calls):
        schema = declared_schema("goods_changes").add("outcome", "string").add("_out_key", "long")
        rows = [(seq, 1, 7, *[None] * 8, 2, "desk", hour(at), outcome, 7) for seq, at, outcome in calls]
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/results/{stage}")

    def images(stage, *sent):
        schema = declared_schema("inbound_feed")
        value = {"_op": 3, "id": 7, "shop_id": 9, "batch_no": 1}
        rows = [value | {"_seq": seq, "moddt": hour(made), "sent_at": hour(at)} for seq, made, at in sent]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{scratch}/images/{stage}")

    def found():
        rows = stream_confirmations(spark, f"{scratch}/results/*", f"{scratch}/images/*", f"{scratch}/state", limit=LIMIT)
        return sorted((r["_seq"], r["image_seq"], r["final"]) for r in rows.collect())

    results(1, (1, 0, "patched"), (2, 2, "patched"), (3, 2, "duplicate_key"))
    images(1, (2, 3, 4))
    assert found() == [(1, 2, False), (2, 2, False)]
    results(2, (2, 2, "patched"), (4, 20, "no_match"))
    images(2, (1, 1, 3), (3, 4, 20))  # an earlier image comes late
    assert found() == [(1, 1, True), (2, 2, True), (4, None, False)]
    # Each micro-batch stored its own events only.
    stored = spark.read.parquet(f"{scratch}/state/events").groupBy("batch").count()
    assert sorted(r["count"] for r in stored.collect()) == [3, 4]
    images(3, (4, 21, 22))
    again = stream_confirmations(spark, f"{scratch}/results/*", f"{scratch}/images/*", f"{scratch}/state", limit=2 * LIMIT)
    assert sorted((r["_seq"], r["image_seq"]) for r in again.collect()) == [(1, 1), (2, 2), (4, 4)]
