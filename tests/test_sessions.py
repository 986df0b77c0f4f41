"""Desk sessions don't depend on the order in which calls land."""

import datetime as dt
import os

from changeflow.sources.tables import declared_schema
from changeflow.streaming.sessions import desk_sessions, stream_desk_sessions


def test_late_calls_join_sessions(spark, scratch):
    # Made-up calls by (call, minute, good, shop): pauses of 30 minutes continue a session, longer ones end it.
    start = dt.datetime(2024, 3, 1, 8)
    calls = [(1, 0, 7, 2), (2, 30, 7, 2), (3, 61, None, 2), (4, 45, 8, 2), (5, 200, 9, 2), (6, 0, 7, 3), (7, 31, 7, 3)]

    def land(stage: int, wanted: set[int], channel: str = "desk") -> None:
        rows = [
            (seq, 1, good, *[None] * 8, shop, channel, start + dt.timedelta(minutes=minute))
            for seq, minute, good, shop in calls if seq in wanted
        ]
        spark.createDataFrame(rows, declared_schema("goods_changes")).write.parquet(f"{scratch}/landing/{stage}")

    def found() -> list[tuple]:
        rows = stream_desk_sessions(spark, f"{scratch}/landing/*", f"{scratch}/state").collect()
        minutes = lambda t: int((t - start).total_seconds() // 60)
        return sorted((r["shop_id"], minutes(r["started"]), minutes(r["ended"]), r["calls"], r["goods"]) for r in rows)

    land(1, {1, 2, 3, 5})
    assert found() == [(2, 0, 30, 2, 1), (2, 61, 61, 1, 0), (2, 200, 200, 1, 1)]
    land(2, {4, 5, 6, 7})  # call 4 joins two sessions, call 5 comes again
    land(3, {1, 5}, channel="proc")
    assert found() == [(2, 0, 61, 4, 2), (2, 200, 200, 1, 1), (3, 0, 0, 1, 1), (3, 31, 31, 1, 1)]


def test_busy_desks_are_counted_in_slots(spark, scratch):
    # Made-up calls, one a minute for two days without a pause, each delivered twice.
    calls = spark.range(2880).selectExpr(
        "id AS _seq", "1 AS _op", "id % 700 AS id", "2L AS shop_id", "'desk' AS channel",
        "timestamp_ntz'2024-03-01 08:10:00' + make_dt_interval(0, 0, id) AS arrived",
    )
    calls = calls.unionAll(calls)
    start = dt.datetime(2024, 3, 1, 8, 10)
    expected = [(2, start, start + dt.timedelta(minutes=2879), 2880, 700)]
    assert [tuple(r) for r in desk_sessions(calls).collect()] == expected

    calls.write.parquet(f"{scratch}/landing/1")
    assert [tuple(r) for r in stream_desk_sessions(spark, f"{scratch}/landing/*", f"{scratch}/state").collect()] == expected
    # No session is held as streaming state, where a call would rewrite all calls of its session.
    assert not os.path.exists(f"{scratch}/state/_checkpoint/state")
