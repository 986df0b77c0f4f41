"""The estimated reports stay within their stated error of the exact values."""

import datetime as dt
import math
from collections import defaultdict

from changeflow.plans import reports, reports_sql, summaries

from .oracle import duck_rows


def test_lag_quantiles_are_actual_delays_near_the_exact_rank(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    _, rows = duck_rows(base, reports_sql.EXACT_LAG_DELAYS)
    delays = defaultdict(list)
    for shop, d in rows:
        delays[shop].append(float(d))
    got = {r["shop_id"]: r for r in reports.replication_lag_quantiles(spark, base).collect()}
    assert set(got) == set(delays)
    for shop, values in delays.items():
        values.sort()
        n = len(values)
        assert got[shop]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[shop][col]
            want = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks, f"shop {shop} {col}={v} is not one of its delays"
            assert min(abs(r - want) for r in ranks) <= max(1, 0.01 * n), (shop, col)


def test_touched_keys_within_error(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    _, rows = duck_rows(base, reports_sql.EXACT_TOUCHED_KEYS)
    exact = {(s, m): (n, k) for s, m, n, k in rows}
    got = {(r["shop_id"], r["month"]): (r["rows"], r["keys"]) for r in reports.touched_keys_estimate(spark, base).collect()}
    assert set(got) == set(exact)
    close = 0
    for g, (n, k) in exact.items():
        assert got[g][0] == n
        err = abs(got[g][1] - k) / max(k, 1)
        assert err <= 0.15
        close += err <= 0.05
    assert close >= 0.95 * len(exact)


def test_period_answers_from_daily_summaries_are_near_exact(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    sql = f"""SELECT shop_id, id, epoch_us(sent_at) - epoch_us(moddt) FROM (SELECT DISTINCT ON (_seq) * FROM inbound_feed)
              WHERE CAST(sent_at AS DATE) BETWEEN '{summaries.FROM_DAY}' AND '{summaries.TO_DAY}'"""
    feed = defaultdict(list)
    for shop, key, delay in duck_rows(base, sql)[1]:
        feed[shop].append((key, delay))
    got = {r["shop_id"]: r for r in summaries.feed_period_answers(spark, base).collect()}
    assert set(got) == set(feed)
    for shop, rows in feed.items():
        keys = len({k for k, _ in rows if k is not None})
        assert got[shop]["calls"] == len(rows) and abs(got[shop]["keys"] - keys) <= max(1, 0.05 * keys)
        delays = sorted(d for _, d in rows if d is not None)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i for i, d in enumerate(delays, 1) if abs(d / 1e6 - got[shop][col]) < 1e-6]
            assert ranks and min(abs(r - math.ceil(q * len(delays))) for r in ranks) <= math.ceil(0.02 * len(delays))


def test_summaries_of_shops_without_delays_or_keys(spark):
    # Made-up feed: shop 2 sends no modification times and no ids, shop 3 nothing in the period.
    at = dt.datetime(2024, 5, 1, 12)
    rows = [(1, 1, 5, at, at), (1, 1, 5, at, at), (2, 2, None, None, at), (3, 3, 5, at, at.replace(year=2023))]
    feed = spark.createDataFrame(rows, "_seq long, shop_id long, id long, moddt timestamp_ntz, sent_at timestamp_ntz")
    out = summaries.period_answers(summaries.daily_summaries(feed), summaries.FROM_DAY, summaries.TO_DAY)
    assert sorted(map(tuple, out.collect())) == [(1, 1, 1, 0.0, 0.0, 0.0), (2, 1, 0, None, None, None)]
