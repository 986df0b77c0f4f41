"""Daily summaries of the inbound feed, and answers for any period from the summaries alone.

A summary holds one row per shop and day: the number of rows, a sketch of the goods they
touch and a sketch of how late they came.  Sketches of several days merge into one, so a
question about a month or a year reads a few kilobytes per shop and day, not the feed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.snapshots import new_run_dir, write_table
from .common import distinct_calls, table
from .reports import micros_between

#: Registers (as a power of two) of the sketches of goods: 1.6 % standard error.
KEY_BITS = 12
#: Size of the sketches of delays: ranks are within 0.7 % with 99 % confidence.
DELAY_SIZE = 400
FROM_DAY, TO_DAY = _dt.date(2024, 3, 15), _dt.date(2024, 6, 20)


def daily_summaries(feed: DataFrame) -> DataFrame:
    """One row per ``shop_id`` and ``day``: ``calls``, sketches of ``goods`` and ``delays``, and how many ``delayed`` rows have one.

    Repeated deliveries of a row count once.
    """
    delay = micros_between("moddt", "sent_at")
    rows = distinct_calls(feed).select("shop_id", F.to_date("sent_at").alias("day"), "id", delay.alias("delay"))
    return rows.groupBy("shop_id", "day").agg(
        F.count("*").alias("calls"),
        F.hll_sketch_agg("id", KEY_BITS).alias("goods"),
        F.count("delay").alias("delayed"),
        F.kll_sketch_agg_bigint("delay", DELAY_SIZE).alias("delays"),
    )


def period_answers(summaries: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Per shop with rows from day ``first`` to day ``last``: ``calls``, estimated ``keys``, and quantiles of the delay in seconds."""
    days = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    found = days.groupBy("shop_id").agg(
        F.sum("calls").alias("calls"),
        F.hll_sketch_estimate(F.hll_union_agg("goods")).alias("keys"),
        F.kll_merge_agg_bigint(F.when(F.col("delayed") > 0, F.col("delays")), DELAY_SIZE).alias("delays"),
        F.sum("delayed").alias("delayed"),
    )

    def quantile(q: float, name: str) -> Column:
        micros = F.kll_sketch_get_quantile_bigint("delays", F.lit(q))
        return F.when(F.col("delayed") > 0, micros / F.lit(1_000_000.0)).alias(name)

    return found.select("shop_id", "calls", "keys", quantile(0.5, "p50"), quantile(0.9, "p90"), quantile(0.99, "p99"))


def feed_period_answers(
    spark: SparkSession, base: str, *, first: _dt.date = FROM_DAY, last: _dt.date = TO_DAY
) -> DataFrame:
    """How many goods each shop touched in a period, and how late its images were.

    Writes the daily summaries of the whole feed, then answers from them.
    """
    path = f"{new_run_dir(spark, 'feed_period_answers')}/summaries"
    write_table(daily_summaries(table(spark, base, "inbound_feed")), path)
    return period_answers(spark.read.parquet(path), first, last)
