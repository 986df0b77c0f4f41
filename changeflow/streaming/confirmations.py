"""Which outbound messages did a shop's image confirm in time, kept current from two streams.

A shop that sends back an image of a good, made after a change, has seen the change.  One
stream brings the change calls with their outcomes, as the goods stream writes them, the
other the shops' inbound rows.  Either may run ahead, repeat rows or bring them late: every
micro-batch stores its own events beside the earlier ones and publishes the answers for all messages.
Messages that are too old for the new events to matter keep the answer they have.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stamps import typed_lit
from ..operators.ordering import ntz_micros
from ..operators.replay import LOCAL_OUTCOMES
from ..sources.snapshots import append_batch, current_snapshot, publish_snapshot, read_meta
from ..sources.tables import declared_schema
from .jobs import file_stream

LIMIT = _dt.timedelta(days=3)


def message_events(results: DataFrame) -> DataFrame:
    """The outbound messages among calls with outcomes; ``known`` is what an image must know of to confirm one."""
    sent = results.where(F.col("_op").isin(0, 1, 2) & F.col("outcome").isin(*LOCAL_OUTCOMES))
    at = F.col("arrived")
    return sent.select(F.lit(True).alias("message"), "_seq", F.col("_out_key").alias("id"), "shop_id", at.alias("at"), at.alias("known"))


def image_events(feed: DataFrame) -> DataFrame:
    """The full-row images of a feed; each confirms changes up to ``known``, which lies before its sending."""
    images = feed.where((F.col("_op") == 3) & F.col("id").isNotNull() & F.col("moddt").isNotNull())
    known = F.least("moddt", F.col("sent_at") - F.expr("interval 1 microsecond"))
    return images.select(F.lit(False).alias("message"), "_seq", "id", "shop_id", F.col("sent_at").alias("at"), known.alias("known"))


def first_images(events: DataFrame, limit: _dt.timedelta) -> DataFrame:
    """One row per message with the first image, by time and then ``_seq``, that confirms it within ``limit``.

    No message is paired with every image: going back in time, the earliest sending among
    the images passed so far is the answer.  A good's events are cut into spans as long as
    the limit, with each image in its own span and the one before, so a busy good is spread
    over many tasks.  Copies of a message stand side by side there, and the first counts.
    """
    width = limit // _dt.timedelta(microseconds=1)
    span = F.floor(ntz_micros(F.col("known")) / F.lit(width))
    spans = F.when(F.col("message"), F.array(span)).otherwise(F.array(span, span - 1))
    in_order = Window.partitionBy("id", "_span").orderBy(F.col("known").desc(), "message", "_seq")
    back = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    image = F.when(~F.col("message"), F.struct("at", "_seq", "shop_id"))
    before = F.lag(F.when(F.col("message"), F.col("_seq"))).over(in_order)
    found = events.withColumn("_span", F.explode(spans)).withColumns({"_first": F.min(image).over(back), "_before": before})
    found = found.where(F.col("message") & ~F.col("_seq").eqNullSafe(F.col("_before")))
    first = F.when(F.col("_first.at") <= F.col("at") + F.lit(limit), F.col("_first"))
    return found.select(
        "_seq", F.col("id").alias("out_id"), F.col("at").alias("arrived"), first["_seq"].alias("image_seq"),
        first["shop_id"].alias("image_shop_id"), first["at"].alias("confirmed_at"),
    )


def reach(new: DataFrame, limit: _dt.timedelta) -> tuple:
    """From when on the events ``new`` can change answers, and the last time of their messages and of their images.

    An image confirms nothing older than ``limit`` before its sending; one without a time
    of sending is looked at by the messages of its span and the one before.
    """
    at, message = F.col("at"), F.col("message")
    image = F.coalesce(at - F.lit(limit), F.col("known") - F.lit(2 * limit))
    return tuple(new.agg(
        F.coalesce(F.min(F.when(message, at).otherwise(image)), typed_lit(_dt.datetime.max)), F.max(F.when(message, at)), F.max(F.when(~message, at))
    ).first())


def confirmations(
    events: DataFrame, limit: _dt.timedelta = LIMIT, earlier: DataFrame | None = None, since: _dt.datetime | None = None,
    reached: _dt.datetime | None = None,
) -> DataFrame:
    """One row per message with the first image that confirms it within ``limit``, see :func:`first_images`.

    ``image_seq``, ``image_shop_id`` and ``confirmed_at`` are NULL without one; ``final``
    tells that both streams are past the limit, so an unconfirmed message needs a look.
    With the answers ``earlier``, only messages from ``since`` on (see :func:`reach`) or
    without a time are matched anew.  ``reached`` is the time that both streams have
    reached; without it, all events are read for it.
    """
    if earlier is None:
        found = first_images(events, limit)
    else:
        start = typed_lit(since)
        recent = events.where(F.col("known").isNull() | (F.col("known") >= start))
        found = earlier.where(F.col("arrived") < start).drop("final").unionByName(first_images(recent, limit))
    if reached is None:
        seen = events.agg(F.max(F.when(F.col("message"), F.col("at"))).alias("m"), F.max(F.when(~F.col("message"), F.col("at"))).alias("i"))
        end = seen.select(F.when(F.col("m").isNotNull() & F.col("i").isNotNull(), F.least("m", "i"))).scalar()
    else:
        end = typed_lit(reached)
    return found.withColumn("final", F.coalesce(F.col("arrived") + F.lit(limit) < end, F.lit(False)))


def stream_confirmations(
    spark: SparkSession, results: str, landing: str, root: str, *, limit: _dt.timedelta = LIMIT, available_now: bool = True
):
    """Keep the confirmations current from call results and inbound_feed files as they land.

    ``results`` is the pattern of the folders where the goods stream writes its results.
    ``root`` holds the checkpoint, the events and the published answers; reusing it resumes
    the stream.  Returns the answers after an available-now run, else the running query.
    """
    root = root.rstrip("/")
    schema = declared_schema("goods_changes").add("outcome", "string").add("_out_key", "long")

    def publish(new: DataFrame, batch_id: int) -> None:
        # A micro-batch that runs again finds its events stored and adds nothing.
        session = new.sparkSession
        added = append_batch(new, f"{root}/events", f"{batch_id:012d}")
        read = session.read.schema(new.schema)
        every = read.parquet(f"{root}/events").select(*new.columns)
        last = current_snapshot(session, f"{root}/answers")
        state = read_meta(session, last.path) if last else {}
        resumed = state.get("limit") == str(limit)  # answers under another limit are of no use
        since, *seen = reach(read.parquet(added) if resumed else every, limit)
        if resumed:
            before = [_dt.datetime.fromisoformat(t) if t else None for t in state["seen"]]
            seen = [max(filter(None, times), default=None) for times in zip(seen, before)]
        earlier = session.read.parquet(last.data) if resumed else None
        answers = confirmations(every, limit, earlier, since, min(seen) if all(seen) else None)
        state = {"limit": str(limit), "seen": [t and t.isoformat() for t in seen]}
        publish_snapshot(session, answers, f"{root}/answers", extra=state)

    events = message_events(file_stream(spark, results, schema)).unionByName(image_events(file_stream(spark, landing, "inbound_feed")))
    writer = events.writeStream.foreachBatch(publish).option("checkpointLocation", f"{root}/_checkpoint")
    if not available_now:
        return writer.trigger(processingTime="1 minute").start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(current_snapshot(spark, f"{root}/answers").data)
