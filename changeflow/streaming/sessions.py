"""Working sessions of the users at each shop's desks, kept current from the stream of change calls.

A session is a run of desk calls of one shop without a pause longer than a given gap.
Calls may land late and in any order: a late call lengthens its session, starts one, or
joins two into one.  Every micro-batch stores its desk calls once and publishes all
sessions as a new snapshot, so readers never see half of an update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.snapshots import append_batch, current_snapshot, publish_snapshot
from .jobs import file_stream

GAP = "30 minutes"
CALL = "shop_id BIGINT, channel STRING, _seq BIGINT, id BIGINT, arrived TIMESTAMP_NTZ"


def desk_sessions(calls: DataFrame, gap: str = GAP) -> DataFrame:
    """Sessions of the desk calls in a table: ``shop_id``, ``started``, ``ended``, ``calls`` and ``goods``.

    A call that comes exactly ``gap`` after the last one still continues its session.
    Repeated deliveries count once, and so does a good that several calls name.

    Calls in one slot of time as long as ``gap`` always share a session.  So only the slots
    of a shop are put in order, however many calls it makes, and a session that never
    pauses is still counted by many tasks.
    """
    desk = calls.where(F.col("channel") == "desk").withColumn("slot", F.window("arrived", gap)["start"])
    named = desk.groupBy("shop_id", "slot", "id").agg(
        F.min("arrived").alias("first"), F.max("arrived").alias("last"), F.count_distinct("_seq").alias("calls")
    )
    slots = named.groupBy("shop_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("shop_id").orderBy("slot")
    continued = F.col("first") <= F.lag("last").over(by_time) + F.expr(f"interval {gap}")
    slots = slots.withColumn("start", F.when(continued, None).otherwise(F.col("first")))
    slots = slots.select(F.col("shop_id").alias("shop"), F.col("slot").alias("at"), F.max("start").over(by_time).alias("started"))
    found = named.join(slots, F.col("shop_id").eqNullSafe(F.col("shop")) & (F.col("slot") == F.col("at")))
    return found.groupBy("shop_id", "started").agg(
        F.max("last").alias("ended"), F.sum("calls").alias("calls"), F.count_distinct("id").alias("goods")
    )


def stream_desk_sessions(spark: SparkSession, landing: str, root: str, *, gap: str = GAP, available_now: bool = True):
    """Keep the sessions current from goods_changes files as they land.

    ``root`` holds the stream's checkpoint, the desk calls and the published sessions;
    reusing it resumes the stream.  Returns the sessions after an available-now run, else
    the running query.
    """
    root = root.rstrip("/")

    def publish(new: DataFrame, batch_id: int) -> None:
        # A micro-batch that runs again finds its calls stored and publishes the same rows once more.
        session = new.sparkSession
        append_batch(new, f"{root}/calls", f"{batch_id:012d}")
        calls = session.read.schema(CALL).parquet(f"{root}/calls")
        publish_snapshot(session, desk_sessions(calls, gap), f"{root}/sessions")

    desk = file_stream(spark, landing, "goods_changes").where(F.col("channel") == "desk")
    writer = desk.select("shop_id", "channel", "_seq", "id", "arrived").writeStream.foreachBatch(publish)
    writer = writer.option("checkpointLocation", f"{root}/_checkpoint")
    if not available_now:
        return writer.trigger(processingTime="1 minute").start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(current_snapshot(spark, f"{root}/sessions").data)
