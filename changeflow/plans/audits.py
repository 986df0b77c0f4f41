"""Audits of the exchange: a shop's copy against the central table, edits that later
images wiped out, and the prices that stock calls were made at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bits import has_bit
from ..operators.ordering import cut_in_order, ntz_micros
from ..operators.scan import RunningAgg, running_aggregates
from ..sources.snapshots import new_run_dir, staged, write_table
from .common import distinct_calls, table
from .goods import GOODS_COLS, exchange_replay, goods_replay, merged_log


def goods_copy_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Every id on which a shop's copy of goods disagrees with the central table, and how.

    Also writes what repairs the copy: ``images``, op 3 images of the goods rows that the
    copy lacks, repeats or holds differently (an image replaces all rows of its id), and
    ``removals``, the ids that goods does not hold (NULL stands for the rows without id).
    """
    run = new_run_dir(spark, "goods_copy_reconcile")
    row = F.struct(*GOODS_COLS)
    # Only the row of an id that stands alone is compared, so any row of a repeated id will do.
    copy = table(spark, base, "goods_copy").groupBy("id").agg(F.count("*").alias("copies"), F.any_value(row).alias("held"))
    goods = table(spark, base, "goods").select(F.col("id").alias("goods_id"), row.alias("goods"))
    both = copy.join(goods, F.col("id") == F.col("goods_id"), "full_outer")
    names = [F.when(~F.col(f"held.{c}").eqNullSafe(F.col(f"goods.{c}")), F.lit(c)) for c in GOODS_COLS[1:]]
    differing = F.concat_ws(",", *names)
    problem = (
        F.when(F.col("copies").isNull(), "missing")
        .when(F.col("id").isNull(), "null_key")
        .when(F.col("copies") > 1, "duplicate_key")
        .when(F.col("goods_id").isNull(), "extra")
        .when(differing != "", "differs")
    )
    found = both.select(
        F.coalesce("id", "goods_id").alias("id"), problem.alias("problem"),
        F.coalesce("copies", F.lit(0)).cast("long").alias("copies"),
        F.when(problem == "differs", differing).alias("differing"), "goods",
    ).where("problem is not null")
    found = staged(spark, run)(found)
    write_table(found.where("goods is not null").select(F.lit(3).alias("_op"), "goods.*"), f"{run}/images")
    write_table(found.where("goods is null").select("id"), f"{run}/removals")
    return found.drop("goods")


def lost_local_edits(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Local edits wiped out by the next image of their good, made before the edit arrived.

    The merged log is replayed as in an exchange cycle.  Each good's history is then
    scanned backwards, through the pieces that the log was cut into for the replay, so that
    every edit sees the image that follows it.  What a call writes doesn't matter here, so
    only the columns that decide its outcome are replayed.
    """
    stage = staged(spark, new_run_dir(spark, "lost_local_edits"))
    image = (F.col("_op") == 3) & F.col("outcome").isin("inserted", "replaced")
    edit = (F.col("_src") == 1) & (F.col("_op") < 3) & F.col("outcome").isin("inserted", "patched", "soft_deleted")
    log = merged_log(spark, base).select("_src", "_seq", "_op", "id", "moddt", "shop_id", "channel", "_ts")
    done = exchange_replay(spark, base, stage=stage, log=log, piece="_piece", **kw).results.where(image | edit)
    # Calls without a time come first in either direction.
    turned_piece = -F.col("_piece").cast("long") - F.when(F.col("_ts").isNull(), F.lit(1 << 32)).otherwise(0)
    done = done.select(
        F.col("_out_key").alias("key"), "_src", "_seq", "_op", "_ts", "shop_id", "moddt", "outcome", turned_piece.alias("_chunk")
    )
    back = F.struct((-ntz_micros(F.col("_ts"))).alias("t"), (-F.col("_src")).alias("s"), (-F.col("_seq")).alias("q"))
    turned = stage(done.withColumn("_back", back))
    following = RunningAgg("image", "max", F.when(image, F.struct("_back", "_src", "_seq", "shop_id", "moddt")))
    seen = running_aggregates(turned, ["key"], ["_back"], "_chunk", [following])
    return seen.where(edit & (F.col("image.moddt") < F.col("_ts"))).select(
        "_seq", "_op", F.col("key").alias("id"), F.col("_ts").alias("arrived"),
        F.when(F.col("image._src") == 0, "inbound_feed").otherwise("goods_changes").alias("image_source"),
        F.col("image._seq").alias("image_seq"), F.col("image.shop_id").alias("image_shop_id"),
        F.col("image.moddt").alias("image_moddt"),
    )


def _priced(version: Column, stored: Column) -> list[Column]:
    """The columns that tell which row of a good was in force, and its price and state."""
    state = F.when(version.isNotNull(), version["state"]).otherwise(stored["state"])
    known = version.isNotNull() | stored.isNotNull()
    return [
        F.when(version.isNotNull(), "changed").when(stored.isNotNull(), "stored").otherwise("unknown").alias("version"),
        version["_seq"].alias("version_seq"),
        F.when(version.isNotNull(), version["price"]).otherwise(stored["price"]).alias("price"),
        F.when(known, F.coalesce(has_bit(state, 0), F.lit(False))).alias("deleted"),
    ]


def stock_ops_priced(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Each stock call with the price that its good had when the call was logged.

    The good's versions and the stock calls are put into one order of time and scanned
    once, so that neither a popular good nor a long history is expanded into pairs.
    Only the columns that decide a good's price and state are replayed.
    """
    stage = staged(spark, new_run_dir(spark, "stock_ops_priced"))
    changes = table(spark, base, "goods_changes").select("_seq", "_op", "id", "price", "state", "channel", "arrived")
    replay = goods_replay(spark, base, stage=stage, changes=changes, call_cols=("_seq", "arrived"), **kw)
    versions = replay.versions().select(
        F.col("id").alias("good_id"), F.col("arrived").alias("_ts"), F.lit(0).alias("_kind"), "_seq", "price", "state"
    )
    calls = distinct_calls(table(spark, base, "stock_ops")).select("_seq", "shop_id", "good_id", "qty", F.col("logged_at").alias("_ts"))
    named = calls.where("good_id is not null").withColumn("_kind", F.lit(1))
    events = cut_in_order(stage(versions.unionByName(named, allowMissingColumns=True)), ["_ts", "_kind", "_seq"], stage)
    latest = RunningAgg("_version", "max", F.when(F.col("_kind") == 0, F.struct("_seq", "price", "state")))
    stored = table(spark, base, "goods").select(F.col("id").alias("good_id"), F.struct("price", "state").alias("_stored"))
    seen = running_aggregates(events, ["good_id"], ["_ts", "_kind", "_seq"], "_chunk", [latest], per_key=stored)
    rows = seen.where("_kind = 1").select(*calls.columns, "_version", "_stored")
    rows = rows.unionByName(calls.where("good_id is null"), allowMissingColumns=True)
    return rows.select(
        "_seq", "shop_id", "good_id", "qty", F.col("_ts").alias("logged_at"), *_priced(F.col("_version"), F.col("_stored"))
    )
