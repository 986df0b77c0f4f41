"""Jobs on the past of goods: going back to an earlier call, who wrote each value, prices taken back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stamps import typed_lit
from ..operators.history import reverted_changes, rollback_calls, value_origins
from ..sources.snapshots import new_run_dir, staged
from . import params
from .common import table
from .goods import goods_replay

TRACED = ("name", "unit", "price", "qty")


def goods_rollback_calls(spark: SparkSession, base: str, *, to_seq: int | None = None, **kw) -> DataFrame:
    """The calls that take goods from its state after the whole log back to its state after call ``to_seq``.

    By default that is the last call that arrived before :data:`params.CUTOFF`; without
    one, goods as stored.
    """
    log = table(spark, base, "goods_changes")
    if to_seq is None:
        to_seq = log.where(F.col("arrived") < typed_lit(params.CUTOFF, "timestamp_ntz")).agg(F.max("_seq")).first()[0]
    late = F.lit(True) if to_seq is None else F.col("_seq") > to_seq
    stage = staged(spark, new_run_dir(spark, "goods_rollback_calls"))
    return rollback_calls(goods_replay(spark, base, changes=log.withColumn("_late", late), stage=stage, **kw), "_late")


def goods_value_origins(spark: SparkSession, base: str, **kw) -> DataFrame:
    """For each good's name, unit, price and quantity, the call that wrote the value it has now."""
    stage = staged(spark, new_run_dir(spark, "goods_value_origins"))
    return value_origins(goods_replay(spark, base, stage=stage, **kw), TRACED, ("_seq", "_op", "shop_id", "arrived"))


def reverted_price_changes(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Price changes that were taken back within a day, with both calls."""
    stage = staged(spark, new_run_dir(spark, "reverted_price_changes"))
    versions = stage(goods_replay(spark, base, stage=stage, call_cols=("_seq", "arrived"), **kw).versions().select("id", "_seq", "arrived", "price"))
    return reverted_changes(versions, table(spark, base, "goods"), "id", "price", "_seq", "arrived", "24 HOURS", stage)
