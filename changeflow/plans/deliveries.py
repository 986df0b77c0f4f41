"""What each shop gets next: images of the goods that other sites changed since its last contact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.snapshots import new_run_dir, staged, write_table
from .common import table
from .goods import GOODS_COLS, exchange_replay


def shop_deliveries(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Each open shop's next delivery, written to a folder of its own, as op 3 images.

    A good is due if a local call of another site took effect on it after the shop last
    sent anything.  Each good keeps its two latest changes by different sites, which is all
    that any shop needs to know; a shop that never sent anything gets every good.
    """
    run = new_run_dir(spark, "shop_deliveries")
    rp = exchange_replay(spark, base, stage=staged(spark, run), **kw)
    local = rp.results.where((F.col("_op") < 3) & F.col("outcome").isin("inserted", "patched", "soft_deleted"))
    by_site = local.groupBy(F.col("_out_key").alias("id"), F.col("shop_id").alias("site")).agg(F.max("_ts").alias("at"))
    two = F.slice(F.sort_array(F.collect_list(F.struct("at", "site")), asc=False), 1, 2)
    changed = by_site.groupBy("id").agg(two.alias("_last"))

    contacts = table(spark, base, "inbound_feed").groupBy("shop_id").agg(F.max("sent_at").alias("contact"))
    shops = table(spark, base, "shops").where("not closed and not is_central").join(contacts, "shop_id", "left")
    # The list of shops is one value of a few kilobytes, so it needs no join.
    receivers = shops.agg(F.collect_list(F.struct("shop_id", "contact"))).scalar()

    def due(shop):
        others = F.filter("_last", lambda change: (change["site"] != shop["shop_id"]) & (change["at"] > shop["contact"]))
        return shop["contact"].isNull() | F.coalesce(F.size(others) > 0, F.lit(False))

    goods = rp.table.join(changed, "id", "left").withColumn("_shops", receivers)
    goods = goods.withColumn("_to", F.explode(F.filter("_shops", due)))
    out = goods.select(F.col("_to.shop_id").alias("shop_id"), F.lit(3).alias("_op"), *GOODS_COLS)
    # A few files for each shop, and several tasks for a large delivery.
    write_table(out.hint("rebalance", F.col("shop_id")), f"{run}/deliveries", partition_by=["shop_id"])
    return spark.read.schema(out.schema).parquet(f"{run}/deliveries").select(*out.columns)
