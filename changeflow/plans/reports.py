"""Read-only reports over the exchange tables: checks, counts, skew and lag.

All of these are single aggregations or lookups.  Aggregations use Spark's
map-side partial aggregation, so a key or shop holding a large share of the
rows is combined before the shuffle; lookups of a large log against a table
keyed by the looked-up column go through :func:`lookup_join`, which serves
hot keys from a small broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.bits import has_bit
from ..operators.lookup import lookup_join
from ..operators.ordering import ntz_micros
from ..operators.replay import invalid_operations
from ..sources.snapshots import new_run_dir, write_table
from ..sources.tables import declared_schema, table_path
from ..spec import UUID_DOMAIN
from .common import distinct_calls, table

VALID_OPS = (0, 1, 2, 3)
CHANGE_LOGS = ("goods_changes", "inbound_feed", "stock_ops", "doc_changes")


def invalid_op(op: Column) -> Column:
    """True for an operation code that is NULL or not one of the four known codes."""
    return op.isNull() | ~op.isin(*VALID_OPS)


def micros_between(start: str, end: str) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamps without time zone), zone-free."""
    return ntz_micros(F.col(end)) - ntz_micros(F.col(start))


def invalid_op_calls(spark: SparkSession, base: str) -> DataFrame:
    """Distinct calls of both goods logs whose operation code is unknown or NULL."""
    parts = []
    for name in ("goods_changes", "inbound_feed"):
        c = distinct_calls(invalid_operations(table(spark, base, name)))
        parts.append(
            c.select(F.lit(name).alias("source"), "_seq", "_op", "id", "shop_id")
        )
    return parts[0].unionByName(parts[1])


def spec_usability(spark: SparkSession, base: str) -> DataFrame:
    """Per table description: key count and which kinds of call it supports."""
    cs = table(spark, base, "column_specs").dropDuplicates(["table_name", "col_pos"])
    flags = F.coalesce(F.col("flags"), F.lit(""))

    def has(letter: str) -> Column:
        return flags.contains(letter)

    name = F.lower(F.col("col_name"))
    g = cs.groupBy("table_name").agg(
        F.count_if(has("K")).cast("int").alias("key_count"),
        F.bool_or(has("S")).alias("can_select"),
        F.bool_or(has("I")).alias("can_insert"),
        F.bool_or(has("U")).alias("_any_u"),
        F.bool_or(name == "state").alias("_has_state"),
        F.bool_or(name == "moddt").alias("_has_moddt"),
        F.max(F.when(has("K"), F.coalesce(F.col("domain_name"), F.lit("")))).alias("_key_domain"),
        F.count_if(~has("K") & has("N") & has("P")).cast("int").alias("editable"),
    )
    k = F.col("key_count")
    return g.select(
        "table_name",
        "key_count",
        "can_select",
        "can_insert",
        ((k >= 1) & F.col("_any_u")).alias("can_update"),
        (k >= 1).alias("can_delete"),
        ((k == 1) & F.col("_has_state") & F.col("_has_moddt")).alias("can_audit"),
        F.when(k == 1, F.when(F.col("_key_domain") == UUID_DOMAIN, "uuid").otherwise("sequence")).alias("key_kind"),
        "editable",
    )


def stale_image_report(spark: SparkSession, base: str) -> DataFrame:
    """Inbound op 3 images older than the stored goods row they would overwrite."""
    feed = distinct_calls(
        table(spark, base, "inbound_feed").filter(
            (F.col("_op") == 3) & F.col("id").isNotNull() & F.col("moddt").isNotNull()
        )
    )
    stored = table(spark, base, "goods").filter(F.col("moddt").isNotNull()).select(
        "id", F.col("moddt").alias("stored_moddt")
    )
    j = lookup_join(feed.select("_seq", "shop_id", "id", F.col("moddt").alias("sent_moddt")), stored, ["id"], "inner")
    behind = F.floor(micros_between("sent_moddt", "stored_moddt") / F.lit(1_000_000)).cast("long")
    return j.filter(F.col("sent_moddt") < F.col("stored_moddt")).select(
        "_seq", "shop_id", "id", "sent_moddt", "stored_moddt", behind.alias("behind_seconds")
    )


def shop_exchange_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per sending shop and day: distinct calls by code, repeats and invalid codes."""
    feed = table(spark, base, "inbound_feed").withColumn("day", F.to_date("sent_at"))
    per_call = feed.groupBy("shop_id", "day", "_seq").agg(
        F.count(F.lit(1)).alias("copies"), F.first("_op", ignorenulls=False).alias("_op")
    )
    op = F.col("_op")
    g = per_call.groupBy("shop_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeats"),
        F.count_if(op == 0).alias("inserts"),
        F.count_if(op == 1).alias("patches"),
        F.count_if(op == 2).alias("deletes"),
        F.count_if(op == 3).alias("images"),
        F.count_if(invalid_op(op)).alias("invalid"),
    )
    shops = table(spark, base, "shops").select(
        "shop_id", F.upper(F.regexp_replace("shop_code", r"^\s+|\s+$", "")).alias("shop_code")
    )
    j = g.join(shops, "shop_id", "left")
    return j.select(
        "shop_id", "day", "shop_code", "rows", "repeats", "inserts", "patches", "deletes", "images", "invalid"
    )


def hot_key_report(spark: SparkSession, base: str, top: int = 100) -> DataFrame:
    """The ``top`` goods keys with the most distinct change calls, and their share."""
    calls = distinct_calls(table(spark, base, "goods_changes"))
    total = calls.select(F.count(F.lit(1)).cast("double")).scalar()
    per_key = calls.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("calls"))
    best = per_key.orderBy(F.col("calls").desc(), F.col("id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("calls").desc(), F.col("id").asc()))
    return best.select(
        rank.cast("int").alias("rank"), "id", "calls", (F.col("calls") / total).alias("share")
    )


def redelivered_calls(spark: SparkSession, base: str) -> DataFrame:
    """Calls held by two or more rows in any of the four change logs."""
    parts = [
        table(spark, base, name)
        .groupBy("_seq")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select(F.lit(name).alias("source"), "_seq", "copies")
        for name in CHANGE_LOGS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replication_lag_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per sending shop: median, 90th and 99th percentile of the send delay in seconds.

    ``percentile_approx`` keeps a bounded sketch per shop, merged across
    partitions, so a shop that sends a third of all rows needs no single task to
    hold its rows; its rank error is at most 1/``accuracy`` of the group size.
    """
    feed = distinct_calls(table(spark, base, "inbound_feed").filter(F.col("moddt").isNotNull()))
    delay = (micros_between("moddt", "sent_at") / F.lit(1_000_000.0)).alias("delay")
    q = F.percentile_approx(F.col("delay"), [0.5, 0.9, 0.99], accuracy)
    g = feed.select("shop_id", delay).groupBy("shop_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return g.select(
        "shop_id",
        "rows",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def touched_keys_estimate(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per shop and month: inbound rows and an estimate of the distinct goods keys.

    HyperLogLog++ sketches (``approx_count_distinct``) are merged across
    partitions; ``rsd`` is their relative standard deviation.
    """
    feed = table(spark, base, "inbound_feed").withColumn("month", F.trunc(F.to_date("sent_at"), "month"))
    return feed.groupBy("shop_id", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).cast("long").alias("keys"),
    )


def intake_check(channel: str = "channel") -> Column:
    """The checks a call can fail without the stored table: unknown code, image without key."""
    op = F.col("_op")
    return (
        F.when(invalid_op(op) | ((op == 3) & (F.col(channel) == "desk")), F.lit("invalid_op"))
        .when((op == 3) & F.col("id").isNull(), F.lit("null_key"))
        .otherwise(F.lit("ok"))
    )


def change_log_intake(spark: SparkSession, base: str) -> DataFrame:
    """Land goods_changes as a checked log, filed by arrival day.

    Files are read with the declared schema and refused if they differ from
    it.  Repeated deliveries are dropped, each call gets its day and a check
    result, the log is written partitioned by day, and calls failing the check
    are also written to a quarantine folder.
    """
    run = new_run_dir(spark, "change_log_intake")
    raw = table(spark, base, "goods_changes", check=True)
    cols = [f.name for f in declared_schema("goods_changes").fields]
    log = distinct_calls(raw).select(*cols, F.to_date("arrived").alias("day"), intake_check().alias("check"))
    log_path = f"{run}/log"
    # Range-partitioned on (day, _seq): a few files per day folder, and a busy day
    # still spreads over several tasks.
    ordered = log.repartitionByRange("day", "_seq")
    write_table(ordered, log_path, source=table_path(base, "goods_changes"), partition_by=["day"])
    landed = spark.read.schema(log.schema).option("basePath", log_path).parquet(log_path)
    write_table(landed.filter(F.col("check") != "ok"), f"{run}/quarantine")
    return landed.select(*cols, "day", "check")


def orphan_stock(spark: SparkSession, base: str) -> DataFrame:
    """Stock rows whose shop is unknown, or whose good is missing or soft-deleted."""
    stock = table(spark, base, "stock")
    shops = table(spark, base, "shops").select("shop_id", F.lit(True).alias("_shop"))
    goods = table(spark, base, "goods").select(
        F.col("id").alias("good_id"), F.lit(True).alias("_good"), F.col("state").alias("_state")
    )
    j = lookup_join(stock.join(shops, "shop_id", "left"), goods, ["good_id"], "left")
    problem = (
        F.when(F.col("_shop").isNull(), F.lit("unknown_shop"))
        .when(F.col("_good").isNull(), F.lit("no_good"))
        .when(F.coalesce(has_bit(F.col("_state"), 0), F.lit(False)), F.lit("deleted_good"))
    )
    return j.select("shop_id", "good_id", "qty", "note", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )
