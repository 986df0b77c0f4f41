"""Questions about the past of a replayed table: going back to an earlier state, who wrote a value, changes taken back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .replay import KEY, POS, Replay
from .scan import RunningAgg, running_aggregates

CHUNK_WIDTH = 1 << 16


def rollback_calls(rp: Replay, late: str) -> DataFrame:
    """Calls that take the replayed table back to its state before the calls for which ``late`` holds.

    ``late`` is a boolean column of the replayed calls that turns from false to true once
    along their order.  Keys with a row back then get an ``image`` of it (op 3), others a
    physical ``delete``; keys whose row is the same again get nothing.  The calls replace
    whole rows, so they may be applied in any order and more than once.
    """
    key, cols = rp.spec.key, rp.target.columns
    ends = rp.period_end_rows(late)
    row = F.struct(*cols)
    now = ends.where(F.col(late)).select(key, row.alias("_now"))
    then = ends.where(~F.col(late)).select(key, row.alias("_then"))
    stored = rp.target.select(key, row.alias("_stored"))
    both = now.join(then, key, "left").join(stored, key, "left").withColumn("_was", F.coalesce("_then", "_stored"))
    was = F.col("_was")
    same = was.isNotNull()
    for c in cols:
        same = same & was[c].eqNullSafe(F.col("_now")[c])
    return both.where(~same).select(
        F.when(was.isNull(), "delete").otherwise("image").alias("action"),
        F.when(was.isNotNull(), F.lit(3)).cast("int").alias("_op"),
        *[F.col(key) if c == key else was[c].alias(c) for c in cols],
    )


def value_origins(rp: Replay, columns: Sequence[str], call: Sequence[str]) -> DataFrame:
    """For each key of the replayed table and each of ``columns``, the columns ``call`` of the call that wrote its value.

    They are NULL where the value is still the stored one.  As in the replay, a key's last
    image, or its first insert if the key is new, writes all columns; after it, a patch
    writes those it has a value for.  All of this is per-key aggregates.
    """
    op, who = F.col("_op"), F.struct(F.col(POS).alias("_at"), *call)
    per_key = rp.calls.groupBy(KEY).agg(
        F.max(F.when(op == 3, who)).alias("_image"),
        F.min(F.when(op == 0, who)).alias("_insert"),
        *[F.max(F.when((op == 1) & F.col(c).isNotNull(), who)).alias(f"_patch_{c}") for c in columns],
    )
    stored = rp.target.select(F.col(rp.spec.key).alias(KEY), F.lit(True).alias("_stored"))
    image, insert, kept = F.col("_image"), F.col("_insert"), F.col("_stored").isNotNull()
    whole = F.when(image.isNotNull(), image).when(~kept, insert)
    keys = stored.join(per_key, KEY, "full_outer").where(image.isNotNull() | kept | insert.isNotNull()).withColumn("_whole", whole)

    def origin(c: str) -> Column:
        patch = F.col(f"_patch_{c}")
        later = patch.isNotNull() & (F.col("_whole").isNull() | (patch["_at"] > F.col("_whole._at")))
        return F.struct(F.lit(c).alias("column_name"), F.when(later, patch).otherwise(F.col("_whole")).alias("by"))

    each = keys.select(F.col(KEY).alias(rp.spec.key), F.explode(F.array(*map(origin, columns))).alias("_v"))
    return each.select(rp.spec.key, "_v.column_name", *[F.col("_v.by")[c].alias(c) for c in call])


def reverted_changes(
    versions: DataFrame, stored: DataFrame, key: str, value: str, order: str, time: str, within: str, stage
) -> DataFrame:
    """Changes of ``value`` that a later version of the key took back within an interval.

    ``versions`` holds the key's rows after each of its calls, ``stored`` the rows before all
    of them.  Each result has the ``key``, the order and time of both versions, and the old
    and new value.  A change is taken back by the next version that brings the old value
    again, which is itself a change.  So each change leaves one value and brings another, and
    one backward scan per key and value finds, for every leaving, the next bringing.
    """
    before = RunningAgg("_before", "max", F.struct(order, value))
    rows = versions.select(key, order, time, value).withColumn("_chunk", F.floor(F.col(order) / CHUNK_WIDTH))
    first = stored.select(key, F.struct(value).alias("_stored"))
    seen = running_aggregates(rows, [key], [order], "_chunk", [before], exclusive=True, per_key=first)
    known = F.col("_before").isNotNull() | F.col("_stored").isNotNull()
    old = F.when(F.col("_before").isNotNull(), F.col("_before")[value]).otherwise(F.col("_stored")[value])
    changed = stage(seen.where(known & ~old.eqNullSafe(F.col(value))).select(
        key, F.col(order).alias("_at"), F.col(time).alias("_time"), old.alias("_old"), F.col(value).alias("_new")
    ))
    # The value is part of the key of the scan, where NULL must equal NULL.
    ends = F.array(*[F.struct(F.lit(left).alias("left"), F.col(c).isNull().alias("none"), F.coalesce(F.col(c).cast("string"), F.lit("")).alias("text")) for left, c in ((True, "_old"), (False, "_new"))])
    events = changed.select("*", F.explode(ends).alias("_end")).select("*", "_end.*", (-F.col("_at")).alias("_back"))
    events = events.withColumn("_chunk", F.floor(F.col("_back") / CHUNK_WIDTH))
    brought = RunningAgg("_next", "max", F.when(~F.col("left"), F.struct("_back", "_at", "_time")))
    found = running_aggregates(events, [key, "none", "text"], ["_back"], "_chunk", [brought])
    return found.where(F.col("left") & (F.col("_next._time") <= F.col("_time") + F.expr(f"INTERVAL {within}"))).select(
        key, F.col("_at").alias(f"changed{order}"), F.col("_next._at").alias(f"reverted{order}"),
        F.col("_time").alias("changed_at"), F.col("_next._time").alias("reverted_at"),
        F.col("_old").alias(f"old_{value}"), F.col("_new").alias(f"new_{value}"),
    )
