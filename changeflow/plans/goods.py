"""Jobs on the audited ``goods`` master table.

Each public function takes a Spark session and the folder holding the table
set, reads what it needs and returns a DataFrame.  Jobs that the exchange runs
for real (replay, quarantine, outbox, publish) also write their outputs, each
to a new folder under the session's shared checkpoint folder, and return the
rows read back from what they wrote.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.bits import has_bit
from ..functions.stamps import stamp_author, stamp_login, stamp_time, typed_lit, update_state_bits
from ..operators.audited import audited_insert, edit, exchange_upsert, patch_rows, soft_delete
from ..operators.keys import assign_sequence_keys
from ..operators.lookup import lookup_join
from ..operators.ordering import cut_in_order
from ..operators.plain import key_violations, masked_write, table_view
from ..operators.replay import ACCEPTED, EFFECTIVE, Replay, apply_changes, outbox_feed
from ..sources.snapshots import (
    append_batch, fixed_dir, new_run_dir, publish_snapshot, refuse_same_path, staged, write_snapshot, write_table,
)
from ..sources.tables import table_path
from ..spec import TableSpec
from . import params
from .common import distinct_calls, spec, table

GOODS_COLS = ["id", "name", "unit", "price", "qty", "state", "moddt", "log_user", "moduser"]


def goods_spec(spark: SparkSession, base: str) -> TableSpec:
    """The description of goods; ``log_user`` takes the login whatever its described domain."""
    return replace(spec(spark, base, "goods"), login_columns=("log_user",))


def _ctx(now=None, login=None, author=None):
    return params.context(now, login, author)


def desk_op3(channel: str = "channel") -> Column:
    """User edits may not send replication images: op 3 from the desk is refused."""
    return F.when((F.col(channel) == "desk") & (F.col("_op") == 3), F.lit("invalid_op"))


def goods_replay(
    spark: SparkSession,
    base: str,
    *,
    now=None,
    login=None,
    author=None,
    last_key: int | None = None,
    changes: DataFrame | None = None,
    target: DataFrame | None = None,
    check: bool = False,
    stage=None,
    call_cols=None,
) -> Replay:
    """The whole goods_changes log replayed onto goods, as lazy outputs."""
    t = target if target is not None else table(spark, base, "goods")
    c = changes if changes is not None else table(spark, base, "goods_changes", check=check)
    return apply_changes(
        t, c, goods_spec(spark, base), _ctx(now, login, author), last_key=last_key, reject=desk_op3(), stage=stage,
        call_cols=call_cols,
    )


# ---------------------------------------------------------------- replay jobs
def goods_change_replay(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Replay goods_changes onto goods and publish the result as a new snapshot.

    Writes, in a new run folder: the snapshot (rows, then its sequence value),
    the per-call outcomes and the quarantined calls with their reason.
    """
    run = new_run_dir(spark, "goods_change_replay")
    rp = goods_replay(spark, base, check=True, stage=staged(spark, run), **kw)
    write_table(rp.results.withColumnRenamed("_out_key", "out_id"), f"{run}/outcomes")
    outcomes = spark.read.parquet(f"{run}/outcomes")
    rejected = outcomes.filter(~F.col("outcome").isin(*ACCEPTED))
    write_table(rejected.withColumnRenamed("outcome", "reason").drop("out_id"), f"{run}/quarantine")
    snap = write_snapshot(spark, rp.table, f"{run}/goods", source=table_path(base, "goods"), last_key=rp.last_key)
    return spark.read.parquet(snap.data).select(*GOODS_COLS)


def goods_change_outcomes(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Per distinct call: the key it addressed (supplied or generated) and the outcome."""
    stage = staged(spark, new_run_dir(spark, "goods_change_outcomes"))
    rp = goods_replay(spark, base, stage=stage, **kw)
    return rp.results.select("_seq", "_op", F.col("_out_key").alias("out_id"), "outcome")


def goods_change_quarantine(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Rejected calls with their reason, written to their own folder."""
    run = new_run_dir(spark, "goods_change_quarantine")
    rp = goods_replay(spark, base, stage=staged(spark, run), **kw)
    write_table(rp.quarantine(), f"{run}/quarantine")
    cols = list(table(spark, base, "goods_changes").columns) + ["reason"]
    return spark.read.parquet(f"{run}/quarantine").select(*cols)


def goods_last_key(spark: SparkSession, base: str, *, last_key: int | None = None) -> DataFrame:
    """The sequence value reached after the log: the start plus one per keyless insert."""
    g = table(spark, base, "goods")
    c = table(spark, base, "goods_changes")
    if last_key is not None:
        start = F.lit(int(last_key)).cast("long")
    else:
        start = F.coalesce(g.select(F.max("id")).scalar(), F.lit(0).cast("long"))
    keyless = c.filter((F.col("_op") == 0) & F.col("id").isNull())
    n = keyless.agg(F.count_distinct("_seq").alias("n"))
    return n.select((start + F.col("n")).cast("long").alias("last_key"))


def goods_key_assignment(spark: SparkSession, base: str, *, last_key: int | None = None) -> DataFrame:
    """Consecutive keys for the keyless insert calls, in call order, from LAST_KEY+1."""
    g = table(spark, base, "goods")
    c = table(spark, base, "goods_changes")
    start = last_key if last_key is not None else (g.agg(F.max("id")).first()[0] or 0)
    keyless = c.filter((F.col("_op") == 0) & F.col("id").isNull()).select("_seq")
    out = assign_sequence_keys(keyless, "id", int(start), ["_seq"])
    return out.rows.dropDuplicates(["_seq"]).select("_seq", "id")


def goods_outbox(spark: SparkSession, base: str, *, outbox: str | None = None, **kw) -> DataFrame:
    """One outbound message per accepted local call of op 0 to 2, appended once per batch.

    ``outbox`` is the feed's folder (default: a fixed one under the shared work
    root).  The messages name the batch by their content: the same replay again
    sends nothing and returns the messages already there, while another first key,
    log or goods table that changes any message makes a new batch.
    """
    run = new_run_dir(spark, "goods_outbox")
    rp = goods_replay(spark, base, stage=staged(spark, run), **kw)
    sent = append_batch(outbox_feed(rp.results, "goods"), outbox or fixed_dir(spark, "outbox", "goods"))
    return spark.read.parquet(sent).select("table_name", "_seq", "_op", "out_id")


def goods_delta_images(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Full-row images, as op 3, of every key the replay changed, with its last change."""
    stage = staged(spark, new_run_dir(spark, "goods_delta_images"))
    rp = goods_replay(spark, base, stage=stage, **kw)
    last = (
        rp.results.filter(F.col("outcome").isin(*EFFECTIVE))
        .groupBy(F.col("_out_key").alias("id"))
        .agg(F.max("_seq").alias("last_seq"))
    )
    return rp.table.join(last, "id", "inner").select(
        F.lit(3).cast("int").alias("_op"), "last_seq", *GOODS_COLS
    )


def goods_version_history(spark: SparkSession, base: str, **kw) -> DataFrame:
    """The key's row right after each call that changed it."""
    stage = staged(spark, new_run_dir(spark, "goods_version_history"))
    rp = goods_replay(spark, base, stage=stage, **kw)
    return rp.versions().select("_seq", *GOODS_COLS)


def snapshot_diff(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Per key of the replayed table: added, changed or unchanged, and newly deleted."""
    before = table(spark, base, "goods")
    stage = staged(spark, new_run_dir(spark, "snapshot_diff"))
    rp = goods_replay(spark, base, stage=stage, target=before, **kw)
    old = before.select(*[F.col(c).alias(f"o_{c}") for c in GOODS_COLS])
    j = rp.table.join(old, F.col("id") == F.col("o_id"), "left")
    same = F.lit(True)
    for c in GOODS_COLS[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"o_{c}"))
    change = F.when(F.col("o_id").isNull(), "added").when(same, "unchanged").otherwise("changed")
    deleted_now = F.coalesce(has_bit(F.col("state"), 0), F.lit(False)) & ~F.coalesce(
        has_bit(F.col("o_state"), 0), F.lit(False)
    )
    return j.select("id", change.alias("change"), deleted_now.alias("deleted_now"))


def goods_snapshot_publish(spark: SparkSession, base: str, *, root: str | None = None, **kw) -> DataFrame:
    """Publish the replayed table as the new current snapshot of goods.

    ``root`` is where readers find the table (see ``current_snapshot``); by default
    a fixed folder under the shared work root.  It must not overlap the source.
    """
    root = root or fixed_dir(spark, "tables", "goods")
    refuse_same_path(root, table_path(base, "goods"))
    rp = goods_replay(spark, base, stage=staged(spark, new_run_dir(spark, "goods_snapshot_publish")), **kw)
    snap = publish_snapshot(spark, rp.table, root, source=table_path(base, "goods"), last_key=rp.last_key)
    return table_view(spark.read.parquet(snap.data).select(*GOODS_COLS), "goods_current")


def daily_chunk(day: str = "_day", seq: str = "_seq", width: int = 1 << 16) -> Column:
    """Pieces of the (day, _seq) order: a day's calls in ``_seq`` ranges of ``width``."""
    return F.struct(F.col(day).alias("d"), F.floor(F.col(seq) / F.lit(width)).alias("s"))


def daily_batch_replay(spark: SparkSession, base: str, *, last_key: int | None = None, **kw) -> DataFrame:
    """Replay goods_changes day by day onto goods and return the table after the last day.

    See :func:`daily_replay_into` for how the days and their snapshots are written.
    """
    run = new_run_dir(spark, "daily_batch_replay")
    return daily_replay_into(spark, base, run, last_key=last_key, **kw)


def daily_replay_into(spark: SparkSession, base: str, run: str, *, last_key: int | None = None, **kw) -> DataFrame:
    """Replay the log one arrival day at a time, each day onto the previous day's table.

    Applying the days one after another is the same fold as one replay ordered
    by (day, _seq), with the key numbering carried across days; so the whole
    year is computed in one distributed pass instead of a job per day.  Each
    day's snapshot is stored as the end-of-day rows of the keys that day
    changed (``days/_day=<date>/``, one partitioned write for all days); the
    snapshot of day D is the source table overlaid with the days up to D (see
    :func:`daily_snapshot`).  ``days_index`` records, per day with calls, the
    sequence value reached after it.  The last day is also written whole, with
    its sequence value, as the current snapshot.
    """
    source = table_path(base, "goods")
    g = table(spark, base, "goods")
    log = table(spark, base, "goods_changes").withColumn("_day", F.to_date("arrived"))
    start = last_key if last_key is not None else (g.agg(F.max("id")).first()[0] or 0)
    span = log.agg(F.min("_seq").alias("lo"), F.max("_seq").alias("hi")).first()
    width = max(1 << 16, -(-((span["hi"] or 0) - (span["lo"] or 0) + 1) // (1 << 16)))
    rp = apply_changes(
        g,
        log,
        goods_spec(spark, base),
        _ctx(**kw),
        last_key=int(start),
        order=("_day", "_seq"),
        call_cols=("_seq",),
        reject=desk_op3(),
        chunk=daily_chunk(width=width),
        stage=staged(spark, run),
    )
    day_rows = rp.period_end_rows("_day").select("_day", *GOODS_COLS)
    # Range-partitioning by day first gives each day's folder a few files instead of
    # one per task, while a large day still spreads over several tasks.
    write_table(day_rows.repartitionByRange("_day", "id"), f"{run}/days", source=source, partition_by=["_day"])
    keyless = distinct_calls(log.filter((F.col("_op") == 0) & F.col("id").isNull()))
    per_day = log.select("_day").distinct().join(
        keyless.groupBy("_day").agg(F.count(F.lit(1)).alias("_n")), "_day", "left"
    )
    after = F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(
        Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    write_table(
        per_day.select(F.col("_day").alias("day"), (F.lit(int(start)) + after).cast("long").alias("last_key")),
        f"{run}/days_index",
    )
    snap = write_snapshot(spark, rp.table, f"{run}/goods", source=source, last_key=rp.last_key)
    return spark.read.parquet(snap.data).select(*GOODS_COLS)


def daily_snapshot(spark: SparkSession, run: str, base: str, day: _dt.date) -> DataFrame:
    """The goods table as it stood after ``day`` in a daily replay written under ``run``."""
    days = spark.read.parquet(f"{run}/days").filter(F.col("_day") <= F.lit(day))
    before = table(spark, base, "goods").select(F.lit(None).cast("date").alias("_day"), *GOODS_COLS)
    both = before.unionByName(days.select("_day", *GOODS_COLS))
    row = F.struct(*[F.col(c) for c in GOODS_COLS])
    # The source row ranks below every day's row of the same key.
    rank = F.coalesce(F.unix_date(F.col("_day")).cast("long"), F.lit(-(1 << 40)))
    latest = both.groupBy("id").agg(F.max_by(row, rank).alias("r"))
    return latest.select(*[F.col("r")[c].alias(c) for c in GOODS_COLS])


# ---------------------------------------------------------- single-code calls
def goods_audited_insert(spark: SparkSession, base: str, *, last_key=None, **kw) -> DataFrame:
    """Op 0 calls only: generated keys, initial state and stamps; existing keys refused."""
    c = table(spark, base, "goods_changes").filter(F.col("_op") == 0).drop("_op")
    stage = staged(spark, new_run_dir(spark, "goods_audited_insert"))
    rp = audited_insert(table(spark, base, "goods"), c, goods_spec(spark, base), _ctx(**kw), last_key=last_key, stage=stage)
    return rp.table.select(*GOODS_COLS)


def goods_patch(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Op 1 calls only, as partial updates in which NULL keeps the stored value."""
    c = table(spark, base, "goods_changes").filter(F.col("_op") == 1).drop("_op")
    rp = patch_rows(table(spark, base, "goods"), c, goods_spec(spark, base), _ctx(**kw))
    return rp.table.select(*GOODS_COLS)


def goods_soft_delete(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Op 2 calls only: set the deleted bit and stamp; rows are kept."""
    c = table(spark, base, "goods_changes").filter(F.col("_op") == 2).drop("_op")
    rp = soft_delete(table(spark, base, "goods"), c, goods_spec(spark, base), _ctx(**kw))
    return rp.table.select(*GOODS_COLS)


def goods_exchange_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Op 3 images of inbound_feed with a key: the latest per key replaces or adds the row."""
    f = table(spark, base, "inbound_feed").filter((F.col("_op") == 3) & F.col("id").isNotNull()).drop("_op")
    rp = exchange_upsert(table(spark, base, "goods"), f, goods_spec(spark, base))
    return rp.table.select(*GOODS_COLS)


def shop_image_replication(spark: SparkSession, base: str) -> DataFrame:
    """Every inbound row as a full image, whatever its code; keyless rows are refused."""
    f = table(spark, base, "inbound_feed").drop("_op")
    rp = exchange_upsert(table(spark, base, "goods"), f, goods_spec(spark, base))
    return rp.table.select(*GOODS_COLS)


def goods_masked_write(spark: SparkSession, base: str) -> DataFrame:
    """Combined-call inserts and updates writing only their flagged columns, unstamped."""
    c = distinct_calls(table(spark, base, "goods_changes"))
    return masked_write(table(spark, base, "goods"), c, goods_spec(spark, base)).select(*GOODS_COLS)


def desk_edit_apply(spark: SparkSession, base: str, *, last_key=None, **kw) -> DataFrame:
    """Users' edits (channel desk): editable columns only, audit columns hidden, ops 0-2."""
    c = table(spark, base, "goods_changes").filter(F.col("channel") == "desk")
    stage = staged(spark, new_run_dir(spark, "desk_edit_apply"))
    rp = edit(table(spark, base, "goods"), c, goods_spec(spark, base), _ctx(**kw), last_key=last_key, stage=stage)
    return rp.table.select(*GOODS_COLS)


# ------------------------------------------------------------- inbound feed
def inbound_replay(
    spark: SparkSession, base: str, *, last_key=None, check: bool = False, feed=None, target=None, stage=None, **kw
) -> Replay:
    """The shops' feed applied with each row's own code; ops 0-2 get the receiver's stamps."""
    t = target if target is not None else table(spark, base, "goods")
    f = feed if feed is not None else table(spark, base, "inbound_feed", check=check)
    return apply_changes(t, f, goods_spec(spark, base), _ctx(**kw), last_key=last_key, stage=stage)


def inbound_feed_receive(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Receive the feed: quarantine rejected rows and publish the new goods snapshot."""
    run = new_run_dir(spark, "inbound_feed_receive")
    rp = inbound_replay(spark, base, check=True, stage=staged(spark, run), **kw)
    write_table(rp.quarantine(), f"{run}/quarantine")
    snap = write_snapshot(spark, rp.table, f"{run}/goods", source=table_path(base, "goods"), last_key=rp.last_key)
    return spark.read.parquet(snap.data).select(*GOODS_COLS)


def inbound_quarantine(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Inbound rows the receive job rejects, with the reason, to send back to the shop."""
    stage = staged(spark, new_run_dir(spark, "inbound_quarantine"))
    rp = inbound_replay(spark, base, stage=stage, **kw)
    cols = list(table(spark, base, "inbound_feed").columns) + ["reason"]
    return rp.quarantine().select(*cols)


def inbound_acknowledgements(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Per inbound row: what the receive job did with it."""
    stage = staged(spark, new_run_dir(spark, "inbound_acknowledgements"))
    rp = inbound_replay(spark, base, stage=stage, **kw)
    return rp.results.select("shop_id", "batch_no", "_seq", F.col("_out_key").alias("out_id"), "outcome")


# ------------------------------------------------------------ exchange cycle
MERGED_ORDER = ("_ts", "_src", "_seq")
MERGED_CALL = ("_src", "_seq")


def merged_log(spark: SparkSession, base: str, feed: DataFrame | None = None, changes: DataFrame | None = None) -> DataFrame:
    """Inbound images and local calls in one order: by time, inbound first, then _seq."""
    f = feed if feed is not None else table(spark, base, "inbound_feed")
    c = changes if changes is not None else table(spark, base, "goods_changes")
    fi = f.select(
        F.lit(0).alias("_src"), "_seq", "_op", *GOODS_COLS, "shop_id", F.lit(None).cast("string").alias("channel"),
        F.col("sent_at").alias("_ts"),
    )
    ci = c.select(
        F.lit(1).alias("_src"), "_seq", "_op", *GOODS_COLS, "shop_id", "channel", F.col("arrived").alias("_ts"),
    )
    return fi.unionByName(ci)


def exchange_replay(
    spark: SparkSession, base: str, *, stage, last_key=None, log: DataFrame | None = None, target=None, piece: str | None = None, **kw
) -> Replay:
    """Inbound images and local calls replayed as one log in merged time order, as lazy outputs.

    The results keep the number of each call's piece of that order in the column ``piece``, if named.
    """
    t = target if target is not None else table(spark, base, "goods")
    m = log if log is not None else merged_log(spark, base)
    calls = cut_in_order(m, MERGED_ORDER, stage)
    return apply_changes(
        t,
        calls.withColumn(piece, F.col("_chunk")) if piece else calls,
        goods_spec(spark, base),
        _ctx(**kw),
        last_key=last_key,
        order=MERGED_ORDER,
        call_cols=MERGED_CALL,
        reject=F.when(F.col("_src") == 1, desk_op3()),
        chunk=F.col("_chunk"),
        stage=stage,
        stored=True,
    )


def exchange_cycle(spark: SparkSession, base: str, *, outbox: str | None = None, **kw) -> DataFrame:
    """One full exchange cycle: merged replay, quarantine, outbox and a new snapshot.

    Messages go to the feed folder ``outbox`` once per batch, as in :func:`goods_outbox`.
    """
    run = new_run_dir(spark, "exchange_cycle")
    rp = exchange_replay(spark, base, stage=staged(spark, run), **kw)
    write_table(rp.results, f"{run}/results")
    res = spark.read.parquet(f"{run}/results")
    write_table(
        res.filter(~F.col("outcome").isin(*ACCEPTED)).withColumnRenamed("outcome", "reason").drop("_out_key"),
        f"{run}/quarantine",
        partition_by=["_src"],
    )
    messages = outbox_feed(res.filter(F.col("_src") == 1), "goods")
    append_batch(messages, outbox or fixed_dir(spark, "outbox", "exchange"))
    snap = write_snapshot(spark, rp.table, f"{run}/goods", source=table_path(base, "goods"), last_key=rp.last_key)
    return spark.read.parquet(snap.data).select(*GOODS_COLS)


# ------------------------------------------------------------------ reading
def goods_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Key values of goods that are NULL or held by more than one row (Parquet enforces no key)."""
    return key_violations(table(spark, base, "goods"), goods_spec(spark, base))


def goods_view(spark: SparkSession, base: str) -> DataFrame:
    """The whole table, soft-deleted rows included, as the named view ``goods_view``."""
    return table_view(table(spark, base, "goods"), "goods_view")


def not_deleted(state: Column) -> Column:
    """True unless the deleted bit is set; a NULL mask counts as not deleted."""
    return state.isNull() | ~has_bit(state, 0)


def live_goods(spark: SparkSession, base: str) -> DataFrame:
    """Goods that are not soft-deleted (a NULL state counts as live)."""
    return table(spark, base, "goods").filter(not_deleted(F.col("state")))


def soft_deleted_goods(spark: SparkSession, base: str) -> DataFrame:
    """Goods marked deleted but still stored, with who marked them and when."""
    g = table(spark, base, "goods")
    return g.filter(has_bit(F.col("state"), 0)).select("id", "name", "state", "moddt", "moduser")


def purge_soft_deleted(spark: SparkSession, base: str, *, cutoff: _dt.datetime | None = None) -> DataFrame:
    """Remove goods soft-deleted before the cutoff; the removed keys go to a purge list."""
    cutoff = cutoff or params.CUTOFF
    run = new_run_dir(spark, "purge_soft_deleted")
    g = table(spark, base, "goods")
    gone = has_bit(F.col("state"), 0) & F.col("moddt").isNotNull() & (F.col("moddt") < typed_lit(cutoff, "timestamp_ntz"))
    gone = F.coalesce(gone, F.lit(False))
    append_batch(g.filter(gone).select("id", "moddt"), f"{run}/purge_list", "1")
    kept = g.filter(~gone)
    snap = write_snapshot(spark, kept, f"{run}/goods", source=table_path(base, "goods"))
    return spark.read.parquet(snap.data).select(*GOODS_COLS)


# ------------------------------------------------------ per-call column rules
def _valid_calls(spark: SparkSession, base: str) -> DataFrame:
    return distinct_calls(table(spark, base, "goods_changes").filter(F.col("_op").isin(0, 1, 2, 3)))


def change_time_stamp(spark: SparkSession, base: str, *, now=None) -> DataFrame:
    """The modification time each valid call writes."""
    ctx = _ctx(now=now)
    c = _valid_calls(spark, base)
    return c.select("_seq", "_op", stamp_time(F.col("_op"), F.col("moddt"), ctx, c.schema["moddt"].dataType).alias("moddt"))


def change_login_stamp(spark: SparkSession, base: str, *, login=None) -> DataFrame:
    """The login each call of op 0, 1 or 3 writes into ``log_user``.

    Ops 0 and 1 write the session login when the column is a login column
    (domain DUSERNAME); otherwise, and for op 3, the call's own value.
    """
    ctx = _ctx(login=login)
    sp = spec(spark, base, "goods")
    c = _valid_calls(spark, base).filter(F.col("_op").isin(0, 1, 3))
    own = F.col("log_user")
    value = stamp_login(F.col("_op"), own, ctx) if "log_user" in sp.login_cols else own
    return c.select("_seq", "_op", value.alias("log_user"))


def change_author_stamp(spark: SparkSession, base: str, *, author=None) -> DataFrame:
    """The version author each valid call writes."""
    ctx = _ctx(author=author)
    c = _valid_calls(spark, base)
    return c.select("_seq", "_op", stamp_author(F.col("_op"), F.col("moduser"), ctx, c.schema["moduser"].dataType).alias("moduser"))


def _stored_lookup(spark: SparkSession, base: str, calls: DataFrame, cols, how: str) -> DataFrame:
    """Calls joined with the stored values of their key (hot keys from a broadcast)."""
    g = table(spark, base, "goods").select("id", *[F.col(c).alias(f"s_{c}") for c in cols])
    return lookup_join(calls, g, ["id"], how)


def patch_fallback_values(spark: SparkSession, base: str) -> DataFrame:
    """Per patch call on a stored good: each value it would write, alone against the store."""
    cols = ["name", "unit", "price", "qty", "state"]
    c = distinct_calls(table(spark, base, "goods_changes").filter(F.col("_op") == 1))
    j = _stored_lookup(spark, base, c, cols, "inner")
    return j.select("_seq", "id", *[F.coalesce(F.col(x), F.col(f"s_{x}")).alias(x) for x in cols])


def state_bit_update(spark: SparkSession, base: str) -> DataFrame:
    """The state mask each valid call writes, taken alone against the stored row.

    Ops 0 and 3 need no stored row; ops 1 and 2 appear only for stored keys.
    """
    sp = goods_spec(spark, base)
    c = _valid_calls(spark, base)
    g = table(spark, base, "goods").select("id", F.col("state").alias("s_state"))
    stored = lookup_join(c.filter(F.col("_op").isin(1, 2)), g, ["id"], "inner")
    j = stored.unionByName(c.filter(F.col("_op").isin(0, 3)), allowMissingColumns=True)
    return update_state_bits(j, sp, stored="s_state").select("_seq", "_op", "state")
