"""Ordered replay of audited change calls onto a keyed table, a set at a time.

Each call carries an operation code: 0 insert, 1 patch (NULL keeps the stored
value), 2 soft delete, 3 replication upsert of a full row image.  Replaying the
calls one by one, in order, is a fold per key.  Because no call ever removes a
row, the fold has a closed form made only of per-key ``max`` / ``min``
aggregates, which Spark computes with map-side partial aggregation, so a key
that receives a third of all calls is combined before the shuffle:

* the *anchor* of a key is its last op 3 image, else its stored row, else its
  first op 0 insert;
* each payload column takes the last non-NULL op 1 value after the anchor,
  else the anchor's value;
* ``state`` takes the same, then gains the deleted bit if an op 2 follows the
  value's call, and loses the synced bit if any local call (0-2) took effect;
* the time, author and login stamps come from the batch's audit context if a
  local call (for the login: op 0 or 1) took effect, else from the anchor.

Per-call outcomes need to know whether the key existed just before each call.
Existence only ever turns on, so it is "stored, or the first creating call
(op 0 or 3) came earlier": a running minimum, computed by the chunked scan in
:mod:`changeflow.operators.scan`.

Only touched target rows take part; untouched rows pass through an anti join.
Adaptive execution broadcasts the per-key summary when its measured size is
under the broadcast threshold and falls back to a sort-merge join beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bits import clear_bit_when, set_bit
from ..functions.stamps import typed_lit
from ..spec import AuditContext, TableSpec
from .keys import DEFAULT_MAX_BUCKETS, assign_sequence_keys, assign_uuid_keys
from .ordering import as_long, position
from .scan import RunningAgg, running_aggregates

VALID_OPS = (0, 1, 2, 3)
EFFECTIVE = ("inserted", "patched", "soft_deleted", "replaced")
ACCEPTED = EFFECTIVE + ("no_match",)
REJECTED = ("invalid_op", "invalid_key", "null_key", "duplicate_key")
DEFAULT_CHUNK_WIDTH = 1 << 16

KEY = "_k"  # the effective key of a call: supplied or generated
POS = "_pos"
CHUNK = "_chunk"


def _lit_typed(value, dtype) -> Column:
    return typed_lit(value, dtype)


def align_calls(calls: DataFrame, target: DataFrame) -> DataFrame:
    """Give the call frame every target column, typed as in the target.

    Columns the calls lack become typed NULLs; extra columns pass through.
    """
    tsch = target.schema
    out = []
    for f in tsch.fields:
        if f.name in calls.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [F.col(c) for c in calls.columns if c not in tsch.fieldNames()]
    return calls.select(*extra, *out)


@dataclass
class Replay:
    """Lazy outputs of one replay: the new table and the per-call results."""

    table: DataFrame
    results: DataFrame
    last_key: int | None
    calls: DataFrame = field(repr=False)
    spec: TableSpec = field(repr=False)
    ctx: AuditContext = field(repr=False)
    target: DataFrame = field(repr=False)
    order: tuple = ("_seq",)
    call_cols: tuple = ("_seq",)
    touched_keys: DataFrame | None = field(default=None, repr=False)

    def quarantine(self) -> DataFrame:
        """Rejected calls with the reason, all their original columns unchanged."""
        r = self.results.filter(F.col("outcome").isin(*REJECTED))
        return r.withColumnRenamed("outcome", "reason").drop("_out_key")

    def raise_on_reject(self, sample: int = 5) -> "Replay":
        """Fail, before anything is written, if any call was rejected.

        Runs one job over the per-call results; a few rejected calls are named in
        the error.  Returns the replay unchanged when every call was accepted.
        """
        bad = self.results.filter(F.col("outcome").isin(*REJECTED))
        rows = bad.select(*self.call_cols, "outcome").limit(sample).collect()
        if rows:
            shown = ", ".join(f"{tuple(r)[:-1]}: {r['outcome']}" for r in rows)
            raise ValueError(f"rejected calls in the batch, for example {shown}")
        return self

    def versions(self) -> DataFrame:
        """The row of the key right after each call that changed it."""
        return _versions(self)

    def period_end_rows(self, period: str) -> DataFrame:
        """The row of each key at the end of every period in which it had calls."""
        return _period_end_rows(self, period)


def _row_struct(cols: Sequence[str]) -> Column:
    return F.struct(F.col(POS).alias("p"), *[F.col(c) for c in cols])


def _fold_aggregates(spec: TableSpec, row_cols: Sequence[str]) -> list[RunningAgg]:
    """The per-key aggregates whose values determine a key's row after a replay."""
    op = F.col("_op")
    aggs = [
        RunningAgg("_l3", "max", F.when(op == 3, _row_struct(row_cols))),
        RunningAgg("_f0", "min", F.when(op == 0, _row_struct(row_cols))),
        RunningAgg("_m1", "max", F.when(op == 1, F.col(POS))),
        RunningAgg("_m2", "max", F.when(op == 2, F.col(POS))),
    ]
    for c in spec.payload_cols + [spec.state_col]:
        aggs.append(
            RunningAgg(f"_p1_{c}", "max", F.when((op == 1) & F.col(c).isNotNull(), _row_struct([c])))
        )
    return aggs


def _fold_per_key(calls: DataFrame, spec: TableSpec, row_cols: Sequence[str], ops: Sequence[int]) -> DataFrame:
    """One row per key with the fold aggregates; those of codes that are not in ``ops`` are constant NULLs."""
    aggs = _fold_aggregates(spec, row_cols)
    source = {"_l3": 3, "_f0": 0, "_m2": 2}  # the rest come from patches
    used = [a for a in aggs if source.get(a.name, 1) in ops]
    types = calls.select(*[a.expr.alias(a.name) for a in aggs]).schema
    per_key = calls.groupBy(KEY).agg(*[a.fn(a.expr).alias(a.name) for a in used])
    return per_key.withColumns({a.name: F.lit(None).cast(types[a.name].dataType) for a in aggs if a not in used})


def _with_anchor(df: DataFrame) -> DataFrame:
    """Add the anchor of each key: its kind (3 image, -1 stored row, 0 first insert,
    NULL when the key holds no row) and, for kinds 3 and 0, its position.

    Computed once in their own projection, so the per-column rules below refer
    to two columns instead of repeating the case analysis.
    """
    l3, f0 = F.col("_l3"), F.col("_f0")
    exists = F.col("_s_exists").isNotNull()
    kind = F.when(l3.isNotNull(), F.lit(3)).when(exists, F.lit(-1)).when(f0.isNotNull(), F.lit(0))
    df = df.select("*", kind.alias("_kind"))
    k = F.col("_kind")
    return df.select("*", F.when(k == 3, l3["p"]).when(k == 0, f0["p"]).alias("_apos"))


def _finalize(spec: TableSpec, tsch, ctx: AuditContext) -> tuple[Column, dict[str, Column]]:
    """Row values from the fold aggregates, the anchor columns of :func:`_with_anchor`
    and the stored row (``_s_*`` columns).

    Returns the anchor kind (NULL when the key holds no row) and one expression
    per target column except the key.
    """
    l3, f0 = F.col("_l3"), F.col("_f0")
    kind, a_pos = F.col("_kind"), F.col("_apos")

    def after(p: Column) -> Column:
        return p.isNotNull() & ((kind == -1) | (p > a_pos))

    def anchor(c: str) -> Column:
        return F.when(kind == 3, l3[c]).when(kind == -1, F.col(f"_s_{c}")).otherwise(f0[c])

    local = (kind == 0) | after(F.col("_m1")) | after(F.col("_m2"))
    login_local = (kind == 0) | after(F.col("_m1"))
    out: dict[str, Column] = {}
    for c in spec.payload_cols:
        p1 = F.col(f"_p1_{c}")
        out[c] = F.when(after(p1["p"]), p1[c]).otherwise(anchor(c))
    st = spec.state_col
    sdt = tsch[st].dataType
    p1s = F.col(f"_p1_{st}")
    anchor_state = F.when(kind == 0, F.coalesce(f0[st], _lit_typed(0, sdt))).otherwise(anchor(st))
    from_p1 = after(p1s["p"])
    v = F.when(from_p1, p1s[st]).otherwise(anchor_state)
    p_v = F.when(from_p1, p1s["p"]).otherwise(a_pos)
    m2 = F.col("_m2")
    del_after = m2.isNotNull() & (((kind == -1) & p_v.isNull()) | (m2 > p_v))
    v = set_bit(v, spec.deleted_bit, del_after, sdt)
    out[st] = clear_bit_when(v, spec.synced_bit, local, sdt)
    md = spec.moddt_col
    out[md] = F.when(local, _lit_typed(ctx.now, tsch[md].dataType)).otherwise(anchor(md))
    for c in spec.login_cols:
        out[c] = F.when(login_local, _lit_typed(ctx.login, tsch[c].dataType)).otherwise(anchor(c))
    if spec.has_author:
        a = spec.author_col
        out[a] = F.when(local, _lit_typed(ctx.author, tsch[a].dataType)).otherwise(anchor(a))
    return kind, out


def _stored(target: DataFrame, key: str, row_cols: Sequence[str]) -> DataFrame:
    return target.select(
        F.col(key).alias(KEY),
        *[F.col(c).alias(f"_s_{c}") for c in row_cols],
        F.lit(True).alias("_s_exists"),
    )


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    ctx: AuditContext,
    *,
    last_key: int | None = None,
    namespace: str | None = None,
    order: Sequence[str] = ("_seq",),
    call_cols: Sequence[str] | None = None,
    allowed_ops: Sequence[int] = VALID_OPS,
    reject: Column | None = None,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    max_buckets: int = DEFAULT_MAX_BUCKETS,
    chunk: Column | None = None,
    stage=None,
    stored: bool = False,
    on_error: str = "quarantine",
) -> Replay:
    """Replay ``changes`` onto ``target`` in ``order`` and return the lazy outputs.

    ``changes`` holds ``_op``, the ordering columns and any of the target's
    columns (absent ones count as NULL).  ``call_cols`` identify a call; rows
    that share them are repeated deliveries and count once (default: the
    ordering columns).  ``reject`` is an optional column giving a rejection
    reason decided by the caller (for example a malformed key), checked after
    the operation code.  Keyless inserts get sequence keys from ``last_key + 1``
    (default: the largest stored key) or, for a UUID key, keys hashed from
    ``namespace`` and the call.

    Calls with a code outside ``allowed_ops`` are rejected, and the plan holds only
    what the allowed codes need.  Without inserts no largest key is looked up, so
    the replay's ``last_key`` is the one given.

    ``chunk`` cuts each key's history into ordered pieces for the running scans
    and for key numbering; it must never decrease along ``order``.  By default
    it is the first ordering column in steps of ``chunk_width``; a log in time
    order is better cut by :func:`changeflow.operators.ordering.cut_in_order`.

    ``stage`` optionally materialises the classified, keyed calls (for example
    by writing them to a run folder and reading them back) so that the table,
    the results and the versions all start from them instead of each repeating
    the scan, the classification and the key numbering.  With ``stored``, the
    calls come straight from written files, and only those that get a sequence
    key are staged, before and after numbering; the others are read where they are.

    ``on_error="quarantine"`` (the default) sets rejected calls aside in the
    results; ``"raise"`` fails at once if any call is rejected, so a caller
    writes nothing from a batch with errors.
    """
    if on_error not in ("quarantine", "raise"):
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    spec.require_audited()
    key = spec.key
    order = tuple(order)
    call_cols = tuple(call_cols or order)
    tsch = target.schema
    row_cols = [c for c in target.columns if c != key]
    call_fields = [c for c in changes.columns if c != CHUNK]
    calls = align_calls(changes, target)
    op = F.col("_op")
    reason = F.when(op.isNull() | ~op.isin(*allowed_ops), F.lit("invalid_op"))
    if reject is not None:
        reason = reason.when(reject.isNotNull(), reject)
    reason = reason.when((op == 3) & F.col(key).isNull(), F.lit("null_key"))
    calls = calls.withColumn("_reason", reason).withColumn(POS, position(order))
    if chunk is None:
        chunk = (as_long(calls, order[0]) / F.lit(chunk_width)).cast("long")
    calls = calls.withColumn(CHUNK, chunk)

    pre = calls.filter(F.col("_reason").isNotNull() | (op.isin(1, 2) & F.col(key).isNull()))
    pre = pre.dropDuplicates(list(call_cols)).select(
        *call_fields,
        F.col(key).alias("_out_key"),
        F.coalesce(F.col("_reason"), F.lit("no_match")).alias("outcome"),
    )
    live = calls.filter(F.col("_reason").isNull())
    keyless = live.filter((op == 0) & F.col(key).isNull())
    keyed = live.filter(F.col(key).isNotNull()).withColumn(KEY, F.col(key))
    new_last = last_key
    if 0 not in allowed_ops:
        gen = None
    elif spec.key_kind == "uuid":
        if namespace is None:
            raise ValueError("a UUID key needs a namespace for generated keys")
        gen = assign_uuid_keys(keyless, KEY, namespace, call_cols[-1])
    else:
        if last_key is None:
            last_key = target.agg(F.max(F.col(key))).first()[0] or 0
        if stage is not None and stored:
            keyless = stage(keyless)  # numbering goes over them several times
        numbered = assign_sequence_keys(
            keyless, KEY, int(last_key), order, max_buckets, bucket=None if chunk is None else F.col(CHUNK)
        )
        gen, new_last = numbered.rows, numbered.last_key
        if stage is not None and stored:
            gen, stage = stage(gen), None
    valid = keyed if gen is None else keyed.unionByName(gen.select(*keyed.columns))
    if stage is not None:
        valid = stage(valid)

    per_key = _fold_per_key(valid, spec, row_cols, allowed_ops)
    keys_only = per_key.select(KEY)
    stored = _stored(target, key, row_cols)
    touched = stored.join(keys_only, KEY, "left_semi")
    untouched = target.join(keys_only.withColumnRenamed(KEY, key), key, "left_anti")
    merged = _with_anchor(touched.join(per_key, KEY, "full_outer"))
    kind, vals = _finalize(spec, tsch, ctx)
    new_rows = merged.filter(kind.isNotNull()).select(
        *[
            (F.col(KEY) if c == key else vals.get(c, F.col(f"_s_{c}"))).cast(tsch[c].dataType).alias(c)
            for c in target.columns
        ]
    )
    table = untouched.unionByName(new_rows)

    creating = RunningAgg("_fc", "min", F.when(op.isin(0, 3), F.col(POS)))
    stored_keys = touched.select(KEY, F.lit(True).alias("_s_exists"))
    scanned = running_aggregates(
        valid, [KEY], [POS], CHUNK, [creating], dedupe_on=call_cols, per_key=stored_keys
    )
    scored = scanned.select(*call_fields, F.col(KEY).alias("_out_key"), _outcome().alias("outcome"))
    results = scored.unionByName(pre)
    replay = Replay(
        table=table,
        results=results,
        last_key=new_last,
        calls=valid,
        spec=spec,
        ctx=ctx,
        target=target,
        order=order,
        call_cols=call_cols,
        touched_keys=stored_keys,
    )
    return replay.raise_on_reject() if on_error == "raise" else replay


def _outcome() -> Column:
    """Outcome of a live call from the running minimum ``_fc`` of creating calls."""
    op = F.col("_op")
    existed = F.col("_s_exists").isNotNull() | (F.col("_fc") < F.col(POS))
    return (
        F.when(op == 0, F.when(existed, "duplicate_key").otherwise("inserted"))
        .when(op == 3, F.when(existed, "replaced").otherwise("inserted"))
        .when(op == 1, F.when(existed, "patched").otherwise("no_match"))
        .otherwise(F.when(existed, "soft_deleted").otherwise("no_match"))
    )


def _versions(rp: Replay) -> DataFrame:
    """Row images right after each effective call, by a running fold per key."""
    spec, target = rp.spec, rp.target
    key = spec.key
    tsch = target.schema
    row_cols = [c for c in target.columns if c != key]
    op = F.col("_op")
    aggs = _fold_aggregates(spec, row_cols)
    aggs.append(RunningAgg("_fc", "min", F.when(op.isin(0, 3), F.col(POS))))
    stored = _stored(target, key, row_cols).join(rp.touched_keys.select(KEY), KEY, "left_semi")
    scanned = running_aggregates(
        rp.calls, [KEY], [POS], CHUNK, aggs, dedupe_on=rp.call_cols, per_key=stored
    )
    scanned = _with_anchor(scanned.filter(_outcome().isin(*EFFECTIVE)))
    kind, vals = _finalize(spec, tsch, rp.ctx)
    ids = list(dict.fromkeys([*rp.call_cols, *rp.order]))
    return scanned.select(
        *[F.col(c) for c in ids],
        *[
            (F.col(KEY) if c == key else vals.get(c, F.col(f"_s_{c}"))).cast(tsch[c].dataType).alias(c)
            for c in target.columns
        ],
    )


LOCAL_OUTCOMES = ("inserted", "patched", "soft_deleted", "no_match")


def invalid_operations(changes: DataFrame, allowed: Sequence[int] = VALID_OPS, op: str = "_op") -> DataFrame:
    """The calls whose operation code is NULL or not one of ``allowed``.

    A NULL code fails every comparison, so it is tested on its own: ``NOT IN``
    alone would let it through.
    """
    c = F.col(op)
    return changes.filter(c.isNull() | ~c.isin(*allowed))


def outbox_feed(results: DataFrame, table_name: str, key_alias: str = "out_id") -> DataFrame:
    """Outbound messages: one per local call (op 0-2) that was applied or matched nothing.

    Images (op 3) came from another site and are never echoed; rejected calls
    changed nothing and are not sent either.
    """
    op, o = F.col("_op"), F.col("outcome")
    return results.filter(op.isin(0, 1, 2) & o.isin(*LOCAL_OUTCOMES)).select(
        F.lit(table_name).alias("table_name"), "_seq", "_op", F.col("_out_key").alias(key_alias)
    )


def _period_end_rows(rp: Replay, period: str) -> DataFrame:
    """Rows at the end of each period (a call column that never decreases along the order).

    The fold aggregates are taken per key and period (combined map-side, so a
    hot key costs one row per period), then accumulated over each key's
    periods by a window that holds one row per period of the key.
    """
    spec, target = rp.spec, rp.target
    key = spec.key
    tsch = target.schema
    row_cols = [c for c in target.columns if c != key]
    aggs = _fold_aggregates(spec, row_cols)
    per = rp.calls.groupBy(KEY, period).agg(*[a.fn(a.expr).alias(a.name) for a in aggs])
    upto = Window.partitionBy(KEY).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per = per.select(KEY, period, *[a.fn(F.col(a.name)).over(upto).alias(a.name) for a in aggs])
    stored = _stored(target, key, row_cols).join(rp.touched_keys.select(KEY), KEY, "left_semi")
    merged = _with_anchor(per.join(stored, KEY, "left"))
    kind, vals = _finalize(spec, tsch, rp.ctx)
    return merged.filter(kind.isNotNull()).select(
        F.col(period),
        *[
            (F.col(KEY) if c == key else vals.get(c, F.col(f"_s_{c}"))).cast(tsch[c].dataType).alias(c)
            for c in target.columns
        ],
    )
