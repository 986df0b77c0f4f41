"""Plain keyed operators: select, key lookup, insert, overwrite, hard delete.

These take composite keys and apply no audit rules.  A NULL key part matches
nothing, as an SQL equality would.  The table may hold a key more than once
(Parquet enforces nothing); such rows are updated or removed together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import TableSpec
from .lookup import lookup_join
from .ordering import as_long
from .scan import RunningAgg, running_aggregates

ACTIONS = ("insert", "update", "delete")
PLAIN_CHUNK_WIDTH = 1 << 16


def _all_set(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def default_value(spec: TableSpec, name: str, dtype) -> Column:
    """The declared default of a column as a typed literal, or a typed NULL."""
    d = spec.default_of(name)
    return (F.lit(d) if d is not None else F.lit(None)).cast(dtype)


def table_view(t: DataFrame, name: str) -> DataFrame:
    """Expose every row and column of ``t``, soft-deleted rows included, as a view."""
    t.createOrReplaceTempView(name)
    return t.sparkSession.table(name)


def select_columns(t: DataFrame, spec: TableSpec) -> DataFrame:
    """The select-flagged columns in table order; no filter, ordering or de-duplication."""
    spec.require_select()
    return t.select(*spec.select_cols)


def match_keys(t: DataFrame, keys: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of ``t`` addressed by some key in ``keys``; each stored row at most once."""
    kc = spec.key_cols
    spec.require_key()
    k = keys.select(*kc).filter(_all_set(kc)).dropDuplicates()
    return t.join(k, kc, "left_semi")


def delete_rows(t: DataFrame, keys: DataFrame, spec: TableSpec) -> DataFrame:
    """Physically remove every row whose key equals one of ``keys``."""
    spec.require_key()
    kc = spec.key_cols
    k = keys.select(*kc).filter(_all_set(kc)).dropDuplicates()
    return t.join(k, kc, "left_anti")


def update_rows(t: DataFrame, rows: DataFrame, spec: TableSpec, order: str = "_seq") -> DataFrame:
    """Overwrite the update columns of matching rows; NULL overwrites; last call per key wins."""
    spec.require_update()
    kc = spec.key_cols
    cols = [c for c in spec.update_cols if c in t.columns]
    win = (
        rows.filter(_all_set(kc))
        .groupBy(*kc)
        .agg(F.max(F.struct(F.col(order).alias("p"), *[F.col(c) for c in cols])).alias("_w"))
    )
    j = t.join(win, kc, "left")
    sch = t.schema
    return j.select(
        *[
            (F.when(F.col("_w").isNotNull(), F.col("_w")[c]).otherwise(F.col(c)) if c in cols else F.col(c))
            .cast(sch[c].dataType)
            .alias(c)
            for c in t.columns
        ]
    )


@dataclass
class InsertResult:
    """The table with the accepted inserts appended, and the refused calls with their reason."""
    table: DataFrame
    rejects: DataFrame


def insert_rows(t: DataFrame, rows: DataFrame, spec: TableSpec, order: str = "_seq") -> InsertResult:
    """Append the insert-flagged columns of ``rows``; other columns take their default.

    A call is refused when a key part is NULL (``null_key``), or when its key is
    stored or was inserted by an earlier call of the batch (``duplicate_key``).
    """
    spec.require_insert()
    kc = spec.key_cols
    cand = rows.dropDuplicates([order])
    null_key = cand.filter(_any_null(kc)).withColumn("reason", F.lit("null_key"))
    keyed = cand.filter(_all_set(kc))
    first = keyed.groupBy(*kc).agg(F.min(order).alias("_first"))
    stored = t.select(*kc).filter(_all_set(kc)).dropDuplicates()
    winners = first.join(stored, kc, "left_anti")
    ranked = lookup_join(keyed, winners, kc, "left")
    accepted = ranked.filter(F.col(order) == F.col("_first"))
    dup = ranked.filter(F.col("_first").isNull() | (F.col(order) != F.col("_first"))).withColumn(
        "reason", F.lit("duplicate_key")
    )
    sch = t.schema
    ins = set(spec.insert_cols)
    new = accepted.select(
        *[
            (F.col(c) if c in ins else default_value(spec, c, sch[c].dataType)).cast(sch[c].dataType).alias(c)
            for c in t.columns
        ]
    )
    rejects = null_key.unionByName(dup.drop("_first"))
    return InsertResult(t.unionByName(new), rejects)


def key_violations(t: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values held by rows with a NULL part, or by more than one row."""
    spec.require_key()
    kc = spec.key_cols
    g = t.groupBy(*kc).agg(F.count(F.lit(1)).alias("rows"))
    problem = F.when(_any_null(kc), F.lit("null_key")).when(F.col("rows") > 1, F.lit("duplicate_key"))
    return g.select(*kc, problem.alias("problem"), "rows").filter(F.col("problem").isNotNull())


def normalise_action(c: Column) -> Column:
    """Action text ignoring case and surrounding white space."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


@dataclass
class PlainReplay:
    """Lazy outputs of a plain replay: the new table and one result per distinct call."""
    table: DataFrame
    results: DataFrame

    def rejects(self) -> DataFrame:
        r = self.results.filter(F.col("outcome").isin("invalid_action", "null_key", "duplicate_key"))
        return r.withColumnRenamed("outcome", "reason")


def apply_plain_log(
    t: DataFrame,
    calls: DataFrame,
    spec: TableSpec,
    *,
    order: str = "_seq",
    action_col: str = "action",
    chunk_width: int = PLAIN_CHUNK_WIDTH,
    stage=None,
) -> PlainReplay:
    """Replay plain insert / update / delete calls in order.

    Per key, a row exists just before a call when either no delete came earlier
    and the key was stored, or some insert came after the last earlier delete:
    two running maxima (last delete, last insert), computed by the chunked scan.
    The final group of a key is its stored rows if no delete came (with the last
    update's values), else the first insert after the last delete (with the
    updates that follow it), else nothing.

    ``stage`` optionally writes the scored calls and reads them back, so that the table
    and the results both start from them.
    """
    spec.require_update()
    kc = spec.key_cols
    sch = t.schema
    upd = [c for c in spec.update_cols if c in t.columns]
    ins = [c for c in spec.insert_cols if c in t.columns]
    act = normalise_action(F.col(action_col))
    c = calls.withColumn("_act", act).withColumn("_chunk", (as_long(calls, order) / F.lit(chunk_width)).cast("long"))
    reason = F.when(act.isNull() | ~act.isin(*ACTIONS), F.lit("invalid_action")).when(
        (act == "insert") & _any_null(kc), F.lit("null_key")
    )
    c = c.withColumn("_reason", reason)
    pre = (
        c.filter(F.col("_reason").isNotNull() | _any_null(kc))
        .dropDuplicates([order])
        .select(*calls.columns, F.coalesce(F.col("_reason"), F.lit("no_match")).alias("outcome"))
    )
    live = c.filter(F.col("_reason").isNull() & _all_set(kc))
    stored_keys = t.select(*kc).filter(_all_set(kc)).dropDuplicates().join(
        live.select(*kc).dropDuplicates(), kc, "left_semi"
    ).withColumn("_s_exists", F.lit(True))
    a = F.col("_act")
    aggs = [
        RunningAgg("_d", "max", F.when(a == "delete", F.col(order))),
        RunningAgg("_i", "max", F.when(a == "insert", F.col(order))),
    ]
    sc = running_aggregates(
        live, kc, [order], "_chunk", aggs, exclusive=True, dedupe_on=[order], per_key=stored_keys
    )
    d, i = F.col("_d"), F.col("_i")
    nonempty = (d.isNull() & F.col("_s_exists").isNotNull()) | (i.isNotNull() & (d.isNull() | (i > d)))
    outcome = (
        F.when(a == "insert", F.when(nonempty, "duplicate_key").otherwise("inserted"))
        .when(a == "update", F.when(nonempty, "updated").otherwise("no_match"))
        .otherwise(F.when(nonempty, "deleted").otherwise("no_match"))
    )
    scored = sc.select(*calls.columns, "_act", outcome.alias("outcome"))
    if stage is not None:
        scored = stage(scored)
    results = scored.select(*calls.columns, "outcome").unionByName(pre)

    o = F.col("outcome")
    summary = scored.groupBy(*kc).agg(
        F.max(F.when(a == "delete", F.col(order))).alias("_D"),
        F.max(F.when(o == "inserted", F.struct(F.col(order).alias("p"), *[F.col(x) for x in ins]))).alias("_E"),
        F.max(F.when(a == "update", F.struct(F.col(order).alias("p"), *[F.col(x) for x in upd]))).alias("_U"),
    )
    touched_keys = summary.select(*kc)
    untouched = t.join(touched_keys, kc, "left_anti")
    touched = t.join(summary, kc, "inner").filter(F.col("_D").isNull())
    kept = touched.select(
        *[
            (F.when(F.col("_U").isNotNull(), F.col("_U")[x]).otherwise(F.col(x)) if x in upd else F.col(x))
            .cast(sch[x].dataType)
            .alias(x)
            for x in t.columns
        ]
    )
    E, U, D = F.col("_E"), F.col("_U"), F.col("_D")
    born = summary.filter(E.isNotNull() & (D.isNull() | (E["p"] > D)))
    later_u = U.isNotNull() & (U["p"] > E["p"])

    def new_val(x: str) -> Column:
        if x in kc:
            return F.col(x)
        if x in upd:
            base = E[x] if x in ins else default_value(spec, x, sch[x].dataType)
            return F.when(later_u, U[x]).otherwise(base)
        if x in ins:
            return E[x]
        return default_value(spec, x, sch[x].dataType)

    new = born.select(*[new_val(x).cast(sch[x].dataType).alias(x) for x in t.columns])
    return PlainReplay(untouched.unionByName(kept).unionByName(new), results)


def masked_write(t: DataFrame, changes: DataFrame, spec: TableSpec, order: str = "_seq") -> DataFrame:
    """Combined-call inserts and updates that write only their flagged columns.

    Op 0 writes the key and the N columns (others take their default) unless the
    key is NULL or already present; op 1 overwrites every non-key P column of an
    existing row, NULL included.  No keys are generated and nothing is stamped.
    """
    spec.require_key()
    kc = spec.key_cols
    sch = t.schema
    ins = [c for c in spec.combined_insert_cols if c in t.columns and c not in kc]
    upd = [c for c in spec.combined_update_cols if c in t.columns]
    op = F.col("_op")
    live = changes.filter(op.isin(0, 1) & _all_set(kc))
    per_key = live.groupBy(*kc).agg(
        F.min(F.when(op == 0, F.struct(F.col(order).alias("p"), *[F.col(c).cast(sch[c].dataType).alias(c) for c in ins]))).alias(
            "_f0"
        ),
        F.max(F.when(op == 1, F.struct(F.col(order).alias("p"), *[F.col(c).cast(sch[c].dataType).alias(c) for c in upd]))).alias(
            "_l1"
        ),
    )
    keys_only = per_key.select(*kc)
    untouched = t.join(keys_only, kc, "left_anti")
    stored = t.select(*kc, *[F.col(c).alias(f"_s_{c}") for c in t.columns if c not in kc], F.lit(True).alias("_s"))
    touched = stored.join(keys_only, kc, "left_semi")
    m = touched.join(per_key, kc, "full_outer")
    f0, l1 = F.col("_f0"), F.col("_l1")
    is_stored = F.col("_s").isNotNull()
    kind = F.when(is_stored, F.lit(-1)).when(f0.isNotNull(), F.lit(0))
    newer = l1.isNotNull() & (is_stored | (l1["p"] > f0["p"]))

    def anchor(c: str) -> Column:
        inserted = f0[c] if c in ins else default_value(spec, c, sch[c].dataType)
        return F.when(is_stored, F.col(f"_s_{c}")).otherwise(inserted)

    def val(c: str) -> Column:
        if c in kc:
            return F.col(c)
        if c in upd:
            return F.when(newer, l1[c]).otherwise(anchor(c))
        return anchor(c)

    new = m.filter(kind.isNotNull()).select(*[val(c).cast(sch[c].dataType).alias(c) for c in t.columns])
    return untouched.unionByName(new)
