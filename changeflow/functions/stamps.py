"""Column rules of the audited calls: stamps, fallbacks and state transitions.

Each rule is a column expression over a frame that holds the operation code in
``_op`` and the table's columns; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import AuditContext, TableSpec
from .bits import set_bit

LOCAL_OPS = (0, 1, 2)
LOGIN_OPS = (0, 1)


def typed_lit(value, dtype=None) -> Column:
    """A literal of ``dtype``.  Date-times go through their text form, so the value
    does not move with the session or machine time zone."""
    if isinstance(value, _dt.datetime):
        lit = F.lit(value.isoformat(sep=" ")).cast(dtype or "timestamp_ntz")
        return lit
    lit = F.lit(value)
    return lit.cast(dtype) if dtype is not None else lit


def stamp_time(op: Column, current: Column, ctx: AuditContext, dtype=None) -> Column:
    """The modification time a call writes: the run's clock for ops 0-2, the sender's for op 3."""
    now = typed_lit(ctx.now, dtype)
    return F.when(op.isin(*LOCAL_OPS), now).otherwise(current)


def stamp_login(op: Column, current: Column, ctx: AuditContext) -> Column:
    """The login a call writes: the session login for ops 0 and 1, the sender's for op 3."""
    login = F.lit(ctx.login) if ctx.login is not None else F.current_user()
    return F.when(op.isin(*LOGIN_OPS), login).otherwise(current)


def stamp_author(op: Column, current: Column, ctx: AuditContext, dtype=None) -> Column:
    """The version author a call writes: the session author unless the op is 3."""
    author = F.lit(ctx.author)
    if dtype is not None:
        author = author.cast(dtype)
    return F.when(op.isin(*LOCAL_OPS), author).otherwise(current)


def keep_stored_values(new: Column, old: Column) -> Column:
    """Fall back to the stored value where the call supplies NULL."""
    return F.coalesce(new, old)


def state_after_call(op: Column, supplied: Column, stored: Column, spec: TableSpec, dtype=None) -> Column:
    """The state mask one call writes, taken alone against the stored row.

    op 0: coalesce(supplied, 0), synced bit cleared; op 1: coalesce(supplied, stored),
    synced bit cleared; op 2: stored with the deleted bit set and the synced bit
    cleared; op 3: supplied unchanged.  NULL stays NULL.
    """
    d, s = spec.deleted_bit, spec.synced_bit
    v0 = set_bit(F.coalesce(supplied.cast("long"), F.lit(0).cast("long")), s, False, dtype)
    v1 = set_bit(F.coalesce(supplied, stored), s, False, dtype)
    v2 = set_bit(set_bit(stored, d, True, dtype), s, False, dtype)
    out = (
        F.when(op == 0, v0)
        .when(op == 1, v1)
        .when(op == 2, v2)
        .when(op == 3, supplied)
    )
    return out.cast(dtype) if dtype is not None else out


def stamp_calls(calls: DataFrame, spec: TableSpec, ctx: AuditContext) -> DataFrame:
    """Apply all audit stamps of the calls in one projection."""
    sch = calls.schema
    op = F.col("_op")
    cols = []
    for name in calls.columns:
        c = F.col(name)
        if name == spec.moddt_col:
            c = stamp_time(op, c, ctx, sch[name].dataType)
        elif name in spec.login_cols:
            c = stamp_login(op, c, ctx)
        elif spec.has_author and name == spec.author_col:
            c = stamp_author(op, c, ctx, sch[name].dataType)
        cols.append(c.alias(name))
    return calls.select(*cols)


def update_state_bits(calls: DataFrame, spec: TableSpec, stored: str | None = None) -> DataFrame:
    """Replace the state column of each call by the mask the call writes.

    ``stored`` names a column holding the stored row's mask (needed by ops 1
    and 2); without it the stored mask counts as NULL.  Other bits are left
    alone and the column keeps its type.
    """
    st = spec.state_col
    dtype = calls.schema[st].dataType
    old = F.col(stored) if stored else F.lit(None).cast(dtype)
    new = state_after_call(F.col("_op"), F.col(st), old, spec, dtype).cast(dtype)
    return calls.select(*[new.alias(c) if c == st else F.col(c) for c in calls.columns])
