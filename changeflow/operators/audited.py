"""The audited calls, each as a replay restricted to its operation code.

Every audited call is one branch of the combined dispatcher, so each is the
ordered replay of :func:`changeflow.operators.replay.apply_changes` over the
calls of that code.  The plan only contains what the branch needs: patches, for
example, number no keys and fold no images, and the per-key summary joins the
touched rows alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import AuditContext, TableSpec
from .replay import Replay, apply_changes

# Columns the user-facing edit never exposes, whatever their flags.
HIDDEN_FROM_EDIT = ("moddt", "log_user", "moduser")


def audited_insert(t: DataFrame, rows: DataFrame, spec: TableSpec, ctx: AuditContext, **kw) -> Replay:
    """Op 0: fill missing keys, start the state at 0, stamp and append."""
    return apply_changes(t, rows.withColumn("_op", F.lit(0)), spec, ctx, allowed_ops=(0,), **kw)


def patch_rows(t: DataFrame, rows: DataFrame, spec: TableSpec, ctx: AuditContext, **kw) -> Replay:
    """Op 1: partial update in which NULL keeps the stored value; stamps every patched row."""
    return apply_changes(t, rows.withColumn("_op", F.lit(1)), spec, ctx, allowed_ops=(1,), **kw)


def soft_delete(t: DataFrame, keys: DataFrame, spec: TableSpec, ctx: AuditContext, **kw) -> Replay:
    """Op 2: keep the row, set its deleted bit and stamp it; supplied values are ignored."""
    return apply_changes(t, keys.withColumn("_op", F.lit(2)), spec, ctx, allowed_ops=(2,), **kw)


def exchange_upsert(t: DataFrame, rows: DataFrame, spec: TableSpec, ctx: AuditContext | None = None, **kw) -> Replay:
    """Op 3: insert or replace whole rows, keeping the sender's state and audit values."""
    return apply_changes(t, rows.withColumn("_op", F.lit(3)), spec, ctx or AuditContext(), allowed_ops=(3,), **kw)


def replicate(t: DataFrame, rows: DataFrame, spec: TableSpec, **kw) -> Replay:
    """Load row images from another site as op 3, whatever code they carry."""
    return exchange_upsert(t, rows, spec, **kw)


def receive(t: DataFrame, changes: DataFrame, spec: TableSpec, ctx: AuditContext, **kw) -> Replay:
    """Apply an inbound feed with each row's own code; ops 0-2 get the receiver's stamps."""
    return apply_changes(t, changes, spec, ctx, **kw)


def mask_for_edit(changes: DataFrame, spec: TableSpec, hidden: Sequence[str] = HIDDEN_FROM_EDIT) -> DataFrame:
    """Replace every column a user may not edit by a typed NULL.

    Editable columns carry both N and P; the key is kept; the audit columns are
    always hidden.
    """
    editable = {c for c in spec.editable_cols if c.lower() not in hidden}
    keep = set(spec.key_cols) | editable
    table_cols = set(spec.all_cols)
    sch = changes.schema
    out = []
    for c in changes.columns:
        if c in table_cols and c not in keep:
            out.append(F.lit(None).cast(sch[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return changes.select(*out)


def edit(
    t: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    ctx: AuditContext,
    *,
    reject: Column | None = None,
    **kw,
) -> Replay:
    """Apply users' edits: only editable columns, ops 0-2 (op 3 is refused)."""
    return apply_changes(t, mask_for_edit(changes, spec), spec, ctx, allowed_ops=(0, 1, 2), reject=reject, **kw)
