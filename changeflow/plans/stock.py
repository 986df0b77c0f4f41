"""Jobs on ``stock``: plain select, key lookup, insert, overwrite and delete.

``stock`` has a composite key (shop_id, good_id) that Parquet does not enforce,
so a pair can be held by several rows; the plain calls treat such rows
together, as an SQL ``where`` on the key would.  None of these calls stamps
anything or touches state bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.plain import (
    apply_plain_log,
    delete_rows,
    insert_rows,
    key_violations,
    match_keys,
    normalise_action,
    select_columns,
    update_rows,
)
from ..sources.snapshots import new_run_dir, staged, write_snapshot, write_table
from ..sources.tables import table_path
from .common import distinct_calls, spec, table

STOCK_COLS = ["shop_id", "good_id", "qty", "note"]


def _calls_of(spark: SparkSession, base: str, action: str) -> DataFrame:
    ops = table(spark, base, "stock_ops").filter(normalise_action(F.col("action")) == action)
    return distinct_calls(ops)


def stock_select(spark: SparkSession, base: str) -> DataFrame:
    """The select-flagged columns of stock, every row, in column order."""
    return select_columns(table(spark, base, "stock"), spec(spark, base, "stock"))


def stock_key_match(spark: SparkSession, base: str) -> DataFrame:
    """Stock rows whose key pair is named by any stock_ops call."""
    keys = table(spark, base, "stock_ops")
    return match_keys(table(spark, base, "stock"), keys, spec(spark, base, "stock"))


def stock_insert(spark: SparkSession, base: str) -> DataFrame:
    """Insert calls appended with their insertable columns; existing or NULL keys refused."""
    res = insert_rows(table(spark, base, "stock"), _calls_of(spark, base, "insert"), spec(spark, base, "stock"))
    return res.table.select(*STOCK_COLS)


def stock_update(spark: SparkSession, base: str) -> DataFrame:
    """Update calls overwrite the updatable columns of their pair; the last call wins."""
    return update_rows(
        table(spark, base, "stock"), _calls_of(spark, base, "update"), spec(spark, base, "stock")
    ).select(*STOCK_COLS)


def stock_delete(spark: SparkSession, base: str) -> DataFrame:
    """Stock rows left after removing every pair named by a delete call."""
    ops = table(spark, base, "stock_ops").filter(normalise_action(F.col("action")) == "delete")
    return delete_rows(table(spark, base, "stock"), ops, spec(spark, base, "stock")).select(*STOCK_COLS)


def stock_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Key values of stock with a NULL part or held by more than one row."""
    return key_violations(table(spark, base, "stock"), spec(spark, base, "stock"))


def stock_replay(spark: SparkSession, base: str, *, calls: DataFrame | None = None, target: DataFrame | None = None, check: bool = False, stage=None):
    """stock_ops replayed onto stock with the plain rules, as lazy outputs."""
    t = target if target is not None else table(spark, base, "stock")
    c = calls if calls is not None else table(spark, base, "stock_ops", check=check)
    return apply_plain_log(t, c, spec(spark, base, "stock"), stage=stage)


def stock_ops_apply(spark: SparkSession, base: str) -> DataFrame:
    """Replay stock_ops in order; write the rejects and the new stock snapshot."""
    run = new_run_dir(spark, "stock_ops_apply")
    rp = stock_replay(spark, base, check=True, stage=staged(spark, run))
    write_table(rp.rejects(), f"{run}/quarantine")
    snap = write_snapshot(spark, rp.table, f"{run}/stock", source=table_path(base, "stock"))
    return spark.read.parquet(snap.data).select(*STOCK_COLS)


def stock_ops_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct stock_ops call: what the plain replay did with it, or why it refused it."""
    rp = stock_replay(spark, base, stage=staged(spark, new_run_dir(spark, "stock_ops_outcomes")))
    return rp.results.select("_seq", "action", "shop_id", "good_id", "outcome")


def stock_ops_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The calls the plain replay refuses, with the reason."""
    rp = stock_replay(spark, base, stage=staged(spark, new_run_dir(spark, "stock_ops_rejects")))
    cols = list(table(spark, base, "stock_ops").columns) + ["reason"]
    return rp.rejects().select(*cols)
