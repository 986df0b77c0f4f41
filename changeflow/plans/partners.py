"""Jobs on ``partners``, an audited table whose columns have upper-case names.

``column_specs`` does not describe this table, so its description stands here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.replay import apply_changes
from ..sources.snapshots import new_run_dir, staged, write_snapshot, write_table
from ..sources.tables import table_path
from ..spec import spec_from_flags
from . import params
from .common import table

PARTNERS = spec_from_flags(
    "partners",
    [
        ("ID", "KSI"),
        ("TITLE", "SIUNP"),
        ("CITY", "SIUNP"),
        ("CREDIT_LIMIT", "SIUNP"),
        ("STATE", "SIUNP", None, "0"),
        ("MODDT", "SIUNP"),
        ("AUSER", "SIUNP", "DUSERNAME"),
        ("MODUSER", "SIUNP"),
    ],
)


def partner_receive(spark: SparkSession, base: str, *, last_key: int | None = None) -> DataFrame:
    """Apply partner_changes to partners, set rejected calls aside and publish the new snapshot."""
    run = new_run_dir(spark, "partner_receive")
    rp = apply_changes(
        table(spark, base, "partners"), table(spark, base, "partner_changes", check=True), PARTNERS, params.context(),
        last_key=last_key, stage=staged(spark, run),
    )
    write_table(rp.quarantine(), f"{run}/quarantine")
    snap = write_snapshot(spark, rp.table, f"{run}/partners", source=table_path(base, "partners"), last_key=rp.last_key)
    return spark.read.parquet(snap.data)
