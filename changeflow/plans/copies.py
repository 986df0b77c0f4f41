"""Jobs on a shop's own copy of goods: merging it with the central table, and finding where they differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.compare import differing_ranges, range_summary, single_rows, three_way_merge
from ..sources.snapshots import new_run_dir, staged, write_table
from .common import table
from .goods import GOODS_COLS, goods_replay

MERGED = ("name", "unit", "price", "qty", "state")
RANGE_IDS = 16


def goods_three_way_merge(spark: SparkSession, base: str, **kw) -> DataFrame:
    """Merge the central table after its change log with a shop's copy; both came from goods as stored.

    Rows of the copy with a NULL or repeated id are written to ``quarantine`` with the
    reason.  The stamps of a row that both sides hold are those of the central table.
    """
    run = new_run_dir(spark, "goods_three_way_merge")
    copy, aside = single_rows(table(spark, base, "goods_copy"), "id")
    write_table(aside, f"{run}/quarantine")
    central = goods_replay(spark, base, stage=staged(spark, run), **kw).table.select(*GOODS_COLS)
    return three_way_merge(table(spark, base, "goods"), central, copy.select(*GOODS_COLS), "id", MERGED)


def goods_range_differences(spark: SparkSession, base: str, *, width: int = RANGE_IDS) -> DataFrame:
    """Ranges of ``width`` ids in which goods and a shop's copy don't hold the same rows.

    Each side writes a summary of its ranges; the differences are found from the two
    summaries, as if the sides were far apart.
    """
    run = new_run_dir(spark, "goods_range_differences")
    sides = []
    for name in ("goods", "goods_copy"):
        summary = range_summary(table(spark, base, name), "id", GOODS_COLS, width, staged(spark, run))
        write_table(summary, f"{run}/summary-{name}", partition_by=["level"])
        sides.append(spark.read.parquet(f"{run}/summary-{name}"))
    return differing_ranges(*sides, width).select(
        F.col("start").alias("from_id"), (F.col("start") + (width - 1)).alias("to_id"),
        F.col("our_rows").alias("goods_rows"), F.col("their_rows").alias("copy_rows"),
    )
