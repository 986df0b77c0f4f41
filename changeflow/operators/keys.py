"""Key assignment for inserts that arrive without a key.

Sequence keys must be consecutive in call order, like a database generator
stepping by one.  A global ``row_number`` would pull every row into one task,
and ``monotonically_increasing_id`` has gaps that depend on partitioning, so
numbering is done in three distributed steps:

1. cut the ordering into at most ``max_buckets`` ranges of equal width;
2. rank calls inside each range (a window per range, ties share a rank, so a
   call delivered twice gets one number) and count the ranks per range;
3. prefix-sum the per-range counts and add the offset to each rank.  Up to
   ``max_buckets`` counts are summed at once and broadcast; more are summed in
   groups of neighbouring ranges first, so no task sees them all.

The result is the same under any file split or partitioning.  UUID keys need no
coordination: each is a hash of a site namespace and the call's sequence number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ..functions.uuids import uuid_from_name
from .ordering import as_long

DEFAULT_MAX_BUCKETS = 1 << 16


@dataclass
class Numbered:
    """Rows with their new keys, how many keys were used, and the last key used."""
    rows: DataFrame
    count: int
    last_key: int


def _sum_before(count: str, ranges: WindowSpec) -> Column:
    """The sum of ``count`` over all earlier rows of the window, 0 for its first row."""
    return F.coalesce(F.sum(count).over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def assign_sequence_keys(
    rows: DataFrame,
    key: str,
    last_key: int,
    order: Sequence[str] = ("_seq",),
    max_buckets: int = DEFAULT_MAX_BUCKETS,
    bucket: Column | None = None,
) -> Numbered:
    """Give ``rows`` (all keyless) keys ``last_key+1, last_key+2, ...`` in ``order``.

    Rows that tie on every ordering column are copies of one call and share a key.
    ``bucket`` optionally gives the ranges to rank in (any column that never
    decreases along ``order``); by default the first ordering column is cut
    into at most ``max_buckets`` equal ranges.  The per-range offsets are
    broadcast only when there are at most ``max_buckets`` ranges.
    Returns the numbered rows, the number of keys used and the new last key.
    """
    order = list(order)
    lv = as_long(rows, order[0])
    stats = rows.agg(
        F.min(lv).alias("lo"),
        F.max(lv).alias("hi"),
        F.count_distinct(*[F.col(c) for c in order]).alias("n"),
    ).first()
    if stats is None or stats["n"] == 0:
        return Numbered(rows.withColumn(key, F.lit(None).cast("long")), 0, int(last_key))
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    width = max(1, -(-(hi - lo + 1) // max_buckets))
    group = ((lv - F.lit(lo)) / F.lit(width)).cast("long")
    b = rows.withColumns({"_nb": group if bucket is None else bucket, "_nbg": group})
    ranked = b.withColumn(
        "_nr", F.dense_rank().over(Window.partitionBy("_nb").orderBy(*order))
    )
    counts = ranked.groupBy("_nb").agg(F.max("_nr").alias("_nn"), F.min("_nbg").alias("_nbg"))
    bounded = bucket is None or counts.count() <= max_buckets
    if bounded:
        offsets = counts.select("_nb", _sum_before("_nn", Window.orderBy("_nb")).alias("_noff"))
    else:
        groups = counts.groupBy("_nbg").agg(F.sum("_nn").alias("_nn"))
        earlier = groups.select("_nbg", _sum_before("_nn", Window.orderBy("_nbg")).alias("_nbe"))
        inside = _sum_before("_nn", Window.partitionBy("_nbg").orderBy("_nb"))
        offsets = counts.withColumn("_noff", inside).join(F.broadcast(earlier), "_nbg")
        offsets = offsets.select("_nb", (F.col("_noff") + F.col("_nbe")).alias("_noff"))
    out = (
        ranked.join(F.broadcast(offsets) if bounded else offsets, "_nb")
        .withColumn(key, (F.lit(int(last_key)) + F.col("_noff") + F.col("_nr")).cast("long"))
        .drop("_nb", "_nbg", "_nr", "_noff")
    )
    return Numbered(out, n, int(last_key) + n)


def assign_uuid_keys(rows: DataFrame, key: str, namespace: str, name_col: str = "_seq") -> DataFrame:
    """Give ``rows`` repeatable 16-byte keys from ``namespace`` and ``name_col``."""
    return rows.withColumn(key, uuid_from_name(namespace, F.col(name_col)))
