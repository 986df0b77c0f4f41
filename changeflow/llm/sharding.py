"""Assigns rows to shards on a consistent-hash ring with bounded loads.

Every shard owns many points on a ring (virtual nodes).  A row belongs to the
owner of the first point at or after the hash of its key.  A shard takes at most
its bound of rows; the rest continue clockwise to the next shard that has room.
Balance is therefore guaranteed, and a change of the shard count moves only the
rows of the new shard's arcs and of the overflow.

Only counts per ring segment reach the driver: at most ``MAX_SEGMENTS`` numbers
whatever the table's size.  Rows are placed by their rank within a segment, so no
task sorts more than one segment, and repeated keys are spread over ``LANES``
lanes of a segment.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.snapshots import new_run_dir, staged

VIRTUAL_NODES = 64
LANES = 16
MAX_SEGMENTS = 1 << 20
SHARDS = 24


def ring_owners(shards: int, positions: int, virtual_nodes: int = VIRTUAL_NODES) -> np.ndarray:
    """The shard that owns each ring position: that of the first virtual node at or after it."""
    nodes = sorted(
        (xxhash.xxh64_intdigest(f"{s}/{v}") % positions, s) for s in range(shards) for v in range(virtual_nodes)
    )
    at = [p for p, _ in nodes]
    return np.array([nodes[bisect_left(at, p) % len(nodes)][1] for p in range(positions)])


def place_counts(counts: np.ndarray, owners: np.ndarray, bounds: np.ndarray) -> pd.DataFrame:
    """Where the rows of each ring segment go when no shard takes more than its bound.

    ``counts`` and ``owners`` are given per segment in ring order.  Returns runs of
    row ranks: ``segment``, ``low`` (first rank), ``high`` (rank after the last),
    ``shard`` and ``slot`` (the place of the first row in that shard).
    """
    used, runs, over = np.zeros(len(bounds), dtype=np.int64), [], {}

    def give(segment: int, low: int, high: int, shard: int) -> int:
        took = int(min(high - low, bounds[shard] - used[shard]))
        if took > 0:
            runs.append((segment, low, low + took, shard, int(used[shard])))
            used[shard] += took
        return low + took

    for i in np.flatnonzero(counts):
        rest = give(int(i), 0, int(counts[i]), int(owners[i]))
        if rest < counts[i]:
            over[int(i)] = rest
    waiting: deque[tuple[int, int]] = deque()
    for turn in range(2):
        for i, owner in enumerate(owners):
            if turn == 0 and i in over:
                waiting.append((i, over[i]))
            while waiting and used[owner] < bounds[owner]:
                segment, low = waiting.popleft()
                low = give(segment, low, int(counts[segment]), int(owner))
                if low < counts[segment]:
                    waiting.appendleft((segment, low))
    return pd.DataFrame(runs, columns=["segment", "low", "high", "shard", "slot"]).astype("int64")


def shard_rows(
    df: DataFrame,
    key_cols: list[str],
    shards: int,
    *,
    load_factor: float = 1.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, gapless from 0).

    No shard gets more than ``load_factor`` times the mean number of rows, rounded
    up; at 1.0 the counts differ by one at most.  Pass narrow rows: they are
    written once, so that ranks stay the same if an executor is lost.  NULL keys
    hash like any value, repeated rows get places of their own, an empty table
    gives an empty result, and input columns named ``shard`` or ``slot`` are replaced.
    """
    spark = df.sparkSession
    positions = 1 << max(12, (2 * shards * virtual_nodes - 1).bit_length())
    if positions * LANES > MAX_SEGMENTS:
        raise ValueError(f"{shards} shards with {virtual_nodes} points each need over {MAX_SEGMENTS} ring segments")
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    point = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in key_cols]), F.lit(positions))
    keyed = staged(spark, new_run_dir(spark, "sharding"))(
        df.select(
            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
            (point * LANES + F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(LANES))).alias("segment"),
        )
    )
    found = keyed.groupBy("segment").count().toArrow()
    counts = np.zeros(positions * LANES, dtype=np.int64)
    counts[found["segment"].to_numpy()] = found["count"].to_numpy()
    total = int(counts.sum())
    owners = np.repeat(ring_owners(shards, positions, virtual_nodes), LANES)
    if load_factor <= 1:
        home = np.bincount(owners, weights=counts, minlength=shards)
        bounds = np.full(shards, total // shards)
        bounds[np.argsort(-home, kind="stable")[: total % shards]] += 1
    else:
        bounds = np.full(shards, int(np.ceil(load_factor * total / shards)))
    runs = spark.createDataFrame(
        place_counts(counts, owners, bounds), "segment long, low long, high long, shard long, first_slot long"
    )
    rank = F.row_number().over(Window.partitionBy("segment").orderBy(F.xxhash64("row"))) - 1
    ranked = keyed.select("row", "segment", rank.cast("long").alias("rank"))
    # At most one run per segment and virtual node: a few megabytes at any table size.
    return (
        ranked.join(F.broadcast(runs), "segment")
        .where("rank >= low and rank < high")
        .select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("first_slot") + F.col("rank") - F.col("low")).alias("slot"))
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt to 24 shards whose row counts differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``law`` ('rows'), ``shard``, ``slot`` and ``grown_shard`` (NULL under this law).
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, ["doc_id", "text_crc32"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
