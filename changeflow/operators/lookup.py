"""Fact-to-dimension lookups that stay balanced when one key is very hot.

A sort-merge join sends every fact row of a key to one task.  When a key holds
a large share of the facts (a third, say), that task does a third of the work.
:func:`lookup_join` first counts facts per key with a map-side combined
aggregate, names the keys above a threshold, and joins those facts against a
broadcast copy of just their dimension rows (at most ``max_hot`` rows and
``max_bytes`` of text, measured before broadcasting); every other fact goes
through the ordinary join.
Both parts are exact, so the union is the plain join's result.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 1 << 20
DEFAULT_MAX_HOT = 10_000
DEFAULT_MAX_BYTES = 64 << 20


def _all_set(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def hot_keys(facts: DataFrame, keys: Sequence[str], min_rows: int, max_hot: int = DEFAULT_MAX_HOT) -> list[tuple]:
    """Keys with at least ``min_rows`` facts, the heaviest first, at most ``max_hot``."""
    counts = (
        facts.filter(_all_set(keys))
        .groupBy(*keys)
        .count()
        .filter(F.col("count") >= min_rows)
        .orderBy(F.col("count").desc())
        .limit(max_hot)
    )
    return [tuple(r[k] for k in keys) for r in counts.collect()]


def fitting_keys(dim: DataFrame, keys: Sequence[str], hot: list[tuple], max_bytes: int) -> list[tuple]:
    """The first of ``hot`` whose rows of ``dim``, written as JSON, take at most ``max_bytes`` together."""
    keys = list(keys)
    hot_df = dim.sparkSession.createDataFrame(hot, dim.select(*keys).schema)
    sizes = dim.join(F.broadcast(hot_df), keys, "left_semi").select(*keys, F.octet_length(F.to_json(F.struct("*"))).alias("size"))
    size = {tuple(r)[:-1]: r["size"] for r in sizes.collect()}
    taken = list(accumulate(size.get(k, 0) for k in hot))
    return hot[: bisect_right(taken, max_bytes)]


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_hot: int = DEFAULT_MAX_HOT,
    max_bytes: int = DEFAULT_MAX_BYTES,
) -> DataFrame:
    """``facts.join(dim, keys, how)`` with hot keys served from a broadcast.

    ``dim`` must hold at most one row per key.  ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti`` (the fact side is always kept whole).
    """
    keys = list(keys)
    # NULL keys match nothing; in the join they would all meet in one task.
    unkeyed, facts = facts.filter(~_all_set(keys)), facts.filter(_all_set(keys))
    found = _keyed_join(facts, dim, keys, how, hot_keys(facts, keys, hot_rows, max_hot), max_bytes)
    return found.unionByName(unkeyed, allowMissingColumns=True) if how in ("left", "left_anti") else found


def _keyed_join(facts: DataFrame, dim: DataFrame, keys: list[str], how: str, hot: list[tuple], max_bytes: int) -> DataFrame:
    hot = fitting_keys(dim, keys, hot, max_bytes) if hot else hot
    if not hot:
        return facts.join(dim, keys, how)
    hot_df = facts.sparkSession.createDataFrame(hot, facts.select(*keys).schema)
    is_hot = facts.join(F.broadcast(hot_df.withColumn("_hot", F.lit(True))), keys, "left")
    hot_facts = is_hot.filter(F.col("_hot")).drop("_hot")
    cold_facts = is_hot.filter(F.col("_hot").isNull()).drop("_hot")
    hot_dim = dim.join(F.broadcast(hot_df), keys, "left_semi")
    return cold_facts.join(dim, keys, how).unionByName(hot_facts.join(F.broadcast(hot_dim), keys, how))
