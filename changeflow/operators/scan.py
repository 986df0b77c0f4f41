"""Per-key running aggregates over an ordered log, without a task per hot key.

A window partitioned by key alone would send every call of a popular key to a
single task.  Instead each key's history is cut into chunks of the ordering
(``chunk`` column); a row's running value is the combination of

* the running value inside its chunk (a window over ``(key, chunk)``, whose
  size is bounded by the chunk width), and
* the total of all earlier chunks of the same key (a window over the small
  table of chunk summaries, one row per key and chunk).

All aggregates must be ``max`` or ``min`` (of numbers or structs), which are
associative and can be combined with ``greatest`` / ``least``.  The raw rows are
shuffled and sorted on ``(key, chunk)`` once, for the windows; the chunk summaries
are combined before their shuffle.  Pass staged rows, so that neither reads the
source again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunningAgg:
    """One running aggregate: its output name, ``max`` or ``min``, and the expression it aggregates."""
    name: str
    kind: str  # "max" or "min"
    expr: Column

    def fn(self, c: Column) -> Column:
        return F.max(c) if self.kind == "max" else F.min(c)

    def combine(self, a: Column, b: Column) -> Column:
        return F.greatest(a, b) if self.kind == "max" else F.least(a, b)


def running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    aggs: Sequence[RunningAgg],
    *,
    exclusive: bool = False,
    dedupe_on: Sequence[str] | None = None,
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Add each aggregate as a column: over earlier rows of the key (and the row
    itself unless ``exclusive``).

    ``dedupe_on`` names columns that identify a call; copies of a call share their
    place in the order, and all but the first are dropped there, without another
    shuffle or sort.
    ``per_key`` is an optional frame keyed by ``keys`` whose other columns are
    attached to every row through the chunk table, so a hot key costs one
    lookup per chunk instead of one per row.
    """
    keys, order = list(keys), list(order)
    part = rows.repartition(*[F.col(k) for k in keys], F.col(chunk))
    end = -1 if exclusive else Window.currentRow
    in_order = Window.partitionBy(*keys, chunk).orderBy(*order, *(dedupe_on or []))
    w_in = in_order.rowsBetween(Window.unboundedPreceding, end)
    running = [a.fn(a.expr).over(w_in).alias(f"{a.name}__in") for a in aggs]
    if dedupe_on:
        call = F.struct(*dedupe_on)
        inner = part.select("*", *running, call.eqNullSafe(F.lag(call).over(in_order)).alias("__copy"))
        inner = inner.where(~F.col("__copy")).drop("__copy")
    else:
        inner = part.select("*", *running)
    chunks = rows.groupBy(*keys, chunk).agg(*[a.fn(a.expr).alias(f"{a.name}__ch") for a in aggs])
    w_prev = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        *keys, chunk, *[a.fn(F.col(f"{a.name}__ch")).over(w_prev).alias(f"{a.name}__pre") for a in aggs]
    )
    if per_key is not None:
        chunks = chunks.join(per_key, keys, "left")
    joined = inner.join(chunks, [*keys, chunk], "inner")
    out = joined.select(
        *[c for c in joined.columns if not c.endswith("__in") and not c.endswith("__pre")],
        *[a.combine(F.col(f"{a.name}__pre"), F.col(f"{a.name}__in")).alias(a.name) for a in aggs],
    )
    return out
