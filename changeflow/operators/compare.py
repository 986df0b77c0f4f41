"""Comparing and merging two copies of a keyed table.

:func:`three_way_merge` joins two copies that were changed apart, starting from the
older table that both came from.  :func:`range_summary` and :func:`differing_ranges` find
where two copies differ from digests of their key ranges alone: only the ranges inside a
differing wider range are looked at, so two sites exchange summaries instead of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each wider range holds this many narrower ones, and there are this many widths.
FAN = 64
LEVELS = 5
_SUMS = ("rows", "first", "second")


def single_rows(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose key no other row has, and those set aside: ``key`` NULL or repeated, with the ``reason``."""
    cols = [F.col(c) for c in df.columns]
    counted = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n"), F.any_value(F.struct(*cols)).alias("_row"))
    repeated = df.join(counted.where("_n > 1").select(F.col("_key").alias(key)), key, "left_semi")
    aside = repeated.select(*cols, F.lit("duplicate_key").alias("reason"))
    nulls = df.where(F.col(key).isNull()).select(*cols, F.lit("null_key").alias("reason"))
    return counted.where("_n = 1").select("_row.*"), aside.unionByName(nulls)


def three_way_merge(base: DataFrame, ours: DataFrame, theirs: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row for each key of ``ours`` or ``theirs``, merged column by column, with the names of the ``conflicts``.

    A value that only one side changed since ``base`` wins.  If both changed it differently,
    or ``base`` lacks the key and the sides differ, ours wins and the column is a conflict.
    Columns that are not in ``columns`` come from ours.  A key that one side holds keeps that
    side's row.  Each table holds a key at most once, and none is NULL.
    """

    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*[c for c in ours.columns if c != key]).alias(name))

    both = packed(ours, "_a").join(packed(theirs, "_b"), key, "full_outer").join(packed(base, "_o"), key, "left")
    a, b, o = F.col("_a"), F.col("_b"), F.col("_o")

    def same(x: Column, y: Column, c: str) -> Column:
        return x[c].eqNullSafe(y[c])

    def merged(c: str) -> Column:
        if c not in columns:
            return F.when(a.isNull(), b[c]).otherwise(a[c])
        theirs_only = b.isNotNull() & o.isNotNull() & same(a, o, c)
        return F.when(a.isNull() | theirs_only, b[c]).otherwise(a[c])

    def conflict(c: str) -> Column:
        apart = o.isNull() | ~(same(a, o, c) | same(b, o, c))
        return F.when(a.isNotNull() & b.isNotNull() & ~same(a, b, c) & apart, F.lit(c))

    names = F.concat_ws(",", *[conflict(c) for c in columns])
    return both.select(
        *[F.col(key) if c == key else merged(c).alias(c) for c in ours.columns], F.nullif(names, F.lit("")).alias("conflicts")
    )


def _start(key: str, width: int) -> Column:
    """First key of the range of that width which holds a whole-number key; NULL for NULL."""
    return F.col(key) - F.pmod(F.col(key), F.lit(width).cast("long"))


def range_summary(df: DataFrame, key: str, columns: Sequence[str], width: int, stage) -> DataFrame:
    """Digests of the rows in each range of ``width`` keys and in ever wider ones: ``level``, ``start``, ``rows`` and two sums.

    The sums add up hashes of whole rows, so equal rows in any order give equal digests
    and a repeated row counts each time.  Rows without a key form a range of their own.
    """
    # A hash of several columns skips NULLs, so it is told where they are.
    cells = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    hashes = [F.xxhash64(F.lit(salt), *cells).cast("decimal(20,0)").alias(name) for salt, name in enumerate(_SUMS[1:])]
    sums = [F.sum(name).cast("decimal(38,0)").alias(name) for name in _SUMS[1:]]
    rows = df.select(_start(key, width).alias("start"), F.lit(1).cast("long").alias("rows"), *hashes)
    levels = [stage(rows.groupBy("start").agg(F.sum("rows").alias("rows"), *sums))]
    for level in range(1, LEVELS):
        wider = _start("start", width * FAN**level).alias("start")
        levels.append(levels[0].groupBy(wider).agg(F.sum("rows").alias("rows"), *sums))
    out = levels[0].withColumn("level", F.lit(0))
    for level, found in enumerate(levels[1:], 1):
        out = out.unionByName(found.withColumn("level", F.lit(level)))
    return out


def differing_ranges(ours: DataFrame, theirs: DataFrame, width: int) -> DataFrame:
    """Ranges whose rows differ, from two summaries: ``start``, ``our_rows`` and ``their_rows``."""

    def at(summary: DataFrame, level: int, inside: DataFrame | None, side: str) -> DataFrame:
        found = summary.where(F.col("level") == level).select(F.col("start").alias(f"{side}_start"), F.struct(*_SUMS).alias(side))
        if inside is None:
            return found
        wider = _start(f"{side}_start", width * FAN ** (level + 1))
        return found.join(inside.select(F.col("start").alias("_wider")), wider.eqNullSafe(F.col("_wider")), "left_semi")

    found = None
    for level in range(LEVELS - 1, -1, -1):
        a, b = at(ours, level, found, "a"), at(theirs, level, found, "b")
        both = a.join(b, F.col("a_start").eqNullSafe(F.col("b_start")), "full_outer")
        found = both.where(~F.col("a").eqNullSafe(F.col("b"))).select(F.coalesce("a_start", "b_start").alias("start"), "a", "b")
    rows = [F.coalesce(F.col(f"{side}.rows"), F.lit(0)).cast("long").alias(name) for side, name in (("a", "our_rows"), ("b", "their_rows"))]
    return found.select("start", *rows)
