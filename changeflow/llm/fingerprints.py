"""Document fingerprints from closed syncmers, in DataFrame expressions only.

A text's runs of ``K`` words are k-mers, and the runs of ``S`` words inside one are
its s-mers.  A k-mer is a closed syncmer if its smallest s-mer, by hash, is its
first or its last.  That depends on the k-mer alone, so texts that share a passage
share all its syncmers, wherever the passage stands.  The fingerprint keeps all of
them at their word positions, so that a shared passage is seen and can be located in
texts of any length; the share of common hashes tells how much text two documents
have in common.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K, S = 5, 2
#: Ranges of ids for each shuffle partition.
RANGES = 4


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column) -> Column:
    """For each run of ``K`` words, in text order, its hash if it is a closed syncmer, else NULL.

    An element's place is thus the word position of its run.  A text of fewer than
    ``K`` words has one hash, of the whole text; an empty or NULL text has none.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")

    def anchors(s_mers: Column) -> Column:
        def pick(first: Column, i: Column) -> Column:
            inner = F.least(F.get(s_mers, i + 1), F.get(s_mers, i + 2))
            last = F.get(s_mers, i + (K - S))
            return F.when((inner >= first) | (inner >= last), F.xxhash64(first, F.get(s_mers, i + 1), last)).cast("long")

        runs = F.slice(s_mers, F.lit(1), F.greatest(F.size(s_mers) - (K - S), F.lit(0)))
        return F.transform(runs, pick)

    def of_words(hashes: Column) -> Column:
        pairs = F.transform(
            F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)),
        )
        whole = F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(hashes)))
        return F.when(F.size(hashes) < K, whole).otherwise(_let(pairs, anchors))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), of_words)


def syncmers(text: Column) -> Column:
    """Hashes of the closed syncmers of a text, in text order."""
    return F.array_compact(fingerprint(text))


def likeness(a: Column, b: Column) -> Column:
    """Share of common syncmers among all different ones of two fingerprints, 0 to 1; two empty texts are alike."""
    def share(both: Column) -> Column:
        every = F.size(F.array_union(both.a, both.b))
        return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(both.a, both.b)) / every).cast("double")

    return _let(F.struct(F.array_compact(a).alias("a"), F.array_compact(b).alias("b")), share)


def as_text(prints: Column) -> Column:
    """A fingerprint as hexadecimal hashes between commas, with nothing between them where a run is no syncmer."""
    return F.array_join(F.transform(prints, lambda h: F.lower(F.hex(h))), ",", "")


def with_next(df: DataFrame, id_col: str, tie: Column, cols: list[str], derived: dict[str, Column]) -> DataFrame:
    """``df`` with the columns ``derived``, and ``next_<col>`` of ``cols`` and of those from the following row.

    The following row is the next by descending ``id_col``; the first follows the last.

    Rows are dealt to ranges of ids, so that ``df`` is shuffled once and sorted in
    parallel; only the first row of each range crosses to its neighbour.  Equal ids
    are ordered by ``tie``, and NULL ids come last.
    """
    n = RANGES * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n for i in range(1, n)]
    found = df.agg(F.percentile_approx(id_col, shares, max(10_000, 10 * n))).first()[0] or []
    bounds, width = sorted(set(found), reverse=True), max(1, math.isqrt(n))
    groups = [bounds[i : i + width] for i in range(0, len(bounds), width)] or [[0]]
    # A range's number is the count of bounds above the id, taken in two steps.
    coarse = F.size(F.filter(F.array(*[F.lit(g[-1]) for g in groups]), lambda b: b > F.col(id_col)))
    fine = F.get(F.array(*[F.array(*map(F.lit, g)) for g in groups]), coarse)
    number = coarse * width + F.coalesce(F.size(F.filter(fine, lambda b: b > F.col(id_col))), F.lit(0))
    keyed = df.withColumns({"range": F.when(F.col(id_col).isNull(), 1 << 30).otherwise(number), "tie": tie})
    order = Window.partitionBy("range").orderBy(F.desc_nulls_last(id_col), "tie")
    # Leads of plain columns, so that no copy of them is shuffled.
    cols = [*cols, *derived]
    ahead = keyed.withColumns(derived)
    ahead = ahead.withColumns({f"next_{c}": F.lead(c).over(order) for c in cols} | {"last": F.lead("range").over(order).isNull()})
    # One row per range: how many there are depends on the partitions, not on the rows.
    place = F.struct(F.coalesce(F.col(id_col), F.lit(0)).alias("id"), F.bitwise_not("tie").alias("tie"))
    heads = keyed.groupBy("range").agg(F.max(place).alias("place"))
    found_heads = keyed.withColumn("place", place).join(F.broadcast(heads), ["range", "place"]).dropDuplicates(["range"]).withColumns(derived)
    ring = Window.orderBy("range")
    head = F.struct(*cols)
    after = found_heads.select(
        "range", F.coalesce(F.lead(head).over(ring), F.first(head).over(ring)).alias("head")
    )
    joined = ahead.join(after, "range", "left")
    following = [F.when(F.col("last"), F.col("head").getField(c)).otherwise(F.col(f"next_{c}")).alias(f"next_{c}") for c in cols]
    return joined.select(*df.columns, *derived, *following)


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness.

    The copy has its second half replaced by the beginning of the next document by
    descending id.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts, "doc_id", F.xxhash64("text"), ["text"], {})
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    # Fingerprints are longer than their texts, so they are made after the shuffle, the next one's a second time.
    changed = paired.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"),
        fingerprint(F.col("text")).alias("prints"), fingerprint(F.col("next_text")).alias("next_prints"),
    ).withColumn("edited_prints", fingerprint(F.col("edited")))
    return changed.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("prints")).alias("fingerprint"), as_text(F.col("edited_prints")).alias("edited_fingerprint"),
        likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
    )
