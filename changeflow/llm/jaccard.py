"""Finds all documents linked by the Jaccard similarity of their word n-grams, exactly.

Documents of equal n-gram sets form one class, and only classes are compared.
A first pass puts each set in the order of its hashes and looks at neighbours: pairs of
n-grams with no other n-gram of the set between them.  Similar sets have most neighbours
in common.  Others hardly ever do, however large the corpus is, even if each n-gram
occurs elsewhere.  Classes that share too few neighbours with all others together have
no partner, and most of the corpus ends here, before any full set is shuffled.

Shared n-grams are ordered from rare to common.  Two classes that are similar
enough share n-grams within the beginnings (prefixes) of their ordered sets, so
only prefixes are joined.  A prefix may be lengthened: with ``l`` - 1 more n-grams,
similar classes must share at least ``l`` of them.  Each class takes the length that
it expects to cost least, from how many classes use the n-grams in question.

Candidates are verified on their full sets.  First each n-gram links its classes
to one of them (the hub); then only classes that are still in different components
are paired, so that a large group of near copies is never expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.snapshots import new_run_dir, staged
from .texts import HashedWords, combine, slices, with_text_columns

WORDS = 5
PERCENT = 80
#: Neighbours that similar sets share at least at the beginning, in 100 n-grams.
SHARED_NEIGHBOURS = 5
#: From this similarity on, sets have enough neighbours in common for the first pass.
LEAST_NEIGHBOURLY = 60
#: The longest prefix asks for this many shared n-grams.
MOST_MATCHES = 6
#: Cost of verifying a candidate, in n-grams joined.
VERIFY_COST = 4.0
#: Up to this many hashes of ids (64 MB) are broadcast to choose texts; beyond, texts and ids are joined by a shuffle.
BROADCAST_IDS = 1 << 23
#: Classes already sent by a task are remembered up to this many.
REMEMBERED = 1 << 20


def gram_sets(texts: list[bytes], split: HashedWords, words: int) -> list[np.ndarray]:
    """The distinct ``words``-grams of each text as sorted hashes; fewer words make one gram, none an empty set."""
    hashed, begins = split(texts)
    grams = hashed
    for k in range(1, words):
        grams = combine(grams[:-1], hashed[k:]) if len(grams) > 1 else grams[:0]
    out = []
    for low, high in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        if high - low >= words:
            out.append(np.unique(grams[low : high - words + 1]))
        elif high > low:
            out.append(np.array([xxhash.xxh64_intdigest(hashed[low:high].tobytes())], dtype=np.uint64))
        else:
            out.append(hashed[:0])
    return out


def _class_of(grams: np.ndarray) -> int | None:
    """A signed 64-bit number that names a set of grams; None for the empty set."""
    return int(np.uint64(xxhash.xxh64_intdigest(grams.tobytes())).astype(np.int64)) if len(grams) else None


def with_classes(df: DataFrame, text_col: str, words: int) -> DataFrame:
    """``df`` without its text, but with ``n_grams`` (size of the text's gram set) and ``class`` (equal for equal sets, NULL if empty)."""

    def make():
        split = HashedWords()

        def sets(texts: list[bytes]) -> dict[str, list]:
            found = gram_sets(texts, split, words)
            return {"n_grams": [len(g) for g in found], "class": [_class_of(g) for g in found]}

        return sets

    return with_text_columns(df, text_col, make, "n_grams long, class long", keep_text=False)


def opening(n: int, percent: int) -> int:
    """How many neighbours of ``n`` grams, in the order of their hashes, the first pass looks at.

    A gram that a partner lacks parts two pairs of neighbours, one that only the partner has
    parts one.  At the similarity asked for, that is at most twice ``100 - percent`` in 100
    of the grams, so beyond these the rest of an opening is shared.  Of two openings, the one
    that ends at the lower hash lies within the other.
    """
    return 2 * (100 - percent) * n // 100 + max(1, -(-n * SHARED_NEIGHBOURS // 100))


def neighbours(grams: np.ndarray) -> np.ndarray:
    """Hashes of each gram with the next one of the sorted set, and of the last with none."""
    return combine(grams, np.append(grams[1:], np.uint64(0)))


def class_grams(df: DataFrame, text_col: str, words: int, openings: int | None = None) -> DataFrame:
    """Rows ``gram``, ``class`` for every set, or for the neighbours in its opening at that many percent.

    A task sends a class again only after ``REMEMBERED`` others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, sent = HashedWords(), set()
        for batch in batches:
            for _, texts in slices(batch.column(0).to_pylist()):
                grams, names = [], []
                for g in gram_sets(texts, split, words):
                    name = _class_of(g)
                    if name is not None and name not in sent:
                        sent.add(name)
                        grams.append(g if openings is None else neighbours(g)[: opening(len(g), openings)])
                        names.append(name)
                if len(sent) > REMEMBERED:
                    sent.clear()
                if grams:
                    owner = np.repeat(np.array(names, dtype=np.int64), [len(g) for g in grams])
                    flat = np.concatenate(grams).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(owner)], ["gram", "class"])

    return df.select(F.col(f"`{text_col}`").cast("binary")).mapInArrow(run, "gram long, class long")


def promising_classes(openings: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The rows of ``sizes`` whose openings share enough neighbours with other classes to have a partner.

    A partner has at least ``percent`` in 100 as many grams, and its opening shares as much less.
    """
    users = Window.partitionBy("gram")
    several = openings.withColumn("several", F.min("class").over(users) < F.max("class").over(users)).where("several")
    seen = several.select("gram", "class").distinct().groupBy("class").agg(F.count("*").alias("seen"))
    return sizes.join(seen, "class").where(F.col("seen") * 10000 >= F.col("n") * SHARED_NEIGHBOURS * percent).drop("seen")


def shared_grams(grams: DataFrame, sizes: DataFrame, percent: int, stage) -> DataFrame:
    """Classes that can have a partner: ``class``, ``n`` and ``shared`` (their grams in other such classes, rare first).

    Grams of one class alone are dropped where they are counted.  A class whose other
    grams are fewer than its least overlap with any partner has none, so it goes, and
    the rest are counted once more.
    """
    users = Window.partitionBy("gram")
    # Repeated rows of one class go after the first count, which leaves few rows; all of this is one shuffle.
    found = grams.withColumn("users", F.count("*").over(users)).where("users > 1").select("gram", "class").distinct()
    for _ in range(2):
        counted = found.withColumn("users", F.count("*").over(users)).where("users > 1")
        entry = F.struct(F.col("users").cast("long").alias("users"), "gram")
        kept = counted.groupBy("class").agg(F.sort_array(F.collect_list(entry)).alias("shared")).join(sizes, "class")
        kept = stage(kept.where(F.size("shared") * 100 >= F.col("n") * percent))
        found = kept.select("class", F.explode("shared.gram").alias("gram"))
    return kept


def prefixes(kept: DataFrame, percent: int) -> DataFrame:
    """Prefix entries of each class: ``gram``, ``class``, ``n``, ``matches`` asked for, and the gram's
    ``place`` in the ordered set and ``i`` among the grams that others use.

    With ``n`` grams and an overlap of at least ``o``, the first ``n - o + l`` grams of
    both sides share ``l``.  Grams of one class alone come first and need no entry.
    """
    least = F.ceil(F.col("n") * percent / F.lit(100)).cast("int")
    alone = F.col("n").cast("int") - F.size("shared")
    spread = kept.withColumns({"alone": alone, "room": F.col("n").cast("int") - least - alone, "least": least})
    used = "aggregate(slice(shared, 1, greatest(room + l, 0)), 0D, (a, e) -> a + e.users)"
    cost = f"{used} * (1 + {VERIFY_COST}D / l)"
    choice = f"array_min(transform(sequence(1, least(least, {MOST_MATCHES})), l -> struct({cost} as cost, l as l))).l"
    chosen = spread.where("least > 0").withColumn("matches", F.expr(choice))
    entries = F.posexplode(F.expr("slice(shared, 1, greatest(room + matches, 0))"))
    return chosen.select("class", "n", "alone", "matches", entries.alias("i", "entry")).select(
        F.col("entry.gram").alias("gram"), "class", "n", "i", (F.col("alone") + F.col("i")).alias("place"), "matches"
    )


def _possible(a: str, b: str, percent: int) -> str:
    """Whether two classes can be similar enough if this is the rarest gram they share.

    Then all that they share stands from this gram on in both sets.  Pairs meet at
    several grams; this keeps the first and drops most of the others.
    """
    most = f"least({a}.n - {a}.place, {b}.n - {b}.place)"
    return (
        f"least({a}.n, {b}.n) * 100 >= greatest({a}.n, {b}.n) * {percent} "
        f"and ({most}) * 100 >= ({a}.n + {b}.n - ({most})) * {percent}"
    )


def enough_matches(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose prefixes share as many grams as the less demanding class asks for."""
    lists = entries.groupBy("class").agg(F.collect_list("gram").alias("prefix"), F.max("matches").alias("asks"))
    left, right = (lists.select(*[F.col(c).alias(f"{c}_{x}") for c in lists.columns]) for x in "ab")
    both = pairs.distinct().join(left, F.col("a") == F.col("class_a")).join(right, F.col("b") == F.col("class_b"))
    return both.where("size(array_intersect(prefix_a, prefix_b)) >= least(asks_a, asks_b)").select("a", "b")


def verified(pairs: DataFrame, kept: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    grams = kept.select("class", "n", F.col("shared.gram").alias("grams"))
    left = grams.select(F.col("class").alias("a"), F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    right = grams.select(F.col("class").alias("b"), F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("grams_a", "grams_b")))
    return both.where(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * percent).select("a", "b")


def components(links: DataFrame, stage) -> DataFrame:
    """``class`` and ``component`` (its smallest class) for every class in the links ``a``, ``b``.

    Each turn takes the smallest component among a class and its neighbours, then the
    component of that one, until nothing changes.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).distinct())
    found = stage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "class"))
    while True:
        near = both.join(found.select(F.col("class").alias("b"), "component"), "b").select(F.col("a").alias("class"), "component")
        low = found.union(near).groupBy("class").agg(F.min("component").alias("component"))
        jump = low.select(F.col("class").alias("component"), F.col("component").alias("further"))
        after = stage(low.join(jump, "component").select("class", F.col("further").alias("component")))
        moved = after.join(found.withColumnRenamed("component", "was"), "class").where("component <> was")
        found = after
        if moved.isEmpty():
            return found


def linked_classes(grams: DataFrame, sizes: DataFrame, percent: int, stage) -> DataFrame:
    """``class`` and ``component`` of every class that is similar to another."""
    kept = shared_grams(grams, sizes, percent, stage)
    entries = stage(prefixes(kept, percent))
    # The hub of a gram is the largest class with the fewest grams of its own: the likeliest centre of near copies.
    centre = F.struct((F.col("place") - F.col("i")).alias("alone"), (-F.col("n")).alias("size"), "class", "n", "i", "place")
    hubs = entries.groupBy("gram").agg(F.min(centre).alias("hub")).select("gram", "hub.*")
    spokes = entries.alias("x").join(hubs.alias("h"), F.expr("x.gram = h.gram and x.class <> h.class"))
    spokes = spokes.where(_possible("x", "h", percent)).select(F.col("h.class").alias("a"), F.col("x.class").alias("b"))
    links = stage(verified(enough_matches(spokes, entries), kept, percent))
    first = components(links, stage)
    labelled = entries.join(first, "class", "left").withColumn("component", F.coalesce("component", "class"))
    mixed = labelled.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = stage(labelled.join(mixed.select("gram"), "gram"))
    pairs = apart.alias("x").join(apart.alias("y"), F.expr("x.gram = y.gram and x.class < y.class and x.component <> y.component"))
    pairs = pairs.where(_possible("x", "y", percent)).select(F.col("x.class").alias("a"), F.col("y.class").alias("b"))
    return components(links.union(verified(enough_matches(pairs, entries), kept, percent)), stage)


def similar_documents(
    df: DataFrame, id_col: str, text_col: str, *, words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Rows ``id_col``, ``n_grams``, ``class``, ``component`` and ``component_id``, one for each row of ``df``.

    Two documents are linked when at least ``percent`` of all their distinct
    ``words``-grams are common to both.  ``component_id`` is the smallest id reachable
    by links, the document's own included; ``component`` tells components apart even if
    ids repeat.  Words end at white space, and A-Z are read
    as lower case.  A text of fewer words is one gram; NULL, empty or blank texts have
    none and are linked with nothing.  Repeated rows are linked as equal texts.  Rows
    with a NULL id take part, but never name a component unless all its ids are NULL.
    """
    found = _linked_texts(df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")), words, percent)
    return found.select(F.col("id").alias(id_col), "n_grams", "class", "component", "component_id")


def _linked_texts(named: DataFrame, words: int, percent: int) -> DataFrame:
    """What :func:`similar_documents` returns for rows ``id``, ``text``, and ``text_hash`` to find a row's text again."""
    if not 50 <= percent <= 100 or words < 1:
        raise ValueError("percent must lie between 50 and 100, and words be at least 1")
    stage = staged(named.sparkSession, new_run_dir(named.sparkSession, "similar-documents"))
    docs = stage(with_classes(named.withColumn("text_hash", F.xxhash64("text")), "text", words))
    sizes = docs.where("class is not null").groupBy("class").agg(F.max("n_grams").alias("n"), F.min("id").alias("first_id"))
    if percent >= LEAST_NEIGHBOURLY:
        promising = stage(promising_classes(class_grams(named, "text", words, percent), sizes, percent))
    else:
        promising = stage(sizes)
    # One text of each class is enough. Texts that share the hash of its id may come along; their classes drop out by ``promising``.
    chosen = promising.select(F.xxhash64("first_id").alias("id_hash")).distinct()
    if promising.count() <= BROADCAST_IDS:
        chosen = F.broadcast(chosen)
    texts = named.withColumn("id_hash", F.xxhash64("id")).join(chosen, "id_hash", "left_semi")
    linked = linked_classes(class_grams(texts, "text", words), promising.select("class", "n"), percent, stage)
    named_classes = sizes.join(linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    lowest = named_classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answer = stage(named_classes.join(lowest, "component").select("class", "component", "component_id"))
    return docs.join(answer, "class", "left").withColumn("component_id", F.coalesce("component_id", "id"))


def keep_one_of_similar(df: DataFrame, id_col: str, text_col: str, *, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The row with the smallest id of each component, and all rows without words.

    Repeated rows count as similar, so one of them stays.  Columns are those of ``df``.
    """
    identity, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    found = _linked_texts(df.select(identity.alias("id"), text.alias("text")), words, percent).where("class is not null")
    first = F.min(F.struct(F.xxhash64("id").alias("id_hash"), "class", "text_hash"))
    chosen = found.where(F.col("id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(first.alias("kept"))
    # Rows are found again by hashes of their id and text, so that whole rows never leave Spark for their class.
    marks = ["id_hash", "text_hash"]
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    wordy = F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = df.select(row, F.xxhash64(identity).alias("id_hash"), F.xxhash64(text).alias("text_hash"), wordy.alias("wordy"))
    one = rows.where("wordy").join(chosen.select("kept.id_hash", "kept.text_hash"), marks).dropDuplicates(marks)
    return one.select("row.*").union(rows.where("not wordy").select("row.*"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of all documents that share 85 in 100 of their 4-word shingles.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = similar_documents(docs, "doc_id", "text", words=4, percent=85)
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), "component_id")
