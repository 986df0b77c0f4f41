"""Groups words of a corpus that differ by one letter, with k-d trees over their letter counts.

Inserting, deleting or replacing one letter changes the letter counts of a word by two
at most, summed over all letters.  So the words near a given one are found by range
searches among the words of its length, one less and one more, and the order of letters
is compared for what the searches return.

A first k-d tree, built from a bounded sample of the vocabulary, cuts the space of
letter counts into regions.  Each word lives in one region and visits those within
reach.  A region builds one k-d tree for each word length and answers its visitors,
so no word is compared with all others, and the result doesn't depend on the sample.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.snapshots import new_run_dir, staged

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters share this many counters: a to z have their own, the others divide the rest.
COUNTERS = 32
#: Counts above this are taken as this, which never makes two words look further apart.
MOST = 4
REACH = 2
#: Words in a leaf of a region's tree.
LEAF_WORDS = 128
#: Average number of words living in a region.
REGION_WORDS = 1 << 13
#: About this many words of any vocabulary, chosen by hash, decide where regions end.
SAMPLE = 1 << 16
#: A task sums up counts of this many words before it sends them.
WORDS_HELD = 1 << 19


def _letters() -> np.ndarray:
    """The counter of each Latin-1 letter."""
    counter = 26 + np.arange(256) % (COUNTERS - 26)
    counter[ord("a") : ord("z") + 1] = np.arange(26)
    return counter


LETTERS = _letters()


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Counts of the letters of equally long words, whose Latin-1 bytes are the rows."""
    n = len(letters)
    cells = LETTERS[letters] + COUNTERS * np.arange(n)[:, None]
    return np.minimum(np.bincount(cells.ravel(), minlength=n * COUNTERS).reshape(n, COUNTERS), MOST).astype(np.int8)


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the places of its words and their bytes as a matrix."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        yield at, np.frombuffer(b"".join([words[i] for i in at]), dtype=np.uint8).reshape(len(at), n)


@dataclass
class Box:
    """A node of a k-d tree: the box around its points, and either two children or its points."""

    low: np.ndarray
    high: np.ndarray
    children: tuple[Box, ...] = ()
    points: np.ndarray | None = None

    def near(self, vectors: np.ndarray) -> np.ndarray:
        """Which vectors have the box within reach."""
        outside = np.maximum(np.maximum(self.low - vectors, vectors - self.high), 0)
        return outside.sum(axis=1, dtype=np.int16) <= REACH


def split(vectors: np.ndarray) -> tuple[int, int] | None:
    """The counter and the value above which it holds the share nearest to half of the vectors; None if all are equal."""
    above = np.stack([(vectors > value).mean(axis=0) for value in range(MOST)])
    even = np.abs(above - 0.5)
    value, counter = np.unravel_index(even.argmin(), even.shape)
    return None if even[value, counter] == 0.5 else (int(counter), int(value))


def build(vectors: np.ndarray, rows: np.ndarray, leaf: int) -> Box:
    """The k-d tree of some rows, with the smallest boxes around them."""
    some = vectors[rows]
    low, high = some.min(axis=0), some.max(axis=0)
    cut = split(some) if len(rows) > leaf else None
    if cut is None:
        return Box(low, high, points=rows)
    above = some[:, cut[0]] > cut[1]
    return Box(low, high, (build(vectors, rows[~above], leaf), build(vectors, rows[above], leaf)))


def regions(sample: np.ndarray, leaf: int, low: np.ndarray | None = None, high: np.ndarray | None = None) -> Iterator[Box]:
    """Boxes that fill the whole space and hold about ``leaf`` vectors of the sample each."""
    low = np.zeros(COUNTERS, np.int8) if low is None else low
    high = np.full(COUNTERS, MOST, np.int8) if high is None else high
    cut = split(sample) if len(sample) > leaf else None
    if cut is None:
        yield Box(low, high)
        return
    counter, value = cut
    above, below_high, above_low = sample[:, counter] > value, high.copy(), low.copy()
    below_high[counter], above_low[counter] = value, value + 1
    yield from regions(sample[~above], leaf, low, below_high)
    yield from regions(sample[above], leaf, above_low, high)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in the rows of ``a`` and ``b`` differ by exactly one letter replaced, or inserted into the longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    ahead, behind = np.cumsum(a != b[:, :-1], axis=1) > 0, a != b[:, 1:]
    # Up to the inserted letter the words agree from the left, after it from the right.
    return ~(ahead & behind).any(axis=1)


class Neighbours:
    """Answers, for words that visit a region, which of the words living there are near."""

    def __init__(self, words: list[bytes], n: np.ndarray):
        # Places in this order are also ranks: the most frequent first, then in order of letters.
        order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
        self.words, self.n, self.trees = [words[i] for i in order], n[order], {}
        for at, letters in by_length(self.words):
            vectors = letter_counts(letters)
            self.trees[letters.shape[1]] = at, letters, _unary(vectors), build(vectors, np.arange(len(at)), LEAF_WORDS)

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """How many words are near each given one, and the place of the best (the number of words if none)."""
        found, best = np.zeros(len(words), np.int64), np.full(len(words), len(self.words))
        for at, letters in by_length(words):
            vectors = letter_counts(letters)
            codes, length = _unary(vectors), letters.shape[1]
            for other in (length - 1, length, length + 1):
                if other in self.trees:
                    home, there, there_codes, tree = self.trees[other]
                    for a, b in _search(tree, vectors, np.arange(len(at)), codes, there_codes, REACH - (other != length)):
                        near = one_edit(letters[a], there[b])
                        a, b = at[a[near]], home[b[near]]
                        found += np.bincount(a, minlength=len(words))
                        np.minimum.at(best, a, b)
        return found, best


def _unary(vectors: np.ndarray) -> np.ndarray:
    """Counts as runs of ones in two 64-bit numbers, so that the bits that differ are the distance."""
    runs = vectors[:, :, None] > np.arange(MOST)
    return np.packbits(runs.reshape(len(vectors), -1), axis=1).view(np.uint64)


def _search(box: Box, vectors, rows, codes, there_codes, reach) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row and a point of the tree within reach."""
    rows = rows[box.near(vectors[rows])]
    if not len(rows):
        return
    for child in box.children:
        yield from _search(child, vectors, rows, codes, there_codes, reach)
    if box.points is not None:
        there = there_codes[box.points]
        step = max(1, (1 << 20) // len(there))
        for first in range(0, len(rows), step):
            some = rows[first : first + step]
            apart = sum(np.bitwise_count(codes[some, i, None] ^ there[:, i]) for i in range(codes.shape[1]))
            a, b = np.nonzero(apart <= reach)
            yield some[a], box.points[b]


def count_words(df: DataFrame, id_col: str, text_col: str, noise: int = 97) -> DataFrame:
    """``word`` and ``n``: how often each word occurs, with A-Z in lower case.

    Words are runs of ASCII letters and of U+00C0 to U+00FF.  If ``noise`` divides the
    CRC-32 of ``<id>:<word>``, the word loses the letter at that number modulo its length
    everywhere in this text; 0 leaves all words as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def send() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
            total.clear()
            return out

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                start = zlib.crc32(f"{name}:".encode())
                for word, n in Counter(WORD.findall((text or b"").lower().decode())).items():
                    if noise and (h := zlib.crc32(word.encode(), start)) % noise == 0:
                        word = word[: (at := h % len(word))] + word[at + 1 :]
                    total[word] += n
                if len(total) > WORDS_HELD:
                    yield send()
        yield send()

    named = df.select(F.col(f"`{id_col}`").cast("string"), F.col(f"`{text_col}`").cast("binary"))
    return named.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` for every word with others one edit away.

    ``words`` has ``word`` (different ones, of Latin-1 letters) and ``n``.  ``best`` has the
    near word of largest ``n``, the first in code-point order among equals, and its ``n``.
    """
    packed = words.select(F.encode("word", "ISO-8859-1").alias("word"), "n")
    count = words.count()
    chosen = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) * count < F.lit(SAMPLE << 30)
    sampled = [r[0] for r in packed.where(chosen).select("word").collect()]
    sample = np.concatenate([np.zeros((0, COUNTERS), np.int8), *(letter_counts(m) for _, m in by_length([bytes(w) for w in sampled]))])
    boxes = list(regions(sample, max(1, len(sample) * REGION_WORDS // max(1, count))))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, letters in by_length(batch.column(0).to_pylist()):
                vectors = letter_counts(letters)
                for region, box in enumerate(boxes):
                    near = np.flatnonzero(box.near(vectors))
                    if len(near):
                        some = batch.take(pa.array(at[near]))
                        lives = ((vectors[near] >= box.low) & (vectors[near] <= box.high)).all(axis=1)
                        where = pa.array(np.full(len(near), region, np.int32))
                        yield pa.RecordBatch.from_arrays([where, pa.array(lives), *some.columns], ["region", "lives", "word", "n"])

    def answer(table: pa.Table) -> pa.Table:
        home = table.filter(table["lives"])
        there = Neighbours(home["word"].to_pylist(), home["n"].to_numpy())
        found, best = there(table["word"].to_pylist())
        some = np.flatnonzero(found)
        near = [{"less": -int(there.n[i]), "word": there.words[i].decode("latin-1")} for i in best[some]]
        kind = pa.struct([("less", pa.int64()), ("word", pa.string())])
        return pa.table({"word": table["word"].take(pa.array(some)), "n_near": pa.array(found[some]), "best": pa.array(near, kind)})

    visits = packed.mapInArrow(visit, "region int, lives boolean, word binary, n long")
    found = visits.groupBy("region").applyInArrow(answer, "word binary, n_near long, best struct<less: long, word: string>")
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return merged.select(F.decode("word", "ISO-8859-1").alias("word"), "n_near", F.struct("best.word", (-F.col("best.less")).alias("n")).alias("best"))


def spelling_variants(
    df: DataFrame, id_col: str, text_col: str, *, letters: int = 5, least: int = 3, times: int = 2, noise: int = 0
) -> DataFrame:
    """The words of all texts with their likely spellings: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words of fewer than ``letters`` letters or ``least`` occurrences are left out.  ``n_near``
    counts the words one edit away.  The most frequent of them (the first in code-point
    order among equals) is the word's ``form`` if it occurs at least ``times`` times as
    often, else ``form`` and its count ``form_n`` are NULL.  ``root`` is reached by following
    forms to the last.

    NULL and empty texts have no words, a NULL id reads as ``None``, and repeated rows count
    each time.  For ``noise``, see :func:`count_words`.
    """
    if times < 2:
        raise ValueError("times must be at least 2, so that forms lead to ever more frequent words")
    stage = staged(df.sparkSession, new_run_dir(df.sparkSession, "spelling"))
    counted = count_words(df, id_col, text_col, noise).where((F.length("word") >= letters) & (F.col("n") >= least))
    words = stage(counted)
    good = F.col("best.n") >= times * F.col("n")
    found = stage(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(good, F.col("best.word")).alias("form"), F.when(good, F.col("best.n")).alias("form_n"),
    ))
    # Each turn doubles the steps taken; counts at least double with each step, so few turns are needed.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            break
    out = found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return out.select("word", "form", "root", "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants in all documents, where about one word in 97 of each document has lost a letter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return spelling_variants(docs, "doc_id", "text", noise=97)
