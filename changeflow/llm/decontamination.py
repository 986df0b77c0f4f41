"""Finds benchmark passages in documents with a prefix-filtered containment join.

An item's windows are its runs of ``window`` consecutive words (a shorter item is
one window).  A document can contain a window only if it contains every word of
it, so one necessary word is enough to find candidates: words are ordered by how
often the documents use them, and the rarest word of each window is its anchor.
Documents are joined with the anchors; a candidate must have room for the window
around the anchor, and is then compared word by word.

Items are taken in blocks of bounded size, each sent to every task, and the
documents stay where they are: nothing is shuffled but counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import HashedWords, slices, with_text_columns

WINDOW = 10
#: Items are searched in blocks of about this many bytes of text.
BLOCK_BYTES = 4 << 20
#: Candidate windows compared at once.
COMPARED = 1 << 18

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Items with an id and a text, in blocks of bounded size."""
    rows = items.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("binary")).dropna().distinct()
    block, size = [], 0
    for item, text in rows.toLocalIterator():
        block.append((item, bytes(text)))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def word_counts(docs: DataFrame, text_col: str, words: np.ndarray) -> np.ndarray:
    """How often all documents use each of ``words`` (sorted hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, total = HashedWords(SEPARATORS), np.zeros(len(words), dtype=np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0).to_pylist()):
                found, _ = split(texts)
                at = np.searchsorted(words, found)
                at[at == len(words)] = 0
                total += np.bincount(at[words[at] == found], minlength=len(words))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["word", "n"])

    counted = docs.select(F.col(f"`{text_col}`").cast("binary")).mapInArrow(run, "word long, n long")
    summed = counted.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(words), dtype=np.int64)
    out[summed["word"].to_numpy()] = summed["n"].to_numpy()
    return out


class WindowIndex:
    """The distinct windows of a block of items, found by their rarest word."""

    def __init__(self, block: list[tuple], window: int):
        self.items = [item for item, _ in block]
        self.words, begins = HashedWords(SEPARATORS)([text for _, text in block])
        seen: dict[bytes, int] = {}
        self.holders: list[set[int]] = []
        spans = []
        for i, (low, high) in enumerate(zip(begins[:-1], begins[1:], strict=True)):
            size = min(window, int(high - low))
            for s in range(int(low), int(high) - size + 1 if size else int(low)):
                k = seen.setdefault(self.words[s : s + size].tobytes(), len(spans))
                if k == len(spans):
                    spans.append((s, size))
                    self.holders.append(set())
                self.holders[k].add(i)
        self.spans = np.array(spans, dtype=np.int64).reshape(-1, 2)
        self.vocabulary = np.unique(self.words)

    def order_by(self, counts: np.ndarray) -> None:
        """Choose the anchors, given how often documents use each word of the vocabulary."""
        rank = np.empty(len(self.vocabulary), dtype=np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(rank))
        ranks = rank[np.searchsorted(self.vocabulary, self.words)]
        at = np.array([int(np.argmin(ranks[s : s + n])) for s, n in self.spans], dtype=np.int64)
        anchor = self.words[self.spans[:, 0] + at] if len(at) else self.words[:0]
        order = np.argsort(anchor, kind="stable")
        self.at, self.order = at[order], order
        self.anchors, first = np.unique(anchor[order], return_index=True)
        self.first = np.append(first, len(order))
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[self.anchors & np.uint64(0xFFFF)] = True

    def find(self, words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of windows in the documents: first word, and window number."""
        places = np.flatnonzero(self.maybe[words & np.uint64(0xFFFF)])
        k = np.searchsorted(self.anchors, words[places])
        k[k == len(self.anchors)] = 0
        real = self.anchors[k] == words[places] if len(self.anchors) else np.zeros(len(k), dtype=bool)
        places, k = places[real], k[real]
        many = self.first[k + 1] - self.first[k]
        ends = np.cumsum(many)
        found, i = [], 0
        while i < len(places):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + COMPARED)))
            n = many[i:j]
            row = np.repeat(self.first[k[i:j]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            place = np.repeat(places[i:j], n)
            window = self.order[row]
            start, size = place - self.at[row], self.spans[window, 1]
            doc = np.searchsorted(begins, place, side="right") - 1
            fits = np.flatnonzero((start >= begins[doc]) & (start + size <= begins[doc + 1]))
            start, size, window = start[fits], size[fits], window[fits]
            for step in range(int(size.max(initial=0))):
                inside = size > step
                same = ~inside
                same[inside] = words[start[inside] + step] == self.words[self.spans[window[inside], 0] + step]
                start, size, window = start[same], size[same], window[same]
            found.append((start, window))
            i = j
        if not found:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        return np.concatenate([s for s, _ in found]), np.concatenate([w for _, w in found])

    def matcher(self):
        """A function of texts that gives each one's word count, hit runs of words, and items found."""
        split = HashedWords(SEPARATORS)

        def match(texts: list[bytes]) -> dict[str, list]:
            words, begins = split(texts)
            start, window = self.find(words, begins)
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + self.spans[window, 1], -1)
            runs: list[list] = [[] for _ in texts]
            held: list[set] = [set() for _ in texts]
            hit = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
            hit_doc = np.searchsorted(begins, start, side="right") - 1
            for d in np.unique(hit_doc):
                low, high = int(begins[d]), int(begins[d + 1])
                edge = np.diff(np.concatenate([[0], hit[low + 1 : high + 1].astype(np.int8), [0]]))
                pairs = zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist(), strict=True)
                runs[d] = [{"start": a, "end": b} for a, b in pairs]
            for d, w in np.unique(np.stack([hit_doc, window], axis=1), axis=0) if len(window) else ():
                held[d].update(self.holders[w])
            return {
                "n_words": np.diff(begins),
                "runs": runs,
                "found": [[self.items[i] for i in sorted(h)] for h in held],
            }

        return match


def find_passages(
    docs: DataFrame,
    text_col: str,
    items: DataFrame,
    item_id_col: str,
    item_text_col: str,
    *,
    window: int = WINDOW,
) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of an item window),
    ``hit_runs`` (word positions of the windows found, end exclusive; runs found for
    different blocks of items may overlap) and ``hit_items`` (ids of the items found,
    each once).  A NULL or empty text has no words and no hits; items without id,
    text or words are never found; items of equal text are found together.  Input
    columns with these names are replaced.  With no items, nothing is hit.
    """
    spark = docs.sparkSession
    item_type = items.schema[item_id_col].dataType.simpleString()
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_hit", "hit_runs", "hit_items")]
    out = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"),
        F.col(f"`{text_col}`").alias("text"),
        F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("hit_runs"),
        F.expr(f"cast(array() as array<{item_type}>)").alias("hit_items"),
    )
    fields = f"n_words long, runs array<struct<start: int, end: int>>, found array<{item_type}>"
    for block in item_blocks(items, item_id_col, item_text_col) if items.columns else ():
        index = WindowIndex(block, window)
        index.order_by(word_counts(docs, text_col, index.vocabulary))
        sent = spark.sparkContext.broadcast(index)
        out = with_text_columns(out, "text", lambda sent=sent: sent.value.matcher(), fields).select(
            "doc", "text", "n_words",
            F.concat("hit_runs", "runs").alias("hit_runs"),
            F.array_union("hit_items", "found").alias("hit_items"),
        )
    if "n_words" not in out.columns:
        split = WindowIndex([], window)
        split.order_by(np.zeros(0, dtype=np.int64))
        out = with_text_columns(out, "text", split.matcher, fields)
    hit_words = F.expr("array_distinct(flatten(transform(hit_runs, r -> sequence(r.start, r.end - 1))))")
    return out.select("doc.*", "n_words", F.size(hit_words).cast("long").alias("n_hit"), "hit_runs", "hit_items")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is benchmark text, in windows of ten words.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the
    ids found, sorted as text and joined by commas) and ``contaminated``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_passages(docs, "text", items, "item_id", "text")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("hit_items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
