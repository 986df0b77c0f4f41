"""Scores document quality with supervised subword embeddings.

Words and runs of ``GRAMS`` bytes are hashed to rows of one table of learned
vectors.  A document is the mean of its vectors; a softmax over two outputs gives
the probability that it is good.  Both layers are trained together by stochastic
gradient descent in numpy on a bounded sample of labelled documents.

After training, each hashed row is folded with the output layer into one number,
so scoring a text of any length is a sum of table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import HashedWords, slices, with_text_columns
from .training import in_training, labelled_sample

BUCKETS = 1 << 17
GRAMS = (3, 4)
DIMENSIONS = 8
SAMPLE_ROWS = 5000
EPOCHS = 5
RATE = 0.5
#: Quality score from which a document counts as good.
GOOD = 0.3


class Subwords:
    """Hashed rows of the words and byte runs of texts.  Row 0 marks a word that repeats the one before it."""

    def __init__(self):
        self.words = HashedWords(fold=False)
        self.mix = np.random.default_rng(7).integers(1, 1 << 62, max(GRAMS), dtype=np.uint64) | np.uint64(1)

    def _row(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - 17)).astype(np.int64) % (BUCKETS - 1) + 1

    def __call__(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each kind of feature: its rows in order, and where each text's rows begin (with the end)."""
        data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
        starts, ends = self.words.spans(data)
        sizes = np.array([len(t) for t in texts])
        begins = np.cumsum([0, *(sizes + 1)])
        words = self.words.hashes(data, starts, ends)
        at = np.searchsorted(starts, begins)
        yield self._row(words), at
        same = np.flatnonzero(words[1:] == words[:-1]) + 1
        same = same[~np.isin(same, at)]
        yield np.zeros(len(same), dtype=np.int64), np.searchsorted(same, at)
        wide = self.words.values[data]
        for n in GRAMS:
            if len(data) < n:
                continue
            hashes = np.zeros(len(data) - n + 1, dtype=np.uint64)
            for k in range(n):
                hashes += wide[k : len(data) - n + 1 + k] * self.mix[k]
            # Runs that would reach into the next text are left out.
            inside = np.ones(len(hashes), dtype=bool)
            for k in range(n):
                over = begins[1:-1] - 1 - k
                inside[over[(over >= 0) & (over < len(hashes))]] = False
            kept = np.flatnonzero(inside)
            yield self._row(hashes[kept] * np.uint64(0x9E3779B97F4A7C15)), np.searchsorted(kept, begins)


def train(texts: list[bytes], labels: np.ndarray, seed: int = 1) -> tuple[np.ndarray, float]:
    """Learn both layers; returns the folded weight of each hashed row, and the bias."""
    rng, subwords = np.random.default_rng(seed), Subwords()
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    out, bias = np.zeros((DIMENSIONS, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    examples = []
    for _, group in slices(texts):
        kinds = list(subwords(group))
        for d in range(len(group)):
            rows = np.concatenate([rows[at[d] : at[d + 1]] for rows, at in kinds])
            used, times = np.unique(rows, return_counts=True)
            examples.append((used.astype(np.int32), (times / max(1, len(rows))).astype(np.float32)))
    steps = EPOCHS * max(1, len(examples))
    for step, i in enumerate(np.concatenate([rng.permutation(len(examples)) for _ in range(EPOCHS)]) if examples else ()):
        used, share = examples[i]
        rate = np.float32(RATE * (1 - step / steps))
        mean = share @ vectors[used]
        logits = mean @ out + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[int(labels[i])] -= 1
        back = out @ error
        out -= rate * np.outer(mean, error)
        bias -= rate * error
        # Each vector moves by its share of the mean, scaled up so that rare rows learn as well.
        vectors[used] -= (rate * np.minimum(1, share * len(used)))[:, None] * back
    return vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0])


def score_quality(df: DataFrame, text_col: str, weights: np.ndarray, bias: float, out_col: str = "score") -> DataFrame:
    """``df`` with the probability that each text is good in ``out_col`` (replaced if it exists).

    The whole text counts.  NULL and empty texts have no features and get the score of
    the bias alone; equal texts get equal scores.
    """
    sent = df.sparkSession.sparkContext.broadcast(weights.astype(np.float64))  # one number per hashed row: 1 MB

    def make():
        table, subwords = sent.value, Subwords()

        def score(texts: list[bytes]) -> dict[str, np.ndarray]:
            total, count = np.zeros(len(texts)), np.zeros(len(texts))
            for rows, at in subwords(texts):
                sums = np.concatenate([[0.0], np.cumsum(table[rows])])
                total += sums[at[1:]] - sums[at[:-1]]
                count += np.diff(at)
            logit = bias + total / np.maximum(1, count)
            return {out_col: 1 / (1 + np.exp(-np.clip(logit, -50, 50)))}

        return score

    return with_text_columns(df, text_col, make, f"`{out_col}` double")


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Train on at most ``rows`` labelled documents; ``labels`` has ``doc_id`` and ``quality``."""
    sample = labelled_sample(docs, labels, "doc_id", "text", "quality", rows)
    found = sample.select("id", F.col("text").cast("binary").alias("text"), "label").toArrow().sort_by("id")
    return train(found["text"].to_pylist(), found["label"].to_numpy())


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels.

    Returns ``doc_id``, ``held_out`` (its label was not used), ``score`` and ``predicted``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    training, held_out = in_training("doc_id", 5, 0)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(training)
    scored = score_quality(docs, "text", *fit_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
