"""Scores texts with an n-gram language model trained on the corpus.

All words, pairs and triples of words of the training documents are counted exactly;
none is left out for being rare, at any corpus size.  The texts are dealt to groups,
and each group sends its different words and triples to the parts, by the hash of a
triple's first two words, that add up their counts and answer with the sums.  A pair is
followed by something wherever it occurs, so its count is the sum over the triples that
begin with it, which meet in one part; pairs are never sent.  A triple is sent once per
group, so that a frequent one weighs no more than others, and texts that are both learned
and scored send theirs once for both.

A word's probability mixes its share among the words seen after the two words before
it with its probability after one word, and that in turn with its smoothed share of
the corpus.  The rarer a context, the more the shorter one counts.  Each text ends
with a token of its own, so a context's count is the sum over the words that follow it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .texts import HashedWords, combine, slices
from .training import in_training

SCORES = ("n_tokens", "n_known", "base_score", "score")
#: Stands for the end of a text, which counts as a token.
END = np.uint64(0x5BD1E995A3C59AC3)
#: Bytes of text in a group, and how many groups there are for each part.
GROUP_BYTES = 4 << 20
PART_GROUPS = 2
#: How many sightings of a context the shorter context's probability weighs as much as.
PRIOR = 100.0
#: Bits of a triple's key that stand for its first two words, and for the word that follows them.
#: A word has all of these bits, so that no two words share a count; a few rare triples may.
PAIR_BITS, NEXT_BITS = np.uint64(38), np.uint64(22)


class Ngrams:
    """Keys of each token of some texts: of the word itself, and of the triple made of it, the word before and the one after.

    After the last token comes a mark of its own.  The first token of a text has no triple, and 0 as its key.
    """

    def __init__(self):
        self.split = HashedWords()

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Two rows of keys, and where each text's tokens begin (with the total at the end)."""
        words, begins = self.split(texts)
        words, begins = np.insert(words, begins[1:], END), begins + np.arange(len(begins))
        after = np.append(words[1:], END)
        after[begins[1:] - 1] = 0
        keys = np.zeros((2, len(words)), dtype=np.uint64)
        keys[0] = words >> np.uint64(64) - PAIR_BITS - NEXT_BITS
        pairs = combine(words[:-1], words[1:]) >> np.uint64(64) - PAIR_BITS
        keys[1, 1:] = pairs << NEXT_BITS | after[1:] >> np.uint64(64) - NEXT_BITS
        keys[1, begins[:-1]] = 0
        return keys, begins


def _cuts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins in sorted keys, with the total at the end; parts are equal ranges of all pairs."""
    bounds = np.array([(i << int(PAIR_BITS)) // parts << int(NEXT_BITS) for i in range(parts)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, bounds), len(keys))


def _packed(values: np.ndarray) -> bytes:
    """Integers byte by byte, the lowest bytes of all first, so that leading zeros are compressed away."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes | pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _different(ngrams: Ngrams, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys of texts in order, and how often each occurs."""
    found = [np.unique(ngrams(some)[0], return_counts=True) for _, some in slices(texts)]
    return _added(np.concatenate([np.zeros(1, np.uint64), *(k for k, _ in found)]), np.concatenate([[0], *(n for _, n in found)]))


def _added(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys above 0 in order, and the sums of their counts."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first][1:], np.add.reduceat(n, first)[1:]


def _groups(df: DataFrame) -> int:
    return 1 + (df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES


@dataclass(frozen=True)
class LanguageModel:
    """The texts to learn from, and their numbers of all and of different tokens."""

    texts: DataFrame | None
    tokens: int
    types: int

    def chances(self, word, last, pair, before, triple) -> tuple[np.ndarray, np.ndarray]:
        """Probability of a word alone and after two others, from the counts of the word, of the
        last word before it, of both, of the two words before it, and of all three."""
        alone = (word + 1.0) / (self.tokens + self.types + 1)
        after = (pair + PRIOR * alone) / (last + PRIOR)
        return alone, (triple + PRIOR * after) / (before + PRIOR)


def train_model(df: DataFrame, text_col: str) -> LanguageModel:
    """Count the words of all texts of ``df``; longer n-grams are counted when texts are scored."""
    # Copies of a text are dealt to different groups if anything else differs.
    deal = F.xxhash64(*[F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind]).alias("deal")
    texts = df.select(deal, F.col(f"`{text_col}`").cast("binary").alias("text"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = Ngrams()
        for batch in batches:
            found = [ngrams(some)[0][0] for _, some in slices(batch.column(0).to_pylist())]
            if found:
                keys, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    counts = texts.select("text").mapInArrow(words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return LanguageModel(texts, tokens, types)


def _scored(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Scores of the texts marked ``rate``, by n-gram counts of those marked ``learn``; ``row`` is kept."""
    groups, chances = _groups(rows), LanguageModel(None, model.tokens, model.types).chances
    parts, group = -(-groups // PART_GROUPS), F.pmod("deal", F.lit(groups)).cast("int")
    rows = rows.select(group.alias("group"), "learn", "rate", "row", "text")

    def ask(table: pa.Table) -> pa.Table:
        ngrams, learn = Ngrams(), table["learn"]
        known, n = _different(ngrams, table.filter(learn)["text"].to_pylist())
        other, _ = _different(ngrams, table.filter(pc.invert(learn))["text"].to_pylist())
        if len(other):
            known, n = _added(np.concatenate([[np.uint64(0)], known, other]), np.concatenate([[0], n, np.zeros(len(other), np.int64)]))
        cuts = _cuts(known, parts)
        some = np.flatnonzero(np.diff(cuts))
        keys = [_packed(np.diff(known[cuts[p] : cuts[p + 1]], prepend=np.uint64(0))) for p in some]
        return pa.table({
            "part": pa.array(some, pa.int32()), "group": pa.array([table["group"][0].as_py()] * len(some), pa.int32()),
            "keys": pa.array(keys, pa.binary()), "n": pa.array([_packed(n[cuts[p] : cuts[p + 1]]) for p in some], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        ends = np.cumsum([x.as_buffer().size // 8 for x in table["keys"]])
        keys, n = np.empty((2, ends[-1]), dtype=np.uint64)
        for end, some, counts in zip(ends, table["keys"], table["n"], strict=True):
            counts = _unpacked(counts.as_buffer())
            np.cumsum(_unpacked(some.as_buffer()), out=keys[end - len(counts) : end])
            n[end - len(counts) : end] = counts
        order = np.argsort(keys)
        keys, n, answers, known = keys[order], n[order], {}, np.uint64(0)
        # How often a pair goes on in other ways is mostly 0, and so takes less room than its count.
        for name, new in (("n", np.diff(keys) != 0), ("others", np.diff(keys >> NEXT_BITS) != 0)):
            new = np.append(True, new)
            sums = np.empty_like(n)
            sums[order] = np.add.reduceat(n, np.flatnonzero(new))[np.cumsum(new) - 1]
            answers[name] = pa.array(map(_packed, np.split(sums - known, ends[:-1])), pa.binary())
            known = sums
        return pa.table({"group": table["group"], "part": table["part"], **answers})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        ngrams, texts = Ngrams(), table["text"].to_pylist()
        keys = np.append(np.uint64(0), _different(ngrams, texts)[0])
        answers = answers.sort_by("part")
        n, others = (np.concatenate([[0], *(_unpacked(x).astype(np.int64) for x in answers[k].to_pylist())]) for k in ("n", "others"))
        rated = table.filter(table["rate"])
        sums = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2]
        for _, some in slices(rated["text"].to_pylist()):
            grams, begins = ngrams(some)
            at = np.searchsorted(keys, grams)
            # A token's triple ends with the next one, so the triple that it ends itself is the one of the token before.
            word, pair, next_triple = n[at[0]], n[at[1]] + others[at[1]], n[at[1]]
            last, before, triple = (np.append(0, x[:-1]) for x in (word, pair, next_triple))
            last[begins[:-1]] = before[begins[:-1]] = triple[begins[:-1]] = 0
            alone, after = chances(word, last, pair, before, triple)
            sums.append([np.diff(begins), *(np.add.reduceat(x, begins[:-1]) for x in ((word > 0).astype(np.int64), np.log10(alone), np.log10(after)))])
        return pa.table([rated["row"], rated["text"], *(np.concatenate(x) for x in zip(*sums, strict=True))], names=["row", "text", *SCORES])

    asked = rows.groupBy("group").applyInArrow(ask, "part int, group int, keys binary, n binary")
    answers = asked.groupBy("part").applyInArrow(answer, "group int, part int, n binary, others binary")
    schema = StructType([rows.schema["row"], rows.schema["text"]])
    for name, kind in zip(SCORES, ("long", "long", "double", "double"), strict=True):
        schema = schema.add(name, kind)
    return rows.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(lambda a, b: score(a, b), schema)


def score_texts(df: DataFrame, id_col: str, text_col: str, model: LanguageModel, learned: Column | None = None) -> DataFrame:
    """``df`` with ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text and its end: the base score
    takes each word alone, the score uses the words before it.  A NULL or empty text is
    its end token.  Equal texts get equal scores.  If nothing was trained on, both
    scores are 0.  Input columns with these names are replaced.  If the model's texts
    are rows of ``df``, ``learned`` may mark them, so that they are read and sent once.
    """
    kept = [c for c in df.columns if c.lower() not in SCORES]
    row = F.struct(F.lit(True).alias("__row"), *[F.col(f"`{c}`") for c in kept if c != text_col])
    learn = F.lit(False) if learned is None else F.coalesce(learned, F.lit(False))
    deal = F.xxhash64(f"`{id_col}`", f"`{text_col}`").alias("deal")
    rows = df.select(deal, learn.alias("learn"), F.lit(True).alias("rate"), row.alias("row"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    if learned is None:
        other = F.lit(None).cast(rows.schema["row"].dataType)
        rows = rows.unionByName(model.texts.select("deal", F.lit(True).alias("learn"), F.lit(False).alias("rate"), other.alias("row"), "text"))
    text = F.col("text").cast("string").alias(text_col)
    return _scored(rows, model).select(*[text if c == text_col else F.col("row").getField(c).alias(c) for c in kept], *SCORES)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents, trained on six sevenths of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    training, held_out = in_training("doc_id", 7, 2)
    model = train_model(docs.where(training), "text")
    return score_texts(docs, "doc_id", "text", model, training).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
