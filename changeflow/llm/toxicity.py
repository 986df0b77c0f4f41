"""Scores toxicity with a weighted finite-state grammar over clauses.

Each word becomes a symbol: insult, threat, target, negation, reporting verb or
other.  Small transducers rewrite the symbols of a clause: reported speech and
negation mark the insults they cover, targets turn insults into attacks and
threatening verbs into threats.  They are composed into one machine, which reads
each clause once; the clauses' labels carry weights, and a document's score is
the logistic of their sum.

Insults and label weights are learned from labelled documents.  An insult is a
word or the stem of a word family that occurs, far beyond chance, only in toxic
documents; one that clean documents use at times is a hint, and several hints
count as much as an insult.  Stems also match inflections that training never saw.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import with_text_columns
from .training import fit_logistic, in_training, labelled_sample

SAMPLE_ROWS = 20000
#: Score from which a document counts as toxic.
TOXIC = 0.3

#: Symbols: i insult, h hint, t threatening verb, y target, n negation, r reporting verb, o other word.
SYMBOLS = "ihtynro"
#: Endings of regular English verbs.
ENDINGS = ("", "s", "ed", "ing")
# Function words of the grammar, by symbol.
WORDS = {
    "t": [verb + end for verb in "kill hurt destroy attack murder".split() for end in ENDINGS]
    + "shoot shooting shot stab stabbed stabbing strangle strangled strangling beat beating beaten".split()
    + "töten töte schlagen schlage matar mataré golpear golpearé tuer tuerai frapper frapperai".split(),
    "y": "you your yourself he him she her they them du dich euch tú te ustedes tu toi vous".split(),
    "n": "not never no isn aren wasn don nicht kein keine nunca jamás pas jamais".split(),
    "r": "said says called calls wrote writes quoted claimed told sagte nannte dijo llamó dit appelé".split(),
}
#: Labels of a clause's matches: plain insult, insult with a target, denied, reported, threat, hint.
LABELS = "iadqTh"
#: Weights before any label is seen, with the bias last.
PRIOR = np.array([3.0, 4.0, 1.0, 1.0, 4.0, 1.0, -3.0])

WORD = re.compile(r"[^\W_]+")
CLAUSE = re.compile(r"[.!?;:\n]+")
#: Lengths of stems that are tried.
STEM = (3, 10)
#: Chance that any pattern is taken into the lexicon by accident.
RISK = 0.01
#: Shares of a pattern's matches that lie in toxic documents: of an insult, and of a hint, at least.
INSULT_SHARE, HINT_SHARE = 0.98, 0.6


@dataclass(frozen=True)
class Transducer:
    """A deterministic letter transducer; a symbol without an arc passes unchanged and keeps the state."""

    arcs: dict[tuple[int, str], tuple[int, str]]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (state, symbol))

    def then(self, other: Transducer, symbols: str) -> Transducer:
        """This machine with ``other`` reading its output, as one machine."""
        arcs, number, todo = {}, {(0, 0): 0}, [(0, 0)]
        for pair in todo:
            for symbol in symbols:
                mine, between = self.step(pair[0], symbol)
                theirs, out = other.step(pair[1], between)
                if (mine, theirs) not in number:
                    number[mine, theirs] = len(number)
                    todo.append((mine, theirs))
                arcs[number[pair], symbol] = (number[mine, theirs], out)
        return Transducer(arcs)


#: After a reporting verb, insults and threats are someone else's.
REPORTED = Transducer({(0, "r"): (1, "r"), (1, "i"): (1, "q"), (1, "t"): (1, "o")})
#: A negation covers the next three words.
NEGATED = Transducer(
    {(s, "n"): (3, "n") for s in range(4)}
    | {(s, x): (s - 1, {"i": "d", "t": "o"}.get(x, x)) for s in (1, 2, 3) for x in "ihtyroq"}
)
#: An insult after a target in the same clause is an attack.
TARGETED = Transducer({(0, "y"): (1, "y"), (1, "i"): (1, "a")})
#: A threatening verb followed by a target is a threat.
THREATENED = Transducer({(0, "t"): (1, "o"), (1, "y"): (0, "T")})


@dataclass
class Grammar:
    """The composed machine with a lexicon: symbols 'i' and 'h' by word (ending in '$') or stem."""

    lexicon: dict[str, str]
    seen: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        self.machine = REPORTED.then(NEGATED, SYMBOLS).then(THREATENED, SYMBOLS).then(TARGETED, SYMBOLS)
        self.fixed = {w: s for s, words in WORDS.items() for w in words}

    def symbol(self, word: str) -> str:
        for pattern in (word + "$", *(word[:k] for k in range(STEM[0], min(len(word), STEM[1]) + 1))):
            if pattern in self.lexicon:
                return self.lexicon[pattern]
        return self.fixed.get(word, "o")

    def labels(self, text: str) -> list[int]:
        """How often each label of ``LABELS`` is matched in the clauses of a text."""
        text, seen = text.lower(), self.seen
        if len(seen) > 500_000:
            seen.clear()
        words = set(WORD.findall(text))
        for w in words.difference(seen):
            seen[w] = self.symbol(w)
        found: Counter[str] = Counter()
        if any(seen[w] in "iht" for w in words):
            for clause in CLAUSE.split(text):
                state = 0
                for w in WORD.findall(clause):
                    state, out = self.machine.step(state, seen[w])
                    found[out] += 1
        return [found[x] for x in LABELS]


def label_counts(df: DataFrame, text_col: str, lexicon: dict[str, str]) -> DataFrame:
    """``df`` with ``labels``: the matches of each label in every text."""

    def make():
        grammar = Grammar(lexicon)
        return lambda texts: {"labels": [grammar.labels(t.decode("utf-8", "replace")) for t in texts]}

    return with_text_columns(df, text_col, make, "labels array<double>")


def learn_lexicon(sample: DataFrame) -> dict[str, str]:
    """Words and stems that mark toxic documents, from a sample with ``text`` and ``label``.

    A pattern counts once for each document and word that it matches.  It is taken if
    its share of matches in toxic documents is high, and would not arise by accident
    in any of the patterns tried, by the likelihood ratio against the overall rate.
    """

    def make():
        return lambda texts: {"words": [list(set(WORD.findall(t.decode("utf-8", "replace").lower()))) for t in texts]}

    words = with_text_columns(sample.select("text", "label"), "text", make, "words array<string>")
    words = words.select(F.explode("words").alias("word"), "label").groupBy("word").agg(F.sum("label").alias("bad"), F.count("*").alias("n"))
    stems = F.expr(f"transform(sequence({STEM[0]}, {STEM[1]}), k -> if(length(word) >= k, left(word, k), null))")
    patterns = words.select(F.explode(F.concat(stems, F.array(F.concat("word", F.lit("$"))))).alias("pattern"), "bad", "n")
    patterns = patterns.where("pattern is not null").groupBy("pattern").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    rate = sample.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < rate < 1:
        return {}
    total, share = patterns.count(), F.col("bad") / F.col("n")
    clean = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    evidence = F.col("n") * (share * F.log(share / rate) + clean)
    found = patterns.where(share >= HINT_SHARE).select("pattern", share.alias("share"), evidence.alias("evidence"))
    # Few patterns of a bounded sample pass; each is a short string.
    rows = found.where(F.col("evidence") >= float(np.log(total / RISK))).collect()
    lexicon: dict[str, str] = {}
    for r in sorted(rows, key=lambda r: (-r.evidence, r.pattern[-1] == "$", -len(r.pattern), r.pattern)):
        if not any(r.pattern.startswith(p) or p.startswith(r.pattern) for p in lexicon):
            lexicon[r.pattern] = "i" if r.share >= INSULT_SHARE else "h"
    return lexicon


@dataclass(frozen=True)
class ToxicityModel:
    """What training learns: the lexicon, and the weight of each label with the bias last."""

    lexicon: dict[str, str]
    weights: np.ndarray


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents; ``labels`` has ``doc_id`` and ``toxic``."""
    sample = labelled_sample(docs, labels, "doc_id", "text", "toxic", rows)
    lexicon = learn_lexicon(sample)
    counted = label_counts(sample, "text", lexicon).select("labels", "label").groupBy("labels", "label").count().toPandas()
    x = np.array(counted["labels"].tolist(), dtype=float).reshape(-1, len(LABELS))
    repeat = np.repeat(np.arange(len(x)), counted["count"].to_numpy(dtype=int))
    return ToxicityModel(lexicon, fit_logistic(x[repeat], counted["label"].to_numpy(dtype=float)[repeat], PRIOR))


def score_toxicity(df: DataFrame, text_col: str, model: ToxicityModel, out_col: str = "score") -> DataFrame:
    """``df`` with the probability that each text is toxic in ``out_col`` (replaced if it exists).

    The whole text is read, and every match counts.  NULL and empty texts match nothing and get the score of
    the bias alone; equal texts get equal scores.
    """
    weights, bias = model.weights[:-1], float(model.weights[-1])

    def make():
        grammar = Grammar(model.lexicon)

        def score(text: bytes) -> float:
            total = weights @ grammar.labels(text.decode("utf-8", "replace"))
            return float(1 / (1 + np.exp(-np.clip(total + bias, -50, 50))))

        return lambda texts: {out_col: [score(t) for t in texts]}

    return with_text_columns(df, text_col, make, f"`{out_col}` double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels.

    Returns ``doc_id``, ``held_out`` (its label was not used), ``score`` and ``predicted``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    training, held_out = in_training("doc_id", 4, 2)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(training)
    scored = score_toxicity(docs, "text", fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
