"""Finds personal data with exact patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  The field adds
what they miss: user names repeated outside an address, or numbers written like
others that were found.  Its nodes are the tokens with digits or an '@', and tokens
equal to the name in an address.  Neighbouring nodes are linked.  Nodes of one name, or
of one shape, are linked through a node that they share, so evidence reaches the most
distant of them in two steps; loopy message passing then makes labels agree across the
whole document.

The field learns from texts labelled by the patterns themselves.  Node weights and
link potentials are trained apart (piecewise), which needs no inference in training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import with_text_columns

#: The field learns from at most this many texts, each of at most this many characters.
SAMPLE_ROWS = 2000
SAMPLE_CHARS = 50_000
#: Probability from which the field's labels count.
SURE = 0.9
#: Messages are passed until none changes by more than this.
SETTLED = 0.001
#: Loops can keep messages swinging for ever; after this many turns the last ones count.
MOST_TURNS = 200
KINDS = ("email", "ip", "card", "phone", "contact", "number")
#: The label that the field gives to tokens of each pattern: 0 is none, 1 contact, 2 number.
LABEL_OF = {"email": 1, "ip": 2, "card": 2, "phone": 2}
#: Added to a token's weights by label: a pattern match settles its tokens.
CERTAIN = np.array([0.0, 20.0, 20.0])[:, None] * np.eye(3)

LOCAL = r"A-Za-z0-9._%+-"
EMAIL = re.compile(rf"[{LOCAL}]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: The same, tried only where a run of name characters begins, so that long runs cost no more than their length.
EMAIL_AT_RUN = re.compile(rf"(?<![{LOCAL}])[{LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NODE = re.compile(r"[0-9@]")
DIGITS = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _emails(text: str) -> Iterator[re.Match]:
    at = 0
    while m := (EMAIL.match(text, at) if at else None) or EMAIL_AT_RUN.search(text, at):
        yield m
        at = m.end()


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Valid matches of all patterns as ``(start, end, kind)`` in code points, by start and then kind."""
    found = [(m.start(), m.end(), "email") for m in _emails(text)] if "@" in text else []
    if NODE.search(text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), m.end(), "ip"))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := DIGITS.sub("", m[0])) <= 19 and _luhn(digits):
                found.append((m.start(), m.end(), "card"))
        for m in PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(DIGITS.sub("", m[0])) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


@dataclass
class Node:
    """One token of the field: where it lies, its name, its shape, its features and what patterns say of it."""

    start: int
    end: int
    name: str
    shape: str
    features: list[str]
    #: The label of the pattern match that the token overlaps, or 0.
    known: int = 0


def nodes(text: str, spans: Sequence[tuple[int, int, str]] = ()) -> list[Node]:
    """The tokens that may be personal data, without surrounding punctuation; ``spans`` are the text's pattern matches."""
    if not NODE.search(text):
        return []
    found, names, words = [], set(), list(re.finditer(r"\S+", text))
    if "@" in text:
        names = {m[0].split("@")[0].lower() for m in words if "@" in m[0]} - {""}
    for i, m in enumerate(words):
        token = m[0]
        core = token.strip(".,;:!?()[]<>\"'*#&%$|")
        name = core.split("@")[0].lower()
        if not core or not (NODE.search(core) or name in names):
            continue
        start = m.start() + token.index(core)
        shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "0", core))
        count = sum(c in "0123456789" for c in core)
        before = words[i - 1][0].lower() if i else ""
        after = words[i + 1][0].lower() if i + 1 < len(words) else ""
        features = [
            "shape " + shape, f"digits {min(count, 20)}", f"length {min(len(core) // 3, 12)}", "before " + before, "after " + after,
            "at" if "@" in core else "no at", "plus" if core[0] == "+" else "no plus", f"dots {min(core.count('.'), 5)}", "always",
        ]
        found.append(Node(start, start + len(core), name, shape, features))
    covered: list[list[int]] = []  # matches that overlap count as one
    for start, end, kind in spans:
        if covered and start < covered[-1][1]:
            covered[-1][1] = max(end, covered[-1][1])
        else:
            covered.append([start, end, LABEL_OF[kind]])
    at = 0
    for n in found:
        while at < len(covered) and covered[at][1] <= n.start:
            at += 1
        if at < len(covered) and covered[at][0] < n.end:
            n.known = covered[at][2]
    return found


def links(found: list[Node]) -> tuple[tuple[list[tuple[int, int]], ...], list[list[int]]]:
    """Links between neighbours, from nodes to that of their name, and to that of their shape; and who shares each node.

    Shared nodes are numbered after the tokens.
    """
    chain = [(i - 1, i) for i in range(1, len(found)) if found[i].start - found[i - 1].end <= 3]
    shared: list[list[int]] = []

    def through_shared(keys: list[str]) -> list[tuple[int, int]]:
        groups: dict[str, list[int]] = {}
        for i, key in enumerate(keys):
            groups.setdefault(key, []).append(i)
        pairs = []
        for members in groups.values():
            if len(members) > 1:
                pairs += [(i, len(found) + len(shared)) for i in members]
                shared.append(members)
        return pairs

    by_name = through_shared([n.name for n in found])
    return (chain, by_name, through_shared([n.shape for n in found])), shared


@dataclass(frozen=True)
class EntityField:
    """Trained weights: per feature and label, and the potentials of each kind of link."""

    weights: dict[str, np.ndarray]
    potentials: tuple[np.ndarray, ...]

    def probabilities(self, docs: list[list[Node]]) -> np.ndarray:
        """Label probabilities of all nodes of several texts, by message passing over all of them at once.

        Each text stops when its own messages have settled, so its labels don't depend on the others.
        """
        zero, own, ends, tables, text_of, tokens = np.zeros(3), [], [], [], [], []
        for number, doc in enumerate(docs):
            first, (pairs_by_kind, shared) = len(own), links(doc)
            tokens += range(first, first + len(doc))
            own += [sum((self.weights.get(f, zero) for f in n.features), CERTAIN[n.known]) for n in doc] + [zero] * len(shared)
            for pairs, table in zip(pairs_by_kind, self.potentials, strict=True):
                ends += [(first + a, first + b) for a, b in pairs]
                tables += [table] * len(pairs)
                text_of += [number] * len(pairs)
        belief = np.array(own).reshape(-1, 3)
        if ends:
            belief = belief + self._messages(belief, np.array(ends), np.array(tables), np.array(text_of))
        belief = belief[tokens]
        chance = np.exp(belief - belief.max(axis=1, keepdims=True)) if len(belief) else belief
        return chance / chance.sum(axis=1, keepdims=True)

    @staticmethod
    def _messages(own: np.ndarray, ends: np.ndarray, tables: np.ndarray, text_of: np.ndarray) -> np.ndarray:
        """What each node hears from its links in the end."""
        heard, message = np.zeros_like(own), np.zeros((2, len(ends), 3))  # from the first end to the second, and back
        for turn in range(MOST_TURNS):
            belief = own.copy()
            for way in (0, 1):
                np.add.at(belief, ends[:, 1 - way], message[way])
            new = np.empty_like(message)
            for way, table in ((0, tables), (1, tables.transpose(0, 2, 1))):
                given = (belief[ends[:, way]] - message[1 - way])[:, :, None] + table
                high = given.max(axis=1, keepdims=True)
                said = np.log(np.exp(given - high).sum(axis=1)) + high[:, 0]
                new[way] = 0.5 * message[way] + 0.5 * (said - said.max(axis=1, keepdims=True))
            change = np.zeros(text_of.max() + 1)
            np.maximum.at(change, text_of, np.abs(new - message).max(axis=(0, 2)))
            message = new
            done = (change <= SETTLED)[text_of] | (turn == MOST_TURNS - 1)
            if done.any():
                for way in (0, 1):
                    np.add.at(heard, ends[done, 1 - way], message[way][done])
                ends, tables, text_of, message = ends[~done], tables[~done], text_of[~done], message[:, ~done]
                if not len(ends):
                    break
        return heard


def train_field(texts: list[str], epochs: int = 12, rate: float = 0.3) -> EntityField:
    """Learn from texts whose labels are the pattern matches, and the names of found addresses wherever they stand."""
    docs, labels = [nodes(t, pattern_spans(t)) for t in texts], []
    for doc in docs:
        labels.append([n.known for n in doc])
        names = {n.name for n, y in zip(doc, labels[-1], strict=True) if y == 1}
        labels[-1] = [1 if n.name in names else y for n, y in zip(doc, labels[-1], strict=True)]
    number = {f: i for i, f in enumerate(sorted({f for doc in docs for n in doc for f in n.features}))}
    rows = np.array([[number[f] for f in n.features] for doc in docs for n in doc], dtype=np.int64).reshape(-1, 9)
    truth = np.eye(3)[[y for ys in labels for y in ys]] if len(rows) else np.zeros((0, 3))
    weights = np.zeros((len(number), 3))
    times = np.maximum(1, np.bincount(rows.ravel(), minlength=len(number)))[:, None]
    for _ in range(epochs * 10 if len(rows) else 0):
        score = weights[rows].sum(axis=1)
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        error = truth - chance / chance.sum(axis=1, keepdims=True)
        step = np.zeros_like(weights)
        np.add.at(step, rows.ravel(), np.repeat(error, rows.shape[1], axis=0))
        weights += rate * (step / (times + 5) - 0.002 * weights)

    linked = [links(doc) for doc in docs]
    # A shared node has the label that most of its tokens have.
    known = [ys + [int(np.bincount([ys[i] for i in m]).argmax()) for m in shared] for (_, shared), ys in zip(linked, labels, strict=True)]
    usual = (truth.sum(axis=0) + 5) / (len(truth) + 15)

    chance = float(usual @ usual)

    def potentials(which: int) -> np.ndarray:
        """How much more often two linked labels agree than any two, the same for each label so that rare ones don't win by number."""
        agree, differ = 5.0, 0.5  # linked tokens agree until the texts say otherwise
        for (pairs_by_kind, _), ys in zip(linked, known, strict=True):
            same = sum(ys[a] == ys[b] for a, b in pairs_by_kind[which])
            agree, differ = agree + same, differ + len(pairs_by_kind[which]) - same
        return np.clip(np.log(agree / differ * (1 - chance) / chance), -8, 8) * np.eye(3)

    return EntityField({f: weights[i] for f, i in number.items()}, tuple(map(potentials, range(3))))


def fit_field(df: DataFrame, text_col: str, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> EntityField:
    """Train on at most ``rows`` different texts that hold digits or an '@', the same ones on every run.

    Texts over ``chars`` characters are not learned from.  The texts are chosen by their
    hashes, so only those chosen leave their tasks.
    """
    text = F.col(f"`{text_col}`")
    able = df.where(text.rlike("[0-9@]") & (F.length(text) <= chars)).select(text.alias("text"), F.xxhash64(text).alias("order"))
    last = able.select("order").distinct().orderBy("order").limit(rows).agg(F.max("order")).first()[0]
    chosen = able.where(F.col("order") <= F.lit(last)).select("text").distinct()
    return train_field(sorted(r.text for r in chosen.toLocalIterator()))


def all_spans(texts: list[str], entity_field: EntityField) -> list[list[tuple[int, int, str]]]:
    """Pattern matches of each text, and the tokens that the field adds outside them."""
    found = [pattern_spans(t) for t in texts]
    docs = [nodes(t, spans) for t, spans in zip(texts, found, strict=True)]
    chance = entity_field.probabilities(docs)
    first = 0
    for spans, doc in zip(found, docs, strict=True):
        likely = zip(doc, chance[first : first + len(doc)], strict=True)
        extra = [(n.start, n.end, KINDS[4 + int(np.argmax(p[1:]))]) for n, p in likely if not n.known and 1 - p[0] >= SURE]
        first += len(doc)
        spans += extra
        spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return found


def find_personal_data(df: DataFrame, text_col: str, entity_field: EntityField, out_col: str = "spans") -> DataFrame:
    """``df`` with all personal data of each text in ``out_col``: ``kind``, ``start``, ``end`` in code points, end exclusive.

    Kinds 'email', 'ip', 'card' and 'phone' are exact pattern matches; 'contact' and
    'number' are added by the field and never overlap them.  NULL and empty texts have
    none.  The whole text is read; an existing column of that name is replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(entity_field)  # learned from a bounded sample

    def make():
        def find(texts: list[bytes]) -> dict[str, list]:
            found = all_spans([t.decode("utf-8", "replace") for t in texts], sent.value)
            return {out_col: [[{"kind": k, "start": s, "end": e} for s, e, k in spans] for spans in found]}

        return find

    return with_text_columns(df, text_col, make, f"`{out_col}` array<struct<kind: string, start: long, end: long>>")


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each run of personal data replaced by its kind in angle brackets."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_personal_data(df: DataFrame, text_col: str, entity_field: EntityField) -> DataFrame:
    """``df`` with the personal data in ``text_col`` replaced by its kind; NULL stays NULL, columns keep their order."""
    sent = df.sparkSession.sparkContext.broadcast(entity_field)

    def make():
        def clean(texts: list[bytes]) -> dict[str, list[str]]:
            decoded = [t.decode("utf-8", "replace") for t in texts]
            return {"__clean": [redact(t, s) for t, s in zip(decoded, all_spans(decoded, sent.value), strict=True)]}

        return clean

    done = with_text_columns(df, text_col, make, "__clean string")
    clean = F.when(F.col(f"`{text_col}`").isNotNull(), F.col("__clean")).alias(text_col)
    return done.select(*[clean if c == text_col else F.col(f"`{c}`") for c in df.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document.

    Returns ``doc_id``, counts of pattern matches (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), ``base_sha256`` of the list of those, and ``spans`` with all finds.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, "text", fit_field(docs, "text"))
    base = F.filter("spans", lambda s: s.kind.isin(*LABEL_OF))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in LABEL_OF]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
