"""Vector codes, vector search and spelling variants against brute force, on small rows with odd ones.

All words and numbers are made up for the tests.
"""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm import spelling, vector_codes, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, code string, rank string"
DOCS = "doc_id long, text string, word string, n string, root string"


def _vectors(n: int, width: int = 16) -> list:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, width))
    values = (centres[rng.integers(0, 6, n)] + 0.1 * rng.normal(size=(n, width))).astype(np.float32)
    return values.tolist()


@pytest.fixture(scope="module")
def rows():
    """Clusters, equal vectors, unusable ones, and columns named like those that operators add."""
    vectors = _vectors(700)
    vectors[20:60] = [vectors[20]] * 40
    odd = [None, [None] + vectors[0][1:], [float("nan")] + vectors[0][1:], [float("inf")] + vectors[0][1:]]
    ids = np.random.default_rng(1).permutation(len(vectors) + len(odd)).tolist()
    return [(i, v, None if i % 3 == 0 else i % 4, "kept", "kept") for i, v in zip(ids, vectors + odd, strict=True)]


def _usable(rows) -> tuple[np.ndarray, np.ndarray]:
    good = sorted((r[0], r[1]) for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1]))
    return np.array([r[0] for r in good]), np.array([r[1] for r in good], dtype=np.float32).astype(np.float64)


def test_codes_equal_plain_integer_clustering(spark, rows):
    ids, vectors = _usable(rows)
    points = np.split(np.floor(vectors * 4096).astype(np.int64), 8, axis=1)
    books = [p[:16].copy() for p in points]

    def assign(p, book):
        distance = ((p[:, None] - book) ** 2).sum(axis=2)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(6):
        for p, book in zip(points, books, strict=True):
            code, _ = assign(p, book)
            for i in set(code.tolist()):
                book[i] = p[code == i].sum(axis=0) // (code == i).sum()
    found = [assign(p, book) for p, book in zip(points, books, strict=True)]
    codes = ["".join(f"{c[i]:02x}" for c, _ in found) for i in range(len(ids))]
    out, trained = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id", "embedding")
    assert out.columns == ["vec_id", "label", "rank", "code", "error"]
    got = {r["vec_id"]: (r["code"], r["error"]) for r in out.collect()}
    assert got == dict(zip(ids.tolist(), zip(codes, sum(d for _, d in found).tolist(), strict=True), strict=True))
    want = ",".join(str(x) for book in books for x in book.ravel().tolist())
    assert vector_codes.codebooks_digest(trained) == hashlib.sha256(want.encode()).hexdigest()


def test_hilbert_order_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    path = grid[vector_codes.hilbert_order(grid)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shortlists_hold_every_nearest_entry_and_leave_others_out():
    rng = np.random.default_rng(2)
    book = rng.integers(-100, 100, (16, 3))
    low = rng.integers(-100, 100, (50, 3))
    high = low + rng.integers(0, 12, (50, 3))
    short = vector_codes.shortlists(low, high, book)
    for i in range(50):
        points = rng.integers(low[i], high[i] + 1, (200, 3))
        distance = ((points[:, None] - book) ** 2).sum(axis=2)
        assert short[i][(distance == distance.min(axis=1, keepdims=True)).any(axis=0)].all()
    assert short.mean() < 0.4


def test_codes_of_empty_short_and_too_large_vectors(spark):
    empty, books = vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "embedding")
    assert empty.count() == 0 and books.shape[1] == 0
    few = spark.createDataFrame([(1, [1.0, 2.0, 3.0], None, "", ""), (2, [1.0], None, "", ""), (3, [], None, "", "")], SCHEMA)
    out, _ = vector_codes.compress_vectors(few, "vec_id", "embedding", parts=2)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in out.collect()} == {1: ("0000", 0), 2: ("0101", 0), 3: ("0201", 0)}
    with pytest.raises(Exception, match="too large for exact results"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1e30], None, "", "")], SCHEMA), "vec_id", "embedding")


def _best(ids, vectors, asked, k):
    whole = np.floor(vectors * 64).astype(np.int64)
    want = []
    for q in np.flatnonzero(asked):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[q]][:k]
        want += [(ids[q], rank, ids[i], scores[i]) for rank, i in enumerate(order, 1)]
    return want


@pytest.mark.parametrize("cells", [vector_search.BLOCK_CELLS, 200])
def test_search_equals_all_inner_products(spark, rows, monkeypatch, cells):
    """Ties among equal vectors go by id; queries in one block or in several give the same."""
    monkeypatch.setattr(vector_search, "BLOCK_CELLS", cells)
    ids, vectors = _usable(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = vector_search.best_matches(df, "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=7)
    assert sorted(map(tuple, out.collect())) == _best(ids, vectors, ids % 20 == 0, 7)


def test_search_with_few_or_no_rows(spark):
    few = [(20, [1.0, -1.0], None, "", ""), (3, [-1.0], None, "", ""), (None, [5.0, 5.0], None, "", ""), (4, None, None, "", "")]
    find = lambda rows: vector_search.best_matches(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", F.col("vec_id") == 20)
    assert [tuple(r) for r in find(few).collect()] == [(20, 1, 3, -64 * 64)]
    assert find([]).count() == 0 and find(few[1:]).count() == 0


def test_weak_terms_are_probed_only_for_vectors_that_can_win():
    """With a score to beat, terms of low bounds are left out of the traversal, and results stay exact."""
    rng = np.random.default_rng(3)
    weight = np.where(np.arange(32) < 8, 200, 3)
    vectors = np.floor(rng.normal(size=(4000, 32)) * weight)
    found = vector_search.BestMatches(np.array([-1]), vectors[:1], 5)
    for first in range(0, 4000, 500):
        found.add(np.arange(first, first + 500), vectors[first : first + 500])
    scores = vectors @ vectors[0]
    assert found.names[0].tolist() == np.lexsort((np.arange(4000), -scores))[:5].tolist()


def _variants(texts, letters=5, least=3, noise=97):
    counts = Counter()
    for name, text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{name}:{word}".encode())
            if noise and h % noise == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    n = {w: c for w, c in counts.items() if c >= least and len(w) >= letters}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    others = {w: [x for x in n if near(w, x)] for w in n}
    best = {w: min(others[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(others[w]), n.get(form[w])) for w in n)


@pytest.fixture(scope="module")
def texts():
    """Words of few letters, so that many are near each other; chains of forms; accents; long words; odd rows."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdé"), rng.integers(4, 8))) for _ in range(400)]
    many = [(i, " ".join(rng.choice(words, 300)).title()) for i in range(20)]
    chain = " ".join(["planets"] * 3 + ["planet"] * 7 + ["plane"] * 15 + ["plaine"] * 15 + ["ÀÈÌÒÙ"] * 3 + ["àèìòù"] * 4)
    return [*many, (50, chain), (50, chain), (51, None), (52, ""), (53, "q" * 3000 + " " + "q" * 2999 + " x1y "), (None, "plane-plane")] * 3


@pytest.mark.parametrize("region", [spelling.REGION_WORDS, 40])
def test_spelling_variants_equal_brute_force(spark, texts, monkeypatch, region):
    """One region or many give the same; most words of a region are compared with its neighbours' visitors too."""
    monkeypatch.setattr(spelling, "REGION_WORDS", region)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 16)
    df = spark.createDataFrame([(i, t, "", "", "") for i, t in texts], DOCS).repartition(3)
    out = spelling.spelling_variants(df, "doc_id", "text", noise=97)
    assert sorted(map(tuple, out.collect())) == _variants(texts)


def test_spelling_forms_lead_to_a_root(spark, texts):
    df = spark.createDataFrame([(i, t, "", "", "") for i, t in texts[20:22]], DOCS)
    found = {r["word"]: r for r in spelling.spelling_variants(df, "doc_id", "text").collect()}
    assert [found["planets"][k] for k in ("form", "root")] == ["planet", "plane"]
    assert found["plane"]["form"] is None and found["plane"]["n_near"] == 2
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS), "doc_id", "text").count() == 0
