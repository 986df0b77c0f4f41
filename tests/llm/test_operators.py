"""Each corpus operator against a brute-force version or an exact round trip, on small rows with odd ones.

All texts, names and numbers are made up for the tests.
"""

import hashlib
import os
import itertools
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm import (
    decontamination, fingerprints, html, jaccard, language_model, packing, pii, quality, sharding, toxicity,
)

VOCABULARY = "river stone cloud amber field lantern quiet meadow copper willow harbour frost candle orchard".split()


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{VOCABULARY[i]}{j}" for i, j in zip(rng.integers(0, 14, words), rng.integers(0, 40, words), strict=True))


BASE = prose(1, 120)
TEXTS = [
    BASE, BASE, BASE.replace(" ", "  ", 5), BASE + " coda", BASE.upper(), prose(2, 90), prose(2, 90) + " one two", prose(3, 3),
    prose(3, 3), "", None, "   \n", "élan naïve 中文 \U0001f600 " * 3, prose(4, 3000), "x" * 5000,
]
SCHEMA = "doc_id long, text string, row string, class string, score string, shard string, spans string, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a NULL id, a repeated row, and columns named like those that operators add."""
    rows = [(i, t, *["kept"] * 6) for i, t in enumerate(TEXTS)] + [(None, BASE, *["kept"] * 6), (0, BASE, *["kept"] * 6)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_packing_holds_every_token_once_within_all_limits(docs, vocabulary):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(vocabulary)
    out = packing.pack_examples(docs, "doc_id", "text", vocabulary, prompt_col="row", max_tokens=64, max_segments=3, max_loss_tokens=50)
    rows = out.toPandas()
    found = rows.groupby("sequence_id").agg({"length": "sum", "loss_tokens": "sum", "start": "size"})
    assert found.length.max() <= 64 and found.loss_tokens.max() <= 50 and found.start.max() <= 3
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert (pieces.offset == pieces.length.cumsum() - pieces.length).all()
    want = exact.encode("kept", add_special_tokens=False).ids + exact.encode(TEXTS[13], add_special_tokens=False).ids + [0]
    long = rows[rows.doc_id == 13].sort_values("start")
    assert np.frombuffer(b"".join(long.token_bytes), dtype="<u4").tolist() == want
    assert rows.length.sum() == rows.drop_duplicates(["doc_id"]).doc_tokens.sum() + rows[rows.doc_id == 0].doc_tokens.iloc[0]


def test_packing_without_limits_on_segments_leaves_no_padding(docs, empty, vocabulary):
    sizes = packing.pack_examples(docs, "doc_id", "text", vocabulary).groupBy("sequence_id").agg(F.sum("length")).toPandas()
    assert all(n == 1024 or n & (n - 1) == 0 for n in sizes.iloc[:, 1])
    assert packing.pack_examples(empty, "doc_id", "text", vocabulary).count() == 0


def test_encoder_agrees_with_the_tokenizer(vocabulary):
    from tokenizers import Tokenizer

    exact, ours = Tokenizer.from_file(vocabulary), packing.Encoder(vocabulary)
    for text in [t or "" for t in TEXTS] + ["a <|endoftext|> b", "<|endoftext|>" * 3 + "x", "a <|endoftext|" + " " * 3000 + "<|endoftext|>", " " * 3000 + "x", ("word,  " * 70_000) + "\n end"]:
        assert ours(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_shards_are_balanced_gapless_and_move_little(spark, docs, empty):
    out = sharding.shard_rows(docs, ["doc_id"], 5).toPandas()
    sizes = out.groupby("shard").slot
    assert len(out) == docs.count() and sizes.size().max() - sizes.size().min() <= 1
    assert all(sorted(s) == list(range(len(s))) for _, s in sizes)
    assert sharding.shard_rows(empty, ["doc_id"], 5).count() == 0
    keys = spark.range(20_000)
    few, more = (sharding.shard_rows(keys, ["id"], n, load_factor=1.1).withColumnRenamed("shard", f"s{n}").drop("slot") for n in (8, 9))
    moved = few.join(more, "id").where("s8 <> s9").count()
    assert moved < 0.35 * 20_000  # a plain remainder would move eight in nine


def test_fingerprints_see_shared_text(docs, spark):
    prints = docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p"))
    found = {r.doc_id: r.p for r in prints.collect()}
    assert found[0] == found[1] == found[4] and found[10] == found[9] == found[11] == [] and found[5] != found[0]
    near = spark.createDataFrame([(found[5], found[6]), (found[5], found[0]), ([], [])], "a array<long>, b array<long>")
    alike = [r[0] for r in near.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert alike[0] > 0.8 and alike[1] == 0 and alike[2] == 1


def test_fingerprints_place_a_short_passage_of_long_texts(spark):
    passage, (a, b) = prose(50, 50), (prose(s, 5000).split() for s in (51, 52))
    texts = [(" ".join([*a[:700], passage, *a[700:]]), " ".join([*b[:4100], passage, *b[4100:]]))]
    prints = spark.createDataFrame(texts, "a string, b string").select(*[fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"])
    row = prints.select("a", "b", fingerprints.likeness(F.col("a"), F.col("b")).alias("near"), fingerprints.as_text(F.col("a")).alias("t")).first()
    common = {h for h in row.a if h is not None} & set(row.b)
    assert len(common) > 10 and row.near > 0 and {row.b.index(h) - row.a.index(h) for h in common} == {3400}
    assert [i for i, h in enumerate(row.t.split(",")) if h] == [i for i, h in enumerate(row.a) if h is not None]


def test_syncmers_match_their_definition(spark):
    words = prose(9, 60).split()
    df = spark.createDataFrame([(" ".join(words),)], "t string")
    s_mers = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:], strict=False))], "i int, a string, b string")
    h = [r[0] for r in s_mers.orderBy("i").select(F.xxhash64(F.xxhash64("a"), F.xxhash64("b"))).collect()]
    closed = sum(min(h[i : i + 4]) in (h[i], h[i + 3]) for i in range(len(h) - 3))
    assert df.select(F.size(fingerprints.syncmers(F.col("t")))).first()[0] == closed


def test_next_rows_follow_by_descending_id(docs, empty):
    args = ("doc_id", F.xxhash64("text"), ["text"], {"n": F.length("text")})
    got = {r.doc_id: (r.next_text, r.next_n) for r in fingerprints.with_next(docs.where("doc_id > 0"), *args).collect()}
    assert all(got[i][0] == TEXTS[i - 1] for i in range(2, 15)) and got[1] == (TEXTS[14], 5000)
    assert fingerprints.with_next(empty, *args).count() == 0


def test_quality_learns_held_out_documents(spark, docs, empty):
    good, bad = [prose(s, 80) for s in range(150)], [prose(s, 80).replace(" ", "%% ") for s in range(150, 300)]
    texts = [t.encode() for pair in zip(good, bad, strict=True) for t in pair]
    weights, bias = quality.train(texts[:200], np.tile([1, 0], 100))
    held = spark.createDataFrame([(t.decode(),) for t in texts[200:]], "text string")
    right = [(r.score >= 0.5) == (i % 2 == 0) for i, r in enumerate(quality.score_quality(held, "text", weights, bias).collect())]
    assert np.mean(right) > 0.95
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, "text", weights, bias).collect()}
    assert scores[0] == pytest.approx(scores[1]) and scores[9] == scores[10] and 0 <= scores[13] <= 1
    assert quality.score_quality(empty, "text", *quality.train([], np.zeros(0))).count() == 0


def test_toxicity_grammar_reads_clauses():
    grammar = toxicity.Grammar({"grubl": "i", "snark$": "i", "morv": "h"})
    def labels(text):
        return dict(zip(toxicity.LABELS, grammar.labels(text), strict=True))

    assert labels("what a GRUBLER")["i"] == 1 and labels("snarky words")["i"] == 0
    assert labels("you are a snark. you left")["a"] == 1
    assert labels("that is not a snark")["d"] == 1 and labels("he said snark")["q"] == 1
    assert labels("I will hurt you")["T"] == 1 and labels("I will not hurt you")["T"] == 0
    assert labels("morvid, morven")["h"] == 2 and sum(labels("").values()) == 0


def test_toxicity_learns_words_and_stems(spark, docs, empty):
    rows = [(i, prose(i, 40) + (f" grubl{'abcdefgh'[i % 8]} snark" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(texts.drop("toxic"), texts.drop("text"))
    assert {p.rstrip("$") for p in model.lexicon} == {"grubl", "snark"}
    new = spark.createDataFrame([("so grublish of you",), (BASE,), ("",)], "text string")
    assert [r.score >= toxicity.TOXIC for r in toxicity.score_toxicity(new, "text", model).collect()] == [True, False, False]
    assert toxicity.score_toxicity(docs, "text", model).where("score >= 0.3").count() == 0
    nothing = toxicity.fit_toxicity(texts.limit(0), texts.limit(0))
    assert nothing.lexicon == {} and toxicity.score_toxicity(empty, "text", nothing).count() == 0


def test_patterns_match_their_plain_form():
    rng = np.random.default_rng(5)
    parts = ["a", "b1", "@", ".", "x.co", "1", "22", "4111 1111 1111 1111", "+", "-", " ", "_", "1.2.3.4", "(", ")", "é"]
    for _ in range(3000):
        text = "".join(parts[i] for i in rng.integers(0, len(parts), rng.integers(1, 14)))
        emails = [(m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [(m.start(), m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
        found = pii.pattern_spans(text)
        assert [s[:2] for s in found if s[2] == "email"] == emails and [s[:2] for s in found if s[2] == "ip"] == ips
    assert pii.pattern_spans("card 4111-1111-1111-1111, not 4111-1111-1111-1112; call +49 (30) 1234567") == [
        (5, 24, "card"), (56, 72, "phone")
    ]
    assert pii.pattern_spans("a" * 200_000) == []


def test_field_carries_labels_to_repeated_names(spark, docs, empty):
    texts = [f"write to user{i}@mail.example.com about order {i} of {i + 3}. then user{i} agreed to lot{i}" for i in range(60)]
    learned = pii.train_field(texts)
    spans, other = pii.all_spans(["ask kim77@mail.example.com today. later kim77 was away", "later lot77 was away in 2019"], learned)
    assert spans == [(4, 26, "email"), (40, 45, "contact")] and other == []
    rows = pii.redact_personal_data(docs.withColumn("text", F.concat("text", F.lit(" kim@mail.example.com"))), "text", learned)
    assert rows.columns == docs.columns and rows.where("text like '%@%'").count() == 0 and rows.where("text is null").count() == 1
    assert pii.find_personal_data(empty, "text", pii.train_field([])).count() == 0


def test_field_equals_exact_inference_without_loops():
    # Three distant numbers of one shape and two neighbours: no loops, so messages give the exact probabilities.
    rng = np.random.default_rng(3)
    texts = ["made 11 of it and then 22 while others took 33", "on a7 b-8", "nothing", "12"]
    docs = [pii.nodes(t) for t in texts]
    names = sorted({f for doc in docs for n in doc for f in n.features})
    tables = tuple(t + t.T for t in rng.normal(size=(3, 3, 3)))
    field = pii.EntityField({f: rng.normal(size=3) for f in names}, tables)
    exact = []
    for doc in docs:
        pairs_by_kind, shared = pii.links(doc)
        total = np.zeros((len(doc), 3))
        for labels in itertools.product(range(3), repeat=len(doc) + len(shared)):
            weight = sum(field.weights[f][y] for n, y in zip(doc, labels) for f in n.features)
            weight += sum(t[labels[a], labels[b]] for pairs, t in zip(pairs_by_kind, tables, strict=True) for a, b in pairs)
            for i in range(len(doc)):
                total[i, labels[i]] += np.exp(weight)
        exact += (total / total.sum(axis=1, keepdims=True)).tolist()
    assert np.allclose(field.probabilities(docs), exact, atol=0.01)
    alone = np.concatenate([field.probabilities([doc]) for doc in docs])
    assert np.array_equal(field.probabilities(docs), alone) and len(alone) == 6


def test_labels_agree_over_a_long_text():
    texts = [f"write to user{i}@mail.example.com about order {i} of {i + 3}. then user{i} agreed to lot{i}" for i in range(60)]
    far = "ask kim77@mail.example.com today. " + "then kim77 was away. " * 300
    (spans,) = pii.all_spans([far], pii.train_field(texts))
    assert [k for _, _, k in spans] == ["email"] + ["contact"] * 300


def test_every_match_counts_towards_toxicity(spark):
    model = toxicity.ToxicityModel({"grubl": "i"}, np.array([0.5, 0, 0, 0, 0, 0, -3.0]))
    texts = spark.createDataFrame([(n, "grubl. " * n) for n in (0, 1, 5, 6, 50)], "n int, text string")
    scores = [r.score for r in toxicity.score_toxicity(texts, "text", model).orderBy("n").collect()]
    assert scores == sorted(set(scores))
    grammar = toxicity.Grammar({})
    assert all(grammar.labels(t)[4] == 1 for t in ("I am killing you", "he attacks them", "wir schlagen dich"))


def test_main_text_without_boilerplate():
    long = "A paragraph of the story that is long enough to count as a surge of text by itself, surely."
    page = f"""<html><head><title>T</title><script>var x="<p>no</p>";</script></head><body><header>Site</header><nav><a>Home</a></nav>
    <div class="cookie-notice">{long}</div><main><article><h1>Head&amp;line</h1><p>One <b>bo</b>ld<br>line.<p>{long}</p><form>no</form>
    <p>End.</p><aside>{long}</aside></article><section id="comments"><article>{long}</article></section></main><footer>&copy; no</footer>"""
    assert html.main_text(page) == f"Head&line One bold line. {long} End."
    plain = f"<body><ul><li><a>Menu</a><li><a>More</a></ul><div><p>{long}</p><p>Short.</p></div><br><br><div><a>Imprint</a></div>"
    assert html.main_text(plain).startswith(f"{long} Short.") and "Menu" not in html.main_text(plain)
    assert html.main_text("") == html.main_text("<p") == ""
    assert html.main_text(f"<article><p>{long} One<p/>Two <b/>three</p></article>") == f"{long} One Two three"


def test_a_small_article_leaves_the_longer_text():
    story = "A long story stands in the main element, outside of any article, and goes on for a while. " * 3
    page = f"<main><p>{story}</p><article>Read this too</article></main>"
    assert html.main_text(page) == f"{story}Read this too"
    links = "<p><a>Another story</a></p>" * 6
    assert html.main_text(f"<p>Site news</p><article><h1><a>Title</a></h1><p>{story}</p>{links}</article>") == f"Title {story.strip()}"


def test_short_texts_without_an_article_are_kept():
    assert html.main_text("<nav>Menu</nav><p>One paragraph of forty characters only.</p><p><a>More</a></p>") == "One paragraph of forty characters only."
    long = "A paragraph that is long enough to begin a surge of text by itself, without any other line."
    assert html.main_text(f"<div><div><p>{long}</p></div></div><div><p>Short.</p></div>") == f"{long} Short."


def test_extraction_keeps_columns(docs, empty):
    out = html.extract_main_text(docs, "text", "spans")
    assert set(out.columns) == set(docs.columns) and out.where("spans is null").count() == 0
    assert html.extract_main_text(empty, "text").count() == 0


def test_language_model_matches_counting(spark, docs, empty):
    training = docs.where("doc_id % 3 <> 0")
    model = language_model.train_model(training, "text")
    counts = Counter(w for r in training.collect() for w in [*plain_words(r.text), ""])
    tokens, types = sum(counts.values()), len(counts)
    grams = Counter(tuple(t[i : i + k]) for r in training.collect() for t in [[*plain_words(r.text), ""]] for k in (2, 3) for i in range(len(t) - k + 1))
    for r in language_model.score_texts(docs, "doc_id", "text", model).collect():
        words = [*plain_words(r.text), ""]
        score = 0
        for i, w in enumerate(words):
            last, before = words[i - 1 : i], words[i - 2 : i] if i > 1 else []
            chance = (counts[w] + 1) / (tokens + types + 1)
            for context, n in ((last, counts[last[0]] if last else 0), (before, grams[tuple(before)])):
                chance = (grams[(*context, w)] * bool(context) + language_model.PRIOR * chance) / (n + language_model.PRIOR)
            score += log10(chance)
        assert r.score == pytest.approx(score)
        assert r.n_tokens == len(words) and r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (tokens + types + 1)) for w in words))
    untrained = language_model.train_model(empty, "text")
    assert {r.score for r in language_model.score_texts(docs, "doc_id", "text", untrained).collect()} == {0.0}
    assert language_model.score_texts(empty, "doc_id", "text", model).count() == 0


def test_language_model_probabilities_sum_to_one(spark):
    lines = spark.createDataFrame([("a b c a b d a b c",), ("b c a",), ("c c a b",)] * 4, "text string")
    model = language_model.train_model(lines, "text")
    words = ["a", "b", "c", "d", "unseen"]
    counts = Counter(tuple(t[i : i + k]) for r in lines.collect() for t in [[*r.text.split(), ""]] for k in (1, 2, 3) for i in range(len(t) - k + 1))
    for before in words:
        for last in words:
            known = [[counts[g] for g in ((w,), (last,), (last, w), (before, last), (before, last, w))] for w in [*words, ""]]
            alone, after = model.chances(*np.array(known).T)
            assert alone.sum() == pytest.approx(1) and after.sum() == pytest.approx(1)


def test_language_model_keeps_rare_ngrams_of_any_corpus(spark, monkeypatch):
    monkeypatch.setattr(language_model, "GROUP_BYTES", 1 << 20)  # several parts and groups
    common = spark.range(3000).select(F.concat(F.lit("the same few words again " * 200), "id").alias("text"))
    rare = spark.createDataFrame([("heron glides over marsh",)] * 3, "text string")
    model = language_model.train_model(common.union(rare), "text")
    texts = [(1, "heron glides over marsh"), (2, "marsh over glides heron")]
    got = {r.id: r for r in language_model.score_texts(spark.createDataFrame(texts, "id long, text string"), "id", "text", model).collect()}
    both = spark.createDataFrame([(i, t, i < 3) for i, t in enumerate(["heron glides over marsh"] * 4)], "id long, text string, old boolean")
    apart, once = (
        sorted(r.score for r in language_model.score_texts(both, "id", "text", language_model.train_model(both.where("old"), "text"), c).collect())
        for c in (None, F.col("old"))
    )
    assert apart == pytest.approx(once) and len(once) == 4
    assert model.tokens > 3_000_000 and got[1].base_score == pytest.approx(got[2].base_score) and got[1].score > got[2].score + 5


def test_elias_fano_round_trip():
    from changeflow.llm.ngram_trie import EliasFano

    for size, top in ((1, 0), (500, 3), (2000, 10**9), (300, 1 << 50)):
        values = np.sort(np.random.default_rng(size).integers(0, top + 1, size))
        n, bits, parts = EliasFano.parts(values)
        assert EliasFano(n, bits, *parts).get(np.arange(size)).tolist() == values.tolist()


def test_passages_match_brute_force(spark, docs, empty):
    base = BASE.split()
    items = [(1, " ".join(base[5:30])), (2, " ".join(base[20:24])), (3, prose(77, 40)), (4, None), (5, "..."), (None, BASE), (6, "x" * 5000)]
    items = spark.createDataFrame(items, "item_id long, text string")
    pattern, windows = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", {}
    for r in items.where("item_id is not null").collect():
        w = plain_words(r.text, pattern)
        for s in range(max(0, len(w) - 9) if len(w) >= 10 else min(1, len(w))):
            windows.setdefault(tuple(w[s : s + 10]), set()).add(r.item_id)
    for r in decontamination.find_passages(docs, "text", items, "item_id", "text").collect():
        w, hit, held = plain_words(r.text, pattern), set(), set()
        for window, ids in windows.items():
            for s in range(len(w) - len(window) + 1):
                if tuple(w[s : s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    held |= ids
        assert (r.n_words, r.n_hit, set(r.hit_items)) == (len(w), len(hit), held)
    assert decontamination.find_passages(docs, "text", items.limit(0), "item_id", "text").where("n_hit > 0").count() == 0
    assert decontamination.find_passages(empty, "text", items, "item_id", "text").count() == 0


def test_passages_of_several_blocks_are_joined(spark, docs, monkeypatch):
    base = BASE.split()
    items = spark.createDataFrame([(i, " ".join(base[i : i + 15])) for i in range(0, 60, 5)], "item_id long, text string")
    whole = decontamination.find_passages(docs, "text", items, "item_id", "text").groupBy("n_hit", F.size("hit_items")).count()
    expected = sorted(map(tuple, whole.collect()))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    parts = decontamination.find_passages(docs, "text", items, "item_id", "text").groupBy("n_hit", F.size("hit_items")).count()
    assert sorted(map(tuple, parts.collect())) == expected and any(hit > 0 for hit, _, _ in expected)


def brute_components(rows, words, percent):
    sets = []
    for _, text in rows:
        w = plain_words(text)
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    low = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0 and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return {i: (len(s), c) for (i, _), s, c in zip(rows, sets, low, strict=True)}


def test_similar_documents_match_brute_force(spark, docs, empty):
    rng, rows = np.random.default_rng(3), []
    for i in range(160):  # near copies of four texts, changed in up to nine places, and texts of their own
        words = prose(i % 4 if i % 5 else i + 100, 70).split()
        for place in rng.integers(0, 70, rng.integers(0, 10)):
            words[place] = f"new{rng.integers(0, 6)}"
        rows.append((i, " ".join(words)))
    rows += [(200 + i, t) for i, t in enumerate(TEXTS)]
    for words, percent in ((4, 85), (5, 80), (1, 50)):
        found = jaccard.similar_documents(spark.createDataFrame(rows, "id long, text string"), "id", "text", words=words, percent=percent)
        assert {r.id: (r.n_grams, r.component_id) for r in found.collect()} == brute_components(rows, words, percent)
    kept = jaccard.keep_one_of_similar(docs, "doc_id", "text")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 5, 7, 9, 10, 11, 12, 13, 14]
    assert "MapInArrow" not in kept._jdf.queryExecution().toString()  # whole rows stay in Spark
    assert jaccard.keep_one_of_similar(empty, "doc_id", "text").count() == 0


def test_similar_sets_share_neighbours_at_the_beginning():
    """The least similar sets allowed, with grams lacking on either side, still pass the first pass on both sides."""
    rng = np.random.default_rng(8)
    for percent in (60, 80, 85, 100):
        for n in [*range(1, 40), 200, 1000]:
            grams = rng.integers(1, 1 << 63, 3 * n, dtype=np.uint64)
            lacking = rng.integers(0, (100 - percent) * n // 100 + 1)
            more = (n - lacking) * 100 // percent - n
            # The differences stand at the beginning, where they part the most neighbours.
            a = np.sort(grams[:n])
            b = np.sort(np.append(np.delete(a, 2 * np.arange(lacking)), grams[n : n + more]))
            common = len(np.intersect1d(a, b))
            assert common * 100 >= (len(a) + len(b) - common) * percent
            first = [jaccard.neighbours(x)[: jaccard.opening(len(x), percent)] for x in (a, b)]
            shared = len(np.intersect1d(*first))
            assert shared and all(shared * 10000 >= len(x) * jaccard.SHARED_NEIGHBOURS * percent for x in (a, b))


def test_documents_query_digests(spark, tmp_path):
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    edited = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, str(tmp_path)).collect()}
    texts = [t or "" for t in TEXTS]
    for i, text in enumerate(texts):
        half = len(text) // 2
        whole = text[: len(text) - half] + texts[i - 1][:half]
        assert edited[i].n_chars == len(text) and edited[i].edited_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    sizes = {r.doc_id: (r.size, r.text_crc32) for r in sharding.document_shards(spark, str(tmp_path)).collect()}
    assert sizes == {i: (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in enumerate(texts)}
