"""The corpus pipeline keeps clean, different documents and packs them whole."""

import re

import corpus_pipeline


def _windows(text: str | None) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return {tuple(words[i : i + 10]) for i in range(len(words) - 9)}


def test_pipeline_drops_copies_and_benchmark_passages(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    packed = corpus_pipeline.run(spark, base)
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    assert kept <= set(texts) and len(kept) > len(texts) / 2
    with_words = [texts[i] for i in kept if (texts[i] or "").strip()]
    assert len(set(with_words)) == len(with_words)
    items = set().union(*(_windows(r["text"]) for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()))
    assert items and not [i for i in kept if _windows(texts[i]) & items]
