"""Turns raw documents into packed training sequences, one stage after another.

Toxic documents go; of each group of near duplicates one stays; documents with
benchmark passages go; personal data is replaced by its kind; the rest is packed.
Each stage's result is written under the cluster's shared folder and read back, so
a lost executor repeats part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import decontamination, jaccard, packing, pii, toxicity
from changeflow.sources.snapshots import new_run_dir, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, learned from all labels, does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    scored = toxicity.score_toxicity(docs, "text", model, "__toxicity")
    return scored.where(F.col("__toxicity") < toxicity.TOXIC).drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return jaccard.keep_one_of_similar(docs, "doc_id", "text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of the benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = docs.withColumn("row", F.struct("*")).select("row", "text")
    return decontamination.find_passages(rows, "text", items, "item_id", "text").where("n_hit = 0").select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` kept true."""
    clean = pii.redact_personal_data(docs, "text", pii.fit_field(docs, "text"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens; the vocabulary lies in the folder named by TOKENIZER_DIR."""
    return packing.pack_examples(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the packed pieces."""
    stage = staged(spark, new_run_dir(spark, "corpus-pipeline"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir))
    return docs
