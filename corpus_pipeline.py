"""Prepare the documents of a data folder for training, stage by stage.

Toxic documents go, one document of each group of near-duplicates stays,
secrets are masked, and what remains is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.llm import corpus, packing, secret_scan, simhash, toxicity
from basketlab.session import fresh_dir
from basketlab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on this folder's labels, does not reject."""
    return toxicity.drop_toxic(docs, corpus.toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, words_per_shingle=corpus.SHINGLE_WORDS, max_distance=corpus.FINGERPRINT_BITS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passwords, keys and other secrets in their texts masked."""
    return secret_scan.redact_secrets(docs, length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, one row per piece of a document."""
    # The workers also serve the other stages, so they remember fewer words than packing alone would allow.
    return packing.pack_examples(docs, corpus.word_tokenizer(), limits=corpus.SEQUENCE, remembered=100_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written as Parquet and read by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
