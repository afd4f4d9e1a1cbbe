"""Jobs over the corpus tables of a data folder, one per operator.

Each takes ``(spark, data_dir)`` and applies its operator to the whole table.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import (
    byte_bpe,
    filter_audit,
    kd_shards,
    languages,
    merkle,
    minhash,
    neighbours,
    packing,
    secret_scan,
    simhash,
    toxicity,
    warc,
)
from basketlab.session import fresh_dir
from basketlab.sources.tables import read_table

# Split pattern of the byte-level vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHINGLE_WORDS, FINGERPRINT_BITS = 4, 4
# A segment has at least one token, so only the tokens limit these sequences, however short the texts.
SEQUENCE = packing.Limits(tokens=2048, segments=2048, loss_tokens=2048)


def _tokenizer_file(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def word_tokenizer() -> str:
    """Definition of the word-based tokenizer that training sequences use."""
    return _tokenizer_file("word_bpe_49k.json")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind and spans as ``kind:start:end``."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"), of("random"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def _id_crc32(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary"))


def _held_out(doc_id: str, parts: int = 3, part: int = 1) -> Column:
    """Whether a document is kept for judging a classifier."""
    return F.coalesce(_id_crc32(doc_id) % parts == part, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Model trained on the labelled documents that are not held out."""
    return toxicity.train(docs, labels.where(~_held_out("doc_id")))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document and whether it is kept out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 2048 tokens."""
    return packing.pack_examples(
        read_table(spark, data_dir, "documents"), word_tokenizer(), limits=SEQUENCE, with_ids=False
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and their likeness."""
    found = minhash.compare_with_edits(read_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, split by source, language and length."""
    text = F.encode("text", "utf-8")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint")
    crc = F.coalesce(F.crc32(text), F.lit(0))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        size.alias("size"),
        crc.alias("text_crc32"),
        F.crc32(F.col("source").cast("binary")).alias("source_key"),
        F.crc32(F.col("lang").cast("binary")).alias("lang_key"),
        (F.log2(size) * 1000).cast("bigint").alias("length_key"),
        # Equal texts lie side by side, in the order of a hash of their ids.
        (F.shiftleft(crc, 30) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))).alias("tie"),
    )
    placed = kd_shards.kd_shards(rows, "doc_id", "size", ["source_key", "lang_key", "length_key"], "tie", shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicates."""
    found = simhash.near_duplicates(
        read_table(spark, data_dir, "documents"), words_per_shingle=SHINGLE_WORDS, max_distance=FINGERPRINT_BITS
    )
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(rows, rows.where("vec_id % 20 = 0"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of every document, decoded again; both as digests."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken").splitlines()
    return byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), ranks, WORDS, with_bytes=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to compressed web archives and list the records read back."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path, with_payload=False).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document and whether it is kept out of training."""
    docs, held_out = read_table(spark, data_dir, "documents"), _held_out("doc_id", 4, 2)
    model = languages.train(docs.where(~held_out))
    return languages.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language in each of their orders.

    A: under 100 words; B: fewer than 80 % distinct words; C: over 10 % capital
    letters; D: any of ``#$%&*|``; E: the text of an earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).cast("int").alias("good_lost"), F.max(F.col("toxic") == 1).cast("int").alias("toxic_lost")
    )
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    measured = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"), F.length(text).alias("chars"),
        capitals.alias("capitals"), text.rlike(r"[#$%&*|]").alias("D"),
    )
    marked = measured.select(
        "doc_id", "part", "digest", (F.col("words") < 100).alias("A"), (100 * F.col("distinct") < 80 * F.col("words")).alias("B"),
        (100 * F.col("capitals") > 10 * F.col("chars")).alias("C"), "D", F.lit(1).alias("documents"),
    )
    lost = ["good_lost", "toxic_lost"]
    docs = marked.join(labels, "doc_id", "left").fillna(0, lost)
    counts = filter_audit.with_repeats(docs, F.col("digest"), "doc_id", "E", "documents", lost)
    return filter_audit.audit(counts, list("ABCDE"), "part", "documents", lost)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof against the dataset's root, where half of them have since lost their line breaks."""
    docs = read_table(spark, data_dir, "documents")

    def leaf(text: Column) -> Column:
        return merkle.row_hash([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    stripped = (_id_crc32("doc_id") % 2 == 0) & F.contains("text", F.lit("\n"))
    changed = F.when(stripped, leaf(F.translate("text", "\n", "")))
    rows = docs.select("doc_id", "source", leaf(F.col("text")).alias("hash"), changed.alias("changed"))
    return merkle.prove_rows(rows, "doc_id", "source")
