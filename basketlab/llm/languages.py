"""Language identification by naive Bayes over hashed character n-grams.

A text is a bag of the character n-grams of its words, spaces at both ends of
a word included.  Each n-gram is hashed to a bucket, and a language is a
multinomial distribution over the buckets.  Spark counts the n-grams of the
labelled texts; the logarithms of the smoothed shares form one matrix of
buckets by languages that every executor receives once.  Words recur, so a
batch scores each of its words once and adds up the scores of a text's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.batches import text_slices, texts, word_codes

NGRAMS = (1, 2, 3)
BUCKETS = 1 << 15
# Given to texts without a letter.
UNDETERMINED = "und"
# Matrix cells gathered at once, whatever the number of languages.
BLOCK_CELLS = 1 << 22


class LanguageModel(NamedTuple):
    """Languages in code point order, their log-shares and each bucket's log-probability per language."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def word_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of n-gram, the word number and bucket of every n-gram, in the order of the words."""
    sizes = np.asarray(pc.utf8_length(words), dtype=np.int64) + 2
    letters = np.frombuffer("".join(f" {w} " for w in words.to_pylist()).encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))
    hashed = np.zeros(len(letters), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        following = letters[n - 1 :]
        hashed = hashed * np.uint64(0x100000001B3)
        hashed[: len(following)] += following + np.uint64(1)
        if n in NGRAMS:
            whole = left >= n
            mixed = (hashed[whole] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            yield word[whole], ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(49)).astype(np.int64)


def add_rows(total: np.ndarray, owner: np.ndarray, table: np.ndarray, row: np.ndarray) -> None:
    """Add the table's given rows to their owners' rows of ``total``; owners ascend."""
    step = max(1, BLOCK_CELLS // max(1, table.shape[1]))
    for first in range(0, len(owner), step):
        owners = owner[first : first + step]
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        total[owners[starts]] += np.add.reduceat(table[row[first : first + step]], starts, dtype=np.float64)


def lettered_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text and vocabulary number of every word that has a letter, and the vocabulary in lower case."""
    counts, codes, vocabulary = word_codes(pc.utf8_split_whitespace(column))
    lettered = np.asarray(pc.match_substring_regex(vocabulary, r"\p{L}"), bool)
    keep = lettered[codes]
    return np.repeat(np.arange(len(counts)), counts)[keep], codes[keep], pc.utf8_lower(vocabulary)


def train(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_languages: int = 200,
    texts_per_language: int = 100_000,
    smoothing: float = 0.5,
) -> LanguageModel:
    """Fit the model on labelled texts.

    Of a language with more than about ``texts_per_language`` texts a share is
    drawn by a hash of the id, so a rerun gives the same model.  With more than
    ``max_languages`` the most frequent are learned.  Rows without text or
    language are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    counted = sorted((r["lang"], r["count"]) for r in common)
    languages = [lang for lang, _ in counted]
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    drawn = [(lang, i, min(1 << 20, -(-texts_per_language * (1 << 20) // n))) for i, (lang, n) in enumerate(counted)]
    # At most one small row per learned language.
    known = F.broadcast(spark.createDataFrame(drawn, "lang string, class int, drawn bigint"))
    sample = rows.join(known, "lang").where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.col("drawn")).select("class", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for part in text_slices(batches, "text"):
            owner, codes, vocabulary = lettered_words(part["text"])
            classes = np.asarray(part["class"])
            uses = {c: np.bincount(codes[classes[owner] == c], minlength=len(vocabulary)) for c in np.unique(classes).tolist()}
            for word, bucket in word_ngrams(vocabulary):
                for c, times in uses.items():
                    found[c] = found.get(c, 0) + np.bincount(bucket, times[word], BUCKETS)
        for c, counts in found.items():
            bucket = np.flatnonzero(counts)
            yield pa.record_batch(
                [pa.array(np.full(len(bucket), c, np.int32)), pa.array(bucket.astype(np.int32)), pa.array(counts[bucket].astype(np.int64))],
                ["class", "bucket", "n"],
            )

    sums = sample.mapInArrow(count, "class int, bucket int, n bigint").groupBy("class", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toArrow()
    weights = np.full((BUCKETS, len(languages)), smoothing)
    weights[np.asarray(table["bucket"]), np.asarray(table["class"])] += np.asarray(table["n"])
    shares = np.array([n for _, n in counted], float)
    return LanguageModel(languages, np.log(shares / shares.sum()), np.log(weights / weights.sum(0)).astype(np.float32))


def predict(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Each text's most likely language and that language's probability."""
    owner, codes, vocabulary = lettered_words(column)
    language = np.full(len(column), UNDETERMINED, object)
    if not model.languages:
        return language.tolist(), np.zeros(len(column))
    of_word = np.zeros((len(vocabulary), len(model.languages)))
    for word, bucket in word_ngrams(vocabulary):
        add_rows(of_word, word, model.weights, bucket)
    # A letter is in one n-gram of each length, but is one observation only.
    scores = np.zeros((len(column), len(model.languages)))
    add_rows(scores, owner, of_word / len(NGRAMS), codes)
    scores += model.prior
    best = scores.argmax(1)
    probability = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
    lettered = np.bincount(owner, minlength=len(column)) > 0
    language[lettered] = np.array(model.languages, object)[best[lettered]]
    return language.tolist(), np.where(lettered, probability, 0.0)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: ``(<id_col>, lang_pred, score)``, one row per input row.

    ``score`` is the probability of the predicted language.  Texts that are
    NULL or have no letter are ``und`` with score 0, as are all texts if no
    language was learned.  Of equally likely languages the first by code point
    is taken.  Only the text counts; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            language, score = predict(shared.value, texts(part, "text"))
            yield pa.record_batch([part["id"], pa.array(language, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
