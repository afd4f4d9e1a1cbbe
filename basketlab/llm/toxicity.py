"""Toxicity scores from averaged subword embeddings.

A word is the mean of its character n-gram vectors, so a misspelling that the
training texts never had still shares most vectors with the right spelling.
Passages of a few words are averaged and classified by a linear softmax;
vectors and softmax are trained together in numpy.  A text's score is that of
its worst passage, so one insult counts as much in a long text as in a short
one.

The model is fitted on the driver from a bounded sample of labelled texts.
After training, a subword's vector only matters through its contribution to
the toxic class, so the executors get one number per subword bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.batches import ragged, text_slices, texts, word_codes

PASSAGE_WORDS = 4
# Scale of a passage's mean word vector.
MEAN_SCALE = 8.0
NGRAMS = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 8
PUNCTUATION = ".,;:!?%#$&*|\"'()[]{}<>-"


class ToxicityModel(NamedTuple):
    """Each subword bucket's contribution to the log-odds of the toxic class, and the classes' prior log-odds."""

    contribution: np.ndarray
    bias: float


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """First passage of each text, each word's passage and number in the vocabulary, and the vocabulary.

    A text is cut evenly into passages of at least ``PASSAGE_WORDS`` words.  A
    shorter one is a single passage, an empty one if it has no words.
    """
    counts, codes, vocabulary = word_codes(pc.ascii_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(column))))
    per_text = np.maximum(1, counts // PASSAGE_WORDS)
    first = np.cumsum(per_text) - per_text
    at = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first, np.repeat(first, counts) + at * np.repeat(per_text, counts) // np.repeat(counts, counts), codes, pc.utf8_trim(vocabulary, PUNCTUATION)


def subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word number and bucket of every subword: character n-grams of ``<word>`` and the word itself."""
    sizes = np.asarray(pc.utf8_length(vocabulary), dtype=np.int64) + 2
    letters = np.frombuffer("".join(f"<{w}>" for w in vocabulary.to_pylist()).encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))
    hashed = np.zeros(len(letters), np.uint64)
    words, hashes = [], []
    for n in range(1, max(NGRAMS) + 1):
        hashed = hashed * np.uint64(0x100000001B3)
        following = letters[n - 1 :]
        hashed[: len(following)] += following
        if n in NGRAMS:
            words.append(word[left >= n])
            hashes.append(hashed[left >= n])
    position = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    mixed = (letters + np.uint64(7)) * (position.astype(np.uint64) * np.uint64(2) + np.uint64(0x9E3779B97F4A7C15))
    whole = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), np.cumsum(sizes) - sizes) if len(sizes) else mixed[:0]
    both = np.concatenate([*hashes, whole]) * np.uint64(0xBF58476D1CE4E5B9)
    return np.concatenate([*words, np.arange(len(sizes))]), (both >> np.uint64(47)).astype(np.int64)


def _means(passage: np.ndarray, values: np.ndarray, total: int) -> np.ndarray:
    """Scaled mean of each passage's word values, 0 for a passage without words."""
    return MEAN_SCALE * np.bincount(passage, values, total) / np.maximum(1, np.bincount(passage, minlength=total))


def _subwords_by_word(vocabulary: pa.Array, block: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' subwords, one word after the other, and how many each word has."""
    buckets, pieces = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for first in range(0, len(vocabulary), block):
        part = vocabulary.slice(first, block)
        word, bucket = subwords(part)
        buckets.append(bucket[np.argsort(word, kind="stable")].astype(np.int32))
        pieces.append(np.bincount(word, minlength=len(part)))
    return np.concatenate(buckets), np.concatenate(pieces)


def _passages_in_slices(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Like :func:`passages`, with a slice's memory for the steps between and 4 bytes per number."""
    firsts, owners, codes, numbers, total = [], [], [], {}, 0
    for part in text_slices(iter([pa.record_batch([column], ["text"])]), "text"):
        first, passage, code, vocabulary = passages(part["text"])
        number = np.array([numbers.setdefault(w, len(numbers)) for w in vocabulary.to_pylist()], np.int32)
        firsts.append(first + total)
        owners.append((passage + total).astype(np.int32))
        codes.append(number[code])
        total += int(max(first[-1], passage[-1] if len(passage) else 0)) + 1
    return np.concatenate(firsts), np.concatenate(owners), np.concatenate(codes), pa.array(list(numbers), pa.string())


def fit(column: pa.Array, toxic: np.ndarray, first_passages: int = 60_000, rounds: int = 20, rate: float = 0.3) -> ToxicityModel:
    """Train vectors and softmax on labelled texts.

    Passages drawn at random, labelled as their texts, give a first model.
    Every later round takes each text's worst passage under the model so far,
    which is what its score will rest on.  A fifth of the texts is kept out to
    set the scale on which the log-odds are reported.
    """
    share = np.clip(toxic.mean() if len(toxic) else 0.5, 1e-3, 1 - 1e-3)
    prior = float(np.log(share / (1 - share)))
    if len(column) == 0:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), prior)
    toxic = toxic.astype(np.int64)
    first, passage, codes, vocabulary = _passages_in_slices(column)
    total = int(max(first[-1], passage[-1] if len(passage) else 0)) + 1
    text = np.searchsorted(first, np.arange(total), "right") - 1
    bucket, pieces = _subwords_by_word(vocabulary)
    at = np.cumsum(pieces) - pieces
    starts = np.searchsorted(passage, np.arange(total + 1, dtype=np.int32))

    random = np.random.default_rng(0)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    softmax = random.uniform(-1, 1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.array([0.0, prior], np.float32)
    seen_v, seen_s = np.full((BUCKETS, 1), 1e-8, np.float32), np.full((DIMENSIONS, 2), 1e-8, np.float32)

    def update(chosen: np.ndarray) -> None:
        nonlocal vectors, softmax, bias, seen_v, seen_s
        lengths = starts[chosen + 1] - starts[chosen]
        words = codes[ragged(starts[chosen], lengths)]
        sub = bucket[ragged(at[words], pieces[words])]
        owner = np.repeat(np.repeat(np.arange(len(chosen)), lengths), pieces[words])
        weight = np.repeat(MEAN_SCALE / np.repeat(lengths, lengths) / pieces[words], pieces[words])
        mean = np.stack([np.bincount(owner, weight * vectors[sub, d], len(chosen)) for d in range(DIMENSIONS)], 1)
        scores = mean @ softmax + bias
        odds = np.exp(scores - scores.max(1, keepdims=True))
        error = odds / odds.sum(1, keepdims=True)
        error[np.arange(len(chosen)), toxic[text[chosen]]] -= 1
        back = error @ softmax.T
        step = np.stack([np.bincount(sub, weight * back[owner, d], BUCKETS) for d in range(DIMENSIONS)], 1)
        change = mean.T @ error
        seen_v += (step**2).mean(1, keepdims=True)
        seen_s += change**2
        vectors -= rate * step / np.sqrt(seen_v)
        softmax -= rate * change / np.sqrt(seen_s)
        bias -= rate * error.mean(0)

    def worst() -> tuple[np.ndarray, np.ndarray]:
        """Each text's passage with the highest log-odds, and these."""
        value = np.add.reduceat((vectors @ (softmax[:, 1] - softmax[:, 0]))[bucket], at) / pieces if len(at) else np.zeros(1)
        log_odds = _means(passage, value[codes], total) + bias[1] - bias[0]
        by_odds = np.lexsort((log_odds, text))
        top = by_odds[np.append(first[1:], total) - 1]
        return top, log_odds[top]

    fitted = np.arange(len(toxic)) % 5 != 4 if len(toxic) >= 50 else np.ones(len(toxic), bool)
    drawn = random.permutation(np.flatnonzero(fitted[text]))[:first_passages]
    for chosen in np.array_split(drawn, max(20, len(drawn) // 1024)):
        update(chosen)
    for _ in range(rounds):
        chosen = random.permutation(worst()[0][fitted])
        for part in np.array_split(chosen, max(8, len(chosen) // 512)):
            update(part)
    scale, shift = _calibrate(worst()[1][~fitted], toxic[~fitted])
    contribution = scale * (vectors @ (softmax[:, 1] - softmax[:, 0]))
    return ToxicityModel(contribution.astype(np.float32), scale * float(bias[1] - bias[0]) + shift)


def _calibrate(log_odds: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Factor and offset that make the log-odds of unseen texts fit their labels (logistic regression by Newton steps)."""
    if not 0 < toxic.sum() < len(toxic):
        return 1.0, 0.0
    x = np.stack([log_odds, np.ones(len(log_odds))], 1)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([40, 0.01])
        w -= np.clip(np.linalg.solve(hessian, x.T @ (p - toxic) + np.array([40 * (w[0] - 1), 0.01 * w[1]])), -1, 1)
    return max(0.05, float(w[0])), float(w[1])


def score_texts(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Probability of the toxic class for each text's worst passage."""
    first, passage, codes, vocabulary = passages(column)
    word, bucket = subwords(vocabulary)
    value = np.bincount(word, model.contribution[bucket], len(vocabulary)) / np.maximum(1, np.bincount(word, minlength=len(vocabulary)))
    total = int(max(first[-1], passage[-1] if len(passage) else 0)) + 1
    log_odds = _means(passage, value[codes], total) + model.bias
    return 1 / (1 + np.exp(-np.maximum.reduceat(log_odds, first)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_texts: int = 6000,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Fit the model on at most ``max_texts`` labelled texts of at most ``max_bytes`` together.

    The sample is drawn by a hash of the id, so a rerun gives the same model.
    A drawn text that no longer fits is passed over; smaller ones after it count.
    Ids that are NULL, have no text or no label of 0 or 1 are ignored, and a
    repeated id counts once, as toxic if any of its labels says so.  Without any
    example every text gets a score of one half.
    """
    given = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = given.where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(max_texts)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    # The drawn ids are few by definition, so broadcasting them leaves the texts where they are.
    sizes = rows.join(F.broadcast(drawn), "id").groupBy("id").agg(F.max(F.octet_length("text")).alias("size"), F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").collect()
    fitting, total = [], 0
    for r in sizes:
        if total + r["size"] <= max_bytes:
            fitting.append((r["id"], r["label"]))
            total += r["size"]
    if not fitting:
        return fit(pa.array([], pa.string()), np.array([]))
    kind = rows.schema["id"].dataType.simpleString()
    chosen = docs.sparkSession.createDataFrame(fitting, f"id {kind}, label int")
    found = rows.join(F.broadcast(chosen), "id").groupBy("id").agg(F.max("text").alias("text"), F.max("label").alias("label")).orderBy("id").toArrow()
    return fit(found["text"].combine_chunks(), np.asarray(found["label"]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``(<id_col>, score double)``, one row per input row.

    NULL and blank texts get the classes' prior probability.  Only the text
    enters the score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.record_batch([part["id"], pa.array(score_texts(model, texts(part, "text")))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            yield part.filter(pa.array(score_texts(model, texts(part, text_col)) < threshold))

    return docs.mapInArrow(run, docs.schema)
