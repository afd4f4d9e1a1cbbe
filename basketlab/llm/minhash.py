"""Document fingerprints by one-permutation MinHash.

All word shingles of a text are hashed once.  The hash's upper bits choose a
bin, and each bin keeps its smallest hash.  Empty bins copy a bin chosen by
hashing the bin's number again until a filled one is met (optimal
densification), so two texts fill the same gap from the same place.  Only a
few low bits of each bin are stored, after mixing in the bin's number.  Unrelated bins agree in them by chance,
which the likeness corrects for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.batches import text_slices, texts, word_codes
from basketlab.session import stored

BINS = 512
SHINGLE_WORDS = 5
STORED_BITS = 4
# Random choices before an empty bin takes the next filled one to the right.
CHOICES = 24

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _densify(bins: np.ndarray) -> np.ndarray:
    """Fill the empty bins of every text that has a filled one."""
    filled = bins != _EMPTY
    row, empty = np.nonzero(~filled & filled.any(1, keepdims=True))
    source = empty.copy()
    open_ = np.arange(len(row))
    for choice in range(1, CHOICES + 1):
        if not len(open_):
            break
        source[open_] = (_mix(empty[open_].astype(np.uint64) + np.uint64(choice * BINS)) % np.uint64(BINS)).astype(np.int64)
        open_ = open_[~filled[row[open_], source[open_]]]
    if len(open_):
        # The next filled bin at or after each bin, going round once.
        place = np.where(np.hstack([filled, filled]), np.arange(2 * BINS), 2 * BINS)
        following = np.minimum.accumulate(place[:, ::-1], 1)[:, ::-1]
        source[open_] = following[row[open_], source[open_]] % BINS
    out = bins.copy()
    out[row, empty] = bins[row, source]
    return out


def fingerprint(column: pa.Array) -> np.ndarray:
    """Packed fingerprints, one row of bytes per text; all zero for a text without words.

    Words are separated by white space.  A text of fewer than five words is one shingle.
    """
    counts, codes, vocabulary = word_codes(pc.ascii_split_whitespace(pc.ascii_trim_whitespace(column)))
    filled = np.asarray(pc.not_equal(vocabulary, ""), bool)
    if len(codes) and not filled.all():
        keep = filled[codes]
        counts = np.bincount(np.repeat(np.arange(len(counts)), counts)[keep], minlength=len(counts))
        codes = codes[keep]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary))[codes]
    row = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(codes))
    shingle = np.zeros(len(codes), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingle *= np.uint64(0x9E3779B97F4A7C15)
        following = hashes[k:]
        shingle[: len(following)] += np.where(left[: len(following)] > k, following, np.uint64(0))
    starts = (left >= SHINGLE_WORDS) | (left == np.repeat(counts, counts))
    mixed = _mix(shingle[starts])
    bins = np.full(len(counts) * BINS, _EMPTY)
    np.minimum.at(bins, row[starts] * BINS + (mixed >> np.uint64(55)).astype(np.int64), mixed & np.uint64((1 << 55) - 1))
    bins = _densify(bins.reshape(-1, BINS))
    # A value copied to many bins gives each of them other bits, so few common bits never look like many.
    own = _mix(bins + np.arange(BINS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    low = np.where(bins == _EMPTY, 0, own & np.uint64(15)).astype(np.uint8)
    return low[:, ::2] << STORED_BITS | low[:, 1::2]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles of each pair of fingerprints, corrected for chance agreement."""
    differ = a ^ b
    agree = ((differ >> STORED_BITS == 0).mean(1) + (differ & 15 == 0).mean(1)) / 2
    chance = 2.0**-STORED_BITS
    return np.clip((agree - chance) / (1 - chance), 0, 1)


def edit_tail(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the beginning of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, fingerprint binary)`` for every row; NULL texts count as empty, other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.record_batch([part["id"], pa.array([f.tobytes() for f in fingerprint(texts(part, "text"))], pa.binary())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint binary").withColumnRenamed("id", id_col)


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, its edited text and the next text, and compare them.

    The edited text is :func:`edit_tail` with the next text in the order of
    ``id_col``; the first follows the last.  Returns ``(<id_col>, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``, one
    row per input row.  NULL texts count as empty, NULL ids come first, and rows
    with equal ids follow each other by text.

    Texts are range-partitioned once and read in order.  Only the last row of a
    partition lacks its successor; these few rows meet the first rows of the next
    partitions in a second step.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(rows.schema["id"].dataType)
    fields = [
        ("id", id_type), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.binary()),
        ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ]
    result = f"id {kind}, n_chars bigint, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"

    def compared(ids: list, own: list[str], prints: np.ndarray, following: list[str], next_prints: np.ndarray) -> list[pa.Array]:
        edited = [edit_tail(a, b) for a, b in zip(own, following)]
        changed = fingerprint(pa.array(edited, pa.string()))
        columns = [
            ids,
            [len(t) for t in own],
            [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            [p.tobytes() for p in prints],
            [p.tobytes() for p in changed],
            likeness(prints, changed),
            likeness(prints, next_prints),
        ]
        return [pa.array(c, t) for c, (_, t) in zip(columns, fields)]

    names = [n for n, _ in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()

        def edge(which: str, key, text: str, print_: np.ndarray) -> pa.RecordBatch:
            """The first or last row of the partition, with its text."""
            values = [key, None, None, print_.tobytes(), None, None, None]
            arrays = [pa.array([v], t) for v, (_, t) in zip(values, fields)]
            return pa.record_batch([*arrays, pa.array([which]), pa.array([partition]), pa.array([text])], [*names, "edge", "partition", "text"])

        last = None
        for part in text_slices(batches, "text"):
            ids, own, prints = part["id"].to_pylist(), part["text"].to_pylist(), fingerprint(part["text"])
            if last is None:
                yield edge("first", ids[0], own[0], prints[0])
            else:
                ids, own, prints = [last[0], *ids], [last[1], *own], np.vstack([last[2], prints])
            if len(ids) > 1:
                arrays = compared(ids[:-1], own[:-1], prints[:-1], own[1:], prints[1:])
                nothing = [pa.nulls(len(ids) - 1, t) for t in (pa.string(), pa.int64(), pa.string())]
                yield pa.record_batch([*arrays, *nothing], [*names, "edge", "partition", "text"])
            last = ids[-1], own[-1], prints[-1]
        if last is not None:
            yield edge("last", *last)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            prints = [np.frombuffer(b"".join(part[c].to_pylist()), np.uint8).reshape(part.num_rows, -1) for c in ("fingerprint", "next_print")]
            arrays = compared(part["id"].to_pylist(), part["text"].to_pylist(), prints[0], part["next_text"].to_pylist(), prints[1])
            yield pa.record_batch(arrays, names)

    found = stored(ordered.mapInArrow(run, f"{result}, edge string, partition bigint, text string"), "fingerprints")
    firsts = found.where("edge = 'first'")
    # One number per partition.
    partitions = sorted(r[0] for r in firsts.select("partition").collect())
    follows = dict(zip(partitions, partitions[1:] + partitions[:1]))
    after = docs.sparkSession.createDataFrame(list(follows.items()), "partition bigint, next_partition bigint")
    heads = firsts.select(F.col("partition").alias("next_partition"), F.col("text").alias("next_text"), F.col("fingerprint").alias("next_print"))
    open_rows = found.where("edge = 'last'").select("id", "text", "fingerprint", "partition").join(after, "partition").join(heads, "next_partition")
    closed = open_rows.select("id", "text", "fingerprint", "next_text", "next_print").mapInArrow(close, result)
    return found.where("edge is null").select(*names).unionByName(closed).withColumnRenamed("id", id_col)
