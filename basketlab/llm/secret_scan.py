"""Secret scan: known credential shapes plus a battery of randomness tests.

Three patterns find assigned passwords and tokens, access keys and long hex
strings.  Other long strings are judged by how random they look.  Their
encoding is the smallest common alphabet that holds all their characters, and
three tests ask whether the string could still be ordinary text in it:

* chi-squared: are the characters spread over the alphabet far more evenly
  than in text, whose most frequent letters repeat?
* runs: do characters of the alphabet's two halves alternate as by chance?
* serial correlation: is a character unrelated to the next one?

The null hypothesis of each test is a structured string at a stated margin
from randomness, so a short string, which proves little, stays unreported.
A string counts as random only if all three tests say so (its p-value is the
largest of the three).  The Benjamini-Hochberg procedure, weighted by length,
then bounds the share of false reports among a text's candidates.  It is applied
to each encoding, told by the classes of characters in use, on its own, so that
many words and paths do not hide a key.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.batches import text_slices, texts

# Kinds in the order in which spans with equal starts are listed.
KINDS = ["assign", "access", "hex", "random"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Shorter strings are not judged by their randomness.
LEAST_LENGTH = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}")

# Encodings from the smallest alphabet to the largest.
ALPHABETS = [
    "0123456789",
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
]
# Paths and keys can share an alphabet, so strings are compared only with those that use the same classes of characters.
CLASSES = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", "A" * 26 + "a" * 26 + "0" * 10 + "//--"
)
_SETS = [(frozenset(a), {c: i for i, c in enumerate(a)}) for a in ALPHABETS]

# Structured text repeats a character this many times as often as random text does.
REPEAT_RATIO = 3.0
# Structured text changes between the alphabet's halves this much more or less often than every second time.
RUN_MARGIN = 0.3
# Correlation of neighbouring characters in structured text.
SERIAL_MARGIN = 0.6


def _below(z: float) -> float:
    """Probability that a standard normal value is below ``z``."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def randomness_p_value(string: str) -> float:
    """Probability that a structured string looks as random as this one."""
    codes = next((np.array([code[c] for c in string]) for chars, code in _SETS if chars.issuperset(string)), None)
    n = len(string)
    if codes is None or n < 2 or not codes.std():
        return 1.0
    size = next(len(chars) for chars, _ in _SETS if chars.issuperset(string))
    # Chi-squared statistic against its non-central distribution for structured text.
    statistic = size / n * float((np.bincount(codes) ** 2).sum()) - n
    excess = (n - 1) * (REPEAT_RATIO - 1)
    uniform = _below((statistic - (size - 1 + excess)) / math.sqrt(2 * (size - 1 + 2 * excess)))
    high = codes >= size / 2
    changes = float(np.mean(high[1:] != high[:-1]))
    runs = _below((abs(changes - 0.5) - RUN_MARGIN) * 2 * math.sqrt(n - 1))
    if codes[1:].std() and codes[:-1].std():
        serial = _below((abs(float(np.corrcoef(codes[1:], codes[:-1])[0, 1])) - SERIAL_MARGIN) * math.sqrt(n))
    else:
        serial = 1.0
    return max(uniform, runs, serial)


def random_strings(strings: list[str], false_share: float) -> list[bool]:
    """Which strings are random, with at most ``false_share`` false ones expected among those of an encoding.

    Longer strings carry more evidence and get a proportionally larger part of
    the allowance.
    """
    encodings: dict[frozenset[str], list[int]] = {}
    for i, s in enumerate(strings):
        encodings.setdefault(frozenset(s.translate(CLASSES)), []).append(i)
    random = [False] * len(strings)
    for members in encodings.values():
        lengths = np.array([len(strings[i]) for i in members], dtype=float)
        weighted = np.array([randomness_p_value(strings[i]) for i in members]) * lengths.mean() / lengths
        ordered = np.sort(weighted)
        passed = np.flatnonzero(ordered <= false_share * np.arange(1, len(ordered) + 1) / len(ordered))
        for i, p in zip(members, weighted):
            random[i] = bool(len(passed)) and bool(p <= ordered[passed[-1]])
    return random


def _outside(candidates: Iterable[tuple[int, int]], found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Parts of the candidates that lie outside all found spans and are long enough to be judged; both are in text order."""
    parts, at = [], 0
    for start, end in candidates:
        while at < len(found) and found[at][0] < end:
            first, last = found[at]
            if last > start:
                parts.append((start, first))
                start = last
            if last > end:
                break  # It may reach into the next candidate.
            at += 1
        parts.append((start, end))
    return [(start, end) for start, end in parts if end - start >= LEAST_LENGTH]


def secret_spans(text: str, false_share: float = 0.05) -> list[tuple[str, int, int]]:
    """Secrets of one text as ``(kind, start, end)`` in code points, ``end`` exclusive."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    others = _outside((m.span() for m in CANDIDATE.finditer(text)), sorted((start, end) for _, start, end in found))
    kept = random_strings([text[start:end] for start, end in others], false_share)
    found += [("random", start, end) for (start, end), keep in zip(others, kept) if keep]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """Secret spans of every whole text: ``(<id_col>, spans array<struct<kind, start, end>>)``.

    One row per input row, repeated rows included, with an empty array where
    nothing is found.  A NULL text counts as empty; a NULL id is kept.  Other
    columns are ignored.  Each row is judged alone, without any shuffle.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            spans = [
                [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t, false_share)]
                for t in texts(part, "text").to_pylist()
            ]
            yield pa.record_batch([part["id"], pa.array(spans, pa.list_(span))], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind: string, start: bigint, end: bigint>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def redact(text: str, mark: str = "[secret]", false_share: float = 0.05) -> str:
    """The text with every secret replaced by ``mark``; overlapping secrets become one mark."""
    parts, at = [], 0
    for _, start, end in secret_spans(text, false_share):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_secrets(
    docs: DataFrame, text_col: str = "text", length_col: str | None = None, mark: str = "[secret]"
) -> DataFrame:
    """All rows and columns of ``docs``, with the secrets in ``text_col`` replaced by ``mark``.

    ``length_col``, if given, is set to the new length in code points.  NULL
    texts stay NULL and keep their length.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            new = [None if t is None else redact(t, mark) for t in part[text_col].to_pylist()]
            yield part.set_column(part.schema.get_field_index(text_col), text_col, pa.array(new, pa.string()))

    out = docs.mapInArrow(clean, docs.schema)
    return out.withColumn(length_col, F.coalesce(F.length(text_col).cast(docs.schema[length_col].dataType), length_col)) if length_col else out
