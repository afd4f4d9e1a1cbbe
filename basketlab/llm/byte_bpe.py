"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

A text is split by the vocabulary's pattern.  Each word that the worker has not
met before becomes rows of (word, position, token), one per byte.  A recursive
query joins neighbouring tokens with the merge table and contracts every word's
leftmost pair of lowest rank, until no pair is left to merge.  Decoding looks up
the bytes of all ids of a slice at once.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.batches import IdMemory, ragged, sums, text_slices, texts

# White space in the Unicode sense, which the split pattern means by \s.
SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
# Words whose ids a Python worker remembers between tasks.
REMEMBERED = 600_000
# Text encoded at once: its distinct words are rows of one DuckDB query.
SLICE_BYTES = 2 << 20

# A pair's rank and position in one number, so that the smallest is the leftmost of lowest rank.
CONTRACT = """
WITH RECURSIVE state(word, tokens) USING KEY (word) AS (
    SELECT word, list(token ORDER BY pos) FROM bytes GROUP BY word
    UNION
    (WITH pairs AS (
        SELECT word, unnest(tokens[:-2]) AS left_token, unnest(tokens[2:]) AS right_token,
               unnest(range(1, len(tokens))) AS pos
        FROM state
    ), best AS (
        SELECT word, min((merged::BIGINT << 32) | pos) AS pair
        FROM pairs JOIN merges USING (left_token, right_token) GROUP BY word
    ), places AS (
        SELECT word, (pair >> 32)::INT AS merged, pair & 4294967295 AS pos FROM best
    )
    SELECT word, tokens[:pos - 1] || [merged] || tokens[pos + 2:] FROM state JOIN places USING (word))
)
SELECT tokens FROM state ORDER BY word
"""

# Words with more characters than this are contracted in many places at once.
LONG_WORD = 1_000

# A merge can only reach a pair by way of one token, so a pair that has the lowest rank as far around as
# the longest token reaches need not wait for others.  Of overlapping pairs of one rank every second is taken.
CONTRACT_LONG = """
WITH RECURSIVE state(word, tokens) USING KEY (word) AS (
    SELECT word, list(token ORDER BY pos) FROM bytes GROUP BY word
    UNION
    (WITH flat AS (
        SELECT word, unnest(tokens) AS left_token, unnest(tokens[2:] || [NULL]) AS right_token, unnest(range(len(tokens))) AS pos
        FROM state
    ), pairs AS (
        SELECT word, pos, left_token, merged FROM flat LEFT JOIN merges USING (left_token, right_token)
    ), near AS (
        SELECT *, merged = min(merged) OVER (PARTITION BY word ORDER BY pos ROWS BETWEEN {reach} PRECEDING AND {reach} FOLLOWING) AS lowest,
               merged IS DISTINCT FROM lag(merged) OVER (PARTITION BY word ORDER BY pos) AS starts
        FROM pairs
    ), runs AS (
        SELECT *, max(CASE WHEN starts THEN 2 * pos + coalesce(lowest, false)::INT END) OVER (PARTITION BY word ORDER BY pos) AS run FROM near
    ), joins AS (
        SELECT *, coalesce(lowest, false) AND run % 2 = 1 AND (pos - run // 2) % 2 = 0 AS joined FROM runs
    ), kept AS (
        SELECT word, pos, joined, CASE WHEN joined THEN merged ELSE left_token END AS token,
               coalesce(lag(joined) OVER (PARTITION BY word ORDER BY pos), false) AS taken
        FROM joins
    )
    SELECT word, list(token ORDER BY pos) FILTER (NOT taken) FROM kept GROUP BY word HAVING bool_or(joined))
)
SELECT tokens FROM state ORDER BY word
"""

def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Rank of each token from lines of base64 bytes and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def ascending(ranks: dict[bytes, int]) -> bool:
    """Whether every token is made of two parts by merges that rank before it, as in trained vocabularies."""
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best, at = min((ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best >= rank:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return True


class ByteBpe:
    """Encoder and decoder of one vocabulary, with the words met so far."""

    _shared: dict[tuple, ByteBpe] = {}

    def __init__(self, lines: list[str], pattern: str):
        import duckdb
        import regex

        ranks = read_ranks(lines)
        self.split = regex.compile(pattern.replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]"))
        # No word of the pattern continues over the end of a non-blank run.
        self.runs = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = np.array(
            [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks],
            np.int32,
        ).reshape(-1, 3)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        given = pa.table(dict(zip(("left_token", "right_token", "merged"), merges.T.copy())))
        self.db.register("given", given)
        self.db.execute("CREATE TABLE merges AS FROM given")
        self.db.unregister("given")
        # All tokens' bytes one after the other; the last entry is of no length and stands for unknown ids.
        self.pieces = np.frombuffer(b"".join(ranks), np.uint8)
        sizes = np.fromiter(map(len, ranks), np.int64, len(ranks))
        order = np.fromiter(ranks.values(), np.int64, len(ranks))
        self.piece_start, self.piece_length = np.zeros((2, order.max() + 2), np.int64)
        self.piece_start[order], self.piece_length[order] = np.cumsum(sizes) - sizes, sizes
        self.words, self.run_ids = IdMemory(REMEMBERED), IdMemory(REMEMBERED)
        self.ranks, self._long = ranks, None

    @classmethod
    def shared(cls, lines: list[str], pattern: str) -> ByteBpe:
        """The worker's coder for this vocabulary."""
        key = (len(lines), hash(tuple(lines)), pattern)
        if key not in cls._shared:
            cls._shared[key] = cls(lines, pattern)
        return cls._shared[key]

    def long_query(self) -> str:
        """How to contract long words; vocabularies that are not :func:`ascending` need one merge after the other."""
        if self._long is None:
            self._long = CONTRACT_LONG.format(reach=max(map(len, self.ranks))) if ascending(self.ranks) else CONTRACT
        return self._long

    def _contract(self, words: list[str]) -> None:
        """Encode new words; those of similar length share a query, so that short ones need not wait."""
        sizes: dict[int, list[str]] = {}
        for word in words:
            sizes.setdefault(max(5, len(word).bit_length()), []).append(word)
        for group in sizes.values():
            encoded = [w.encode() for w in group]
            lengths = np.array([len(b) for b in encoded])
            table = pa.table(
                {
                    "word": np.repeat(np.arange(len(group), dtype=np.int32), lengths),
                    "pos": ragged(np.zeros(len(group), np.int64), lengths).astype(np.int32),
                    "token": self.single[np.frombuffer(b"".join(encoded), np.uint8)],
                }
            )
            self.db.register("bytes", table)
            query = self.long_query() if max(map(len, group)) > LONG_WORD else CONTRACT
            tokens = self.db.sql(query).to_arrow_table()["tokens"].combine_chunks()
            self.words.add(group, np.asarray(tokens.flatten()), np.asarray(tokens.value_lengths(), np.int64))

    def encode(self, column: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, and how many each text has."""
        runs = [self.runs.findall(t) for t in column]
        new = self.run_ids.missing(set().union(*runs))
        split = [self.split.findall(r) for r in new]
        self._contract(self.words.missing(set().union(*split)))
        counts = np.array([len(s) for s in split], np.int64)
        ids, lengths = self.words.look_up(self.words.numbers(chain.from_iterable(split), counts.sum()))
        self.run_ids.add(new, ids, sums(lengths, counts))
        counts = np.array([len(r) for r in runs], np.int64)
        ids, lengths = self.run_ids.look_up(self.run_ids.numbers(chain.from_iterable(runs), counts.sum()))
        return ids, sums(lengths, counts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Bytes of every id list; ids outside the vocabulary have none."""
        counts = np.asarray(ids.value_lengths().fill_null(0), np.int64)
        unknown = len(self.piece_length) - 1
        tokens = np.asarray(ids.flatten().fill_null(unknown), np.int64)
        tokens = np.where((tokens >= 0) & (tokens < unknown), tokens, unknown)
        lengths = self.piece_length[tokens]
        found = self.pieces[ragged(self.piece_start[tokens], lengths)]
        ends = np.concatenate([[0], np.cumsum(sums(lengths, counts))]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(found)])


def encode_texts(docs: DataFrame, ranks: list[str], pattern: str, id_col: str = "doc_id", text_col: str = "text", with_bytes: bool = False) -> DataFrame:
    """``(<id_col>, ids array<int>)`` for every whole text, without special tokens.

    ``ranks`` are the lines of a rank file.  ``with_bytes`` adds what the ids decode
    to as ``bytes``, in the same pass.  One row per input row; NULL and empty
    texts have no ids.
    """
    lines = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe.shared(lines.value, pattern)
        for part in text_slices(batches, "text", SLICE_BYTES):
            ids, lengths = coder.encode(texts(part, "text").to_pylist())
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
            decoded = [coder.decode(lists)] if with_bytes else []
            yield pa.record_batch([part["id"], lists, *decoded], ["id", "ids", "bytes"][: 2 + with_bytes])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>" + ", bytes binary" * with_bytes).withColumnRenamed("id", id_col)


def decode_ids(tokens: DataFrame, ranks: list[str], pattern: str, ids_col: str = "ids", bytes_col: str = "bytes") -> DataFrame:
    """Add the bytes that each id list stands for; all other columns are kept.  NULL lists give no bytes."""
    lines = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe.shared(lines.value, pattern)
        for batch in batches:
            sizes = np.asarray(batch[ids_col].value_lengths().fill_null(0), np.int64)
            part = (np.cumsum(sizes) - sizes) // 1_000_000
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(sizes)]):
                rows = batch.slice(start, end - start)
                yield rows.append_column(bytes_col, coder.decode(rows[ids_col]))

    kept = tokens.drop(bytes_col)
    from pyspark.sql.types import BinaryType, StructType

    return kept.mapInArrow(run, StructType([*kept.schema.fields]).add(bytes_col, BinaryType()))
