"""Packing of training examples by vector bin packing.

A sequence has three limits at once: its tokens, its number of segments
(attention masks and position resets cost memory) and its loss-bearing tokens
(so every step learns from a similar amount of text).  The dot-product
heuristic fills one sequence at a time: it repeatedly adds the waiting example
that fits and whose demands, as shares of the limits, have the largest dot
product with what the sequence has left.  Examples that use much of what is
plentiful go first, and small ones fill the gaps.

Longer examples are first cut into full sequences.  If examples may be cut
and nothing fits a gap any more, the gap is filled with the beginning of the
largest waiting example.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.batches import IdMemory, sums, text_slices, texts, word_codes

# Examples waiting in a task; with more there is a better fit for each gap.
WAITING = 2048
# A shorter gap is padded rather than filled with a fragment.
LEAST_FRAGMENT = 16
# Words whose ids a Python worker remembers between tasks: more save time, fewer save memory.
REMEMBERED = 1_000_000


class Limits(NamedTuple):
    """The most that one sequence holds."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class WordTokenizer:
    """Token ids of whole texts through a tokenizer that never joins words over white space.

    Words recur, so each is encoded once and looked up afterwards.
    """

    _shared: dict[str, WordTokenizer] = {}

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.memory = IdMemory(REMEMBERED)

    @classmethod
    def shared(cls, definition: str) -> WordTokenizer:
        """The worker's tokenizer for this definition."""
        if definition not in cls._shared:
            cls._shared[definition] = cls(definition)
        return cls._shared[definition]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many in one call; the encoding tells which word each token comes from."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for block in range(0, len(words), 2000):
            some = words[block : block + 2000]
            encoded = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoded.ids, np.int32))
            counts.append(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(some)))
        self.memory.add(words, np.concatenate(ids), np.concatenate(counts))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        counts, codes, vocabulary = word_codes(pc.ascii_split_whitespace(column))
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        ids, lengths = self.memory.look_up(self.memory.learnt_numbers(words, self._learn)[codes])
        return ids, sums(lengths, counts)


class Piece(NamedTuple):
    """A run of an example's tokens, not yet placed."""

    example: int
    start: int
    ids: np.ndarray
    loss_from: int
    total: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])

    @property
    def demand(self) -> tuple[int, int, int]:
        end = self.start + len(self.ids)
        return len(self.ids), 1, max(0, end - max(self.start, self.loss_from))


def pack(pieces: Iterator[Piece], limits: Limits, cut: bool = True, waiting: int = WAITING) -> Iterator[list[Piece]]:
    """Sequences of pieces, none above a limit.

    Pieces too large for a sequence are always cut; others only if ``cut``.
    """
    most = np.array(limits, float)
    held: list[Piece] = []
    demands = np.zeros((waiting + 8, 3))
    more = True

    def add(piece: Piece) -> None:
        demands[len(held)] = piece.demand
        held.append(piece)

    def take(i: int) -> Piece:
        piece, last = held[i], held.pop()
        if i < len(held):
            held[i], demands[i] = last, demands[len(held)]
        return piece

    def whole(piece: Piece) -> Iterator[list[Piece]]:
        """Cut off full sequences until the rest of the piece can wait."""
        while True:
            tokens, _, loss = piece.demand
            if tokens <= limits.tokens and loss <= limits.loss_tokens:
                break
            free = max(0, piece.loss_from - piece.start)
            head, piece = piece.cut(min(limits.tokens, free + limits.loss_tokens))
            yield [head]
        if len(piece.ids):
            add(piece)

    while more or held:
        while more and len(held) < waiting:
            piece = next(pieces, None)
            if piece is None:
                more = False
            else:
                yield from whole(piece)
        left, sequence = most.copy(), []
        while held:
            need = demands[: len(held)]
            fits = (need[:, 0] <= left[0]) & (need[:, 1] <= left[1]) & (need[:, 2] <= left[2])
            score = np.where(fits, need @ (left / most**2), -1.0)
            best = int(score.argmax())
            if score[best] < 0:
                gap = int(min(left[0], left[2]))
                if not cut or gap < LEAST_FRAGMENT or left[1] < 1:
                    break
                head, rest = take(int(need[:, 0].argmax())).cut(gap)
                add(rest)
                sequence.append(head)
                break
            sequence.append(take(best))
            left -= sequence[-1].demand
            if left[0] < 1 or left[1] < 1:
                break
        if sequence:
            yield sequence


def pack_examples(
    examples: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    end_id: int = 1,
    limits: Limits = Limits(),
    cut: bool = True,
    with_ids: bool = True,
    remembered: int = REMEMBERED,
) -> DataFrame:
    """Tokenize all examples and pack them into sequences.

    ``tokenizer`` is the definition of a word-based tokenizer as JSON text.  An
    example is its prompt, whose tokens bear no loss, then its text and
    ``end_id``.  Returns one row per piece:
    ``(<id_col>, start, length, loss_tokens, ids_crc32, doc_tokens, sequence_id, offset, ids)``
    with ``start`` in the example, ``offset`` in the sequence, ``ids_crc32`` over the
    ids as little-endian 32-bit numbers and ``ids`` only if ``with_ids``.

    Every token lies in exactly one piece.  NULL and blank texts are an example
    of only ``end_id``; repeated rows are packed as often as they occur.  Each
    task packs the rows that it reads, so nothing is shuffled.
    """
    names = ["id", "start", "length", "loss_tokens", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        words = WordTokenizer.shared(tokenizer)
        words.memory.most = remembered
        example_ids: dict[int, object] = {}
        count = 0

        def pieces() -> Iterator[Piece]:
            nonlocal count
            for part in text_slices(batches, "text"):
                ids, lengths = words.encode(texts(part, "text"))
                asked, ask_lengths = words.encode(texts(part, "prompt")) if prompt_col else (ids[:0], np.zeros_like(lengths))
                ends, ask_ends = np.cumsum(lengths), np.cumsum(ask_lengths)
                for row, key in enumerate(part["id"].to_pylist()):
                    prompt = asked[ask_ends[row] - ask_lengths[row] : ask_ends[row]]
                    tokens = np.concatenate([prompt, ids[ends[row] - lengths[row] : ends[row]], [end_id]]).astype("<u4")
                    example_ids[count] = [key, len(tokens)]
                    yield Piece(count, 0, tokens, len(prompt), len(tokens))
                    count += 1

        base = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 9
            arrays = [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:8])]
            if with_ids:
                ends = np.cumsum([0, *map(len, columns[8])]).astype(np.int32)
                values = np.concatenate([np.zeros(0, "<u4"), *columns[8]]).view(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))
            return pa.record_batch(arrays, names[: len(arrays)])

        for number, sequence in enumerate(pack(pieces(), limits, cut)):
            offset = 0
            for p in sequence:
                key, open_tokens = example_ids[p.example]
                rows.append(
                    (key, p.start, len(p.ids), p.demand[2], zlib.crc32(p.ids), p.total, base + number, offset, *([p.ids] if with_ids else []))
                )
                offset += len(p.ids)
                example_ids[p.example][1] = open_tokens - len(p.ids)
                if open_tokens == len(p.ids):
                    del example_ids[p.example]
            if len(rows) >= 4096:
                yield batch()
                rows = []
        yield batch()

    columns = {"id": F.col(id_col), "text": F.col(text_col)} | ({"prompt": F.col(prompt_col)} if prompt_col else {})
    rows_in = examples.select(*[c.alias(n) for n, c in columns.items()])
    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(rows_in.schema["id"].dataType)
    kind = rows_in.schema["id"].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"{n} bigint" for n in names[1:8]) + (", ids array<int>" if with_ids else "")
    return rows_in.mapInArrow(run, schema).withColumnRenamed("id", id_col)
