"""Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once by a task; bounds the temporary arrays whatever the batch size.
SLICE_BYTES = 2 << 20


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``limit`` bytes of ``column``.

    A slice always holds at least one row, so a longer text stays whole.
    """
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        part = (np.cumsum(sizes) - sizes) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)
    # The worker lives on; give back what this task needed.
    pa.default_memory_pool().release_unused()


def texts(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The texts of a batch, NULL read as empty."""
    return pc.fill_null(batch[column], "")


def word_codes(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words per row, each word's number in the slice's vocabulary, and the vocabulary."""
    coded = words.flatten().dictionary_encode()
    counts = np.asarray(pc.list_value_length(words), dtype=np.int64)
    return counts, np.asarray(coded.indices, dtype=np.int64), coded.dictionary


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class IdMemory:
    """Token ids of the strings that a Python worker has met, kept between its tasks.

    Beyond ``most`` strings the half used least is forgotten, and encoded anew
    when it returns.
    """

    def __init__(self, most: int):
        self.most = most
        self.number: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.length, self.uses = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._start = np.zeros(0, np.int64)

    def missing(self, strings: Iterable[str]) -> list[str]:
        """Which strings are not known; makes room before a slice's new strings are encoded."""
        if len(self.number) > self.most:
            self._forget_half()
        return [s for s in strings if s not in self.number]

    def add(self, strings: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        """Remember new strings whose ids follow each other in ``ids``."""
        self.number.update(zip(strings, range(len(self.number), len(self.number) + len(strings))))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.length = np.concatenate([self.length, lengths])
        self.uses = np.concatenate([self.uses, np.zeros(len(lengths), np.int64)])
        self._start = np.cumsum(self.length) - self.length

    def _forget_half(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: len(self.uses) // 2])
        names = list(self.number)
        self.ids = self.ids[ragged(self._start[kept], self.length[kept])]
        self.number = {names[i]: n for n, i in enumerate(kept.tolist())}
        self.length, self.uses = self.length[kept], self.uses[kept] // 2
        self._start = np.cumsum(self.length) - self.length

    def numbers(self, strings: Iterable[str], count: int) -> np.ndarray:
        return np.fromiter(map(self.number.__getitem__, strings), np.int64, count)

    def learnt_numbers(self, strings: list[str], learn: Callable[[list[str]], None]) -> np.ndarray:
        """Numbers of distinct strings, each looked for once; ``learn`` has to :meth:`add` those not known."""
        if len(self.number) > self.most:
            self._forget_half()
        found = np.fromiter(map(self.number.get, strings, repeat(-1)), np.int64, len(strings))
        new = np.flatnonzero(found < 0)
        found[new] = np.arange(len(self.number), len(self.number) + len(new))
        learn([strings[i] for i in new.tolist()])
        return found

    def look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all numbered strings one after the other, and how many each has."""
        self.uses += np.bincount(numbers, minlength=len(self.uses))
        lengths = self.length[numbers]
        return self.ids[ragged(self._start[numbers], lengths)], lengths


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` of the given lengths, empty ones included."""
    ends, after = np.concatenate([[0], np.cumsum(values)]), np.cumsum(counts)
    return ends[after] - ends[after - counts]
