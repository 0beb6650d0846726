"""Words of many texts as numpy arrays.

A word is a run of characters other than space and the control characters
tab to carriage return.  A column of texts arrives as one Arrow buffer of
UTF-8 bytes; words are found and hashed over that whole buffer at once, with
no Python object per text or word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once: bounds the memory of a task.
CHUNK_BYTES = 1 << 21

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED = _VALUE.copy()
_FOLDED[65:91] = _VALUE[97:123]
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


class Words:
    """The words of a column of texts (null: no words).

    ``start`` and ``end`` are byte positions in ``data``; words ``first[i]``
    to ``first[i + 1]`` belong to text i.  ``skip`` marks byte values that are
    taken out first (punctuation, say).
    """

    def __init__(self, texts: pa.Array, fold: bool = False, skip: np.ndarray | None = None):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        data = np.frombuffer(body, dtype=np.uint8)[offsets[0] : offsets[-1]] if body else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        if skip is not None:
            kept = ~skip[data]
            offsets = np.concatenate(([0], np.cumsum(kept)))[offsets]
            data = data[kept]
        self.data, self.offsets, self.fold = data, offsets, fold
        inside = ~SPACE[data]
        edge = np.ones(len(data) + 1, dtype=bool)
        edge[1:] = ~np.append(inside[:-1], False) if len(data) else edge[1:]
        edge[offsets] = True
        self.start = np.flatnonzero(inside & edge[:-1])
        stop = np.ones(len(data), dtype=bool)
        if len(data):
            stop[:-1] = ~inside[1:]
            ends = offsets[(offsets > 0)] - 1
            stop[ends] = True
        self.end = np.flatnonzero(inside & stop) + 1
        self.first = np.searchsorted(self.start, offsets)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def codes(self, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first bytes."""
        if self._sums is None:
            value = (_FOLDED if self.fold else _VALUE)[self.data]
            value *= powers(_BASE, len(value))
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)))
        end = self.end if first_bytes is None else np.minimum(self.end, self.start + first_bytes)
        return mix((self._sums[end] - self._sums[self.start]) * powers(_INVERSE, len(self.data) + 1)[self.start])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.offsets])


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` codes (len(codes) - size + 1 of them)."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(0xDA942042E4DD58B5, size)):
        total += codes[i : i + n] * factor
    return mix(total)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Word positions at which a run of ``size`` words of one text starts."""
    n = int(first[-1])
    ok = np.zeros(n + 1, dtype=np.int32)
    lengths = np.maximum(np.diff(first) - size + 1, 0)
    np.add.at(ok, first[:-1], (lengths > 0).astype(np.int32))
    np.add.at(ok, first[:-1] + lengths, -(lengths > 0).astype(np.int32))
    return np.flatnonzero(np.cumsum(ok[:-1]))
