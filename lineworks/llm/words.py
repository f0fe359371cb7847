"""Words of Arrow text columns as hashes, a whole batch at a time.

A word is a run of bytes other than ASCII white space, lower-cased in A-Z.
Word hashes come from prefix sums of a polynomial over the batch's bytes, so no
word is ever a Python object.  Equal words have equal 64-bit hashes in every
batch and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that are hashed in one go; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts: text number, byte span in that text, and hash."""

    first: int
    last: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def bounds(self) -> np.ndarray:
        """Where each text's words begin; one more entry than there are texts."""
        return np.searchsorted(self.text, np.arange(self.first, self.last + 1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _TABLES.get(base)
    if table is None or len(table) < min(n, SLICE_BYTES + 1):
        table = _TABLES[base] = _powers(base, SLICE_BYTES + 1)
    return table[:n] if n <= len(table) else _powers(base, n)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a text column; null texts are empty."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of at most ``limit`` bytes, or of one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def words(column: pa.Array) -> Iterator[Words]:
    """The words of a text column, slice by slice; every text is in one slice."""
    offsets, data = text_bytes(column)
    for first, last in slices(offsets):
        base = int(offsets[first])
        raw = data[base : int(offsets[last])]
        edges = offsets[first : last + 1] - base
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = ~_SPACE[raw]
        cut = np.zeros(len(raw) + 1, bool)
        cut[edges] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(raw)), out=total[1:])
        hashed = mix((total[end] - total[start]) * _power_table(_BASE_INVERSE, len(raw) + 1)[start])
        text = np.searchsorted(edges, start, "right") - 1
        yield Words(first, last, text + first, start - edges[text], end - edges[text], hashed)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one text."""
    n = len(w.hash)
    count = max(n - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * _WORD_BASE + w.hash[k : k + count]
    return mix(out), w.text[:count] == w.text[n - count :]


def sequence_hash(hashes: np.ndarray) -> np.uint64:
    """Hash of a whole short sequence of words, apart from those of shingles."""
    out = np.full(1, len(hashes) + 1, np.uint64)
    for h in hashes:
        out = out * _WORD_BASE + h
    return mix(out)[0]


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words, or a null one, has none.
    """
    for w in words(column):
        hashed, whole = shingles(w, size)
        bounds = w.bounds()
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if high - low >= size:
                yield np.unique(hashed[low : high - size + 1])
            elif high > low:
                yield np.array([sequence_hash(w.hash[low:high])])
            else:
                yield np.zeros(0, np.uint64)
