"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes outside ``[\\x20\\x09-\\x0D]``.  Texts are
handled in slices of about ``SLICE_BYTES``, so memory does not follow the size
of an Arrow batch; a longer text forms a slice of its own.

Hashes are polynomial prefix sums modulo 2**64 followed by a bit mixer: equal
word sequences always have equal hashes, and two different ones collide with a
probability near 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Hasher:
    """Prefix-sum hashing of byte and word runs, with its power tables."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            size = 1 << max(10, (n - 1).bit_length())
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def runs(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of ``values[start:end]`` for each pair; position-independent."""
        self._grow(len(values) + 1)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self._powers[:len(values)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._inverses[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of consecutive texts: ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    def __init__(self, hasher: Hasher, data: np.ndarray, offsets: np.ndarray, lower: bool) -> None:
        self.hasher = hasher
        if lower:
            data = _LOWER[data]
        space = _SPACE[data]
        before = np.ones(len(data) + 1, dtype=bool)
        before[1:] = space
        after = np.ones(len(data) + 1, dtype=bool)
        after[:-1] = space
        before[offsets] = after[offsets] = True  # texts end words too
        self.starts = np.flatnonzero(before[:-1] & ~space)
        self.ends = np.flatnonzero(after[1:] & ~space) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = hasher.runs(_BYTE_VALUES[data], self.starts, self.ends)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a text, and their bounds per text."""
        per_text = np.maximum(np.diff(self.bounds) - size + 1, 0)
        bounds = np.concatenate([[0], np.cumsum(per_text)])
        first = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], per_text)
        return self.hasher.runs(self.hashes, first, first + size), bounds


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its values; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts take about ``most`` bytes together, at least one row each."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_slices(texts: pa.Array, hasher: Hasher, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) for each slice of a text column."""
    data, offsets = text_buffers(texts)
    for first, last in slices(offsets):
        start = offsets[first]
        yield first, last, Words(hasher, data[start:offsets[last]], offsets[first:last + 1] - start, lower)
