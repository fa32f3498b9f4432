"""Numpy views of a batch of texts: byte ranges, words and rolling hashes, without per-word Python."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64)


def byte_set(keep) -> np.ndarray:
    """A 256-entry table that marks the byte values for which ``keep(value)`` holds."""
    return np.array([bool(keep(b)) for b in range(256)])


#: Words are runs of anything but ASCII white space.
NOT_SPACE = byte_set(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the rolling base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each range, equal for equal contents anywhere."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Some consecutive texts of a batch: their rows and their joined UTF-8 bytes."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[Texts]:
    """Cut a text column into runs of rows with about ``max_bytes`` bytes, so that arrays made
    from them stay small. A longer text forms a block of its own. NULL counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(n, max(stop, row + 1))
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


@dataclass
class Words:
    """Words of a block of texts. Text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def find_words(texts: Texts, word_bytes: np.ndarray = NOT_SPACE, fold_ascii_case: bool = True) -> Words:
    """Split texts into runs of ``word_bytes``; A-Z hash like a-z unless ``fold_ascii_case`` is off."""
    inside = word_bytes[texts.data]
    n = len(inside)
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    before[texts.offsets] = False
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    after[texts.offsets] = False
    starts = np.flatnonzero(inside & ~before[:n])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    values = _BYTE_VALUES.copy()
    if fold_ascii_case:
        values[65:91] = values[97:123]
    return Words(starts, ends, range_hashes(values[texts.data], starts, ends), np.searchsorted(starts, texts.offsets))


def gram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin (as in ``first``)."""
    counts = np.diff(words.first)
    runs = np.maximum(counts - size + 1, 0)
    first = np.zeros(len(runs) + 1, np.int64)
    np.cumsum(runs, out=first[1:])
    starts = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    return range_hashes(words.hashes, starts, starts + size), first
