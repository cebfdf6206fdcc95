"""Words of many texts at once, as numpy arrays over one shared byte buffer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0xD6E8FEB86659FD93
_MIX = np.uint64(0x9E3779B97F4A7C15)

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, as far as they were needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(cls.up) < n:
            k = len(cls.up)
            cls.up = np.concatenate([cls.up, cls.up * np.uint64(pow(_BASE, k, 2**64))])
            cls.down = np.concatenate([cls.down, cls.down * np.uint64(pow(_BASE, -k, 2**64))])
        return cls.up, cls.down


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all of their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


@dataclass
class TextSlice:
    """Consecutive rows of a text column: row i has the bytes ``starts[i]:starts[i + 1]`` of ``buffer``."""

    first_row: int
    buffer: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.starts) - 1


@dataclass
class Words:
    """Bounds and hashes of the words; those of row i are ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text or binary column into slices of about ``size`` bytes and one row at least. A null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield TextSlice(row, whole[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def find_words(texts: TextSlice, inside: np.ndarray | None = None, folded: np.ndarray | None = None) -> Words:
    """Words of every row, hashed with A-Z as a-z. ``inside`` marks the bytes that belong to words (else all but white space)."""
    raw, n = texts.buffer, len(texts.buffer)
    inside = NOT_SPACE[raw] if inside is None else inside
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = texts.starts[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _Powers.to(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[LOWER[raw] if folded is None else folded] * up[:n], out=total[1:])
    return Words(start, end, mixed((total[end] - total[start]) * down[start]), np.searchsorted(start, texts.starts))


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive numbers of ``h``."""
    n = max(len(h) - width + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _MIX + h[k:k + n]
    return mixed(total)


def same_row(first: np.ndarray, width: int) -> np.ndarray:
    """Which of the windows of ``width`` words lie within one row."""
    n = max(int(first[-1]) - width + 1, 0)
    inside = np.ones(n + width, bool)
    for edge in np.unique(first[1:-1]).tolist():
        inside[max(edge - width + 1, 0):edge] = False
    return inside[:n]
