"""Repeated windows of a text collection from merged Burrows-Wheeler transforms.

Every shard of the collection is sorted and transformed on its own. The merge then needs the transforms
only: it keeps, for each rank of the common order, the shard that the suffix there comes from. Taking the
next symbol of each shard in that order, and sorting stably by it, refines the interleave by one symbol.
Where symbols or earlier blocks differ, a new block starts; blocks that remain when the common prefix has
the wanted length are the intervals of repeated windows. No suffixes of the whole are sorted anew.
"""

from __future__ import annotations

import numpy as np

SHARDS = 8
SYMBOL_BYTES = (5, 4, 2, 1)


def _names(values: np.ndarray, count: int, stride: int, bits: int) -> np.ndarray | None:
    """16-bit numbers, in their order, for every ``count`` values at ``stride`` on a circle; None if there are too many."""
    packed = np.zeros(len(values), np.uint64)
    for k in range(count):
        packed = packed << np.uint64(bits) | np.roll(values, -k * stride)
    different, names = np.unique(packed, return_inverse=True)
    return names.astype(np.uint16) if len(different) <= 1 << 16 else None


def _symbols(text: np.ndarray, width: int) -> tuple[np.ndarray, int]:
    """16-bit symbols for the bytes at and after each position of a cyclic text, as many at a time as 16 bits can number."""
    for size in SYMBOL_BYTES:
        symbols = _names(text, size, 1, 8) if width % size == 0 else None
        if symbols is not None:
            longer = _names(symbols, 4, size, 16) if width % (4 * size) == 0 else None
            return (symbols, size) if longer is None else (longer, 4 * size)
    raise AssertionError("single bytes always fit")


def _shard_order(symbols: np.ndarray, steps: int, size: int) -> np.ndarray:
    """Positions of one cyclic shard, sorted by the ``steps`` symbols from there on."""
    order = np.arange(len(symbols), dtype=np.int32)
    for _ in range(steps):
        before = order - np.int32(size)
        before[before < 0] += np.int32(len(symbols))
        order = before[np.argsort(symbols[before], kind="stable")]
    return order


def repeated_windows(text: np.ndarray, cuts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the windows of ``width`` bytes of a collection whose shards begin at ``cuts``.

    Returns the positions in sorted order and, for each, whether its window differs from the one before it.
    Both hold for windows within a shard only; those that pass its end are sorted somewhere.
    """
    bounds = [*cuts.tolist(), len(text)]
    symbols, size = _symbols(text, width)
    steps = width // size
    orders = [low + _shard_order(symbols[low:high], steps, size) for low, high in zip(bounds[:-1], bounds[1:])]
    transform = []
    for order, low, high in zip(orders, bounds[:-1], bounds[1:]):
        transform.append(symbols[low + (order - low - size) % (high - low)])
    transform, places = np.concatenate(transform), np.concatenate(orders)
    source = np.repeat(np.arange(len(orders), dtype=np.uint8), [len(o) for o in orders])
    opens, merged = np.zeros(len(text), bool), np.empty(len(text), np.uint16)
    for _ in range(steps):
        merged[np.argsort(source, kind="stable")] = transform
        order = np.argsort(merged, kind="stable")
        block, symbol = np.cumsum(opens, dtype=np.int32)[order], merged[order]
        source = source[order]
        opens[1:] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
    final = np.empty(len(text), np.int64)
    final[np.argsort(source, kind="stable")] = places
    opens[0] = True
    return final, opens

