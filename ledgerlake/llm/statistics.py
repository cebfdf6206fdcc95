"""Counts and ratios that describe how a text is written, whatever its language."""

from __future__ import annotations

import numpy as np

SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_ENDS = b".!?"
_SPACE = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHAPES = (
    "log_words", "symbol_share", "upper_share", "digit_share", "end_share", "repeat_share", "dup_line_share",
    "distinct_share", "word_length", "line_words", "shouting_share",
)


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words occurring at least twice in the list."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    numbers = np.fromiter((seen.setdefault(w, len(seen)) for w in windows), np.int64, len(windows))
    hit = np.flatnonzero(np.bincount(numbers)[numbers] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[hit + k] = True
    return int(covered.sum())


def describe(text: bytes) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The ``COUNTS`` and the ``SHAPES`` of one UTF-8 text. Empty text: all counts 0, shapes those of no words."""
    words = text.split()
    n = len(words)
    bare = text.translate(None, _SPACE)
    chars = len(bare.translate(None, _CONTINUATION))
    less = lambda drop: len(bare) - len(bare.translate(None, drop))
    symbols = less(SYMBOLS)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    c, w, rows = max(chars, 1), max(n, 1), max(len(lines), 1)
    shapes = (
        np.log1p(n), symbols / c, less(_UPPER) / c, less(_DIGITS) / c, less(_ENDS) / w, repeats / w, dup_lines / rows,
        len(set(words)) / w, chars / w, np.log1p(n / rows), text.count(b"!") / w,
    )
    return (n, chars, symbols, dup_lines, repeats), shapes
