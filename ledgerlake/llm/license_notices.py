"""License notices in documents, also where a notice was mistyped, wrapped or cut in a few places.

Texts and notices are compared as lower-case words with one space between them. A notice may differ in a tenth of its
characters: k of them. Cut in k + 2 pieces, at least two of them then stand in the text as they are, about as far apart
as in the notice. An automaton that finds all pieces of all notices in one pass so finds every candidate, and fuzzy
matching around the pieces counts the edits.

A null or empty text has no words. Ids may be null or repeated. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import corpus_table

# Phrases that name a license by themselves. They must stand exactly.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual short notices of licenses, as words, with the label each gives.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "subject to the terms of the mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "distributed under the boost software license": "boost",
    "free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
    "creative commons attribution 4 0 international license": "cc-by",
    "creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}
ERROR_SHARE = 0.1
REMEMBERED = 1 << 14

# Letters a-z, digits and all bytes of characters beyond ASCII belong to words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_PHRASES = {regex.compile(f" {phrase}(?= )"): label for phrase, label in PHRASES.items()}

SPANS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int32()), ("likeness", pa.float64())]))
_FOUND = pa.schema([
    ("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("phrase_labels", pa.list_(pa.string())), ("notices", SPANS),
])


class Match(NamedTuple):
    """A notice between two places of a text, with its edits and the share of it that was not edited."""

    label: str
    start: int
    end: int
    errors: int
    likeness: float


def _close_pieces(pieces: list[tuple[int, int]], errors: int) -> Iterator[tuple[int, int]]:
    """First and last start of a notice that at least two of its pieces agree on, up to the errors allowed."""
    first = 0
    for k in range(1, len(pieces) + 1):
        if k == len(pieces) or pieces[k][0] - pieces[k - 1][0] > errors:
            if len({piece for _, piece in pieces[first:k]}) > 1:
                yield pieces[first][0], pieces[k - 1][0]
            first = k


class NoticeFinder:
    """Fuzzy search for many short notices at once."""

    def __init__(self, notices: dict[str, str], error_share: float):
        self.notices, self.pieces = [], ahocorasick.Automaton()
        starts: dict[str, list[tuple[int, int]]] = {}
        for number, (words, label) in enumerate(notices.items()):
            notice = f" {words} "
            errors = int(len(notice) * error_share)
            self.notices.append((label, len(notice), errors, regex.compile(f"(?e)(?:{notice}){{e<={errors}}}")))
            cuts = [len(notice) * k // (errors + 2) for k in range(errors + 3)]
            for a, b in zip(cuts, cuts[1:]):
                starts.setdefault(notice[a:b], []).append((number, b))
        for piece, places in starts.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()
        self.verified = lru_cache(REMEMBERED)(self._verified)

    def _verified(self, number: int, words: str) -> list[tuple[int, int, int]]:
        """Start, end and edits of a notice in a few words. Texts repeat themselves and each other, so answers are kept."""
        return [(m.start(), m.end(), sum(m.fuzzy_counts)) for m in self.notices[number][3].finditer(words)]

    def find(self, words: str) -> list[Match]:
        """Notices in spaced lower-case words. Of notices that overlap, the one with the fewest edits counts, then the longest."""
        likely: dict[int, list[tuple[int, int]]] = {}
        for last, places in self.pieces.iter(words):
            for number, end in places:
                likely.setdefault(number, []).append((last + 1 - end, end))
        found = []
        for number, pieces in likely.items():
            label, length, errors, _ = self.notices[number]
            pieces.sort()
            for first, last in _close_pieces(pieces, errors):
                low = max(first - errors, 0)
                for start, end, edits in self.verified(number, words[low:last + length + errors]):
                    found.append(Match(label, low + start, low + end, edits, 1 - edits / length))
        kept: list[Match] = []
        taken = np.zeros(len(words) if found else 0, bool)
        for m in sorted(found, key=lambda m: (m.errors, m.start - m.end, m.start, m.label)):
            if not taken[m.start + 1:m.end - 1].any():
                taken[m.start + 1:m.end - 1] = True
                kept.append(m)
        return sorted(kept, key=lambda m: m.start)


@lru_cache(1)
def _finder(notices: tuple[tuple[str, str], ...], error_share: float) -> NoticeFinder:
    return NoticeFinder(dict(notices), error_share)


def scan_text(text: bytes, finder: NoticeFinder) -> tuple:
    """Word count, exact phrases and notices of one UTF-8 text. Spans are code points of the text as given."""
    raw = np.frombuffer(b" " + text.translate(_WORDS) + b" ", np.uint8)
    kept = np.flatnonzero(np.append(True, (raw[1:] != 32) | (raw[:-1] != 32)))
    spaced = raw[kept]
    words, spaces = spaced.tobytes().decode("latin-1"), np.flatnonzero(spaced == 32)
    n = len(spaces) - 1
    phrases = [(m.start(), label) for pattern, label in _PHRASES.items() for m in pattern.finditer(words)] if " license " in words else []
    places = np.searchsorted(spaces, [p for p, _ in phrases])
    notices = finder.find(words)
    if notices:
        points = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
        trim = lambda m: (m.start + (words[m.start] == " "), m.end - 1 - (words[m.end - 1] == " "))
        at = lambda place: int(points[kept[place] - 1])
        notices = [m._replace(start=at(a) - 1, end=at(b)) for m in notices for a, b in [trim(m)]]
    first, last = (int(places.min()), int(places.max())) if len(places) else (None, None)
    return n, len(phrases), first, last, sorted({label for _, label in phrases}), [m._asdict() for m in notices]


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, error_share: float = ERROR_SHARE) -> DataFrame:
    """License phrases and notices of every document.

    ``notices`` gives the label of each notice, written as lower-case words. Returns ``doc_id``, ``n_words``,
    ``n_phrases``, the words at which the first and last phrase start, ``phrase_labels``, and ``notices``: label, first
    and last character (exclusive), edits and likeness of each.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    wanted = tuple(notices.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(wanted, error_share)
        for batch in batches:
            rows = [scan_text(t.as_py(), finder) for t in batch.column(1)]
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), _FOUND)] if rows else [pa.array([], f.type) for f in _FOUND]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *_FOUND.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scan, (
        f"doc_id {kind}, n_words bigint, n_phrases bigint, first_word bigint, last_word bigint, phrase_labels array<string>, "
        "notices array<struct<label: string, start: bigint, end: bigint, errors: int, likeness: double>>"
    ))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in each stored document. ``score`` is 1 for an exact phrase, else the likeness of the nearest notice, else 0."""
    found = find_notices(corpus_table(spark, root, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    nearest = F.coalesce(F.array_max("notices.likeness"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word", joined("phrase_labels").alias("base_labels"),
        joined(F.concat("phrase_labels", "notices.label")).alias("labels"), F.when(F.col("n_phrases") > 0, 1.0).otherwise(nearest).alias("score"),
    )
