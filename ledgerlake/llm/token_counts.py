"""Token counts of a byte-pair vocabulary, by a finite-state transducer that is compiled as texts need it.

A byte-pair encoding is fixed by its neighbours: a row of tokens is the encoding of its text exactly if every two
neighbours are the encoding of theirs. What follows a prefix thus depends only on the ends of it that may still grow
into a token, on the token before each of them, and on how many tokens ended there. These are the states. Each
transition reads a byte and emits by how many the token count changes, which may be none or negative.

A text is cut where a new word of the vocabulary's split pattern must begin. The transducer is in its start state
there, so the map of a chunk has one entry, and composing the maps of chunks adds their counts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.labelled import map_texts
from ledgerlake.llm.tables import corpus_table

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
FRESH_START = regex.compile(r"(?<=\S)\s")
CHUNK_CHARS = 1 << 16
KEPT = 1_000_000
TOKEN_LIMIT = 1024


def _byte_names() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write bytes as: visible Latin-1 as itself, the rest from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class CountTransducer:
    """Counts tokens as a byte-level BPE file (the ``tokenizers`` JSON format) gives them."""

    def __init__(self, file: bytes):
        spec, names = json.loads(file), _byte_names()
        as_bytes = lambda token: bytes(names[c] for c in token)
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.rank = {(as_bytes(a), as_bytes(b)): k for k, (a, b) in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.rank}
        self.growing = {t[:k] for t in self.tokens for k in range(len(t))}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self._reset()

    def _reset(self) -> None:
        self.numbers = {((b"", b"", 0),): 0}
        self.states = [((b"", b"", 0),)]
        self.steps: dict[int, tuple[int, int]] = {}
        self.counts: dict[str, int] = {}

    def _merged(self, text: bytes) -> list[bytes]:
        parts = [text[k:k + 1] for k in range(len(text))]
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda p: self.rank.get(p, len(self.rank)))
            if best not in self.rank:
                break
            joined, k = [], 0
            while k < len(parts):
                pair = k + 1 < len(parts) and (parts[k], parts[k + 1]) == best
                joined.append(parts[k] + parts[k + 1] if pair else parts[k])
                k += 1 + pair
            parts = joined
        return parts

    def _follows(self, before: bytes, token: bytes) -> bool:
        known = self.fits.get((before, token))
        if known is None:
            if len(self.fits) >= KEPT:
                self.fits.clear()
            known = self.fits[before, token] = self._merged(before + token) == [t for t in (before, token) if t]
        return known

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """Compile one transition: the next state, and the change of the count."""
        grown = [(tail + bytes([byte]), before, count) for tail, before, count in self.states[state]]
        token, total = next((t, count + 1) for t, before, count in grown if t in self.tokens and self._follows(before, t))
        key = (*((t, before, count - total) for t, before, count in grown if t in self.growing), (b"", token, 0))
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
        step = self.steps[state << 8 | byte] = (number, total)
        return step

    def piece(self, text: str) -> int:
        """Tokens of one piece of the split pattern."""
        state = total = 0
        steps = self.steps
        for byte in text.encode():
            state, change = steps.get(state << 8 | byte) or self._step(state, byte)
            total += change
        return total

    def _chunks(self, text: str) -> Iterator[str]:
        at = 0
        while len(text) - at > CHUNK_CHARS:
            cut = FRESH_START.search(text, at + CHUNK_CHARS)
            if not cut:
                break
            yield text[at:cut.start()]
            at = cut.start()
        yield text[at:] if at else text

    def count(self, text: str) -> int:
        """Tokens of a whole text. A special token's string in it counts as that one token."""
        for mark in self.special:
            if mark in text:
                parts = text.split(mark)
                return sum(map(self.count, parts)) + len(parts) - 1
        total = 0
        for chunk in self._chunks(text):
            pieces = PIECES.findall(chunk)
            found = list(map(self.counts.get, pieces))
            if None in found:
                if len(self.states) > KEPT or len(self.counts) > KEPT:
                    self._reset()
                for piece in pieces:
                    if piece not in self.counts:
                        self.counts[piece] = self.piece(piece)
                found = list(map(self.counts.get, pieces))
            total += sum(found)
        return total


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of every document's whole text.

    ``tokenizer_file`` is a byte-level BPE in the JSON format of the ``tokenizers`` library. Returns one row per row of
    ``docs``: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). A null or empty
    text has no tokens. Other columns are ignored.
    """
    with open(tokenizer_file, "rb") as source:
        file = source.read()
    made: list[CountTransducer] = []

    def rows(batch: pa.RecordBatch) -> dict:
        if not made:
            made.append(CountTransducer(file))
        texts = batch.column("text").to_pylist()
        n = np.array([made[0].count(t.decode()) for t in texts], np.int64)
        return {"n_bytes": [len(t) for t in texts], "n_tokens": n, "over_limit": n > limit}

    return map_texts(docs, ["doc_id"], "n_bytes bigint, n_tokens bigint, over_limit boolean", rows)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all stored documents, by ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return count_tokens(corpus_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
