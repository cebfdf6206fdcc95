"""Fill-in-the-middle training texts: a document is cut in prefix, middle and suffix, and the middle moves to the end.

A text consists of units: runs of letters A-Z, and every other character by itself. Texts travel as pieces of some
units each, keyed by document and place in the output. One sort within partitions lines up the pieces of a document,
so its output is read as a stream and never needs to fit in memory. Markers in that stream tell where each piece
stood before; sorted by that place again, the pieces are the text. The few pieces of most documents are sorted where
they are, those of long documents by a second sort within partitions.

Rows with a null id draw their cuts like an empty id. A null text is an empty one. Repeated rows give repeated results.
Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from ledgerlake.llm.tables import corpus_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Order in which the parts of a text stood before.
PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PIECE_UNITS = 1 << 14
HELD_PIECES = 64
PARTITION_BYTES = 64 << 20
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class Cut(NamedTuple):
    """How a text was cut. Lengths are in code points, and null where the text stays as it is."""

    doc_id: object
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None


def unit_starts(text: bytes) -> np.ndarray:
    """First byte of every unit of a UTF-8 text."""
    raw = np.frombuffer(text, np.uint8)
    starts = (raw & 0xC0) != 0x80
    starts[1:] &= ~(_LETTER[raw[1:]] & _LETTER[raw[:-1]])
    return np.flatnonzero(starts)


def _code_points(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def cut_text(doc_id: object, text: bytes, seed: int = 1) -> tuple[Cut, Iterator[bytes]]:
    """Draw the cuts of one text from its id; return them with the pieces of the output, in order.

    ``PLAIN_PERCENT`` of the texts, empty ones and those that contain a marker stay plain.
    """
    starts = unit_starts(text)
    n, digest = len(starts), hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, swap = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    starts = np.append(starts, len(text))

    def pieces(marker: bytes, low: int, high: int) -> Iterator[bytes]:
        bounds = [*starts[low:high:PIECE_UNITS].tolist(), int(starts[high])]
        yield marker + text[bounds[0]:bounds[1]] if low < high else marker
        for a, b in zip(bounds[1:], bounds[2:]):
            yield text[a:b]

    if not text or any(m in text for m in PLACES) or plain % 100 >= 100 - PLAIN_PERCENT:
        return Cut(doc_id, n, "plain", None, None), pieces(b"", 0, n)
    low, high = sorted((first % (n + 1), second % (n + 1)))
    parts = [(PREFIX, 0, low), (SUFFIX, high, n)]
    form = "spm" if swap % 100 < SUFFIX_FIRST_PERCENT else "psm"
    order = [*(parts[::-1] if form == "spm" else parts), (MIDDLE, low, high)]
    about = Cut(doc_id, n, form, _code_points(text[:starts[low]]), _code_points(text[starts[low]:starts[high]]))
    return about, (piece for part in order for piece in pieces(*part))


def _packed(piece: bytes) -> bytes:
    return len(piece).to_bytes(8, "little") + pa.compress(piece, codec="zstd", asbytes=True) if piece else b""


def _unpacked(piece: bytes) -> bytes:
    return pa.decompress(piece[8:], int.from_bytes(piece[:8], "little"), codec="zstd", asbytes=True) if piece else b""


def _lined_up(pieces: RDD, partitions: int) -> RDD:
    """Pieces by document and place. The first part of the key picks the partition, all of it the order within."""
    return pieces.repartitionAndSortWithinPartitions(partitions, lambda key: key[0])


def _partitions(docs: DataFrame) -> int:
    """Partitions that hold ``PARTITION_BYTES`` of text each, however the input was split; at least one for every core."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(docs.sparkSession.sparkContext.defaultParallelism, size // PARTITION_BYTES + 1)


def output_pieces(docs: DataFrame, seed: int = 1) -> RDD:
    """The output of all documents as a sorted stream of ``(row..., place), (cut, piece)``; ``cut`` stands at place 0 only.

    Rows are keyed by a hash of id and text, so rows that share one id spread, and by where they were read.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    keyed = texts.select(F.xxhash64("doc_id", "text"), F.monotonically_increasing_id(), "doc_id", "text")

    def emit(rows: Iterator) -> Iterator:
        for spread, row, doc_id, text in rows:
            about, pieces = cut_text(doc_id, bytes(text), seed)
            for place, piece in enumerate(pieces):
                yield (spread, row, place), (None if place else about, _packed(piece))

    return _lined_up(keyed.rdd.mapPartitions(emit), _partitions(docs))


def _by_row(records: Iterator) -> Iterator:
    return groupby(records, lambda record: record[0][:2])


def _schema(docs: DataFrame, **more) -> StructType:
    schema = StructType().add("doc_id", docs.schema["doc_id"].dataType).add("n", LongType()).add("form", StringType())
    for name, kind in {"prefix_chars": LongType(), "middle_chars": LongType(), **more}.items():
        schema = schema.add(name, kind)
    return schema


def infilling_texts(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The training text of every document in ``output``, with its ``form`` and the lengths of its cuts."""

    def join(records: Iterator) -> Iterator:
        for _, group in _by_row(records):
            abouts, pieces = zip(*(value for _, value in group))
            yield *abouts[0], b"".join(map(_unpacked, pieces)).decode()

    return docs.sparkSession.createDataFrame(output_pieces(docs, seed).mapPartitions(join), _schema(docs, output=StringType()), verifySchema=False)


def original_text(form: Column, output: Column) -> Column:
    """The text that an output of this form was made from."""
    part = lambda pattern, *groups: F.concat(*(F.regexp_extract(output, pattern, g) for g in groups))
    return (
        F.when(form == "psm", part("(?s)^<P>(.*)<S>(.*)<M>(.*)$", 1, 3, 2))
        .when(form == "spm", part("(?s)^<S>(.*)<P>(.*)<M>(.*)$", 2, 3, 1)).otherwise(output)
    )


def infilling_digests(docs: DataFrame, seed: int = 1) -> DataFrame:
    """SHA-256 of every document's output, and of the text restored from that output, without holding either in memory."""

    def read_output(records: Iterator) -> Iterator:
        """Digest each output, and send its pieces back to the place that the last marker names."""
        for row, group in _by_row(records):
            digest, about, part, moved, held = hashlib.sha256(), None, 0, False, []
            for (*_, place), (cut, piece) in group:
                about, text = cut or about, _unpacked(piece)
                digest.update(text)
                if about.form != "plain" and text[:3] in PLACES:
                    part, text = PLACES[text[:3]], text[3:]
                held.append((part, place, text))
                if len(held) > HELD_PIECES:
                    yield from (((*row, *at), (None, _packed(text))) for *at, text in held)
                    moved, held = True, []
            if moved:
                yield from (((*row, *at), (None, _packed(text))) for *at, text in held)
            restored = None if moved else hashlib.sha256(b"".join(text for *_, text in sorted(held))).digest()
            yield (*row, len(PLACES), 0), ((*about, digest.digest(), restored), b"")

    def read_restored(records: Iterator) -> Iterator:
        for _, group in _by_row(records):
            digest = hashlib.sha256()
            for _, (about, piece) in group:
                digest.update(_unpacked(piece))
            *cut, output, restored = about
            yield *cut, output.hex(), (restored or digest.digest()).hex()

    pieces = output_pieces(docs, seed)
    restored = _lined_up(pieces.mapPartitions(read_output), pieces.getNumPartitions()).mapPartitions(read_restored)
    schema = _schema(docs, output_sha256=StringType(), restored_sha256=StringType())
    return docs.sparkSession.createDataFrame(restored, schema, verifySchema=False)


def document_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the fill-in-the-middle output of all stored documents, and of the texts restored from it."""
    return infilling_digests(corpus_table(spark, root, "documents"))
