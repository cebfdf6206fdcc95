"""Removing long strings that a corpus has already said, byte by byte.

Every byte covered by a string of ``WIDTH`` bytes that also starts earlier (in a document with a smaller id, or
before in the same one) is repeated. Whole copies of a text are found by their digest. In other texts:

1. Each window of ``WIDTH`` bytes is named by the least hash of the short grams in it. Consecutive windows mostly
   share that anchor. Equal windows have equal anchors, so text whose anchors occur once cannot repeat.
2. Runs of windows with a repeated anchor are dealt out by anchor. All equal windows meet there.
3. Each bucket merges the Burrows-Wheeler transforms of its shards (``merged_bwt``), some anchors at a time, so that
   they fit a processor's cache. In every interval of equal windows the earliest one stays.

A task passes on a run that it meets many times once only, so passages with many copies don't pile up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.merged_bwt import SHARDS, repeated_windows
from ledgerlake.llm.tables import corpus_table, saved
from ledgerlake.llm.words import _CODES, TextSlice, mixed, text_slices

WIDTH = 100
GRAM = 32
BUCKET_BYTES = 2 << 20
LEAST_BUCKETS = 64
PORTION_BYTES = 48 << 10


def _sliding(reduce: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least (or most) of every ``size`` consecutive values."""
    length = 1
    while 2 * length <= size:
        values, length = reduce(values[:-length], values[length:]), 2 * length
    return reduce(values[:length - size], values[size - length:]) if length < size else values


def anchor_runs(texts: TextSlice, buckets: int, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with one anchor: the anchor, the first and the end position of the starts, and whether
    the anchor may occur in the run twice (so that the run may repeat itself).

    An anchor keeps 32 bits besides its bucket. Different ones that then agree cost a comparison, never a repeat.
    """
    none = np.zeros(0, np.int64)
    if len(texts.buffer) < width:
        return none.astype(np.uint64), none, none, none.astype(bool)
    h, length, step = _CODES[texts.buffer], 1, np.uint64(0xD6E8FEB86659FD93)
    while length < GRAM:
        h = h[:-length] * step + h[length:]
        step, length = np.uint64(int(step) ** 2 % 2**64), 2 * length
    gram, grams = mixed(h), width - GRAM + 1
    least = _sliding(np.minimum, gram, grams)
    edge = np.zeros(grams - 1, np.uint64)
    anchors = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), grams) == gram)
    close = np.flatnonzero((gram[anchors[1:]] == gram[anchors[:-1]]) & (np.diff(anchors) < grams))
    within = np.zeros(len(least) + 1, np.int32)
    rows = np.stack([texts.starts[:-1], texts.starts[1:] - width + 1], 1)
    rows = rows[rows[:, 1] > rows[:, 0]]
    within[rows[:, 0]] = 1
    ends = np.zeros(len(least) + 1, np.int32)
    ends[rows[:, 1]] = 1
    valid = np.cumsum(within - ends)[:-1] > 0
    differs = np.append(True, least[1:] != least[:-1]) | (within[:-1] > 0)
    first = np.flatnonzero(valid & differs)
    stops = np.flatnonzero(np.append(differs | ~valid, True))
    end = stops[np.searchsorted(stops, first, "right")]
    twice = np.searchsorted(anchors[close + 1], end + grams - 1) > np.searchsorted(anchors[close], first)
    return least[first] % np.uint64(buckets << 32), first, end, twice | (end - first > grams)


def _split_rows(values: list[np.ndarray], ends: np.ndarray) -> list[pa.Array]:
    """Binary columns whose rows hold the numbers up to each of ``ends``."""
    return [pa.array([v[a:b].tobytes() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())], pa.binary()) for v in values]


def _has_rows(ends: np.ndarray) -> pa.Array:
    return pa.array(np.diff(ends, prepend=0) > 0)


def _by_owner(owner: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    order = np.argsort(owner, kind="stable")
    owners, counts = np.unique(owner, return_counts=True)
    return owners, _split_rows([v[order] for v in values], np.cumsum(counts))


def repeated_anchors(texts: DataFrame, buckets: int, width: int = WIDTH) -> DataFrame:
    """``name`` of a text and ``anchors`` (packed 64-bit numbers) that occur elsewhere too, or twice in it."""
    schema = pa.schema([("bucket", pa.int32()), ("anchors", pa.binary()), ("owners", pa.binary())])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors with their text by bucket; owner 0 stands for several, which learn of it in a bucket below 0."""
        seen: set[int] = set()
        for batch in batches:
            names, keys, owners = batch.column(0).to_numpy(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for part in text_slices(batch.column(1)):
                anchor, first, _, twice = anchor_runs(part, buckets, width)
                own = names[part.first_row + np.searchsorted(part.starts, first, "right") - 1]
                new = np.isin(own, [n for n in np.unique(own).tolist() if n not in seen])
                rows, at = np.unique(own[new], return_index=True)
                row_of = np.searchsorted(part.starts, first, "right")
                copies = dict(zip(rows.tolist(), row_of[new][at].tolist()))
                new &= row_of == np.array([copies.get(n, -1) for n in own.tolist()], np.int64)
                seen.update(copies)
                again = new & twice
                keys += [anchor[new], anchor[again]]
                owners += [own[new], own[again]]
            key, owner = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(key, kind="stable")
            key, owner = key[order], owner[order]
            opens = np.append(True, key[1:] != key[:-1])[:len(key)]
            block = np.cumsum(opens) - 1
            several = (np.bincount(block) > 1)[block] if len(key) else opens
            told = (key[several].tobytes(), owner[several].tobytes())
            owner, key = np.where(several, 0, owner)[opens], key[opens]
            bucket = (key % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(1, buckets + 1))
            packed = _split_rows([(key[order] // np.uint64(buckets)).astype(np.uint32), owner[order]], ends)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets), pa.int32()), *packed], schema=schema).filter(_has_rows(ends))
            yield pa.RecordBatch.from_arrays([pa.array([-1 - batch.num_rows % buckets], pa.int32()), *(pa.array([t], pa.binary()) for t in told)], schema=schema)

    def meet(bucket: tuple, table: pa.Table) -> pa.Table:
        number, packed = bucket[0].as_py(), b"".join(table.column("anchors").to_pylist())
        if number < 0:
            key = np.frombuffer(packed, np.uint64)
        else:
            key = np.frombuffer(packed, np.uint32).astype(np.uint64) * np.uint64(buckets) + np.uint64(number)
        owner = np.frombuffer(b"".join(table.column("owners").to_pylist()), np.int64)
        if number >= 0 and len(key):
            order = np.lexsort((owner, key))
            key, owner = key[order], owner[order]
            single = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]) | (owner[1:] == 0))
            key, owner = key[single], owner[single]
            same = key[1:] == key[:-1]
            shared = (np.append(False, same) | np.append(same, False)) & (owner != 0)
            key, owner = key[shared], owner[shared]
        owners, packed = _by_owner(owner, key)
        return pa.table({"name": pa.array(owners, pa.int64()), "anchors": packed[0]})

    posted = texts.select("name", "text").mapInArrow(post, "bucket int, anchors binary, owners binary")
    return posted.groupBy("bucket").applyInArrow(meet, "name bigint, anchors binary")


RUN_COLUMNS = {"docs": np.int64, "starts": np.int32, "runs": np.int32, "groups": np.uint8}


def _merged_starts(doc: np.ndarray, start: np.ndarray, run: np.ndarray, strings: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Repeated window starts as (doc, first, end), among different strings of ``run`` windows each."""
    joined, size = np.frombuffer(b"".join(strings), np.uint8), run + width - 1
    begin = np.cumsum(size) - size
    wanted = np.searchsorted(begin, np.linspace(0, len(joined), SHARDS + 1)[1:-1])
    place, opens = repeated_windows(joined, np.unique(np.append(0, begin[np.minimum(wanted, len(begin) - 1)])), width)
    string = np.repeat(np.arange(len(run)), size)[place]
    offset = place - begin[string]
    _, number = np.unique(doc, return_inverse=True)
    inside = offset < run[string]
    when = np.where(inside, (number << 40 | start)[string] + offset, np.iinfo(np.int64).max)
    earliest = np.minimum.reduceat(when, np.flatnonzero(opens))[np.cumsum(opens) - 1]
    again = np.zeros(len(joined) + 1, np.int8)
    again[place[inside & (when > earliest)]] = 1
    edge = np.diff(again, prepend=np.int8(0))
    low, high = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    of = np.searchsorted(begin, low, "right") - 1
    return doc[of], start[of] + low - begin[of], start[of] + high - begin[of]


def _repeated_starts(doc: np.ndarray, start: np.ndarray, run: np.ndarray, group: np.ndarray, text: bytes, width: int) -> tuple[np.ndarray, ...]:
    """Repeated window starts as (doc, first, end), among strings of ``run`` windows each, laid end to end in ``text``.

    Strings of different groups have no window in common. Whole groups are merged together up to about ``PORTION_BYTES``.
    """
    length = run + width - 1
    end = np.cumsum(length)
    strings = [text[a:b] for a, b in zip((end - length).tolist(), end.tolist())]
    earliest: dict[bytes, int] = {}
    first_of = np.empty(len(run), np.int64)
    for k in np.lexsort((start, doc)).tolist():
        first_of[k] = earliest.setdefault(strings[k], k)
    copy = first_of != np.arange(len(run))
    out = [(doc[copy], start[copy], (start + run)[copy])]
    kept = np.flatnonzero(~copy)
    kept = kept[np.argsort(group[kept], kind="stable")]
    begin = np.cumsum(length[kept]) - length[kept]
    portion = begin[np.searchsorted(group[kept], group[kept])] // PORTION_BYTES
    for own in np.split(kept, np.flatnonzero(np.diff(portion)) + 1):
        out.append(_merged_starts(doc[own], start[own], run[own], [strings[k] for k in own.tolist()], width))
    return tuple(np.concatenate(c) for c in zip(*out))


def repeated_starts(texts: DataFrame, buckets: int, width: int = WIDTH) -> DataFrame:
    """``doc_id`` with packed ``firsts`` and ``ends`` of repeated window starts. ``texts`` has ``doc_id``, ``text`` and lists of packed ``anchors``."""
    names = ["bucket", *RUN_COLUMNS, "text"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs with a repeated anchor by bucket. Of equal strings in a batch the earliest goes on; the others are known to repeat it."""
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(2).to_pylist()
            best: dict[tuple[int, bytes], tuple[int, int, int]] = {}
            settled: list[tuple[int, int, int]] = []
            for part in text_slices(batch.column(1)):
                anchor, first, end, _ = anchor_runs(part, buckets, width)
                row = np.searchsorted(part.starts, first, "right") - 1
                edges = np.searchsorted(row, np.arange(part.rows + 1))
                raw = part.buffer.tobytes()
                for r in range(part.rows):
                    own = slice(edges[r], edges[r + 1])
                    hit = edges[r] + np.flatnonzero(np.isin(anchor[own], np.frombuffer(b"".join(lists[part.first_row + r]), np.uint64)))
                    doc, base = int(ids[part.first_row + r]), int(part.starts[r])
                    for a, low, high in zip(anchor[hit].tolist(), first[hit].tolist(), end[hit].tolist()):
                        string, mine = (a, raw[low:high + width - 1]), (doc, low - base, high - low)
                        other = best.get(string)
                        if other is None or mine < other:
                            best[string] = mine
                        if other is not None:
                            settled.append(max(mine, other))
            keys = np.array([a for a, _ in best], np.uint64)
            bucket, group = (keys % np.uint64(buckets)).astype(np.int64), keys // np.uint64(buckets) % np.uint64(256)
            order = np.argsort(bucket, kind="stable")
            strings, spots = [s for _, s in best], np.array(list(best.values()), np.int64).reshape(-1, 3)
            ends = np.searchsorted(bucket[order], np.arange(1, buckets + 1))
            packed = _split_rows([c.astype(kind) for c, kind in zip((*spots[order].T, group[order]), RUN_COLUMNS.values())], ends)
            joined = pa.array([b"".join([strings[k] for k in order[a:b].tolist()]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets), pa.int32()), *packed, joined], names=names).filter(_has_rows(ends))
            done = np.array(settled, np.int64).reshape(-1, 3)
            told = [*(c.astype(kind).tobytes() for c, kind in zip(done.T, RUN_COLUMNS.values())), b"", b""]
            yield pa.RecordBatch.from_arrays([pa.array([-1 - batch.num_rows % buckets], pa.int32()), *(pa.array([b], pa.binary()) for b in told)], names=names)

    def merge(bucket: tuple, table: pa.Table) -> pa.Table:
        doc, start, run, group = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind).astype(np.int64) for c, kind in RUN_COLUMNS.items())
        if bucket[0].as_py() < 0:
            found = doc, start, start + run
        elif len(run):
            found = _repeated_starts(doc, start, run, group, b"".join(table.column("text").to_pylist()), width)
        else:
            found = doc, start, run
        owners, packed = _by_owner(*found)
        return pa.table({"doc_id": pa.array(owners, pa.int64()), "firsts": packed[0], "ends": packed[1]})

    dealt = texts.select("doc_id", "text", "anchors").mapInArrow(deal, "bucket int, " + ", ".join(f"{c} binary" for c in names[1:]))
    return dealt.groupBy("bucket").applyInArrow(merge, "doc_id bigint, firsts binary, ends binary")


def spans_of(firsts: list[bytes], ends: list[bytes], width: int = WIDTH) -> np.ndarray:
    """Maximal removed spans (first, end) from packed ranges of window starts."""
    low, high = (np.frombuffer(b"".join(x), np.int64) for x in (firsts, ends))
    order = np.argsort(low, kind="stable")
    low, high = low[order], np.maximum.accumulate(high[order] + width - 1)
    opens = np.append(True, low[1:] > high[:-1])[:len(low)]
    return np.stack([low[opens], high[np.append(opens[1:], True)[:len(low)]]], 1)


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id`` and ``spans`` (bytes from ``first`` to before ``end``) to remove, for documents that have any.

    A later copy of a whole text of ``width`` bytes or more is one span. Null or shorter texts and rows without
    ``doc_id`` have none. Spans are judged on the input, not on what is left after other removals.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("name"))
    long_texts = texts.where(F.octet_length("text") >= width)
    digests = saved(long_texts.select("doc_id", "name", F.octet_length("text").cast("long").alias("size"), F.unhex(F.sha2("text", 256)).alias("digest")))
    total = digests.agg(F.sum("size")).first()[0] or 0
    buckets = max(LEAST_BUCKETS, total // BUCKET_BYTES)
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("name").alias("first_name"))
    copies = digests.join(first.withColumnRenamed("digest", "first_digest"), (F.col("digest") == F.col("first_digest")) & (F.col("doc_id") > F.col("first_id")))
    anchors = (
        repeated_anchors(long_texts, buckets, width).groupBy("name").agg(F.collect_list("anchors").alias("anchors"))
        .join(first, F.col("name") == F.col("first_name")).select("first_id", "anchors")
    )
    likely = long_texts.select("doc_id", "text").join(anchors, F.col("doc_id") == F.col("first_id"))
    span = "array<struct<first:bigint,end:bigint>>"

    def join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"first": a, "end": b} for a, b in spans_of(f, e, width).tolist()] for f, e in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))], names=["doc_id", "spans"])

    within = (
        repeated_starts(likely, buckets, width).groupBy("doc_id").agg(F.collect_list("firsts").alias("firsts"), F.collect_list("ends").alias("ends"))
        .mapInArrow(join_spans, f"doc_id bigint, spans {span}")
    )
    whole = copies.select("doc_id", F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("end"))).cast(span).alias("spans"))
    return within.union(whole.dropDuplicates(["doc_id"]))


def _kept(text: bytes, spans: list[dict] | None) -> bytes:
    parts, at = [], 0
    for span in spans or []:
        parts.append(text[at:span["first"]])
        at = span["end"]
    return b"".join([*parts, text[at:]])


def removal_digest(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """What the removal of repeated strings leaves of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` (of the
    remaining bytes). A null text counts as empty. Other columns are ignored.
    """
    spans = repeated_spans(docs, width).withColumnRenamed("doc_id", "of_doc")
    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(
        spans, F.col("doc_id") == F.col("of_doc"), "left"
    ).select("doc_id", "text", "spans")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                rest = _kept(text, spans)
                rows.append((len(text), len(text) - len(rest), len(spans or []), hashlib.sha256(rest).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.mapInArrow(digest, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated strings of 100 bytes or more in all stored documents."""
    return removal_digest(corpus_table(spark, root, "documents"))


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without strings that occur earlier; characters cut in part go too, and so do texts that end up without a word.

    Columns are those of ``docs``; ``n_chars``, if there, is counted anew for shortened texts.
    """
    spans = repeated_spans(docs).withColumnRenamed("doc_id", "of_doc").withColumnRenamed("spans", "own_spans")
    schema = docs.schema

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, columns = batch.schema.names.index("text"), list(batch.columns[:-1])
            texts, own = batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
            rest = [_kept(t.encode(), s).decode("utf-8", "ignore") if s else t for t, s in zip(texts, own)]
            keep = pa.array([not s or bool(t.strip()) for t, s in zip(rest, own)], pa.bool_())
            columns[at] = pa.array(rest, batch.schema.field(at).type)
            if "n_chars" in batch.schema.names:
                k = batch.schema.names.index("n_chars")
                columns[k] = pa.array([len(t) if s else n for t, s, n in zip(rest, own, columns[k].to_pylist())], batch.schema.field(k).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1]).filter(keep)

    return docs.join(spans, F.col("doc_id") == F.col("of_doc"), "left").drop("of_doc").mapInArrow(shorten, schema)
