"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts are read as templates: numbers, names and units become typed placeholders. Windows of eight
template words are hash-joined with those of the benchmark. The words that stood in the placeholders
must then map one to one between document and question, which tells a question with new parameters
from sentences that merely have the same shape. A document may hold a question several times, each
time with other parameters, so each alignment of the two texts is also judged by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import corpus_table, saved
from ledgerlake.llm.words import LOWER, TextSlice, Words, find_words, text_slices, window_hashes

WINDOW = 8
MIN_SHARE = 0.3
PASSAGE_WORDS = 50
BLOCK_WINDOWS = 1_000_000
FILTER_MASK = (1 << 22) - 1

UNITS = (
    b"mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr hrs hours days weeks months years mph kmh w kw mw v a hz khz mhz ghz "
    b"k c f pa kpa bar j kj cal kcal percent dollars dollar cents euros euro pounds usd eur gbp meters metres miles minutes seconds grams liters litres"
)
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))


def _table(members: bytes, *ranges: range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[*members, *(b for r in ranges for b in r)]] = True
    return table


_DIGIT = _table(b"", range(48, 58))
_JOINS_DIGITS = _table(b".,:/")
_LETTER = _table(b"", range(48, 58), range(65, 91), range(97, 123), range(0x80, 0x100))
_CAPITAL = _table(b"", range(65, 91))
_ENDS = _table(b".!?:\n")


def _unit_hashes() -> np.ndarray:
    return np.sort(find_words(next(text_slices(pa.array([UNITS])))).hash)


@dataclass
class Templates:
    """Template words of a slice of texts: placeholder numbers for numbers, names and units, else the word's hash."""

    texts: TextSlice
    words: Words
    codes: np.ndarray

    def windows(self, width: int, low: int = 0, high: int | None = None) -> np.ndarray:
        """A hash of every run of ``width`` template words. A run of placeholders alone has that of its own words.

        Any row of numbers would fit any other, so such runs match verbatim only.
        """
        codes = self.codes[low:high]
        found, plain = window_hashes(codes, width), np.cumsum(np.append(0, codes > UNIT))
        bare = plain[width:] == plain[:len(found)]
        if bare.any():
            found[bare] = window_hashes(self.words.hash[low:high], width)[bare]
        return found.view(np.int64)

    def slots(self, at: int, width: int) -> list[str]:
        """The words that the placeholders of a window stand for."""
        held = at + np.flatnonzero(self.codes[at:at + width] <= UNIT)
        return [self.texts.buffer[self.words.start[k]:self.words.end[k]].tobytes().decode("utf-8", "replace").lower() for k in held]


def read_templates(texts: TextSlice) -> Templates:
    """Runs of letters and digits are words. A capitalised word within a sentence is a name; a unit follows a number."""
    raw = texts.buffer
    digit, inside = _DIGIT[raw], _LETTER[raw]
    inside[1:-1] |= _JOINS_DIGITS[raw[1:-1]] & digit[:-2] & digit[2:]
    folded = LOWER[raw]
    accented = np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E)) + 1
    folded[accented] += 32
    words = find_words(texts, inside, folded)
    capital = _CAPITAL[raw]
    capital[accented - 1] = True
    codes, n = words.hash | np.uint64(4), len(words.start)
    if n:
        opens_sentence = np.ones(n, bool)
        opens_sentence[1:] = _ENDS[raw[words.end[:-1]]]
        opens_sentence[words.first[:-1][words.first[:-1] < n]] = True
        number, after_number = digit[words.start], np.zeros(n, bool)
        after_number[1:] = number[:-1]
        codes[capital[words.start] & ~opens_sentence] = NAME
        codes[after_number & np.isin(words.hash, _unit_hashes())] = UNIT
        codes[number] = NUMBER
    return Templates(texts, words, codes)


WINDOW_SCHEMA = pa.schema([("id", pa.int64()), ("width", pa.int32()), ("window", pa.int64()), ("place", pa.int32()), ("slots", pa.list_(pa.string()))])
WINDOW_DDL = "id bigint, width int, window bigint, place int, slots array<string>"


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """All template windows of the benchmark texts; a text of under eight words is one window of its own width."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = [], batch.column(0).to_pylist()
            for texts in text_slices(batch.column(1)):
                read = read_templates(texts)
                for row, (low, high) in enumerate(zip(read.words.first[:-1].tolist(), read.words.first[1:].tolist())):
                    width = min(WINDOW, high - low)
                    if width >= 4:
                        hashes = read.windows(width, low, high).tolist()
                        rows += [(ids[texts.first_row + row], width, h, at, read.slots(low + at, width)) for at, h in enumerate(hashes)]
            yield pa.RecordBatch.from_pylist([dict(zip(WINDOW_SCHEMA.names, r)) for r in rows], schema=WINDOW_SCHEMA)

    texts = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    return texts.distinct().mapInArrow(run, WINDOW_DDL)


def _matching_windows(docs: DataFrame, wanted: dict[int, np.ndarray]) -> DataFrame:
    """The windows of documents whose hash is among ``wanted`` (sorted hashes by window width)."""
    filters = {}
    for width, hashes in wanted.items():
        bits = np.zeros(FILTER_MASK + 1, bool)
        bits[hashes & FILTER_MASK] = True
        filters[width] = np.packbits(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = {w: np.unpackbits(b).view(bool) for w, b in filters.items()}
        for batch in batches:
            rows, ids = [], batch.column(0).to_pylist()
            for texts in text_slices(batch.column(1)):
                read = read_templates(texts)
                for width, hashes in wanted.items():
                    found = read.windows(width)
                    maybe = np.flatnonzero(bits[width][found & FILTER_MASK])
                    maybe = maybe[np.isin(found[maybe], hashes)]
                    row = np.searchsorted(read.words.first, maybe, "right") - 1
                    whole = maybe + width <= read.words.first[row + 1]
                    for at, r in zip(maybe[whole].tolist(), row[whole].tolist()):
                        place = at - int(read.words.first[r])
                        rows.append((ids[texts.first_row + r], width, int(found[at]), place, read.slots(at, width)))
            yield pa.RecordBatch.from_pylist([dict(zip(WINDOW_SCHEMA.names, r)) for r in rows], schema=WINDOW_SCHEMA)

    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, WINDOW_DDL)


ALIGNED_DDL = "doc_id bigint, item_id bigint, found array<bigint>, same array<bigint>, mapped array<struct<item:string,own:string>>, matched int, verbatim boolean, passage int"


def consistent_stretch(mappings: list[set[tuple[str, str]]]) -> tuple[int, int]:
    """Bounds of the longest run of ``mappings`` whose pairs together are one to one."""
    best, low, theirs, ours = (0, 0), 0, {}, {}
    for high, pairs in enumerate(mappings):
        for a, b in pairs:
            low = max(low, *(last + 1 for other, last in theirs.get(a, {}).items() if other != b), *(last + 1 for other, last in ours.get(b, {}).items() if other != a), 0)
        for a, b in pairs:
            theirs.setdefault(a, {})[b] = ours.setdefault(b, {})[a] = high
        if len({a for a, _ in pairs}) < len(pairs) or len({b for _, b in pairs}) < len(pairs):
            low = high + 1
        best = max(best, (low, high + 1), key=lambda s: s[1] - s[0])
    return best


def _judge_alignments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each alignment of a document and an item has in common: all windows, the verbatim ones, the most that are consistent,
    and the words of the longest passage without a gap.

    Placeholders alone say nothing, as any row of numbers fits another: such windows count verbatim or beside others.
    """
    for batch in batches:
        rows = []
        for hits in batch.column(2).to_pylist():
            mappings = [set(zip(h["item_slots"], h["slots"])) for h in hits]
            same = [h["item_slots"] == h["slots"] for h in hits]
            tell = [s or len(h["slots"]) < h["width"] for h, s in zip(hits, same)]
            low, high = consistent_stretch(mappings)
            passage, gaps = 0, [k for k in range(1, len(hits)) if hits[k]["item_place"] != hits[k - 1]["item_place"] + 1]
            for a, b in zip([0, *gaps], [*gaps, len(hits)]):
                first, end = consistent_stretch(mappings[a:b])
                if any(tell[a + first:a + end]):
                    passage = max(passage, end - first - 1 + hits[a]["width"])
            rows.append((
                list({h["part"] for h in hits}), list({h["part"] for h, s in zip(hits, same) if s}),
                [{"item": a, "own": b} for a, b in set().union(*mappings)],
                len({h["part"] for h in hits[low:high]}) if any(tell[low:high]) else 0, all(same[low:high]), passage,
            ))
        if rows:
            mapped = pa.list_(pa.struct([("item", pa.string()), ("own", pa.string())]))
            kinds = pa.list_(pa.int64()), pa.list_(pa.int64()), mapped, pa.int32(), pa.bool_(), pa.int32()
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc_id", "item_id", "found", "same", "mapped", "matched", "verbatim", "passage"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it holds, verbatim or with other parameters.

    Returns ``doc_id``, ``item_id``, ``matched`` (the item's windows found in the document), ``windows`` (the
    item's windows), ``share`` (their ratio) and ``reworded`` (some placeholder holds another word than in the item).
    The share is at least ``min_share``, or the document holds a passage of ``passage_words`` words of the item. Windows of one template with other parameters are different ones. Those found
    count together if all their placeholders map one to one, or if they are verbatim; else the alignment with the
    most consistent ones counts. The benchmark is taken in blocks of at most a million windows, each held against
    all documents. Null or empty texts, null ids and items of under four words match nothing; repeated rows count
    once. Other columns are ignored.
    """
    windows = saved(benchmark_windows(benchmark))
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    part = windows.withColumn("block", F.pmod(F.hash("window"), F.lit(blocks)))
    found = []
    for block in range(blocks):
        own = part.where(F.col("block") == block).select("width", "window").distinct().toArrow()
        width, window = own.column("width").to_numpy(), own.column("window").to_numpy()
        found.append(_matching_windows(docs, {int(w): np.sort(window[width == w]) for w in np.unique(width)}))
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionAll(more)
    part_of = F.xxhash64("window", "slots")
    items = windows.select(F.col("id").alias("item_id"), "width", "window", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"), part_of.alias("part"))
    sizes = windows.groupBy(F.col("id").alias("sized_item")).agg(F.countDistinct(part_of).alias("windows"))
    hit = F.struct("item_place", "part", "width", "item_slots", "slots")
    aligned = (
        hits.join(items, ["width", "window"]).groupBy(F.col("id").alias("doc_id"), "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.sort_array(F.collect_set(hit)).alias("hits")).select("doc_id", "item_id", "hits").mapInArrow(_judge_alignments, ALIGNED_DDL)
    )
    together = lambda c: F.array_distinct(F.flatten(F.collect_list(c)))
    pairs = aligned.groupBy("doc_id", "item_id").agg(
        together("found").alias("found"), together("same").alias("same"), together("mapped").alias("mapped"), F.max(F.struct("matched", "verbatim")).alias("best"),
        F.max("passage").alias("passage"),
    )
    theirs, ours = F.array_distinct("mapped.item"), F.array_distinct("mapped.own")
    one_to_one = (F.size("mapped") == F.size(theirs)) & (F.size("mapped") == F.size(ours))
    counted = lambda matched, verbatim: F.struct(matched.alias("matched"), verbatim.alias("verbatim"))
    whole = counted(F.when(one_to_one, F.size("found")).otherwise(0), F.forall("mapped", lambda m: m.item == m.own))
    return (
        pairs.select("doc_id", "item_id", "passage", F.greatest(whole, counted(F.size("same"), F.lit(True)), "best").alias("best"))
        .join(sizes, F.col("item_id") == F.col("sized_item"))
        .withColumn("share", F.col("best.matched") / F.col("windows")).where((F.col("share") >= min_share) | (F.col("passage") >= passage_words))
        .select("doc_id", "item_id", F.col("best.matched").cast("long").alias("matched"), "windows", "share", (~F.col("best.verbatim")).alias("reworded"))
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document that holds a benchmark item, with the item."""
    return find_leaks(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    leaks = find_leaks(docs, corpus_table(spark, root, "benchmark")).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaks, F.col("doc_id") == F.col("leaking_id"), "left_anti")
