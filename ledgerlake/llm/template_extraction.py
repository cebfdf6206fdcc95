"""Main text of web pages, from the template that the pages of a host share.

The tokens of a page are its layout elements, each named by its path, and its blocks of text. Tokens with the same
occurrence vector (the same number of times on the same pages of a host) form an equivalence class. A class that
spans most pages of a host and holds layout elements is part of the template, and so is any text in it: it was not
written for one page. Pages that differ only outside of their main text are copies and count as one page here, or
an article that a host serves under many addresses would look like its template. Classes nest as their elements do, and leave slots. The slots of the article are extracted;
those of menus, notices and the like are told by the elements around them.

Vectors are compared by a sum of hashes, so a host with many pages is added up in parts and never meets in one task.
Its pages are joined with their template in ``HOST_PARTS`` parts.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import corpus_table, saved

LEAST_PAGES = 8
LEAST_SHARE = 0.8
HOST_PARTS = 64
PAGE = -1

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|</?([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
SPACE = re.compile(r"\s+")
DIGITS = re.compile(r"\d+")

RAW = frozenset("script style noscript template textarea title svg iframe object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img br".split())
LAYOUT = frozenset("html body div section main article nav header footer aside form ul ol dl table dialog menu details fieldset figure".split())
CHROME = frozenset("nav header footer aside form menu dialog button select head".split())
CHROME_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo sidebar menu nav navbar navigation breadcrumb breadcrumbs cookie cookies consent "
    "notice alert popup modal overlay comment comments disqus replies share sharing social related recommended newsletter subscribe signup login search "
    "footer header masthead pagination pager toolbar widget complementary contentinfo skip".split()
)
ARTICLE_WORDS = frozenset("article main content post story entry".split())
PLAIN_FORM, NAMED_WRAPPER, FURNITURE = 1, 2, 3


def _furniture(opened: list[tuple[str, str, int, bool, bool]]) -> int:
    """How surely a text within ``opened`` elements is page furniture: not (0), only by what is wrapped around an article or page, or ``FURNITURE``."""
    kinds = [o[2] for o in opened]
    if not any(kinds):
        return 0
    at = next((k for k, o in enumerate(opened) if o[4]), 0)
    if max(kinds) == PLAIN_FORM or (at and not any(kinds[at:]) and max(kinds) == NAMED_WRAPPER):
        return max(kinds)
    return FURNITURE


def read_blocks(page: str) -> list[tuple[str, str, int, bool]]:
    """Text blocks of a page in order: text, path of layout elements, whether that is page furniture (see ``_furniture``), whether it is in an article."""
    blocks: list[tuple[str, str, int, bool]] = []
    opened: list[tuple[str, str, int, bool, bool]] = []
    parts: list[str] = []

    def close_block() -> None:
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            blocks.append((text, "/".join(o[1] for o in opened if o[1]), _furniture(opened), any(o[3] for o in opened)))

    at = 0
    while at < len(page):
        found = MARKUP.search(page, at)
        if not found:
            parts.append(page[at:])
            break
        parts.append(page[at:found.start()])
        at = found.end()
        if not found[1]:
            continue
        tag, closing = found[1].lower(), found[0][1] == "/"
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close_block()
        if tag in VOID:
            continue
        if closing:
            if any(o[0] == tag for o in opened):
                while opened.pop()[0] != tag:
                    pass
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "p":
            while opened and opened[-1][0] == "p":
                opened.pop()
        names = " ".join("".join(m) for m in NAMES.findall(found[2])).lower()
        words = set(re.split(r"[^a-z]+", names))
        in_article = any(o[3] for o in opened)
        named = bool(words & CHROME_WORDS)
        if HIDDEN.search(found[2]) or (tag in CHROME and tag != "form" and not (tag == "header" and in_article)):
            furniture = FURNITURE
        elif named and tag not in ("html", "body", "article", "main"):
            furniture = NAMED_WRAPPER if tag in ("div", "section", "form") else FURNITURE
        else:
            furniture = PLAIN_FORM if tag == "form" else 0
        article = tag in ("article", "main") or (tag in ("div", "section") and bool(words & ARTICLE_WORDS))
        name = f"{tag}.{names}" if tag in LAYOUT else ""
        opened.append((tag, name, furniture, article, tag in ("article", "main") and not named))
    close_block()
    return blocks


def _number(token: str) -> int:
    raw = token.encode("utf-8", "replace")
    return (zlib.crc32(raw) << 31) ^ zlib.adler32(raw)


def _main_blocks(blocks: list[tuple[str, str, int, bool]]) -> list[str]:
    """The texts in the article of a page, or all outside of page furniture if it has none there.

    Where no article stands free, one within a wrapper that is named like furniture, or the text of a form around the
    page, is taken if it is longer than all free text.
    """
    free = [b for b in blocks if not b[2]]
    article = [b[0] for b in free if b[3]]
    if article:
        return article
    wrapped = [b for b in blocks if 0 < b[2] < FURNITURE]
    choices = [[b[0] for b in free], [b[0] for b in wrapped if b[3]] or [b[0] for b in wrapped]]
    return max(choices, key=lambda texts: sum(map(len, texts)))


def _content(blocks: list[tuple[str, str, int, bool]]) -> int:
    """A number for the main text of a page. Digits are left out: counters, dates and page numbers differ between copies."""
    text = DIGITS.sub("", "\n".join(_main_blocks(blocks)))
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def template_texts(pages: DataFrame) -> DataFrame:
    """``of_host`` and the numbers of the text blocks that belong to its template. ``pages`` has ``host`` and ``html``."""
    schema = pa.schema([("host", pa.string()), ("content", pa.int64()), ("token", pa.int64()), ("layout", pa.bool_()), ("times", pa.int64())])

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, text in zip(*(c.to_pylist() for c in batch.columns)):
                blocks = read_blocks(text)
                content, own = _content(blocks), {b[0] for b in blocks if b[2] != FURNITURE}
                rows.append((host, content, PAGE, True, 1))
                rows += [(host, content, _number(t), False, n) for t, n in Counter(b[0] for b in blocks if b[0] in own).items()]
                rows += [(host, content, _number(p), True, 1) for p in {b[1] for b in blocks}]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) if rows else pa.RecordBatch.from_pylist([], schema)

    vectors = saved(
        pages.mapInArrow(tokens, "host string, content bigint, token bigint, layout boolean, times bigint")
        .groupBy("host", "token", "layout", "content").agg(F.max("times").alias("times")).groupBy("host", "token", "layout")
        .agg(F.count("*").alias("on_pages"), F.sum(F.xxhash64("content", "times").cast("decimal(38,0)")).alias("vector"))
        .where(F.col("on_pages") >= LEAST_SHARE * LEAST_PAGES)
    )
    sizes = vectors.where((F.col("token") == PAGE) & (F.col("on_pages") >= LEAST_PAGES)).select(F.col("host").alias("sized_host"), F.col("on_pages").alias("pages"))
    wide = vectors.where(F.col("token") != PAGE).join(sizes, F.col("host") == F.col("sized_host")).where(F.col("on_pages") >= LEAST_SHARE * F.col("pages"))
    classes = wide.where("layout").select(F.col("host").alias("class_host"), F.col("vector").alias("class_vector")).distinct()
    in_class = (F.col("host") == F.col("class_host")) & (F.col("vector") == F.col("class_vector"))
    return wide.where("not layout").join(classes, in_class, "left_semi").groupBy(F.col("host").alias("of_host")).agg(F.collect_set("token").alias("template"))


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the article of every page.

    Returns one row per row of ``pages``: ``page_id``, ``url``, ``text`` (blocks joined by an empty line) and ``n_chars``.
    Character references are decoded and white space within a block is one blank. A page without an article element
    gives all its text outside of page furniture. Null or empty html gives an empty text; a null url is a host of its
    own. Other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit("")))
    source = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    templates = template_texts(source.select("host", "html"))
    parted = source.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)))
    templates = templates.withColumn("of_part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    own = (F.col("host") == F.col("of_host")) & (F.col("part") == F.col("of_part"))
    joined = parted.join(templates, own, "left").select("page_id", "url", "html", "template")
    kinds = {f.name: f.dataType.simpleString() for f in joined.schema.fields}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                shared = set(template or ())
                texts.append("\n\n".join(_main_blocks([b for b in read_blocks(page) if not (shared and _number(b[0]) in shared)])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return joined.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    return main_texts(corpus_table(spark, root, "pages"))
