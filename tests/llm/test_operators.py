"""Each operator against a plain version of the same rules, on small made-up texts with odd rows."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import (
    decontamination, discriminant, merged_bwt, mixing, quality_rules, repeated_text,
    template_extraction, token_counts, toxicity,
)
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_mix_meets_targets_and_caps(spark, odd_docs):
    rows = mixing.mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_target = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size + 1e-6
        by_target.setdefault((r.source_size, r.target), []).append(r.taken)
    assert all(abs(sum(t) - target) <= 1 for (_, target), t in by_target.items())
    assert math.isclose(sum(t for _, t in by_target), sum(r["size"] for r in rows))
    assert rows == mixing.mix_sources(odd_docs).collect()
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def variants(count, size=200, seed=8):
    """Versions of one set: most differ in little, every third in too much to be similar to another."""
    draw = np.random.default_rng(seed)
    for k in range(count):
        kept = np.flatnonzero(draw.random(size) > (0.35 if k % 3 == 2 else 0.03))
        yield np.append(kept, 10_000 * (k + 1) + np.arange(size - len(kept)))


def test_merged_transforms_sort_windows():
    text = np.frombuffer(("abcab" * 40 + prose(1, 60) + prose(1, 60)).encode(), np.uint8)
    cuts = np.array([0, 150, 400])
    order, opens = merged_bwt.repeated_windows(text, cuts, 20)
    ends = np.append(cuts[1:], len(text))
    whole = [int(p) for p in order if p + 20 <= ends[np.searchsorted(cuts, p, "right") - 1]]
    windows = [text[p:p + 20].tobytes() for p in whole]
    assert windows == sorted(windows, key=lambda w: windows.index(w)) and len(order) == len(text)
    block = dict(zip(order.tolist(), np.cumsum(opens).tolist()))
    for a, wa in zip(whole, windows):
        for b, wb in zip(whole, windows):
            assert (wa == wb) == (block[a] == block[b])


def test_repeated_strings_match_brute_force(spark, odd_docs):
    passage = prose(77, 40)
    more = [(200 + k, prose(300 + k, 20) + passage[: 60 + 20 * k] + prose(400 + k, 10)) for k in range(8)]
    docs = odd_docs.where("doc_id is not null").select("doc_id", "text").distinct().union(spark.createDataFrame(more, "doc_id bigint, text string"))
    seen, want = set(), {}
    for doc, text in sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect()):
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 99):
            if text[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(text[k:k + 100])
        rest = bytes(b for b, g in zip(text, gone) if not g)
        want[doc] = (len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(rest).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in repeated_text.removal_digest(docs).collect()} == want
    assert repeated_text.removal_digest(docs.limit(0)).count() == 0
    kept = repeated_text.drop_repeats(spark, odd_docs, "")
    assert kept.columns == odd_docs.columns and kept.where("doc_id = 2").count() == 0


def test_leaks_verbatim_and_reworded(spark, odd_docs):
    items = [(1, "A train leaves with 40 people and Anna walks 12 km to the old harbour near the sea"), (2, None), (3, "one two")]
    docs = [
        (900, prose(5) + " " + items[0][1] + " " + prose(6)),
        (901, items[0][1].replace("40", "75").replace("Anna", "Bert").replace("12", "9")), (902, prose(8)),
    ]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(docs, "doc_id bigint, text string"))
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in found} == {(900, 1, False), (901, 1, True)}


def test_leaks_with_several_parameters(spark):
    """A template that returns with other values, within the item or in the document, hides no copy of it."""
    item = "A train leaves with 40 people and Anna walks 12 km to the old harbour near the sea"
    other, third = (item.replace("40", a).replace("Anna", b).replace("12", c) for a, b, c in (("75", "Bert", "9"), ("31", "Carla", "8")))
    numbers = " ".join(str(2**k) for k in range(1, 21))
    items = [(1, item), (2, numbers)]
    docs = [
        (1, f"{prose(5)} {item} {prose(6)} {other}"), (2, f"{other} {prose(7)} {third}"), (3, f"{prose(8)} {numbers} {prose(9)}"),
        (4, " ".join(str(k) for k in range(100, 400))), (5, f"{prose(10)} 2 4 8 16 32 64 128 256 {prose(11)}"),
    ]
    found = decontamination.find_leaks(*(spark.createDataFrame(rows, f"{key} bigint, text string") for rows, key in ((docs, "doc_id"), (items, "item_id"))))
    assert {(r.doc_id, r.item_id, r.share, r.reworded) for r in found.collect()} == {(1, 1, 1.0, False), (2, 1, 1.0, True), (3, 2, 1.0, False)}


def test_rows_of_numbers_match_verbatim_only(spark):
    """A long document of numbers ends soon, and only the item's own row of numbers counts."""
    row = lambda first, n: " ".join(str(k * 7 % 100_003) for k in range(first, first + n))
    docs = [(1, row(5000, 90_000)), (2, f"{prose(1)} {row(1, 200)}"), (3, row(1, 40) + " and " + row(60_000, 900))]
    items = spark.createDataFrame([(1, row(1, 200))], "item_id bigint, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), items).collect()
    assert [(r.doc_id, r.share, r.reworded) for r in found] == [(2, 1.0, False)]


def test_long_passages_leak_whatever_their_share(spark):
    words = prose(1, 400).split()
    docs = [(1, f"{prose(5)} {' '.join(words[150:250])} {prose(6)}"), (2, f"{prose(7)} {' '.join(words[150:190])} {prose(8)}")]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), items).collect()
    assert [(r.doc_id, r.matched, r.windows) for r in found] == [(1, 93, 393)]


def test_scores_take_odd_rows(spark, odd_docs, labels):
    n = odd_docs.count()
    for scored in (discriminant.score_quality(odd_docs, labels), toxicity.score_toxicity(odd_docs, labels)):
        rows = scored.collect()
        assert len(rows) == n and all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in rows)
    for r in quality_rules.judge_quality(odd_docs, labels.limit(0)).collect():
        assert r.kept == (not r.base_failed) and (r.n_words >= 50 or r.base_failed)


def test_repeated_words():
    words = b"a b c x a b c a b".split()
    assert quality_rules.describe(b" ".join(words))[0][4] == 6


def test_segments_are_maximal():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)
    assert toxicity.segments(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_toxicity_and_quality_learn(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    for scores, label, least in ((toxicity.document_toxicity, "toxic", 0.9), (discriminant.document_quality, "quality", 0.95)):
        held = scores(spark, root).where("held_out").join(labels, "doc_id")
        assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least


def test_token_counts_equal_the_library(spark, odd_docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR holds no vocabulary")
    library, own = tokenizers.Tokenizer.from_file(path), token_counts.CountTransducer(open(path, "rb").read())
    texts = [r.text or "" for r in odd_docs.collect()] + ["<|endoftext|>a <|endoftext|>", "it's  12,5\n\n x y", "x" * 70_000 + " y", "你好 " * 30]
    assert [own.count(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_main_text(spark):
    page = (
        '<html><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>T &amp; U</h1>'
        '<p>One<br>two  <b>three</b><p>Four<script>x("</p>")</script><div id="comments">Nice!</div></article><footer>End</footer>'
    )
    pages = spark.createDataFrame([(1, "http://a.b/c", page), (2, None, None), (3, "x", ""), (4, "x", "plain &lt; text")], "page_id bigint, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in template_extraction.main_texts(pages).collect()}
    assert got == {1: ("T & U\n\nOne two three\n\nFour", 26), 2: ("", 0), 3: ("", 0), 4: ("plain < text", 12)}


def test_shared_texts_belong_to_the_template(spark):
    pages = [(k, f"http://a.b/{k}", f"<body><article><p>Text {prose(k, 9)}</p><p>Read on every day</p></article>") for k in range(12)]
    texts = template_extraction.main_texts(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert all("Text" in r.text and "every day" not in r.text for r in texts)


def test_copies_of_an_article_are_no_template(spark):
    """One article under many addresses, with other notices and counters around it, keeps its text."""
    article = f"<article><p>{prose(1, 30)}</p><p>{prose(2, 30)}</p></article>"
    pages = [(k, f"http://a.b/c?page={k}", f"<body><div class='ad'>{prose(50 + k, 5)}</div>{article}<footer>{k}</footer>") for k in range(20)]
    pages += [(100 + k, None, f"<body><div id='x7'><p>{prose(3, 30)}</p><p>Read {k} times</p></div>") for k in range(12)]
    texts = template_extraction.main_texts(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.text for r in texts if r.page_id < 100} == {f"{prose(1, 30)}\n\n{prose(2, 30)}"}
    assert {r.page_id - 100: r.text for r in texts if r.page_id >= 100} == {k: f"{prose(3, 30)}\n\nRead {k} times" for k in range(12)}


def test_wrappers_do_not_hide_the_article():
    read = lambda page: template_extraction._main_blocks(template_extraction.read_blocks(page))
    text, aside = prose(1, 30), "<div class='sidebar'><p>Links</p></div><nav>Menu</nav>"
    assert read(f"<body><div class='layout with-sidebar'><article><p>{text}</p><div class='share'>Send</div></article>{aside}</div><p>Imprint</p>") == [text]
    assert read(f"<body><form id='page'>{aside}<div><p>{text}</p></div></form><p>Imprint</p>") == [text]
    assert read(f"<body><article>Short</article><div id='comments'><article>{text}</article></div>") == ["Short"]
    assert read(f"<body><p>{text}</p><form>Your name</form><aside><article>{text} {text}</article></aside>") == [text]
