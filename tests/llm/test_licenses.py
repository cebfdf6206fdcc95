"""License phrases and notices, exact and with edits."""

import random
import re
from collections import Counter

from ledgerlake.llm import license_notices
from ledgerlake.llm.license_notices import ERROR_SHARE, NOTICES, PHRASES, NoticeFinder, scan_text
from tests.llm.conftest import prose


def plain_phrases(text):
    """(words, places, first, last, labels) of the exact phrases."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    found = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
    places = [k for k, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), sorted({label for _, label in found})


def test_phrases_match_a_plain_search(spark, odd_docs):
    more = [(100, "MIT License mit-license MIT licenses"), (101, "é Apache\n# License, the General (Public) LICENSE"), (102, "mit license " * 500)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string"))
    got = license_notices.find_notices(docs).drop("notices").collect()
    key = lambda doc_id, n, places, first, last, labels: (doc_id, n, places, first, last, *labels)
    assert Counter(key(*r) for r in got) == Counter(key(r.doc_id, *plain_phrases(r.text)) for r in docs.collect())
    assert license_notices.find_notices(odd_docs.limit(0)).count() == 0


def test_edited_notices_are_found_where_they_stand():
    draw, finder = random.Random(4), NoticeFinder(NOTICES, ERROR_SHARE)
    for words, label in NOTICES.items():
        for edits in range(int((len(words) + 2) * ERROR_SHARE) + 1):
            notice = list(words)
            for k in draw.sample(range(2, len(words) - 2), edits):
                inside = " " not in words[k - 1:k + 2]
                notice[k] = draw.choice(["", notice[k] + "q", "q"]) if inside else "q"
            notice = "".join(notice).title()
            before = f"É, {prose(draw.randrange(99), 20)}\n * "
            n, *_, found = scan_text(f"{before}{notice}.\n{prose(9, 20)}".encode(), finder)
            assert any(m["start"] <= len(before) + 2 and m["end"] >= len(before + notice) - 2 and m["errors"] <= edits for m in found), (notice, found)
            if not edits:
                assert [(m["label"], m["start"], m["end"]) for m in found] == [(label, len(before), len(before + notice))]


def test_other_texts_have_no_notice():
    finder = NoticeFinder(NOTICES, ERROR_SHARE)
    for text in (prose(1, 5000), "under the terms of the general agreement all visitors have rights", "served " * 5000):
        assert scan_text(text.encode(), finder)[-1] == []
