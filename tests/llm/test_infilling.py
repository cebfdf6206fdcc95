"""Fill-in-the-middle outputs against a plain version that works on whole texts."""

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.llm import middle_infilling
from tests.llm.conftest import prose


def plain_output(doc_id, text):
    """(n, form, prefix length, middle length, output) of one text."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n, digest = len(units), hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_outputs_and_digests(spark, odd_docs):
    more = [(k, prose(k, 30)) for k in range(100, 160)] + [(200 + k, f"a <{m}> b") for k, m in enumerate("PSM")] + [(300, "1é\n" * 400_000), (301, "a1 " * 600_000)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string"))
    rows = [(r.doc_id, r.text or "", *plain_output(r.doc_id, r.text)) for r in docs.collect()]
    texts = middle_infilling.infilling_texts(docs)
    assert Counter(map(tuple, texts.collect())) == Counter((i, *rest) for i, _, *rest in rows)
    back = texts.select("doc_id", middle_infilling.original_text(F.col("form"), F.col("output")))
    assert Counter(map(tuple, back.collect())) == Counter((i, text) for i, text, *_ in rows)
    digests = middle_infilling.infilling_digests(odd_docs.unionByName(docs.where("doc_id >= 100"), allowMissingColumns=True))
    assert Counter(map(tuple, digests.collect())) == Counter((i, *rest, sha(output), sha(text)) for i, text, *rest, output in rows)
    assert {r[3] for r in rows} == {"plain", "psm", "spm"}


def test_empty_table(spark, odd_docs):
    assert middle_infilling.infilling_digests(odd_docs.limit(0)).count() == 0
