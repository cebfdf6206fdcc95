"""Spark jobs against plain-Python versions of the same rules, over the whole given tables."""

import math
import os

import duckdb
import pytest

from ledgerlake.plans import ratios as ratio_jobs
from ledgerlake.plans import statements as statement_jobs
from ledgerlake.plans.reference_sql import ASOF_PRICE_SQL, PRICE_TREND_RATIO_SQL, PRIOR_FILING_SQL
from tests import brute
from tests.compare import duck_rows

SCALES = ["sf0.01", "odd"]


def table(root, name):
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


@pytest.mark.parametrize("scale", SCALES)
def test_build_statements(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    docs = brute.latest_docs([(r["accession_number"], r["ticker"], r["fetched_at"], r["body"]) for r in table(root, "xbrl_docs")])
    named = {(r["accession_number"], r["statement"], r["raw_key"]): r["concept"] for r in statement_jobs.normalize_concept_names(spark, root).collect()}
    want = {}
    for a, (t, d) in docs.items():
        concepts = {(s, k): c for (b, s, k), c in named.items() if b == a}
        for (stmt, concept), v in brute.consolidate(brute.facts(d), concepts).items():
            if concept != "shares_outstanding":
                want[(a, stmt, concept)] = v
        for _, stmt in brute.SECTIONS:
            want[(a, stmt, "shares_outstanding")] = brute.share_count(d) if stmt == "balance" else None
    got = {(r["accession_number"], r["statement"], r["concept"]): r["value"]
           for r in statement_jobs.build_statements(spark, root).collect()}
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if not (got[k] == want[k] or (got[k] is not None and want[k] is not None and math.isclose(got[k], want[k])))]
    assert not bad, bad[:5]


@pytest.mark.parametrize("scale", SCALES)
def test_merge_and_snapshots(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    filings = brute.canonical(table(root, "filing_metadata"))
    files = [(r["path"], r["body"]) for r in table(root, "statement_files")]
    want = brute.snapshots(filings, files)
    got = {r["accession_number"]: dict(r["facts"]) for r in statement_jobs.clean_snapshot(spark, root).collect()}
    assert got == want
    merged = {}
    for r in statement_jobs.merge_statements(spark, root).collect():
        merged.setdefault(r["accession_number"], {})[r["name"]] = r["value"]
    assert merged == {a: m for a, m in want.items() if m}
    over = brute.snapshots(filings, files, null_overwrites=True)
    got_over = {}
    for r in statement_jobs.merge_statements(spark, root, null_overwrites=True).collect():
        got_over.setdefault(r["accession_number"], {})[r["name"]] = r["value"]
    assert got_over == {a: m for a, m in over.items() if m}


def _div(a, b):
    if a is None or b is None or b == 0:
        return None
    v = a / b
    return v if math.isfinite(v) else None


@pytest.mark.parametrize("scale", SCALES)
def test_recompute_all_ratios(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    filings = brute.canonical(table(root, "filing_metadata"))
    snaps = brute.snapshots(filings, [(r["path"], r["body"]) for r in table(root, "statement_files")])
    prior = {r[0]: r[3] for r in duck_rows(PRIOR_FILING_SQL, root)}
    price = {r[0]: r[4] for r in duck_rows(ASOF_PRICE_SQL, root)}
    trend = {r[0]: r[4] for r in duck_rows(PRICE_TREND_RATIO_SQL, root)}

    def inputs(m):
        def first(*names):
            for n in names:
                if m.get(n) is not None:
                    return m[n]
            return None
        return dict(rev=first("revenuefromcontractwithcustomerexcludingassessedtax"), cost=first("costofrevenue"),
                    op=first("operatingincomeloss"), ni=first("netincomeloss"), inv=first("inventorynet"),
                    ocf=first("netcashprovidedbyusedinoperatingactivities"), capex=first("paymentstoacquireotherproductiveassets"),
                    sh=first("shares_outstanding"), tl=first("total_liabilities", "liabilities"),
                    eq=first("total_equity", "stockholdersequity"), ca=first("current_assets", "assetscurrent"),
                    cl=first("current_liabilities", "liabilitiescurrent"))

    def sub(a, b):
        return None if a is None or b is None else a - b

    want = {}
    for a, f in filings.items():
        if f["ReportEndDate"] is None or f["FiledDate"] is None:
            continue
        row = dict.fromkeys(["debt_to_equity", "fcf_yield", "current_ratio", "roe", "gross_margin", "operating_margin",
                             "quick_ratio", "eps", "eps_change", "revenue_growth"])
        if a in snaps:
            x = inputs(snaps[a])
            p = prior.get(a)
            px = inputs(snaps[p]) if p in snaps else inputs({})
            cap = None if x["sh"] is None or price.get(a) is None else x["sh"] * price[a]
            eps, peps = _div(x["ni"], x["sh"]), _div(px["ni"], px["sh"])
            row.update(
                debt_to_equity=_div(x["tl"], x["eq"]), current_ratio=_div(x["ca"], x["cl"]), roe=_div(x["ni"], x["eq"]),
                fcf_yield=_div(sub(x["ocf"], x["capex"]), cap) if cap is not None and cap > 0 else None,
                gross_margin=_div(sub(x["rev"], x["cost"]), x["rev"]), operating_margin=_div(x["op"], x["rev"]),
                quick_ratio=_div(sub(x["ca"], x["inv"]), x["cl"]), eps=eps, eps_change=_div(sub(eps, peps), peps),
                revenue_growth=_div(sub(x["rev"], px["rev"]), px["rev"]))
        row["price_trend_ratio"] = trend.get(a)
        if any(v is not None for v in row.values()):
            row["data_source"] = "gcs" if a in snaps else "none"
            want[a] = row
    got = {r["accession_number"]: r.asDict() for r in ratio_jobs.recompute_all_ratios(spark, root).collect()}
    assert set(got) == set(want)
    for a, w in want.items():
        for k, v in w.items():
            g = got[a][k]
            assert (g is None and v is None) or (g == v) or (g is not None and v is not None and math.isclose(g, v, rel_tol=1e-9)), (a, k, g, v)


@pytest.mark.parametrize("scale", SCALES)
def test_report_parsing(spark, data_dir, scale):
    from ledgerlake.plans import documents as doc_jobs

    root = os.path.join(data_dir, scale)
    reports = table(root, "report_files")
    want_f = {r["path"]: brute.parse_filing_report(r["body"]) for r in reports if "/filing-analysis/" in r["path"]}
    for r in doc_jobs.parse_filing_reports(spark, root).collect():
        w = want_f.pop(r["path"])
        got = dict(metrics=[tuple(m) for m in r["metrics"]], strengths_risks=[tuple(x) for x in r["strengths_risks"]],
                   sentiment=r["sentiment"], tone=r["tone"], signals=[tuple(x) for x in r["signals"]],
                   guidance=r["guidance"], outlook=r["outlook"], catalyst=r["catalyst"])
        assert got == w, r["path"]
    assert not want_f
    want_n = {r["path"]: brute.parse_news_report(r["body"]) for r in reports
              if "/headline-assessment/" in r["path"] and r["path"].lower().endswith(".txt")}
    for r in doc_jobs.parse_headline_reports(spark, root).collect():
        w = want_n.pop(r["path"])
        got = r.asDict(recursive=True)
        got.pop("path")
        got["events"] = [(e["date"], e["event"], e["impact"]) for e in got["events"]]
        assert got == w, r["path"]
    assert not want_n


@pytest.mark.parametrize("scale", SCALES)
def test_explode_facts_and_names(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    docs = brute.latest_docs([(r["accession_number"], r["ticker"], r["fetched_at"], r["body"]) for r in table(root, "xbrl_docs")])
    want = sorted((a, f["statement"], f["raw_key"], f["key_position"], f["position"], f["value"], f["period_end"],
                   f["has_segment"], f["report_end"]) for a, (t, d) in docs.items() for f in brute.facts(d))
    got = sorted(tuple(r[c] for c in ("accession_number", "statement", "raw_key", "key_position", "position", "value",
                                      "period_end", "has_segment", "report_end"))
                 for r in statement_jobs.explode_facts(spark, root).collect())
    assert got == want
    names = {(r["accession_number"], r["statement"], r["raw_key"]): (r["name"], r["concept"])
             for r in statement_jobs.normalize_concept_names(spark, root).collect()}
    for a, (t, d) in docs.items():
        for sec, stmt in brute.SECTIONS:
            s = d.get(sec)
            s = (s[0] if s else None) if isinstance(s, list) else s
            if isinstance(s, dict):
                for kp, k in enumerate(s):
                    name, concept = names.pop((a, stmt, k))
                    assert name.startswith(concept)
    assert not names


@pytest.mark.parametrize("scale", SCALES)
def test_extract_statements_and_wide_export(spark, data_dir, scale):
    import re

    root = os.path.join(data_dir, scale)
    meta = [r for r in table(root, "filing_metadata") if r["FormType"] in ("10-K", "10-Q")]
    cands = brute.canonical(meta)
    done = {re.sub(r"\.csv$", "", p.rsplit("/", 1)[-1]).rsplit("_", 1)[-1]
            for p in (r["path"] for r in table(root, "statement_files")) if p.endswith(".csv")}
    docs = brute.latest_docs([(r["accession_number"], r["ticker"], r["fetched_at"], r["body"]) for r in table(root, "xbrl_docs")])
    ok = {a for a, f in cands.items()
          if a not in done and a in docs and (f["Ticker"] + a).isascii()}
    got = statement_jobs.extract_statements(spark, root).collect()
    assert {r["accession_number"] for r in got} == ok
    wide = {(r["accession_number"], r["statement"]): r for r in statement_jobs.export_statements_wide(spark, root).collect()}
    long = {(r["accession_number"], r["statement"], r["concept"]): r["value"] for r in got}
    assert set(wide) == {(a, s) for a, s, _ in long}
    from ledgerlake.operators.statements import EXPORT_CONCEPTS

    for (a, s), w in wide.items():
        assert w["path"] == f"{s}/{w['ticker']}_{a}.csv"
        for c in EXPORT_CONCEPTS:
            assert w[c] == long.get((a, s, c)), (a, s, c)
    summary = statement_jobs.run_summary(spark, root).first()
    assert summary["processed"] == len(ok) and summary["skipped"] == len([a for a in cands if a in done])
    assert summary["checked"] == len(cands)


def test_ratio_inputs_coverage(spark, data_dir):
    from ledgerlake.operators.ratios import BORROWING_ALIASES, CONCEPT_ALIASES

    root = os.path.join(data_dir, "sf0.01")
    snaps = brute.snapshots(brute.canonical(table(root, "filing_metadata")),
                            [(r["path"], r["body"]) for r in table(root, "statement_files")])
    got = {(r["input"], r["name"]): (r["filings"], r["used"], r["share"])
           for r in ratio_jobs.ratio_inputs_coverage(spark, root).collect()}
    for inp, names in {**CONCEPT_ALIASES, **BORROWING_ALIASES}.items():
        for i, n in enumerate(names):
            filings = sum(1 for m in snaps.values() if n in m)
            used = sum(1 for m in snaps.values() if n in m and not any(x in m for x in names[:i]))
            if filings:
                assert got[(inp, n)][:2] == (filings, used)
                assert abs(got[(inp, n)][2] - filings / len(snaps)) < 1e-12
            else:
                assert (inp, n) not in got
