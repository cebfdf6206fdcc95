"""Plain-Python statements of the statement, XBRL and ratio rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import re

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
META = {"ticker", "accession_number", "period_end_date", "filing_date", "reported_currency", "bq_report_end_date"}
SECTIONS = [("StatementsOfIncome", "income"), ("BalanceSheets", "balance"), ("StatementsOfCashFlows", "cashflow")]


def number(text):
    if text is None:
        return None
    t = text.strip()
    if not DECIMAL.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def date_of(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def canonical(meta_rows):
    """meta_rows: dicts of filing_metadata. One per accession: latest FiledDate, then lowest Ticker."""
    best = {}
    for r in meta_rows:
        if not r["Ticker"] or not r["AccessionNumber"]:
            continue
        key = (r["FiledDate"] is None, -(r["FiledDate"].toordinal() if r["FiledDate"] else 0), r["Ticker"])
        a = r["AccessionNumber"]
        if a not in best or key < best[a][0]:
            best[a] = (key, r)
    return {a: r for a, (k, r) in best.items()}


def csv_pairs(body):
    rows = list(csv.reader(io.StringIO(body)))
    if not body or not rows or not rows[0] or rows[0] == [""] and len(rows) == 1:
        return []
    header = rows[0]
    values = rows[1] if len(rows) > 1 else []
    return [(h, (values[i] if i < len(values) and values[i] != "" else None)) for i, h in enumerate(header)]


def snapshots(filings, files, null_overwrites=False):
    """accession -> {name: value} for filings with at least one statement file."""
    by_name = {}
    for path, body in files:
        parts = path.split("/")
        if len(parts) >= 2 and parts[-2] in ("balance", "income", "cashflow"):
            by_name.setdefault((parts[-2], parts[-1]), []).append((path, body))
    out = {}
    for a, f in filings.items():
        name = f"{f['Ticker']}_{a}.csv"
        seen, merged = False, {}
        for folder in ("balance", "income", "cashflow"):
            for path, body in sorted(by_name.get((folder, name), [])):
                seen = True
                for h, v in csv_pairs(body):
                    if h in META:
                        continue
                    x = number(v)
                    if x is not None or null_overwrites:
                        merged[h] = x
                    else:
                        merged.setdefault(h, None)
        if seen:
            out[a] = {k: v for k, v in merged.items() if v is not None}
    return out


class Num(str):
    """A JSON number, kept as written."""


def latest_docs(rows):
    best = {}
    for acc, ticker, fetched, body in rows:
        a = acc.replace("-", "")
        if a not in best or fetched > best[a][1]:
            best[a] = (ticker, fetched, body)
    out = {}
    for a, (t, f, b) in best.items():
        try:
            d = json.loads(b, parse_float=Num, parse_int=Num)
        except (ValueError, TypeError):
            continue
        if isinstance(d, dict):
            out[a] = (t, d)
    return out


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def facts(doc):
    cover = doc.get("CoverPage")
    report_end = date_of(cover.get("DocumentPeriodEndDate")) if isinstance(cover, dict) else None
    out = []
    for sec, name in SECTIONS:
        s = doc.get(sec)
        if isinstance(s, list):
            s = s[0] if s else None
        if not isinstance(s, dict):
            continue
        for kp, (k, v) in enumerate(s.items()):
            items = [(i, it, False) for i, it in enumerate(v)] if isinstance(v, list) else (
                [(0, v, True)] if isinstance(v, dict) else [])
            for pos, it, single in items:
                if not isinstance(it, dict) or it.get("value") is None:
                    continue
                per = it.get("period")
                seg = it.get("segment")
                out.append(dict(
                    statement=name, raw_key=k, key_position=kp, position=pos, value=_text(it["value"]),
                    period_end=None if single or not isinstance(per, dict) else date_of(per.get("endDate")),
                    has_segment=(not single) and isinstance(seg, dict) and seg.get("dimension") is not None,
                    report_end=report_end,
                ))
    return out


def consolidate(fact_rows, concept_of):
    groups = {}
    for f in fact_rows:
        c = concept_of[f["statement"], f["raw_key"]]
        groups.setdefault((f["statement"], c), []).append(f)
    out = {}
    for key, fs in groups.items():
        def order(f):
            tier = 1 if f["report_end"] is not None and f["period_end"] == f["report_end"] else (2 if not f["has_segment"] else 3)
            if tier == 1:
                return (tier, 0, 0, f["key_position"], f["position"])
            pe = f["period_end"]
            return (tier, pe is None, -(pe.toordinal() if pe else 0), f["key_position"], f["position"])
        out[key] = number(min(fs, key=order)["value"])
    return out


def share_count(doc):
    """First usable share-count candidate: cover page, entity section, top level."""
    def get(d, *path):
        for p in path:
            if not isinstance(d, dict) or p not in d:
                return None, False
            d = d[p]
        return d, True

    for c, present in (get(doc, "CoverPage", "EntityCommonStockSharesOutstanding"),
                       get(doc, "DocumentAndEntityInformation", "EntityCommonStockSharesOutstanding"),
                       get(doc, "CommonStockSharesOutstanding")):
        if not present or c is None or c == [] or c == {}:
            continue
        if isinstance(c, Num):
            if float(c) == 0:
                continue
            return number(str(c))
        if isinstance(c, str):
            if c == "":
                continue
            return number(c)
        if isinstance(c, dict) and "value" in c:
            v = c["value"]
            return number(str(v)) if isinstance(v, str) else None
    return None


FILING_HEADERS = ["Key Metrics & Trends", "Strengths & Risks", "Performance Snapshot", "Investment Signals",
                  "Guidance & Catalysts"]
NEWS_HEADERS = ["Headline Summary Date Range", "Key News Events", "Sentiment Analysis", "90-Day Outlook",
                "Growth Catalysts", "Potential Challenges"]


def sections(body, headers):
    """header -> list of lines after the header line, up to the next header line (first occurrence)."""
    out, current = {}, None
    for line in body.split("\n"):
        hit = [h for h in headers if f"**{h}**" in line]
        if hit:
            current = hit[0] if hit[0] not in out else None
            if current:
                out[current] = []
            continue
        if current:
            out[current].append(line)
    return out


def bullets(lines):
    return [m.group(1).strip() for m in (re.match(r"^[ \t]*\* (.*)$", ln.rstrip("\r")) for ln in lines) if m]


def first_match(body, pattern, group=1):
    m = re.search(pattern, body, re.M)
    return m.group(group).strip() if m else None


def parse_filing_report(body):
    s = sections(body, FILING_HEADERS)
    metrics = []
    for b in bullets(s.get(FILING_HEADERS[0], [])):
        name, sep, rest = b.partition(":")
        parts = rest.split(";") if sep else []
        metrics.append((name.strip(), *[(parts[i].strip() if i < len(parts) else None) for i in range(3)]))

    def ld(lines):
        out = []
        for b in bullets(lines):
            label, sep, detail = b.partition(":")
            out.append((label.strip(), detail.strip() if sep else None))
        return out

    st = re.search(r"^.*?Sentiment:\s*([^;\n]*?)\s*;\s*Tone:\s*(.*?)\s*$", body, re.M)
    oc = re.search(r"^.*?Outlook:\s*([^;\n]*?)\s*;\s*Catalyst:\s*(.*?)\s*$", body, re.M)
    return dict(metrics=metrics, strengths_risks=ld(s.get(FILING_HEADERS[1], [])),
                sentiment=st.group(1) if st else None, tone=st.group(2) if st else None,
                signals=ld(s.get(FILING_HEADERS[3], [])), guidance=first_match(body, r"Guidance:\s*(.*?)\s*$"),
                outlook=oc.group(1) if oc else None, catalyst=oc.group(2) if oc else None)


EVENT = re.compile(r"^(\d{4}-\d{2}-\d{2}):\s*(.*?)\s*;\s*Directional Impact:\s*(.*?)\s*$")


def parse_news_report(body):
    rng = re.search(r"Headline Summary Date Range\*\*:\s*(\d{4}-\d{2}-\d{2})\s+to\s+(\d{4}-\d{2}-\d{2})", body)
    if not rng:
        return dict(parsed=False, start_date=None, end_date=None, no_news=None, events=[], sentiment=None,
                    drivers=[], outlook=None, catalysts=[], challenges=[])
    s = sections(body, NEWS_HEADERS)
    events = [EVENT.match(b) for b in bullets(s.get(NEWS_HEADERS[1], []))]
    events = [(dt.date.fromisoformat(m.group(1)), m.group(2), m.group(3)) for m in events if m][:3]
    drivers = first_match(body, r"Drivers:\s*(.*?)\s*$")
    outl = bullets(s.get(NEWS_HEADERS[3], []))
    return dict(parsed=True, start_date=dt.date.fromisoformat(rng.group(1)), end_date=dt.date.fromisoformat(rng.group(2)),
                no_news="No significant news found in the specified date range." in body, events=events,
                sentiment=first_match(body, r"^[ \t]*(?:\* )?Sentiment:\s*(.*?)\s*$"),
                drivers=[d.strip() for d in drivers.split(",") if d.strip()] if drivers is not None else [],
                outlook=outl[0] if outl else None, catalysts=bullets(s.get(NEWS_HEADERS[4], []))[:2],
                challenges=bullets(s.get(NEWS_HEADERS[5], []))[:2])
