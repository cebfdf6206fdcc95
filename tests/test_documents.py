"""Artifacts, work lists, document jobs with stub callables, and report parsing."""

import datetime as dt
import os

import pytest

from ledgerlake.operators import reports
from ledgerlake.plans import documents as doc_jobs
from ledgerlake.plans import statements as statement_jobs
from tests.tables import filing, write_tables

D = dt.date
T0 = dt.datetime(2024, 5, 1)
PDF = b"%PDF-1.7\n" + b"x" * 200

# Stored objects made up for the tests.
PDFS = [
    ("s3://d/pdfs/AAA_1.pdf", len(PDF), T0, PDF),
    ("s3://d/pdfs/aaa_1.PDF", 150, dt.datetime(2024, 6, 1), b"%PDF" + b"y" * 146),
    ("s3://d/pdfs/BBB_2.pdf", 100, T0, b"z" * 100),
    ("s3://d/pdfs/plain.pdf", 300, T0, b"%PDF" + b"q" * 296),
    ("s3://d/pdfs/CCC_3.pdf", 120, T0, b"<html>error</html>" + b" " * 102),
]
REPORTS = [
    ("s3://r/filing-analysis/AAA_1.txt", T0, "* **Key Metrics & Trends**:\n  * Revenue: $1.2B; +2.9%; Decel from +26.4%\n"),
    ("s3://r/headline-assessment/AAA_1.TXT", T0, "  * **Headline Summary Date Range**: 2024-04-01 to 2024-05-01\n"),
    ("s3://r/headline-assessment/BBB_2.txt", T0, "Error: quota exceeded"),
]
STATEMENTS = [
    ("s3://s/income/AAA_1.csv", 10, T0, "a\n1\n"),
    ("s3://s/balance/AAA_1.csv", 10, T0, "a\n1\n"),
    ("s3://s/cashflow/AAA_1.csv", 10, T0, "a\n1\n"),
    ("s3://s/income/BBB_2.CSV", 10, T0, "a\n1\n"),
    ("s3://s/income/CCC_3.csv", 10, T0, "x,y,z\n\"1,5\",,3\n"),
    ("s3://s/balance/CCC_3.csv", 10, T0, "h1,h2\n"),
    ("s3://s/cashflow/CCC_3.csv", 0, T0, ""),
]


@pytest.fixture()
def root(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "docs"), {
        "filing_metadata": [
            filing(Ticker="AAA", AccessionNumber="1", FiledDate=D(2024, 4, 1), FormType="10-K"),
            filing(Ticker="BBB", AccessionNumber="2", FiledDate=D(2024, 5, 1)),
            filing(Ticker="CCC", AccessionNumber="3", FiledDate=D(2024, 3, 1), LinkToFilingDetails=""),
            filing(Ticker="ddd", AccessionNumber="4", FiledDate=D(2024, 6, 1), FormType="8-K"),
            filing(Ticker="ÉEE", AccessionNumber="5", FiledDate=D(2024, 6, 1)),
        ],
        "filing_pdfs": PDFS, "report_files": REPORTS, "statement_files": STATEMENTS,
        "financial_ratios": [("AAA", "1", D(2024, 3, 31), None) + (None,) * 12 + ("gcs", T0)],
    })


def test_validate_documents(spark, root):
    got = {r["path"].split("/")[-1]: r for r in doc_jobs.validate_documents(spark, root).collect()}
    assert (got["BBB_2.pdf"]["download_ok"], got["BBB_2.pdf"]["analysis_ok"]) == (False, True)
    assert got["CCC_3.pdf"]["looks_pdf"] is False and got["AAA_1.pdf"]["looks_pdf"] is True


def test_write_artifacts_round_trip(spark, root, tmp_path):
    out = str(tmp_path / "out")
    rows = {r["path"]: r for r in doc_jobs.write_artifacts(spark, root, out).collect()}
    assert sorted(rows) == ["pdfs/AAA_1.pdf", "pdfs/CCC_3.pdf"]
    assert rows["pdfs/AAA_1.pdf"]["length"] == 150  # the later copy wins
    back = {os.path.basename(r["path"]): bytes(r["content"])
            for r in spark.read.format("binaryFile").load(f"{out}/pdfs").collect()}
    assert back["AAA_1.pdf"] == PDFS[1][3] and back["CCC_3.pdf"] == PDFS[4][3]


def test_work_lists(spark, root):
    docs = [(r["ticker"], r["accession_number"]) for r in doc_jobs.pending_documents(spark, root).collect()]
    assert docs == [("ddd", "4"), ("ÉEE", "5")]  # AAA and BBB have PDFs; CCC has no link
    pr = {(r["kind"], r["accession_number"]) for r in doc_jobs.pending_reports(spark, root).collect()}
    assert pr == {("filing_report", "2"), ("filing_report", "3"), ("news_report", "2"), ("news_report", "3"),
                  ("news_report", "5")}
    ps = {r[1] for r in statement_jobs.pending_statements(spark, root).collect()}
    assert ps == {"2", "5"}
    # CCC has all three files (one empty, one header only); with require_all only AAA and CCC count as extracted
    assert {r[1] for r in statement_jobs.pending_statements(spark, root, require_all=True).collect()} == {"2", "5"}
    comp = {r["accession_number"]: r for r in doc_jobs.filing_completeness(spark, root).collect()}
    assert comp["1"]["statement_files"] == 3 and comp["1"]["has_pdf"] and comp["1"]["has_ratio"]
    assert comp["1"]["complete"] is True and comp["2"]["complete"] is False


def test_extraction_status(spark, root):
    s = statement_jobs.run_summary(spark, root).first()
    assert (s["checked"], s["skipped"], s["failed"], s["processed"], s["status"]) == (4, 2, 2, 0, "completed_with_errors")


def test_statement_csvs(spark, root):
    rows = {(r["path"].split("/")[-2], r["column_name"]): r["value"]
            for r in statement_jobs.scan_statement_csvs(spark, root).collect() if "CCC" in r["path"]}
    assert rows == {("income", "x"): "1,5", ("income", "y"): None, ("income", "z"): "3",
                    ("balance", "h1"): None, ("balance", "h2"): None}


def test_csv_values_with_line_breaks(spark):
    from ledgerlake.sources.statement_files import scan_statement_csvs

    bodies = {
        "a": 'x,"y\nz",w\r\n"one\ntwo","say ""hi""",3\r\n', "b": 'x,y\n5" pipe,2\nlater,row\n', "c": "x\n", "d": "", "e": 'x\n"' + 'q""' * 9000 + '"',
    }  # made up for the test
    files = spark.createDataFrame([(f"s3://s/income/{k}.csv", v) for k, v in bodies.items()], "path string, body string")
    rows = [(r["path"][-5], r["column_name"], r["value"]) for r in scan_statement_csvs(files).collect()]
    assert sorted(rows, key=lambda r: r[:2]) == [
        ("a", "w", "3"), ("a", "x", "one\ntwo"), ("a", "y\nz", 'say "hi"'), ("b", "x", '5" pipe'), ("b", "y", "2"), ("c", "x", None), ("e", "x", 'q"' * 9000),
    ]


def test_statement_uris(spark, root):
    rows = {r["AccessionNumber"]: r for r in statement_jobs.attach_statement_uris(spark, root).collect()}
    assert rows["1"]["CashFlowURI"] == "s3://s/cashflow/AAA_1.csv"
    assert rows["2"]["IncomeStatementURI"] is None  # '.CSV' does not count


def stub_fetch(link):
    """Made-up document service for the test."""
    if link.endswith("fail"):
        raise IOError("down")
    return b"%PDF" + b"1" * 300


def test_fetch_and_store(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "t"), {"filing_metadata": [
        filing(Ticker="A", AccessionNumber="1", LinkToFilingDetails="https://x/ok"),
        filing(Ticker="B", AccessionNumber="2", LinkToFilingDetails="https://x/fail"),
    ]})
    got = {r["accession_number"]: r for r in doc_jobs.download_filing_documents(spark, root, stub_fetch, str(tmp_path / "o")).collect()}
    assert got["1"]["status"] == "ok" and got["1"]["stored"]
    assert got["2"]["status"] == "error" and "down" in got["2"]["error"] and not got["2"]["stored"]
    assert open(tmp_path / "o" / "pdfs" / "A_1.pdf", "rb").read() == stub_fetch("https://x/ok")
    summary = spark.read.parquet(str(tmp_path / "o" / "run-summaries")).first()
    assert (summary["job"], summary["checked"], summary["processed"], dict(summary["failed_by_status"])) == ("download", 2, 1, {"error": 1})


def test_analyze_and_news_statuses(spark, root):
    def model(data):
        if b"html" in data:
            raise RuntimeError("bad")
        return "report"

    got = {r["accession_number"]: r["status"] for r in doc_jobs.analyze_filings_for(spark, root, model).collect()}
    assert got == {"2": "ok", "3": "error_generate"}

    def news(ticker, start, end, request):
        if ticker == "BBB":
            raise TimeoutError("slow")
        assert start < end and ticker in request
        return "news"

    got = {r["accession_number"]: r["status"] for r in doc_jobs.assess_headlines_for(spark, root, news).collect()}
    assert got == {"2": "error", "3": "ok", "5": "ok"}


# Report texts made up for the tests.
FILING_REPORT = """* **Key Metrics & Trends**:
  * Revenue: $1.2B; +2.9%; Decel from +26.4%
  * Op Income: -$2M; +22.3%; N/A
  * Odd Line without parts
* **Strengths & Risks**:
  * Demand Tailwind: Total Debt -7.4%
* **Performance Snapshot**:
  Revenue moved +3.5%.
  Sentiment: Pos; Tone: Optimistic
* **Investment Signals**:
  * Cost Discipline: Net Income $4M
* **Guidance & Catalysts**:
  * Guidance: Revenue -$8.1B-$66M
  * Outlook: Constructive, capacity additions
  * Outlook: Neu; Catalyst: Regulatory
"""
NEWS_REPORT = """  * **Headline Summary Date Range**: 2024-04-08 to 2024-05-08
  * **Key News Events**:
    * 2024-04-26: Contract signed; Directional Impact: Downward
    * not an event
    * 2024-04-19: Guidance lowered; Directional Impact: Downward
    * 2024-04-12: Plant expansion announced; Directional Impact: Neutral
    * 2024-05-20: Late item; Directional Impact: Upward
  * **Sentiment Analysis**:
    * Sentiment: Negative
    * Drivers: Order backlog growth,  pricing
  * **90-Day Outlook**:
    * Price likely downward over the next 90 days.
  * **Growth Catalysts**:
    * Capacity Ramp: one
    * Capacity Ramp: two
    * Capacity Ramp: three
  * **Potential Challenges**:
    * Input Costs: up
"""


def test_parse_reports(spark):
    df = spark.createDataFrame([
        ("s3://r/filing-analysis/AAA_1.txt", T0, FILING_REPORT),
        ("s3://r/headline-assessment/AAA_1.txt", T0, NEWS_REPORT),
        ("s3://r/headline-assessment/BBB_2.txt", T0, "Error: 429"),
    ], "path string, written_at timestamp, body string")
    f = reports.parse_filing_reports(df).first()
    assert [tuple(m) for m in f["metrics"]] == [
        ("Revenue", "$1.2B", "+2.9%", "Decel from +26.4%"), ("Op Income", "-$2M", "+22.3%", "N/A"),
        ("Odd Line without parts", None, None, None)]
    assert (f["sentiment"], f["tone"], f["guidance"], f["outlook"], f["catalyst"]) == (
        "Pos", "Optimistic", "Revenue -$8.1B-$66M", "Neu", "Regulatory")
    assert [tuple(x) for x in f["signals"]] == [("Cost Discipline", "Net Income $4M")]
    m = {r["metric"]: r for r in reports.filing_report_metrics(reports.parse_filing_reports(df)).collect()}
    assert m["Revenue"]["amount_musd"] == 1200.0 and m["Revenue"]["yoy_pct"] == 2.9 and m["Revenue"]["accelerating"] is False
    assert m["Op Income"]["amount_musd"] == -2.0 and m["Op Income"]["accelerating"] is None
    news = {r["path"].split("/")[-1]: r for r in reports.parse_headline_reports(df).collect()}
    n = news["AAA_1.txt"]
    assert n["parsed"] and n["start_date"] == D(2024, 4, 8) and n["no_news"] is False
    assert [(e["date"], e["impact"]) for e in n["events"]] == [
        (D(2024, 4, 26), "Downward"), (D(2024, 4, 19), "Downward"), (D(2024, 4, 12), "Neutral")]
    assert n["drivers"] == ["Order backlog growth", "pricing"] and n["sentiment"] == "Negative"
    assert n["catalysts"] == ["Capacity Ramp: one", "Capacity Ramp: two"] and n["challenges"] == ["Input Costs: up"]
    assert n["outlook"] == "Price likely downward over the next 90 days."
    bad = news["BBB_2.txt"]
    assert bad["parsed"] is False and bad["events"] == [] and bad["start_date"] is None


def test_list_objects_and_status_summary(spark, tmp_path):
    from ledgerlake.operators.documents import status_summary
    from ledgerlake.sources.artifacts import list_objects

    for name, data in [("a/X_1.pdf", b"%PDF1"), ("a/b/Y_2.PDF", b"%PDF22"), ("a/z.txt", b"t")]:
        p = tmp_path / "store" / name
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(data)
    got = sorted((os.path.basename(r["path"]), r["length"]) for r in list_objects(spark, str(tmp_path / "store"), ".pdf").collect())
    assert got == [("X_1.pdf", 5), ("Y_2.PDF", 6)]
    res = spark.createDataFrame([("ok",), ("ok",), ("error",), ("too_small",)], "status string")
    s = status_summary(res, "download").first()
    assert (s["checked"], s["processed"], s["status"], dict(s["failed_by_status"])) == (
        4, 2, "completed_with_errors", {"error": 1, "too_small": 1})


def test_named_files_under_a_file_uri(spark, tmp_path):
    from ledgerlake.sources.artifacts import write_named_files

    df = spark.createDataFrame([("x/a.txt", "hello")], "path string, content string")
    rows = write_named_files(df, "file:" + str(tmp_path / "uri")).collect()
    assert [(r["path"], r["length"]) for r in rows] == [("x/a.txt", 5)]
    assert (tmp_path / "uri" / "x" / "a.txt").read_text() == "hello"


def test_latest_filings_ranks_ties_and_missing_dates(spark):
    from ledgerlake.operators.filings import latest_filings
    from ledgerlake.schemas import FILING_METADATA

    rows = [("B", "3", D(2024, 5, 1)), ("A", "9", D(2024, 5, 1)), ("A", "10", D(2024, 5, 1)), ("C", "1", D(2024, 6, 1)), ("A", "7", None), ("B", "2", None)]
    stored = spark.createDataFrame([filing(Ticker=t, AccessionNumber=a, FiledDate=d) for t, a, d in rows], FILING_METADATA)
    wanted = ["1", "10", "9", "3", "7", "2"]
    for n, expected in ((0, wanted), (4, wanted[:4]), (100, wanted)):
        got = sorted((r["rank"], r["accession_number"]) for r in latest_filings(stored, n).collect())
        assert got == list(enumerate(expected, 1))
