"""Versioned tables, the daily refresh and repeated document jobs, on small made-up tables."""

import datetime as dt
import json

import pytest

from ledgerlake import schemas
from ledgerlake.plans import document_jobs, ratios, statements
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.versions import append_rows, current_paths, open_store, publish, replace_rows
from tests.tables import filing, price, write_tables

D, T = dt.date, dt.datetime


def test_versions(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "t"), {"price_data": [price("A", D(2025, 1, 2), 1.0)]})
    store, one = str(tmp_path / "s"), spark.createDataFrame([price("A", D(2025, 1, 3), 2.0)], schemas.PRICE_DATA)
    open_store(spark, root, store, ["price_data"])
    before = read_table(spark, store, "price_data")
    added, count = append_rows(spark, store, "price_data", one, "run1")
    assert count == added.count() == 1 and read_table(spark, store, "price_data").count() == 2
    again, count = append_rows(spark, store, "price_data", one, "run1")
    assert (count, again.count()) == (0, 1) and read_table(spark, store, "price_data").count() == 2
    paths = current_paths(spark, store, "price_data")
    assert append_rows(spark, store, "price_data", one.limit(0), "run2")[1] == 0 and current_paths(spark, store, "price_data") == paths
    assert replace_rows(spark, store, "price_data", read_table(spark, store, "price_data").where("adj_close = 2"), "run3") == 1
    assert [r.adj_close for r in read_table(spark, store, "price_data").collect()] == [2.0]
    assert before.count() == 1 and read_table(spark, root, "price_data").count() == 1
    open_store(spark, root, store, ["price_data"])
    assert read_table(spark, store, "price_data").count() == 1


def test_a_version_is_never_replaced(spark, tmp_path, monkeypatch):
    from ledgerlake.sources import versions

    publish(spark, str(tmp_path), "t", ["a"])
    monkeypatch.setattr(versions, "version_numbers", lambda *_: [])
    with pytest.raises(FileExistsError):
        publish(spark, str(tmp_path), "t", ["b"])


def xbrl(income, shares):
    """A made-up document of one period."""
    facts = {k: [{"period": {"endDate": "2025-03-31"}, "value": str(v)}] for k, v in income.items()}
    return json.dumps({"CoverPage": {"DocumentPeriodEndDate": "2025-03-31", "EntityCommonStockSharesOutstanding": str(shares)}, "StatementsOfIncome": facts})


@pytest.fixture()
def market(spark, tmp_path):
    """A stored filing, a new one in the feed that follows it, and prices that reach the new one only with today's bars."""
    link = "https://example.test/f"
    hit = lambda acc, ticker: (ticker, acc, "10-Q", "2025-05-09T16:00:00-04:00", "2025-03-31", link, "Ab Inc", "1", "NYSE")
    bar = lambda day, close: ("AB", T(2026, 1, 2), day, "1", "1", "1", str(close), "5", "0", "0")
    return write_tables(spark, str(tmp_path / "t"), {
        "feed_polls": [(1, T(2025, 5, 10), 24, "q", [hit("0000000001-25-000002", "ab"), hit("0000000001-25-000003", "cd")])],
        "filing_metadata": [filing(Ticker="AB", AccessionNumber="000000000124000001", FormType="10-K", ReportEndDate=D(2024, 12, 31), FiledDate=D(2025, 2, 1))],
        "xbrl_docs": [
            ("0000000001-24-000001", "AB", T(2025, 5, 10), xbrl({"NetIncomeLoss": 50}, 10)),
            ("0000000001-25-000002", "zz", T(2025, 5, 10), xbrl({"NetIncomeLoss": 80, "CostOfRevenue": 0.1}, 10)), ("0000000001-25-000003", "CD", T(2025, 5, 10), "{"),
        ],
        "price_data": [price("AB", D(2025, 3, 18), 4.0)],
        "price_bars": [bar("2025-03-18", 9), bar("2025-03-20", 5), bar("2025-04-19", 6)],
    })


def test_ratios_follow_an_extraction_in_place(spark, market):
    assert [r.data_source for r in ratios.calculate_ratios(spark, market).collect()] == []
    assert statements.run_extract_statements(spark, market)["processed"] == 1
    assert [(r.data_source, r.eps) for r in ratios.calculate_ratios(spark, market).collect()] == [("gcs", 5.0)]


def test_document_jobs_repeat_only_what_failed(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "t"), {
        "filing_metadata": [
            filing(Ticker="A", AccessionNumber="1", FormType="10-K", FiledDate=D(2024, 5, 1), LinkToFilingDetails="good"),
            filing(Ticker="B", AccessionNumber="2", FormType="8-K", FiledDate=D(2024, 5, 1), LinkToFilingDetails="down"),
            filing(Ticker="C", AccessionNumber="3", FormType="10-Q", FiledDate=None, LinkToFilingDetails=""),
        ],
        "filing_pdfs": [("s/pdfs/C_3.PDF", 200, T(2024, 5, 2), b"<html>" * 50)],
    })
    asked = str(tmp_path / "asked")

    def fetch(link):
        with open(asked, "a") as log:
            log.write(f"{link}\n")
        if link == "down":
            raise ConnectionError("made up for the test")
        return b"%PDF-" + b"x" * 200

    def run(hour):
        jobs = document_jobs.run_document_jobs(
            spark, root, fetch, lambda pdf: f"report on {len(pdf)}", lambda *request: request[-1], str(tmp_path / "store"), T(2026, 1, 1, hour, tzinfo=dt.timezone.utc))
        return [tuple(r)[1:5] for r in jobs.collect()], sorted(open(asked).read().split())

    assert run(1) == ([(3, 1, 0, 2), (2, 1, 0, 1), (2, 1, 0, 1)], ["down", "good"])
    assert run(1) == ([(3, 0, 2, 1), (2, 0, 1, 1), (2, 0, 1, 1)], ["down", "good"])
    assert run(3) == ([(3, 0, 1, 2), (2, 0, 1, 1), (2, 0, 1, 1)], ["down", "down", "good"])
    assert run(4)[1] == ["down", "down", "good"] and run(5)[1] == ["down", "down", "down", "good"]
    store = tmp_path / "store"
    assert (store / "pdfs/A_1.pdf").read_bytes()[:5] == b"%PDF-" and (store / "filing-analysis/A_1.txt").read_text() == "report on 205"
    assert (store / "headline-assessment/A_1.txt").exists() and not (store / "pdfs/B_2.pdf").exists()
    assert document_jobs.document_requests(spark, str(store)).where("not stored").count() == 3


def test_xbrl_is_requested_until_it_is_usable(spark, tmp_path):
    from ledgerlake.plans.xbrl_fetches import fetch_xbrl

    first = T(2026, 1, 1)
    root = write_tables(spark, str(tmp_path / "t"), {
        "filing_metadata": [filing(Ticker="AB", AccessionNumber=a, FormType="10-K") for a in "12345"],
        "xbrl_docs": [("1", "AB", first, xbrl({"NetIncomeLoss": 1}, 1)), ("2", "AB", first, "{")],
        "xbrl_fetches": [("3", "ZZ", first, None, "b"), ("3", "AB", first, None, "b"), ("3", "AB", first, 500, "z"), ("3", "AB", first, 500, "a"), ("-3", "AB", T(2025, 1, 1), 200, None)],
    })
    asked, store = str(tmp_path / "asked"), str(tmp_path / "store")

    def client(accession):
        with open(asked, "a") as log:
            log.write(accession)
        if accession == "4":
            raise TimeoutError("made up for the test")
        return (404, None) if accession == "5" and open(asked).read().count("5") < 3 else (200, xbrl({"NetIncomeLoss": 1}, 1))

    states = lambda: {r.accession_number: (r.state, r.attempts, r.last_status) for r in fetch_xbrl(spark, root, client, store).collect()}
    assert states() == {"1": ("ready", 0, None), "2": ("unusable", 0, None), "3": ("failed", 4, 500), "4": ("never_requested", 0, None), "5": ("never_requested", 0, None)}
    assert "".join(sorted(open(asked).read())) == "23444555"
    assert states() == {"1": ("ready", 0, None), "2": ("ready", 1, 200), "3": ("ready", 5, 200), "4": ("failed", 3, None), "5": ("ready", 3, 200)}
    assert "".join(sorted(open(asked).read())) == "23444444555"
