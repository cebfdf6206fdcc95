"""Filing ingestion, company profiles and the streaming variant, on made-up feed polls."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.plans import filings as filing_jobs
from ledgerlake.plans import streams
from ledgerlake.sources.tables import read_table
from tests.tables import filing, write_tables

D = dt.date


def hit(ticker, acc, form="10-Q", filed="2024-05-02T21:30:00-04:00", period="2024-03-31", link="https://x.test/a",
        cik="0000123", exch="NYSE", name="Co"):
    return (ticker, acc, form, filed, period, link, name, cik, exch)


# Feed polls made up for the tests: repeats across and within polls, late hits, amendments, blanks.
POLLS = [
    (1, dt.datetime(2024, 5, 3, 17), 24, "q", [hit("aaa", "0001-24-000001"), hit("AAA", "000124000001", filed="2024-05-03T09:00:00-04:00"),
                                               hit("BBB", "0001-24-000002", form="10-Q/A"), hit("CCC", "0001-24-000003", filed="2024-04-01T10:00:00-04:00")]),
    (2, dt.datetime(2024, 5, 3, 22), 24, "q", [hit("AAA", "0001-24-000001"), hit(" ddd", "0001-24-000004", cik=""),
                                               hit("EEE", "", link=""), hit("FFF", "0001-24-000005")]),
    (3, dt.datetime(2024, 5, 4, 17), 24, "q", [hit("GGG", "0001-24-000006", filed="2024-05-04T12:00:00Z", exch="")]),
    (4, dt.datetime(2024, 5, 5, 17), 24, "q", None),
]
BULK = [("0", "AAA", "A", "3571 Computers"), ("1", "aaa", "A", "100"), ("2", "FFF", "F", ""), ("3", "GGG", "G", "12")]
DETAILS = [
    ("FFF", dt.datetime(2024, 1, 1), 200, [("0000999", "6800", "", "F")]),
    ("FFF", dt.datetime(2024, 2, 1), 429, None),
    ("GGG", dt.datetime(2024, 1, 1), 200, [("0000777", "", "NASDAQ", "G"), ("1", "2", "3", "4")]),
    (" DDD", dt.datetime(2024, 1, 1), 200, [("5", "7372", "X", "D")]),
]


@pytest.fixture()
def feed_root(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "feed"), {
        "feed_polls": POLLS, "company_bulk": BULK, "company_details": DETAILS,
        "filing_metadata": [filing(Ticker="FFF", AccessionNumber="000124000005")],
    })


def test_ingest_rules(spark, feed_root):
    rows = {r["AccessionNumber"]: r for r in filing_jobs.ingest_filings(spark, feed_root).collect()}
    assert sorted(rows) == ["000124000001", "000124000004", "000124000006"]
    a = rows["000124000001"]
    assert a["Ticker"] == "AAA" and a["FiledDate"] == D(2024, 5, 3)  # latest filedAt wins, local date
    assert (a["SIC"], a["Sector"], a["Industry"]) == ("0100", "Basic Materials", "Agriculture")  # last bulk entry wins
    d = rows["000124000004"]
    assert d["Ticker"] == " DDD" and d["CIK"] == "5" and d["SIC"] == "7372" and d["PrimaryExchange"] == "X"
    g = rows["000124000006"]
    assert g["SIC"] is None and g["CIK"] == "0000123" and g["PrimaryExchange"] == "NASDAQ"


def test_profiles(spark, feed_root):
    prof = {r["ticker"]: r for r in filing_jobs.resolve_companies(spark, feed_root).collect()}
    assert prof["AAA"]["source"] == "bulk"
    assert prof["FFF"]["source"] == "detail" and prof["FFF"]["sic"] == "6800" and prof["FFF"]["sector"] is None
    assert prof["GGG"]["source"] == "detail" and prof["GGG"]["sic"] is None and prof["GGG"]["cik"] == "0000777"
    assert prof["BBB"]["source"] == "none"
    unseen = {r[0] for r in filing_jobs.unseen_tickers(spark, feed_root).collect()}
    assert unseen == {"BBB", "CCC", " DDD", "EEE", "FFF", "GGG"}


def test_second_run_appends_nothing(spark, feed_root, tmp_path):
    target = str(tmp_path / "filing_metadata")
    read_table(spark, feed_root, "filing_metadata").write.parquet(target)
    first = filing_jobs.run_ingest_filings(spark, feed_root, target, manifest_path=str(tmp_path / "manifest"))
    second = filing_jobs.run_ingest_filings(spark, feed_root, target)
    assert first["appended"] == 3 and second["appended"] == 0
    assert spark.read.parquet(str(tmp_path / "manifest")).count() == 3


def test_recent_filter(spark, feed_root):
    got = filing_jobs.filter_recent_filings(spark, feed_root, as_of=dt.datetime(2024, 5, 3, 17), tickers=[" aaa ", ""])
    assert sorted(r["accession_number"] for r in got.collect()) == ["000124000001"] * 3


def test_feed_coverage(spark, feed_root):
    cov = {r["poll_id"]: r for r in filing_jobs.feed_coverage(spark, feed_root).collect()}
    assert (cov[1]["hits"], cov[1]["in_window"], cov[1]["amendments"], cov[1]["distinct_accessions"]) == (4, 3, 1, 3)
    assert (cov[2]["seen_before"], cov[2]["already_stored"], cov[4]["hits"]) == (1, 1, 0)


def _land_polls(spark, folder, polls):
    os.makedirs(folder, exist_ok=True)
    for p in polls:
        spark.createDataFrame([p], schemas.FEED_POLLS).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"poll={p[0]}"))


def test_stream_restart_neither_loses_nor_repeats(spark, feed_root, tmp_path):
    from ledgerlake.streaming import ingest_stream

    landing = str(tmp_path / "landing")
    work = str(tmp_path / "work")
    stored = read_table(spark, feed_root, "filing_metadata")
    bulk, details = read_table(spark, feed_root, "company_bulk"), read_table(spark, feed_root, "company_details")

    def run():
        q = ingest_stream.ingest_filings_stream(
            spark, landing, stored, f"{work}/rows", f"{work}/ckpt", bulk, details, max_files_per_trigger=1)
        q.awaitTermination()

    _land_polls(spark, landing, POLLS[:2])
    run()
    _land_polls(spark, landing, POLLS[2:])
    run()
    out = ingest_stream.read_stream_output(spark, f"{work}/rows")
    accs = [r[0] for r in out.select("AccessionNumber").collect()]
    assert sorted(accs) == ["000124000001", "000124000004", "000124000006"]
    # batch boundaries: AAA's accession first seen in poll 1, whose own tie rules pick the later hit
    assert out.where(F.col("AccessionNumber") == "000124000001").first()["FiledDate"] == D(2024, 5, 3)


def test_stream_query_matches_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    a = streams.ingest_filings_stream(spark, root)
    b = filing_jobs.ingest_filings(spark, root)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
