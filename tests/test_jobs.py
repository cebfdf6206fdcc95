"""Write paths of the jobs: statement files and a new filing snapshot, ratio rebuilds, price streams."""

import datetime as dt
import glob
import json
import os

from ledgerlake import schemas
from ledgerlake.plans import ratios as ratio_jobs
from ledgerlake.plans import statements as statement_jobs
from ledgerlake.plans import streams
from ledgerlake.sources.tables import read_table
from tests.tables import filing, write_tables

D = dt.date

# A made-up XBRL document for the test.
DOC = {
    "CoverPage": {"DocumentPeriodEndDate": "2024-03-31", "EntityCommonStockSharesOutstanding": "100"},
    "StatementsOfIncome": {"NetIncomeLoss": [{"period": {"endDate": "2024-03-31"}, "value": "80"}]},
    "BalanceSheets": {"Liabilities": [{"value": "600"}], "StockholdersEquity": [{"value": "400"}]},
}


def test_run_extract_statements(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "t"), {
        "filing_metadata": [
            filing(Ticker="AAA", AccessionNumber="01", FormType="10-K", FiledDate=D(2024, 5, 1)),
            filing(Ticker="BBB", AccessionNumber="2", FormType="10-Q"),  # no document: fails
            filing(Ticker="CCC", AccessionNumber="3", FormType="10-Q"),  # already extracted: skipped
        ],
        "xbrl_docs": [("0-1", "AAA", dt.datetime(2024, 5, 2), json.dumps(DOC))],
        "statement_files": [("s3://s/income/CCC_3.csv", 4, dt.datetime(2024, 5, 2), "a\n1\n")],
    })
    out = str(tmp_path / "out")
    summary = statement_jobs.run_extract_statements(spark, root, out)
    assert (summary["checked"], summary["processed"], summary["skipped"], summary["failed"]) == (3, 1, 1, 1)
    assert summary["status"] == "completed_with_errors"
    written = sorted(os.path.relpath(p, f"{out}/statements") for p in glob.glob(f"{out}/statements/*/*.csv"))
    assert written == ["balance/AAA_01.csv", "cashflow/AAA_01.csv", "income/AAA_01.csv"]
    lines = open(f"{out}/statements/balance/AAA_01.csv").read().splitlines()
    header, values = lines[0].split(","), lines[1].split(",")
    row = dict(zip(header, values))
    assert (row["liabilities"], row["stockholdersequity"], row["shares_outstanding"], row["ticker"]) == (
        "600.0", "400.0", "100.0", "AAA")
    snap = spark.read.parquet(summary["filing_snapshot"])
    a = snap.where("AccessionNumber = '01'").first()
    assert a["BalanceSheetURI"].endswith("statements/balance/AAA_01.csv")
    assert snap.where("AccessionNumber = '3'").first()["IncomeStatementURI"] == "s3://s/income/CCC_3.csv"
    assert snap.count() == 3
    # the stored table itself is untouched
    assert read_table(spark, root, "filing_metadata").where("BalanceSheetURI is not null").count() == 0


def test_run_recompute_writes_a_new_snapshot(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "t"), {
        "filing_metadata": [filing(Ticker="AAA", AccessionNumber="1", ReportEndDate=D(2024, 3, 31), FiledDate=D(2024, 5, 2))],
        "price_data": [("AAA", dt.datetime(2024, 3, 13), None, None, None, 20.0, None),
                       ("AAA", dt.datetime(2024, 4, 12), None, None, None, 22.0, None)],
        "financial_ratios": [("OLD", "9", D(2020, 1, 1), None) + (1.0,) * 11 + (None, "gcs", dt.datetime(2021, 1, 1))],
    })
    first = ratio_jobs.run_recompute_all_ratios(spark, root, str(tmp_path / "ratios"))
    second = ratio_jobs.run_recompute_all_ratios(spark, root, str(tmp_path / "ratios"))
    assert first != second and os.path.isdir(first) and os.path.isdir(second)
    rows = spark.read.parquet(second).collect()
    assert [(r["accession_number"], r["data_source"]) for r in rows] == [("1", "none")]
    assert abs(rows[0]["price_trend_ratio"] - 1.1) < 1e-12
    assert spark.read.parquet(second).schema == schemas.FINANCIAL_RATIOS or \
        [f.name for f in spark.read.parquet(second).schema.fields] == [f.name for f in schemas.FINANCIAL_RATIOS.fields]


def test_price_stream_restart(spark, tmp_path):
    from ledgerlake.operators import prices
    from ledgerlake.streaming import price_stream

    root = write_tables(spark, str(tmp_path / "t"), {
        "filing_metadata": [filing(Ticker="A", AccessionNumber="1")],
        "price_data": [("A", dt.datetime(2025, 12, 30), None, None, None, 1.0, None)],
    })
    bars = [("A", dt.datetime(2026, 1, 2), d, "1", "1", "1", c, "5", "0", "0")
            for d, c in [("2025-12-30", "9"), ("2025-12-31", "2"), ("2026-01-02", "3"), ("2026-01-02", "3"), ("2026-01-05", "4")]]
    landing = str(tmp_path / "landing")
    universe = spark.createDataFrame([("A",)], "ticker string")
    windows = prices.price_fetch_windows(universe, prices.price_high_water(read_table(spark, root, "price_data")), D(2026, 1, 2))
    work = str(tmp_path / "work")

    def land(i, rows):
        spark.createDataFrame(rows, schemas.PRICE_BARS).coalesce(1).write.parquet(f"{landing}/part={i}")

    def run():
        q = price_stream.load_prices_stream(spark, landing, windows, f"{work}/rows", f"{work}/ckpt", max_files_per_trigger=1)
        q.awaitTermination()

    land(0, bars[:2])
    run()
    land(1, bars[2:])
    run()
    got = sorted((r["date"], r["adj_close"]) for r in price_stream.read_stream_output(spark, f"{work}/rows").collect())
    assert got == [(dt.datetime(2025, 12, 31), 2.0), (dt.datetime(2026, 1, 2), 3.0), (dt.datetime(2026, 1, 2), 3.0)]


def test_price_stream_query_matches_batch(spark, data_dir):
    from ledgerlake.plans import prices as price_jobs

    root = os.path.join(data_dir, "sf0.01")
    a = streams.load_prices_stream(spark, root)
    b = price_jobs.load_prices(spark, root)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_read_tables_stored_as_folders(spark, data_dir, tmp_path):
    from ledgerlake.plans import filings as filing_jobs

    src = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path / "folders")
    for name in ("feed_polls", "filing_metadata", "company_bulk", "company_details"):
        read_table(spark, src, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    a = streams.ingest_filings_stream(spark, root)
    b = filing_jobs.ingest_filings(spark, src)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
