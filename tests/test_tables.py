"""Stored-table reads and writes, ratio-table checks and response parsing."""

import datetime as dt

import pytest

from ledgerlake import schemas
from ledgerlake.operators import filings, ratios
from ledgerlake.sources.tables import append_table, scan_stored_tables
from tests.tables import filing, price, write_tables

D = dt.date
T0 = dt.datetime(2024, 5, 1)


def ratio_row(ticker="A", acc="1", end=D(2024, 3, 31), created=T0, source="gcs", **vals):
    r = [vals.get(n) for n in schemas.ALL_RATIOS]
    return (ticker, acc, end, None, *r, vals.get("shares_outstanding"), source, created)


def test_validate_ratio_table(spark):
    rows = [
        ratio_row(roe=1.0), ratio_row(ticker=" ", roe=1.0), ratio_row(acc=None, roe=1.0),
        ratio_row(end=None, roe=1.0), ratio_row(created=None, roe=1.0), ratio_row(eps=float("nan")),
        ratio_row(source="gcs2", roe=1.0), ratio_row(), ratio_row(shares_outstanding=float("inf"), roe=1.0),
    ]
    df = spark.createDataFrame(rows, schemas.nullable(schemas.FINANCIAL_RATIOS))
    got = [r["reason"] for r in ratios.validate_ratio_table(df).collect()]
    assert sorted(got) == sorted(["missing_ticker", "missing_accession", "missing_report_end_date", "missing_created_at",
                                  "non_finite", "bad_data_source", "all_null", "non_finite"])
    assert ratios.drop_empty_ratios(df).count() == 7


def test_parse_ratio_responses(spark):
    rows = [
        ("A", "1", T0, '{"roe": 0.5, "eps": "1.25", "fcf_yield": "NaN", "x": 1, "debt_to_equity": null}'),
        ("A", "2", T0, "[]"), ("A", "3", T0, ""), ("A", "4", T0, '{"roe": 1'),
        ("A", "5", T0, '```json\n{"roe": 2}\n```'), ("A", "6", T0, '{"roe": 3} extra'),
    ]
    df = spark.createDataFrame(rows, "ticker string, accession_number string, requested_at timestamp, response string")
    got = {r["accession_number"]: r for r in ratios.parse_ratio_responses(df).collect()}
    assert (got["1"]["roe"], got["1"]["eps"], got["1"]["fcf_yield"], got["1"]["debt_to_equity"]) == (0.5, 1.25, None, None)
    for k in "23456":
        assert all(got[k][n] is None for n in schemas.STATEMENT_RATIOS)


def test_append_refuses_a_target_without_expected_columns(spark, tmp_path):
    target = str(tmp_path / "ratios")
    spark.createDataFrame([("A", "1")], "ticker string, accession_number string").write.parquet(target)
    rows = spark.createDataFrame([ratio_row(roe=1.0)], schemas.nullable(schemas.FINANCIAL_RATIOS))
    with pytest.raises(ValueError, match="lacks expected columns"):
        append_table(spark, rows, target, schemas.FINANCIAL_RATIOS, schemas.RATIO_REQUIRED)
    with pytest.raises(ValueError, match="missing columns"):
        append_table(spark, rows.drop("roe"), str(tmp_path / "other"), schemas.FINANCIAL_RATIOS)


def test_scan_pushes_filters(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "t"), {"price_data": [
        price("K", D(2024, 1, 1), 1.0), price("K", dt.datetime(2024, 1, 2, 23, 0), 2.0), price("J", D(2024, 1, 2), 3.0)]})
    df = scan_stored_tables(spark, root, "price_data", ["date", "adj_close"], "K", D(2024, 1, 2), D(2024, 1, 2))
    assert [r["adj_close"] for r in df.collect()] == [2.0]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ticker)" in plan and "EqualTo(ticker,K)" in plan
    assert "ReadSchema: struct<ticker:string,date:timestamp,adj_close:double>" in plan


def test_validate_filings(spark):
    rows = [filing(Ticker="A", AccessionNumber="1", ReportEndDate=D(2024, 1, 1), FiledDate=D(2024, 2, 1)),
            filing(Ticker=" ", AccessionNumber="2", LinkToFilingDetails=None),
            filing(Ticker="É", AccessionNumber="3", LinkToFilingDetails="")]
    df = spark.createDataFrame(rows, schemas.nullable(schemas.FILING_METADATA))
    got = {(r["AccessionNumber"], r["stage"]): r["reject_reason"] for r in filings.validate_filings(df).collect()}
    assert got[("1", "download")] is None and got[("1", "ratios")] is None and got[("1", "extraction")] is None
    assert got[("2", "download")] == "Ticker" and got[("3", "download")] == "LinkToFilingDetails"
    assert got[("3", "ratios")] == "ReportEndDate" and got[("3", "extraction")] == "non_ascii"


def test_latest_filings_all_rows_are_ranked_in_order(spark):
    rows = [filing(Ticker=t, AccessionNumber=a, FiledDate=f) for t, a, f in [
        ("B", "1", D(2024, 1, 1)), ("A", "2", D(2024, 1, 1)), ("C", "3", None), ("A", "4", D(2024, 2, 1))]]
    df = spark.createDataFrame(rows, schemas.nullable(schemas.FILING_METADATA)).repartition(3)
    got = [(r["rank"], r["accession_number"]) for r in filings.latest_filings(df, 0).orderBy("rank").collect()]
    assert got == [(1, "4"), (2, "2"), (3, "1"), (4, "3")]
    assert [r["accession_number"] for r in filings.latest_filings(df, 2).orderBy("rank").collect()] == ["4", "2"]


def test_filing_latency_deadlines(spark):
    rows = [filing(Ticker="A", AccessionNumber="1", FormType="10-Q", ReportEndDate=D(2024, 3, 31), FiledDate=D(2024, 5, 15)),
            filing(Ticker="A", AccessionNumber="2", FormType="10-Q", ReportEndDate=D(2024, 3, 31), FiledDate=D(2024, 5, 16)),
            filing(Ticker="A", AccessionNumber="3", FormType="10-K", ReportEndDate=D(2023, 12, 31), FiledDate=D(2024, 3, 30)),
            filing(Ticker="A", AccessionNumber="4", FormType="10-K/A", ReportEndDate=D(2023, 12, 31), FiledDate=D(2024, 6, 1)),
            filing(Ticker="A", AccessionNumber="5", FormType="10-K", ReportEndDate=None, FiledDate=D(2024, 6, 1))]
    df = spark.createDataFrame(rows, schemas.nullable(schemas.FILING_METADATA))
    got = {r["accession_number"]: (r["latency_days"], r["late"]) for r in filings.filing_latency(filings.canonical_filings(df)).collect()}
    assert got == {"1": (45, False), "2": (46, True), "3": (90, False)}
