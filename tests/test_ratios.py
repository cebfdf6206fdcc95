"""Ratios on hand-computed inputs: the worked example and the edge cases of each formula."""

import datetime as dt
import math
import os

import pytest

from ledgerlake.plans import prices as price_jobs
from ledgerlake.plans import ratios as ratio_jobs
from ledgerlake.plans import statements as statement_jobs
from tests.tables import csv_file, filing, price, write_tables

D = dt.date

# Worked example: ticker AAA, report end 2024-03-31, filed 2024-05-02, prior filing 2023-12-31.
CURRENT = {
    "income": (["revenuefromcontractwithcustomerexcludingassessedtax", "costofrevenue", "operatingincomeloss",
                "netincomeloss", "ticker", "accession_number", "period_end_date", "filing_date", "shares_outstanding"],
               ["1000", "600", "150", "80", "AAA", "A2", "2024-03-31", "2024-05-02", ""]),
    "balance": (["liabilities", "stockholdersequity", "assetscurrent", "liabilitiescurrent", "inventorynet",
                 "debtcurrent", "longtermdebtnoncurrent",
                 "ticker", "accession_number", "period_end_date", "filing_date", "shares_outstanding"],
                ["600", "400", "500", "250", "100", "200", "300", "AAA", "A2", "2024-03-31", "2024-05-02", "100"]),
    "cashflow": (["netcashprovidedbyusedinoperatingactivities", "paymentstoacquireotherproductiveassets",
                  "ticker", "accession_number", "period_end_date", "filing_date", "shares_outstanding"],
                 ["300", "100", "AAA", "A2", "2024-03-31", "2024-05-02", "nan"]),
}
PRIOR = {
    "income": (["revenuefromcontractwithcustomerexcludingassessedtax", "netincomeloss", "shares_outstanding"],
               ["800", "50", ""]),
    "balance": (["shares_outstanding"], ["100"]),
}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("worked"))
    files = [csv_file(k, "AAA", "A2", h, v) for k, (h, v) in CURRENT.items()]
    files += [csv_file(k, "AAA", "A1", h, v) for k, (h, v) in PRIOR.items()]
    return write_tables(spark, root, {
        "filing_metadata": [
            filing(Ticker="AAA", AccessionNumber="A2", ReportEndDate=D(2024, 3, 31), FiledDate=D(2024, 5, 2)),
            filing(Ticker="AAA", AccessionNumber="A1", ReportEndDate=D(2023, 12, 31), FiledDate=D(2024, 2, 10), FormType="10-K"),
            # prices but no statements: a price-only ratio row
            filing(Ticker="AAA", AccessionNumber="A3", ReportEndDate=D(2022, 12, 31), FiledDate=D(2024, 5, 2)),
            # neither statements nor prices: no row
            filing(Ticker="ZZZ", AccessionNumber="Z1", ReportEndDate=D(2024, 3, 31), FiledDate=D(2024, 5, 2)),
        ],
        "statement_files": files,
        "price_data": [
            price("AAA", D(2024, 3, 13), 20.0), price("AAA", D(2024, 3, 28), 20.0), price("AAA", D(2024, 4, 12), 22.0),
        ],
    })


EXPECTED = {
    "debt_to_equity": 1.5, "fcf_yield": 0.1, "current_ratio": 2.0, "roe": 0.2, "gross_margin": 0.4,
    "operating_margin": 0.15, "quick_ratio": 1.6, "eps": 0.8, "eps_change": 0.6, "revenue_growth": 0.25,
    "price_trend_ratio": 1.1,
}


def test_worked_example(spark, worked):
    rows = {r["accession_number"]: r for r in ratio_jobs.calculate_ratios(spark, worked).collect()}
    a2 = rows["A2"]
    for name, want in EXPECTED.items():
        assert a2[name] == pytest.approx(want), name
    assert a2["data_source"] == "gcs"
    assert a2["shares_outstanding"] == 100.0
    assert a2["report_end_date"] == D(2024, 3, 31) and a2["filed_date"] == D(2024, 5, 2)


def test_borrowings_basis(spark, worked):
    rows = {r["accession_number"]: r for r in ratio_jobs.recompute_all_ratios(spark, worked, debt_basis="borrowings").collect()}
    assert rows["A2"]["debt_to_equity"] == pytest.approx(1.25)


def test_price_only_and_empty_rows(spark, worked):
    rows = {r["accession_number"]: r for r in ratio_jobs.calculate_ratios(spark, worked).collect()}
    assert rows["A3"]["data_source"] == "none"
    assert rows["A3"]["price_trend_ratio"] == pytest.approx(1.1)
    assert all(rows["A3"][r] is None for r in EXPECTED if r != "price_trend_ratio")
    assert "Z1" not in rows


def test_each_ratio_query_matches(spark, worked):
    for name, want in EXPECTED.items():
        if name == "price_trend_ratio":
            got = {r[0]: r[2] for r in price_jobs.price_trend_ratio(spark, worked).select(
                "accession_number", "ticker", name).collect()}
        else:
            got = {r[0]: r[2] for r in getattr(ratio_jobs, name)(spark, worked).collect()}
        assert got["A2"] == pytest.approx(want), name


def test_resolved_inputs(spark, worked):
    r = {x["accession_number"]: x for x in ratio_jobs.resolve_concepts(spark, worked).collect()}["A2"]
    assert (r["revenue"], r["prior_revenue"], r["price"], r["shares"], r["prior_shares"]) == (1000, 800, 20, 100, 100)
    assert r["total_liabilities"] == 600 and r["equity"] == 400


def test_null_overwrites_reproduces_missing_share_count(spark, worked):
    merged = statement_jobs.merge_statements(spark, worked, null_overwrites=True)
    names = {r["name"] for r in merged.where("accession_number = 'A2'").collect()}
    assert "shares_outstanding" not in names
    default = statement_jobs.merge_statements(spark, worked)
    assert {r["name"]: r["value"] for r in default.where("accession_number = 'A2'").collect()}["shares_outstanding"] == 100


def test_recompute_keeps_all_rows_and_stored_rows_skip(spark, worked, tmp_path):
    full = ratio_jobs.recompute_all_ratios(spark, worked)
    assert sorted(r[0] for r in full.select("accession_number").collect()) == ["A1", "A2", "A3"]
    target = str(tmp_path / "financial_ratios")
    first = ratio_jobs.run_calculate_ratios(spark, worked, target)
    assert first["processed"] == 3
    again = ratio_jobs.run_calculate_ratios(spark, worked, target, created_at=dt.datetime(2026, 2, 1))
    assert again["pending"] == 1 and again["processed"] == 0  # only the all-null filing stays pending
    stored = spark.read.parquet(target)
    assert stored.count() == 3
    for r in stored.collect():
        for name in EXPECTED:
            assert r[name] is None or math.isfinite(r[name])


@pytest.fixture()
def edge(spark, tmp_path):
    root = str(tmp_path / "edge")
    h = ["netincomeloss", "revenuefromcontractwithcustomerexcludingassessedtax", "assetscurrent", "liabilitiescurrent",
         "stockholdersequity", "liabilities", "netcashprovidedbyusedinoperatingactivities",
         "paymentstoacquireotherproductiveassets", "shares_outstanding"]
    files = [
        # prior EPS -1 (net income -100 on 100 shares), current EPS 1; zero revenue; missing inventory
        csv_file("balance", "BBB", "B1", h, ["-100", "500", "10", "5", "0", "7", "1", "1", "100"]),
        csv_file("balance", "BBB", "B2", h, ["100", "0", "10", "0", "50", "n/a", "5", "1", "100"]),
        # negative price gives a non-positive market value: no fcf yield
        csv_file("balance", "CCC", "C1", h, ["1", "1", "1", "1", "1", "1", "1", "1", "100"]),
    ]
    return write_tables(spark, root, {
        "filing_metadata": [
            filing(Ticker="BBB", AccessionNumber="B1", ReportEndDate=D(2024, 3, 31), FiledDate=D(2024, 5, 1)),
            filing(Ticker="BBB", AccessionNumber="B2", ReportEndDate=D(2024, 6, 30), FiledDate=D(2024, 8, 1)),
            filing(Ticker="CCC", AccessionNumber="C1", ReportEndDate=D(2024, 6, 30), FiledDate=D(2024, 8, 1)),
        ],
        "statement_files": files,
        "price_data": [price("CCC", D(2024, 6, 30), -3.0), price("BBB", D(2024, 6, 30), 10.0)],
    })


def test_edge_cases(spark, edge):
    rows = {r["accession_number"]: r for r in ratio_jobs.recompute_all_ratios(spark, edge).collect()}
    b2 = rows["B2"]
    assert b2["eps_change"] == pytest.approx(-2.0)
    assert b2["gross_margin"] is None and b2["operating_margin"] is None  # zero revenue
    assert b2["current_ratio"] is None  # zero current liabilities
    assert b2["quick_ratio"] is None  # inventory missing, never read as 0
    assert b2["debt_to_equity"] is None  # liabilities 'n/a'
    assert b2["revenue_growth"] == pytest.approx(-1.0)
    assert b2["fcf_yield"] == pytest.approx(4 / 1000)
    assert rows["C1"]["fcf_yield"] is None
    assert rows["B1"]["eps_change"] is None and rows["B1"]["revenue_growth"] is None


def test_ratio_plan_stays_in_the_jvm(spark, data_dir):
    df = ratio_jobs.calculate_ratios(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert word not in plan
