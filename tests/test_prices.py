"""As-of prices, prior filings, fetch windows and price loading on small built tables."""

import datetime as dt
import os

from ledgerlake.operators import asof, prior, prices
from ledgerlake.plans import prices as price_jobs
from ledgerlake.sources.tables import read_table
from tests.tables import filing, price, write_tables

D = dt.date


def test_asof_edges(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "t"), {
        "filing_metadata": [
            filing(Ticker="A", AccessionNumber="1", ReportEndDate=D(2024, 3, 31)),  # price 7 days before
            filing(Ticker="B", AccessionNumber="2", ReportEndDate=D(2024, 3, 31)),  # price 8 days before
            filing(Ticker="C", AccessionNumber="3", ReportEndDate=D(2024, 3, 31)),  # price 1 day after
            filing(Ticker="D", AccessionNumber="4", ReportEndDate=D(2024, 3, 31)),  # latest row has null close
            filing(Ticker="E", AccessionNumber="5", ReportEndDate=D(2024, 3, 31)),  # same day: later load wins
            filing(Ticker="F", AccessionNumber="6", ReportEndDate=None),
        ],
        "price_data": [
            price("A", D(2024, 3, 24), 7.0), price("B", D(2024, 3, 23), 8.0), price("C", D(2024, 4, 1), 1.0),
            price("D", D(2024, 3, 28), 5.0), price("D", D(2024, 3, 29), None),
            price("E", D(2024, 3, 29), 2.0, hour=4), price("E", D(2024, 3, 29), 3.0, hour=0),
            price("E", D(2024, 3, 30), 9.0, hour=23), price("E", dt.datetime(2024, 3, 31, 23, 59), 4.0),
        ],
    })
    got = {r["ticker"]: (r["price_date"], r["price"]) for r in price_jobs.asof_price(spark, root).collect()}
    assert got["A"] == (D(2024, 3, 24), 7.0)
    assert got["B"] == (None, None)
    assert got["C"] == (None, None)
    assert got["D"] == (D(2024, 3, 29), None)
    assert got["E"] == (D(2024, 3, 31), 4.0)
    assert "F" not in got


def test_asof_never_looks_ahead(spark, data_dir):
    df = price_jobs.asof_price(spark, os.path.join(data_dir, "sf0.01"))
    assert df.where("price_date > probe_date or price_date < date_sub(probe_date, 7)").count() == 0


def test_prior_filing_ties(spark):
    rows = [
        filing(Ticker="A", AccessionNumber="1", ReportEndDate=D(2024, 3, 31)),
        filing(Ticker="A", AccessionNumber="2", ReportEndDate=D(2024, 3, 31)),
        filing(Ticker="A", AccessionNumber="3", ReportEndDate=D(2024, 6, 30)),
        filing(Ticker="a", AccessionNumber="4", ReportEndDate=D(2024, 9, 30)),
    ]
    from ledgerlake.schemas import FILING_METADATA, nullable

    df = spark.createDataFrame(rows, nullable(FILING_METADATA))
    got = {r["accession_number"]: r["prior_accession_number"] for r in prior.prior_filing(df).collect()}
    assert got == {"1": None, "2": None, "3": "2", "4": None}


def test_windows_and_second_load(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "t"), {
        "filing_metadata": [filing(Ticker=t, AccessionNumber=t) for t in ("A", "B", "C")],
        "price_data": [price("A", D(2024, 5, 1), 1.0), price("B", D(2024, 5, 2), 1.0)],
        "price_bars": [
            ("A", dt.datetime(2024, 5, 3), "2024-05-02", "1", "2", "0.5", "1.5", "100", "0", "0"),
            ("A", dt.datetime(2024, 5, 3), "2024-05-01 00:00:00-04:00", "1", "2", "0.5", "NaN", "x", "0", "0"),
            ("A", dt.datetime(2024, 5, 3), "", "1", "2", "0.5", "1.5", "100", "0", "0"),
            ("B", dt.datetime(2024, 5, 3), "2024-05-02", "1", "2", "0.5", "1.5", "100", "0", "0"),
            ("C", dt.datetime(2024, 5, 3), "2024-05-02", "inf", "2", "0.5", "1.5", "1.5", "0", "0"),
            ("Z", dt.datetime(2024, 5, 3), "2024-05-02", "1", "2", "0.5", "1.5", "100", "0", "0"),
        ],
    })
    w = {r["ticker"]: (r["start_date"], r["end_date"])
         for r in price_jobs.price_fetch_windows(spark, root, as_of=D(2024, 5, 2)).collect()}
    assert w == {"A": (D(2024, 5, 2), D(2024, 5, 3)), "C": (D(2024, 5, 2) - dt.timedelta(days=3652), D(2024, 5, 3))}
    rows = price_jobs.load_prices(spark, root, as_of=D(2024, 5, 2)).collect()
    assert sorted((r["ticker"], r["date"], r["adj_close"], r["open"], r["volume"]) for r in rows) == [
        ("A", dt.datetime(2024, 5, 2), 1.5, 1.0, 100),
        ("C", dt.datetime(2024, 5, 2), 1.5, None, None),
    ]
    target = str(tmp_path / "price_data")
    read_table(spark, root, "price_data").write.parquet(target)
    first = price_jobs.run_load_prices(spark, root, target, as_of=D(2024, 5, 2))
    second = price_jobs.run_load_prices(spark, root, target, as_of=D(2024, 5, 2))
    assert first["rows_appended"] == 2 and second["rows_appended"] == 0


def test_daily_series_collapses_restated_loads(spark):
    from ledgerlake.schemas import PRICE_DATA

    df = spark.createDataFrame([
        price("K", D(2024, 1, 2), 10.0, volume=1), price("K", D(2024, 1, 2), 25.0, volume=2),
        price("K", D(2024, 1, 2), 25.0, volume=3), price("K", dt.datetime(2024, 1, 2, 5), None),
    ], PRICE_DATA)
    r = prices.daily_price_series(df).first()
    assert (r["adj_close"], r["loads"], r["day"]) == (None, 4, D(2024, 1, 2))
    r = prices.price_restatement_check(df).first()
    assert (r["n_rows"], r["n_values"], r["spread"]) == (3, 2, 2.5)


def test_asof_plan_is_an_equi_join(spark, data_dir):
    df = price_jobs.price_trend_ratio(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert asof.DEFAULT_TOLERANCE_DAYS == 7


def test_asof_is_the_same_under_any_join(spark, data_dir):
    from pyspark.sql import functions as F

    from ledgerlake.operators.filings import canonical_filings

    root = os.path.join(data_dir, "sf0.01")
    f = canonical_filings(read_table(spark, root, "filing_metadata")).select(
        F.col("AccessionNumber").alias("accession_number"), F.col("Ticker").alias("ticker"), "ReportEndDate", "FiledDate")
    probes = {"r": F.col("ReportEndDate"), "p50": F.date_sub("FiledDate", 50)}
    priced = asof.attach_asof_prices(f, read_table(spark, root, "price_data"), probes, ["accession_number"])
    usual = sorted(map(tuple, priced.collect()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(tuple, priced.select("*").collect()), key=str) == usual
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
