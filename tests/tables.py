"""Small tables built by the tests, written as Parquet under a temporary root folder."""

from __future__ import annotations

import datetime as dt
import os

from ledgerlake import schemas

FILING_DEFAULTS = dict(
    Ticker=None, ReportEndDate=None, FiledDate=None, FormType="10-Q", AccessionNumber=None,
    LinkToFilingDetails="https://example.test/f", SIC=None, Sector=None, Industry=None, CompanyName=None,
    CIK=None, PrimaryExchange=None, IncomeStatementURI=None, BalanceSheetURI=None, CashFlowURI=None,
)


def filing(**kw):
    row = dict(FILING_DEFAULTS)
    row.update(kw)
    return tuple(row[c] for c in schemas.FILING_COLUMNS)


def price(ticker, day, close, hour=0, **kw):
    d = day if isinstance(day, dt.datetime) else dt.datetime(day.year, day.month, day.day, hour)
    return (ticker, d, kw.get("open"), kw.get("high"), kw.get("low"), close, kw.get("volume"))


def write_tables(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table with its declared schema; every other known table is written empty."""
    os.makedirs(root, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schemas.nullable(schema)).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def csv_file(folder: str, ticker: str, accession: str, header: list[str], values: list[str], written=None):
    body = ",".join(header) + "\n" + ",".join(values) + "\n"
    path = f"s3://bucket/{folder}/{ticker}_{accession}.csv"
    return (path, len(body), written or dt.datetime(2024, 5, 3), body)
