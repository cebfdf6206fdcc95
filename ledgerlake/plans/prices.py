"""Price jobs: normalization, daily series, high-water marks, fetch windows, loading, as-of prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import asof, filings, prices
from ledgerlake.sources.tables import append_table, read_or_empty, read_table, scan_stored_tables as _scan

DEFAULT_AS_OF = dt.date(2026, 1, 2)


def normalize_prices(spark: SparkSession, root: str) -> DataFrame:
    """Landed vendor bars in the stored price schema."""
    return prices.normalize_prices(read_table(spark, root, "price_bars"))


def daily_price_series(spark: SparkSession, root: str) -> DataFrame:
    """Stored prices reduced to one row per ticker and UTC day."""
    return prices.daily_price_series(read_table(spark, root, "price_data"))


def price_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored price day per ticker."""
    return prices.price_high_water(read_table(spark, root, "price_data"))


def price_fetch_windows(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per stored-filing ticker, the window of days still to fetch."""
    universe = filings.ticker_universe(read_table(spark, root, "filing_metadata"))
    marks = prices.price_high_water(read_table(spark, root, "price_data"))
    return prices.price_fetch_windows(universe, marks, as_of)


def incremental_prices(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Landed bars inside their ticker's fetch window."""
    bars = prices.normalize_prices(read_table(spark, root, "price_bars"))
    return prices.incremental_prices(bars, price_fetch_windows(spark, root, as_of))


def load_prices(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The rows a price load appends: landed bars newer than each ticker's stored history."""
    return incremental_prices(spark, root, as_of)


def run_load_prices(spark: SparkSession, root: str, target: str, as_of: dt.date = DEFAULT_AS_OF) -> dict:
    """Append new bars to the price table at ``target`` and return the run's counters.

    ``target`` is the stored price table the windows are computed from; a second run with
    the same ``as_of`` appends nothing because the high-water marks have moved.
    """
    universe = filings.ticker_universe(read_table(spark, root, "filing_metadata"))
    stored = read_or_empty(spark, target, schemas.PRICE_DATA)
    windows = prices.price_fetch_windows(universe, prices.price_high_water(stored), as_of)
    bars = prices.normalize_prices(read_table(spark, root, "price_bars"))
    rows = prices.incremental_prices(bars, windows)
    counts = rows.groupBy().agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ticker").alias("tickers")).first()
    append_table(spark, rows, target, schemas.PRICE_DATA)
    n_windows = windows.count()
    return {
        "rows_appended": int(counts["rows"]),
        "tickers_loaded": int(counts["tickers"]),
        "tickers_skipped": int(universe.count() - counts["tickers"]),
        "tickers_with_window": int(n_windows),
    }


def scan_stored_tables(spark: SparkSession, root: str, table: str = "price_data", columns: list[str] | None = None,
                       ticker: str | None = "KRV.B", start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """A filtered, projected read of a stored table (default: one ticker's prices)."""
    return _scan(spark, root, table, columns, ticker, start, end)


def price_restatement_check(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-days whose stored closes disagree."""
    return prices.price_restatement_check(read_table(spark, root, "price_data"))


def distinct_price_tickers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct priced tickers and priced rows per month."""
    return prices.distinct_price_tickers_by_month(read_table(spark, root, "price_data"))


def price_gap_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per ticker: stored span, missing weekdays inside it and staleness at ``as_of``."""
    return prices.price_gap_report(read_table(spark, root, "price_data"), as_of)


def asof_price(spark: SparkSession, root: str) -> DataFrame:
    """Each filing's latest close on or up to seven days before its report end date."""
    f = filings.canonical_filings(read_table(spark, root, "filing_metadata"))
    return asof.asof_price(f, read_table(spark, root, "price_data"))


def price_trend_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Close 20 days before filing over close 50 days before filing, per filing."""
    f = filings.canonical_filings(read_table(spark, root, "filing_metadata"))
    return asof.price_trend_ratio(f, read_table(spark, root, "price_data"))
