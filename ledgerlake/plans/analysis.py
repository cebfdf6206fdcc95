"""Analysis jobs: tables for the prediction model, and checks of what language models answered."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import features, prices, reports
from ledgerlake.operators.filings import dedupe_filing_metadata
from ledgerlake.operators.ratios import CONCEPT_ALIASES, input_columns
from ledgerlake.plans.documents import news_event_timeline
from ledgerlake.plans.ratios import recompute_all_ratios, statement_inputs
from ledgerlake.sources.tables import conform, read_table
from ledgerlake.sources.versions import open_store, replace_rows


def filing_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored filing with its ratios, report sentiment and news sentiment."""
    return features.filing_features(*(read_table(spark, root, t) for t in ("filing_metadata", "financial_ratios", "report_files")))


def build_training_set(spark: SparkSession, root: str, test_from: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Labelled rows for a model of 90-day price movements, split at ``test_from``, with nothing that was not known at the time."""
    return features.training_set(*(read_table(spark, root, t) for t in ("financial_ratios", "report_files", "price_data")), test_from)


def audit_ratio_responses(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Ratios answered by a language model against those computed from the statements, up to a relative ``tolerance``."""
    return features.audit_ratio_responses(read_table(spark, root, "ratio_responses"), recompute_all_ratios(spark, root), tolerance)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Price directions forecast in news reports against what prices then did."""
    return features.forecast_backtest(read_table(spark, root, "report_files"), read_table(spark, root, "price_data"))


def derive_ratio_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Ratio inputs that follow from a filing's other totals, each with the identity used."""
    filings, merged, has_files = statement_inputs(spark, root)
    dated = filings.where("ReportEndDate is not null").select(F.col("AccessionNumber").alias("accession_number"), F.col("Ticker").alias("ticker"))
    return features.derive_ratio_inputs(dated.join(has_files, "accession_number", "left_semi"), merged, CONCEPT_ALIASES)


def restate_prices(spark: SparkSession, root: str) -> DataFrame:
    """The stored price history on the quote vendor's current adjustment, one row per ticker and day."""
    return prices.restate_prices(read_table(spark, root, "price_data"), read_table(spark, root, "price_bars"))


def run_restate_prices(spark: SparkSession, root: str, store: str | None = None) -> int:
    """Replace the price table of ``store`` (by default of ``root`` itself) by the restated series; returns its rows.

    Readers see the old or the new version, never a mix.
    """
    open_store(spark, root, store or root, list(schemas.TABLES))
    rows = restate_prices(spark, store or root).withColumn("date", F.to_utc_timestamp(F.col("day").cast("timestamp_ntz"), "UTC"))
    return replace_rows(spark, store or root, "price_data", conform(rows, schemas.PRICE_DATA), f"restate-{uuid.uuid4().hex}")


def daily_valuations(spark: SparkSession, root: str) -> DataFrame:
    """Market value and yields of each company on every trading day, from the newest figures filed by then."""
    filings, merged, has_files = statement_inputs(spark, root)
    dates = dedupe_filing_metadata(read_table(spark, root, "filing_metadata")).select(
        F.col("AccessionNumber").alias("accession_number"), F.col("ReportEndDate").alias("report_end_date"), F.col("FiledDate").alias("filed_date"))
    named = filings.where("ReportEndDate is not null").select(F.col("AccessionNumber").alias("accession_number"), F.col("Ticker").alias("ticker"))
    known = named.join(has_files, "accession_number", "left_semi").join(dates, "accession_number").join(
        input_columns(merged, CONCEPT_ALIASES), "accession_number", "left")
    return prices.daily_valuations(read_table(spark, root, "price_data"), known)


def explain_price_moves(spark: SparkSession, root: str, window: int = 60, threshold: float = 3, days: int = 3) -> DataFrame:
    """Unusual daily price moves with the filing and the news events just before them."""
    return prices.explain_moves(
        prices.unusual_moves(read_table(spark, root, "price_data"), window, threshold),
        dedupe_filing_metadata(read_table(spark, root, "filing_metadata")), news_event_timeline(spark, root), days)


# What the analysis bot is asked most.
QUESTIONS = ["finance chief departs", "margin squeeze despite revenue momentum", "new supply contract and plant expansion"]


def search_reports(spark: SparkSession, root: str, questions: list[str] = QUESTIONS, k: int = 10) -> DataFrame:
    """The stored filing and news reports that match each question best."""
    return reports.search_reports(read_table(spark, root, "report_files"), questions, k)
