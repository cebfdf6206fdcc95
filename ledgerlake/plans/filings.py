"""Filing jobs: feed scans, filters, normalization, validation, company profiles and ingestion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.keys import clean_accession, strip_non_ascii
from ledgerlake.functions.sic import normalize_sic as _normalize_sic
from ledgerlake.operators import companies, filings, ingest
from ledgerlake.sources import feed
from ledgerlake.sources.artifacts import artifact_path
from ledgerlake.sources.tables import append_table, read_or_empty, read_table

DEFAULT_AS_OF = dt.datetime(2025, 6, 30, 21, 0, 0, tzinfo=dt.timezone.utc)


def _hits(spark, root):
    return feed.scan_filing_feed(read_table(spark, root, "feed_polls"))


def _meta(spark, root):
    return read_table(spark, root, "filing_metadata")


def scan_filing_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per hit of every landed poll, as landed."""
    return _hits(spark, root).drop("lookback_hours")


def scan_company_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Bulk and detail company lookups, one row per ticker and source."""
    return feed.scan_company_lookups(read_table(spark, root, "company_bulk"), read_table(spark, root, "company_details"))


def filter_recent_filings(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, hours: int = 24,
                          forms: list[str] | None = None, tickers: list[str] | None = None) -> DataFrame:
    """Feed hits of the wanted forms filed in the lookback window before ``as_of`` (UTC)."""
    return filings.filter_recent_filings(_hits(spark, root), as_of, hours, forms, tickers)


def filter_form_types(spark: SparkSession, root: str, forms: str | None = None) -> DataFrame:
    """Stored filings of the listed form types (default 10-K and 10-Q)."""
    return filings.filter_form_types(_meta(spark, root), forms)


def normalize_filings(spark: SparkSession, root: str) -> DataFrame:
    """Every feed hit as a 15-column filing row, before enrichment."""
    return filings.normalize_filings(_hits(spark, root))


def validate_filings(spark: SparkSession, root: str) -> DataFrame:
    """Every stored filing per stage with its first missing required field."""
    return filings.validate_filings(_meta(spark, root))


def dedupe_filing_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One stored row per accession number."""
    return filings.dedupe_filing_metadata(_meta(spark, root))


def latest_filings(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The newest n stored filings, ranked."""
    return filings.latest_filings(_meta(spark, root), n)


def news_windows(spark: SparkSession, root: str) -> DataFrame:
    """The 30-day news window before each filing."""
    return filings.news_windows(_meta(spark, root))


def ticker_universe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored tickers."""
    return filings.ticker_universe(_meta(spark, root))


def duplicate_accessions(spark: SparkSession, root: str) -> DataFrame:
    """Accessions stored more than once."""
    return filings.duplicate_accessions(_meta(spark, root))


def filing_latency(spark: SparkSession, root: str) -> DataFrame:
    """Days from report end to filing per 10-K/10-Q filing, with the form's deadline and a late flag."""
    return filings.filing_latency(filings.canonical_filings(_meta(spark, root)))


def new_filings(spark: SparkSession, root: str) -> DataFrame:
    """Feed hits not yet stored."""
    return filings.new_filings(_hits(spark, root), _meta(spark, root))


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    """XBRL document keys: accession without hyphens, ticker upper-cased, ASCII only."""
    d = read_table(spark, root, "xbrl_docs")
    return d.select(
        strip_non_ascii(F.upper("ticker")).alias("ticker"),
        strip_non_ascii(clean_accession(F.col("accession_number"))).alias("accession_number"),
        "fetched_at",
    )


def normalize_sic(spark: SparkSession, root: str) -> DataFrame:
    """Raw bulk SIC text to a four-digit code."""
    b = read_table(spark, root, "company_bulk")
    return b.select("entry_key", "sic", _normalize_sic(F.col("sic")).alias("code"))


def classify_sic(spark: SparkSession, root: str, precedence: str = "range") -> DataFrame:
    """Sector and industry of each bulk entry's normalized SIC code."""
    b = read_table(spark, root, "company_bulk").select("entry_key", _normalize_sic(F.col("sic")).alias("code"))
    return companies.classify_sic(b, "code", precedence)


def resolve_companies(spark: SparkSession, root: str) -> DataFrame:
    """A company profile for every feed ticker."""
    return companies.resolve_companies(
        _hits(spark, root), read_table(spark, root, "company_bulk"), read_table(spark, root, "company_details"))


def unseen_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Feed tickers the bulk lookup does not resolve."""
    return companies.unseen_tickers(_hits(spark, root), read_table(spark, root, "company_bulk"))


def enrich_filings(spark: SparkSession, root: str) -> DataFrame:
    """Normalized feed filings with company fields."""
    hits = _hits(spark, root)
    prof = companies.resolve_companies(hits, read_table(spark, root, "company_bulk"), read_table(spark, root, "company_details"))
    return companies.enrich_filings(filings.normalize_filings(hits), prof)


def company_profiles(spark: SparkSession, root: str) -> DataFrame:
    """A company dimension for every stored ticker."""
    return companies.company_profiles(
        _meta(spark, root), read_table(spark, root, "company_bulk"), read_table(spark, root, "company_details"))


def ingest_filings(spark: SparkSession, root: str) -> DataFrame:
    """The new, enriched filing rows an ingest run appends."""
    hits = _hits(spark, root)
    prof = companies.resolve_companies(hits, read_table(spark, root, "company_bulk"), read_table(spark, root, "company_details"))
    return ingest.ingest_filings(hits, _meta(spark, root), prof)


def new_filing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Ticker, accession and link of the filings an ingest run adds."""
    return ingest.new_filing_manifest(ingest_filings(spark, root))


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per poll counters of the filing feed."""
    polls = read_table(spark, root, "feed_polls")
    return ingest.feed_coverage(feed.scan_filing_feed(polls), polls, _meta(spark, root))


def artifact_paths(spark: SparkSession, root: str, pdf_prefix: str = "pdfs", filing_report_prefix: str = "filing-analysis",
                   news_report_prefix: str = "headline-assessment") -> DataFrame:
    """Storage paths of each filing's PDF and two reports."""
    f = filings.canonical_filings(_meta(spark, root))
    t, a = F.col("Ticker"), F.col("AccessionNumber")
    return f.select(
        a.alias("accession_number"), t.alias("ticker"),
        artifact_path(pdf_prefix, t, a, "pdf").alias("pdf_path"),
        artifact_path(filing_report_prefix, t, a, "txt").alias("filing_report_path"),
        artifact_path(news_report_prefix, t, a, "txt").alias("news_report_path"),
    )


def run_ingest_filings(spark: SparkSession, root: str, target: str, manifest_path: str | None = None) -> dict:
    """Append new filings to the filing table at ``target``; return the manifest and counters.

    Known accessions are read from ``target`` itself, so a second run over the same polls
    appends nothing.
    """
    hits = _hits(spark, root)
    stored = read_or_empty(spark, target, schemas.FILING_METADATA)
    prof = companies.resolve_companies(hits, read_table(spark, root, "company_bulk"), read_table(spark, root, "company_details"))
    rows = ingest.ingest_filings(hits, stored, prof)
    counts = hits.groupBy().agg(
        F.count(F.lit(1)).alias("hits"),
    ).first()
    n_candidates = ingest.ingest_candidates(hits).count()
    n_new = rows.count()
    if manifest_path:
        ingest.new_filing_manifest(rows).write.mode("append").parquet(manifest_path)
    append_table(spark, rows, target, schemas.FILING_METADATA)
    return {"hits": int(counts["hits"]), "valid_in_window": int(n_candidates), "appended": int(n_new)}
