"""Artifact and document jobs: listings, work lists, report parsing, PDF storage and enrichment runs."""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import documents as docs_ops
from ledgerlake.operators import filings as filing_ops
from ledgerlake.operators import reports, worklists
from ledgerlake.session import fresh_subdir
from ledgerlake.sources import artifacts
from ledgerlake.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def scan_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Stored PDFs, reports and statement files that count as artifacts."""
    return artifacts.scan_artifacts(_t(spark, root, "filing_pdfs"), _t(spark, root, "report_files"),
                                    _t(spark, root, "statement_files"))


def parse_artifact_paths(spark: SparkSession, root: str) -> DataFrame:
    """Ticker and accession recovered from stored object names."""
    return artifacts.parse_artifact_paths(_t(spark, root, "filing_pdfs"), _t(spark, root, "statement_files"),
                                          _t(spark, root, "report_files"))


def validate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Size and PDF checks of stored documents."""
    return worklists.validate_documents(_t(spark, root, "filing_pdfs"))


def write_artifacts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write valid stored PDFs under 'pdfs/{TICKER}_{accession}.pdf' below ``out_root``; list them.

    Without ``out_root`` a fresh folder under the session's shared folder is used.
    """
    out_root = out_root or fresh_subdir(spark, "artifacts")
    pdfs = _t(spark, root, "filing_pdfs")
    best = worklists.canonical_pdfs(pdfs)
    content = pdfs.select(F.col("path").alias("source"), "content")
    artifacts.write_named_files(best.join(content, "source").select("path", "content"), out_root)
    return best.drop("source")


def pending_documents(spark: SparkSession, root: str, forms: str | None = None, n: int | None = None) -> DataFrame:
    """Stored filings without a stored PDF, newest first."""
    return worklists.pending_documents(_t(spark, root, "filing_metadata"), _t(spark, root, "filing_pdfs"), forms, n)


def pending_reports(spark: SparkSession, root: str) -> DataFrame:
    """PDFs without a filing report and filings without a news report."""
    return worklists.pending_reports(_t(spark, root, "filing_metadata"), _t(spark, root, "filing_pdfs"),
                                     _t(spark, root, "report_files"))


def filing_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Which downstream products exist for each stored filing."""
    f = filing_ops.canonical_filings(_t(spark, root, "filing_metadata"))
    return worklists.filing_completeness(f, _t(spark, root, "filing_pdfs"), _t(spark, root, "statement_files"),
                                         _t(spark, root, "report_files"), _t(spark, root, "financial_ratios"))


def parse_filing_reports(spark: SparkSession, root: str) -> DataFrame:
    """Five-section filing reports as structured columns."""
    return reports.parse_filing_reports(_t(spark, root, "report_files"))


def parse_headline_reports(spark: SparkSession, root: str) -> DataFrame:
    """News reports as structured columns."""
    return reports.parse_headline_reports(_t(spark, root, "report_files"))


def _filed_dates(spark, root):
    m = _t(spark, root, "filing_metadata").where(F.col("AccessionNumber").isNotNull())
    return m.groupBy(F.col("AccessionNumber").alias("accession_number")).agg(F.max("FiledDate").alias("filed_date"))


def news_event_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed news event with its filing, filed date and window check."""
    parsed = reports.parse_headline_reports(_t(spark, root, "report_files"))
    return reports.news_event_timeline(parsed, _filed_dates(spark, root))


def filing_report_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Filing-report metric lines as numbers."""
    return reports.filing_report_metrics(reports.parse_filing_reports(_t(spark, root, "report_files")))


# ------------------------------------------------------------ enrichment runs


def _recorded(spark: SparkSession, results: DataFrame, base: str, job: str) -> DataFrame:
    """Write a run's results once to a folder of its own, add its counts to ``{base}/run-summaries`` and read the results back."""
    run = f"{base}/{job}-runs/run-{uuid.uuid4().hex}"
    results.write.parquet(run)
    got = spark.read.parquet(run)
    docs_ops.status_summary(got, job).withColumn("run", F.lit(run)).write.mode("append").parquet(f"{base}/run-summaries")
    return got


def fetch_documents_for(spark: SparkSession, root: str, fetcher: Callable[[str], bytes],
                        partitions: int | None = None, n: int | None = None) -> DataFrame:
    """Fetch a PDF for every stored filing that lacks one (optionally the newest ``n``)."""
    pending = worklists.pending_documents(_t(spark, root, "filing_metadata"), _t(spark, root, "filing_pdfs"), None, n)
    return docs_ops.fetch_documents(pending, fetcher, partitions)


def download_filing_documents(spark: SparkSession, root: str, fetcher: Callable[[str], bytes], out_root: str,
                              partitions: int | None = None, n: int | None = None) -> DataFrame:
    """Fetch missing PDFs, store the valid ones under their filing key and return one row per fetch.

    Fetch results are written once to a folder of this run below ``{out_root}/download-runs`` and
    read back, so the steps after that call no service, and the stored bytes are the ones recorded. A
    task that is retried during that first write repeats its calls.
    """
    base = out_root.rstrip("/")
    got = _recorded(spark, fetch_documents_for(spark, root, fetcher, partitions, n), base, "download")
    ok = got.where(F.col("status") == "ok").select(
        artifacts.artifact_path("pdfs", F.col("ticker"), F.col("accession_number"), "pdf").alias("path"), "content")
    artifacts.write_named_files(ok, base)
    return got.select(
        "ticker", "accession_number", "status", "error", "size",
        artifacts.artifact_path("pdfs", F.col("ticker"), F.col("accession_number"), "pdf").alias("path"),
        (F.col("status") == "ok").alias("stored"),
    )


def analyze_filings_for(spark: SparkSession, root: str, model: Callable[[bytes], object],
                        partitions: int | None = None) -> DataFrame:
    """A model report for every parsable stored PDF without a filing report."""
    todo = worklists.pending_reports(_t(spark, root, "filing_metadata"), _t(spark, root, "filing_pdfs"),
                                     _t(spark, root, "report_files")).where(F.col("kind") == "filing_report")
    pdfs = _t(spark, root, "filing_pdfs")
    chosen = worklists.readable_pdfs(pdfs, todo)
    return docs_ops.analyze_filings(chosen.join(pdfs.select(F.col("path").alias("source"), "content"), "source"), model, partitions)


def generate_filing_reports(spark: SparkSession, root: str, model: Callable[[bytes], object], out_root: str,
                            partitions: int | None = None) -> DataFrame:
    """Write a filing report for every stored PDF without one; return one status row per PDF."""
    base = out_root.rstrip("/")
    got = _recorded(spark, analyze_filings_for(spark, root, model, partitions), base, "filing-report")
    ok = got.where(F.col("status") == "ok").select(
        artifacts.artifact_path("filing-analysis", F.col("ticker"), F.col("accession_number"), "txt").alias("path"),
        F.col("report").alias("content"))
    artifacts.write_named_files(ok, base)
    return got.select("ticker", "accession_number", "status", "error")


def assess_headlines_for(spark: SparkSession, root: str, model: Callable[[str, str, str, str], object],
                         partitions: int | None = None) -> DataFrame:
    """A news assessment for every 10-K/10-Q filing without a news report, over its 30-day window."""
    todo = worklists.pending_reports(_t(spark, root, "filing_metadata"), _t(spark, root, "filing_pdfs"),
                                     _t(spark, root, "report_files")).where(F.col("kind") == "news_report")
    windows = filing_ops.news_windows(_t(spark, root, "filing_metadata")).join(
        todo.select("accession_number"), "accession_number", "left_semi")
    return docs_ops.assess_headlines(windows, model, partitions)


def generate_news_reports(spark: SparkSession, root: str, model: Callable[[str, str, str, str], object],
                          out_root: str, partitions: int | None = None) -> DataFrame:
    """Write a news report for every filing without one; failed calls are recorded, not stored as reports."""
    base = out_root.rstrip("/")
    got = _recorded(spark, assess_headlines_for(spark, root, model, partitions), base, "news-report")
    ok = got.where(F.col("status") == "ok").select(
        artifacts.artifact_path("headline-assessment", F.col("ticker"), F.col("accession_number"), "txt").alias("path"),
        F.col("report").alias("content"))
    artifacts.write_named_files(ok, base)
    return got.select("ticker", "accession_number", "status", "error")
