"""Document jobs that can be run again and again: PDFs, filing reports and news reports.

Every answer of a service is written once, together with the record of its request. What was stored is part of the
``filing_pdfs`` or ``report_files`` table from then on, so no later run asks for it; what failed is asked for again
after a while. The answers are also stored as files under their filing keys.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.keys import is_filled
from ledgerlake.operators import documents as docs_ops
from ledgerlake.operators import filings as filing_ops
from ledgerlake.operators import worklists
from ledgerlake.sources import artifacts
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.versions import current_paths, open_store, publish, version_numbers

REQUESTS = "document_requests"
REQUEST_SCHEMA = "job string, ticker string, accession_number string, attempted_at timestamp, status string, error string, stored boolean"
RETRY_AFTER = dt.timedelta(hours=1)
SUMMARY = "job string, checked bigint, processed bigint, skipped bigint, failed bigint, status string"


def document_requests(spark: SparkSession, store: str) -> DataFrame:
    """Every request that a document job made, with its outcome."""
    if not version_numbers(spark, store, REQUESTS):
        return spark.createDataFrame([], REQUEST_SCHEMA)
    return spark.read.schema(REQUEST_SCHEMA).option("recursiveFileLookup", "true").parquet(*current_paths(spark, store, REQUESTS))


class _Run:
    """What the jobs of one run share."""

    def __init__(self, spark: SparkSession, store: str, now: dt.datetime, retry_after: dt.timedelta, partitions: int | None):
        self.spark, self.store, self.now, self.retry_after, self.partitions = spark, store, now, retry_after, partitions

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.store, name)

    def due(self, todo: DataFrame, job: str) -> DataFrame:
        return worklists.due_requests(todo, document_requests(self.spark, self.store), job, self.now, self.retry_after)

    def keep(self, job: str, results: DataFrame, table: str, path: Column, columns: dict[str, Column]) -> tuple[int, int]:
        """Write a job's results once, add them to ``table`` and the requests, and store their files; counts (stored, failed).

        The last of ``columns`` is what goes into the files.
        """
        stored, seen = F.col("status") == "ok", Observation()
        rows = results.withColumns(columns).select(
            F.lit(job).alias("job"), "ticker", "accession_number", F.lit(self.now).cast("timestamp").alias("attempted_at"), "status", "error",
            F.concat(F.lit(f"{self.store}/"), path).alias("path"), *columns, stored.alias("stored"), stored.alias("kept"),
        )
        folder = f"{self.store}/{table}.versions/{job}-{uuid.uuid4().hex}"
        rows.observe(seen, F.count_if("stored").alias("ok"), F.count_if(~F.col("stored")).alias("bad")).write.partitionBy("kept").parquet(folder)
        counts = seen.get
        if counts["ok"]:
            good = f"{folder}/kept=true"
            files = self.spark.read.parquet(good).select(F.substring("path", len(self.store) + 2, 1 << 30).alias("path"), F.col(list(columns)[-1]).alias("content"))
            artifacts.write_named_files(files, self.store)
            publish(self.spark, self.store, table, [*current_paths(self.spark, self.store, table), good])
        if counts["ok"] or counts["bad"]:
            earlier = current_paths(self.spark, self.store, REQUESTS) if version_numbers(self.spark, self.store, REQUESTS) else []
            publish(self.spark, self.store, REQUESTS, [*earlier, folder])
        return counts["ok"], counts["bad"]


def _lacking(rows: DataFrame, *columns: str) -> int:
    """Rows with a null or empty value in one of the columns."""
    complete = F.lit(True)
    for name in columns:
        complete = complete & is_filled(F.col(name).cast("string"))
    return rows.where(~complete).count()


def _download(run: _Run, fetcher: Callable[[str], bytes]) -> dict:
    job, metadata = "download_filing_documents", run.table("filing_metadata")
    todo = run.due(worklists.pending_documents(metadata, run.table("filing_pdfs")), job)
    path = artifacts.artifact_path("pdfs", F.col("ticker"), F.col("accession_number"), "pdf")
    stored, failed = run.keep(
        job, docs_ops.fetch_documents(todo, fetcher, run.partitions), "filing_pdfs", path,
        {"length": F.col("size"), "modificationTime": F.lit(run.now).cast("timestamp"), "content": F.col("content")})
    return worklists.job_summary(job, metadata.count(), stored, failed + _lacking(metadata, "Ticker", "AccessionNumber", "LinkToFilingDetails"))


def _report_columns(run: _Run) -> dict[str, Column]:
    return {"written_at": F.lit(run.now).cast("timestamp"), "body": F.col("report")}


def _pending(run: _Run, kind: str) -> DataFrame:
    todo = worklists.pending_reports(run.table("filing_metadata"), run.table("filing_pdfs"), run.table("report_files"))
    return todo.where(F.col("kind") == kind)


def _filing_reports(run: _Run, model: Callable[[bytes], object]) -> dict:
    job, pdfs = "generate_filing_reports", run.table("filing_pdfs")
    chosen = worklists.readable_pdfs(pdfs, _pending(run, "filing_report"))
    unreadable = chosen.where(~F.col("readable")).count()
    work = run.due(chosen.where("readable"), job).join(pdfs.select(F.col("path").alias("source"), "content"), "source")
    path = artifacts.artifact_path("filing-analysis", F.col("ticker"), F.col("accession_number"), "txt")
    stored, failed = run.keep(job, docs_ops.analyze_filings(work, model, run.partitions), "report_files", path, _report_columns(run))
    return worklists.job_summary(job, pdfs.where(F.lower("path").endswith(".pdf")).count(), stored, failed + unreadable)


def _news_reports(run: _Run, model: Callable[[str, str, str, str], object]) -> dict:
    job, metadata = "generate_news_reports", run.table("filing_metadata").where(F.col("FormType").isin(filing_ops.DEFAULT_FORMS))
    windows = filing_ops.news_windows(metadata).join(_pending(run, "news_report").select("accession_number"), "accession_number", "left_semi")
    path = artifacts.artifact_path("headline-assessment", F.col("ticker"), F.col("accession_number"), "txt")
    results = docs_ops.assess_headlines(run.due(windows, job), model, run.partitions)
    stored, failed = run.keep(job, results, "report_files", path, _report_columns(run))
    return worklists.job_summary(job, metadata.count(), stored, failed + _lacking(metadata, "Ticker", "AccessionNumber", "FiledDate"))


def run_document_jobs(spark: SparkSession, root: str, fetcher: Callable[[str], bytes], filing_model: Callable[[bytes], object],
                      news_model: Callable[[str, str, str, str], object], store: str | None = None, now: dt.datetime | None = None,
                      retry_after: dt.timedelta = RETRY_AFTER, partitions: int | None = None) -> DataFrame:
    """Download missing PDFs, then write missing filing reports and news reports; returns a summary row for each job.

    ``fetcher``, ``filing_model`` and ``news_model`` call the user's services. Tables of ``store`` start as those of
    ``root``; with no ``store``, the tables of ``root`` themselves get new versions. A request that fails is recorded, leaves
    its filing pending, and is repeated once ``retry_after`` has passed, twice as long after every further failure.
    """
    store = (store or root).rstrip("/")
    open_store(spark, root, store, list(schemas.TABLES))
    run = _Run(spark, store, filing_ops.as_utc(now or dt.datetime.now(dt.timezone.utc)), retry_after, partitions)
    summaries = [_download(run, fetcher), _filing_reports(run, filing_model), _news_reports(run, news_model)]
    return spark.createDataFrame([tuple(s.values()) for s in summaries], SUMMARY)
