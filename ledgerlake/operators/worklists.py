"""Work lists of the incremental jobs: what still lacks a PDF, statements, reports or ratios.

Each list is a left anti join of canonical filings against the keys of what is already
stored, followed by any limit (so a capped run never stalls on finished work).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import clean_accession, is_filled
from ledgerlake.operators.filings import DEFAULT_FORMS, one_per_accession, parse_forms
from ledgerlake.sources.artifacts import csv_keys, object_name, pdf_keys, txt_keys


def pending_documents(metadata: DataFrame, pdfs: DataFrame, forms: str | list[str] | None = None,
                      n: int | None = None) -> DataFrame:
    """Filings with no stored PDF named '{Ticker}_{AccessionNumber}.pdf' exactly, newest first."""
    m = metadata
    if forms is not None:
        m = m.where(F.col("FormType").isin(parse_forms(forms)))
    m = m.where(is_filled(F.col("Ticker")) & is_filled(F.col("AccessionNumber")) & is_filled(F.col("LinkToFilingDetails")))
    f = one_per_accession(m, clean_accession(F.col("AccessionNumber"))).select(
        F.col("Ticker").alias("ticker"), clean_accession(F.col("AccessionNumber")).alias("accession_number"),
        F.col("LinkToFilingDetails").alias("link"), F.col("FiledDate").alias("filed_date"),
    )
    names = pdfs.select(object_name(F.col("path")).alias("_name")).distinct()
    todo = f.join(names, F.concat(F.col("ticker"), F.lit("_"), F.col("accession_number"), F.lit(".pdf")) == F.col("_name"),
                  "left_anti")
    ordered = todo.orderBy(F.col("filed_date").desc_nulls_last(), "ticker", "accession_number")
    return ordered.limit(n) if n else ordered


def pending_reports(metadata: DataFrame, pdfs: DataFrame, reports: DataFrame) -> DataFrame:
    """PDFs without a filing report, and 10-K/10-Q filings without a (non-error) news report."""
    t, a, ok = pdf_keys(F.col("path"))
    pdf_keys_df = pdfs.where(ok).select(t.alias("ticker"), a.alias("accession_number")).distinct()
    analysis = reports.select(F.regexp_extract("path", r"/filing-analysis/([^/]+)$", 1).alias("_name")).where(
        F.col("_name") != F.lit(""))
    filing_todo = pdf_keys_df.join(
        analysis,
        F.concat(F.col("ticker"), F.lit("_"), F.col("accession_number"), F.lit(".txt")) == F.col("_name"),
        "left_anti",
    ).groupBy("accession_number").agg(F.min("ticker").alias("ticker"))

    m = metadata.where(F.col("FormType").isin(DEFAULT_FORMS) & is_filled(F.col("Ticker")) & is_filled(F.col("AccessionNumber")))
    f = one_per_accession(m, clean_accession(F.col("AccessionNumber"))).select(
        F.col("Ticker").alias("ticker"), clean_accession(F.col("AccessionNumber")).alias("accession_number"))
    news = reports.where(
        F.col("path").contains("/headline-assessment/") & ~F.col("body").startswith("Error:")
    ).select(F.regexp_replace(object_name(F.col("path")), r"(?i)\.txt$", "").alias("_stem"))
    news_todo = f.join(news, F.concat(F.col("ticker"), F.lit("_"), F.col("accession_number")) == F.col("_stem"), "left_anti")
    return filing_todo.select(F.lit("filing_report").alias("kind"), "ticker", "accession_number").unionByName(
        news_todo.select(F.lit("news_report").alias("kind"), "ticker", "accession_number")
    )


def filing_completeness(filings: DataFrame, pdfs: DataFrame, statements: DataFrame, reports: DataFrame,
                        ratios: DataFrame) -> DataFrame:
    """Per canonical filing: which downstream products exist.

    Each product is reduced to distinct keys and left-joined, so no product table is
    joined row by row against another.
    """
    f = filings.select(
        F.col("AccessionNumber").alias("accession_number"), F.col("Ticker").alias("ticker"),
        F.concat(F.col("Ticker"), F.lit("_"), F.col("AccessionNumber")).alias("_stem"),
    )
    pdf = pdfs.where(object_name(F.col("path")).endswith(".pdf")).select(
        F.regexp_replace(object_name(F.col("path")), r"\.pdf$", "").alias("_stem")).distinct().withColumn("_pdf", F.lit(True))
    st = statements.where(
        object_name(F.col("path")).endswith(".csv")
        & F.element_at(F.split("path", "/"), -2).isin("income", "balance", "cashflow")
    ).select(
        F.regexp_replace(object_name(F.col("path")), r"\.csv$", "").alias("_stem"),
        F.element_at(F.split("path", "/"), -2).alias("folder"),
    ).groupBy("_stem").agg(F.count_distinct("folder").cast("int").alias("_files"))
    rep = reports.select(
        F.regexp_replace(object_name(F.col("path")), r"(?i)\.txt$", "").alias("_stem"),
        F.col("path").contains("/filing-analysis/").alias("_fa"),
        F.col("path").contains("/headline-assessment/").alias("_ha"),
        object_name(F.col("path")).rlike(r"(?i)\.txt$").alias("_txt"),
    ).where(F.col("_txt")).groupBy("_stem").agg(
        F.bool_or("_fa").alias("_fa"), F.bool_or("_ha").alias("_ha"))
    rat = ratios.select("accession_number").distinct().withColumn("_ratio", F.lit(True))
    j = f.join(pdf, "_stem", "left").join(st, "_stem", "left").join(rep, "_stem", "left").join(rat, "accession_number", "left")
    has_pdf = F.coalesce(F.col("_pdf"), F.lit(False))
    n_st = F.coalesce(F.col("_files"), F.lit(0)).cast("int")
    fa = F.coalesce(F.col("_fa"), F.lit(False))
    ha = F.coalesce(F.col("_ha"), F.lit(False))
    ratio = F.coalesce(F.col("_ratio"), F.lit(False))
    return j.select(
        "accession_number", "ticker", has_pdf.alias("has_pdf"), n_st.alias("statement_files"),
        fa.alias("has_filing_report"), ha.alias("has_news_report"), ratio.alias("has_ratio"),
        (has_pdf & (n_st == 3) & fa & ha & ratio).alias("complete"),
    )


def validate_documents(pdfs: DataFrame) -> DataFrame:
    """Size checks of stored documents for download (> 100 bytes) and analysis (>= 100), and a PDF-magic flag."""
    size = F.octet_length("content").cast("long")
    return pdfs.select(
        "path", size.alias("size"), (size > 100).alias("download_ok"), (size >= 100).alias("analysis_ok"),
        F.coalesce(F.hex(F.substring("content", 1, 4)) == F.lit("25504446"), F.lit(False)).alias("looks_pdf"),
    )


def canonical_pdfs(pdfs: DataFrame) -> DataFrame:
    """Stored PDFs that parse and exceed 100 bytes, one per canonical path (latest, then larger), without their bytes.

    ``path`` is where the PDF belongs, ``source`` where it is stored.
    """
    t, a, ok = pdf_keys(F.col("path"))
    target = F.concat(F.lit("pdfs/"), t, F.lit("_"), a, F.lit(".pdf"))
    newest = F.max(F.struct("modificationTime", "length", "path", t.alias("ticker"), a.alias("accession_number")))
    return pdfs.where(ok & (F.col("length") > 100)).groupBy(target.alias("target")).agg(newest.alias("w")).select(
        "w.ticker", "w.accession_number", F.col("target").alias("path"), "w.length", F.col("w.path").alias("source"))


def readable_pdfs(pdfs: DataFrame, filings: DataFrame) -> DataFrame:
    """The stored PDF to analyze for each of ``filings`` (``ticker``, ``accession_number``), without its bytes.

    A readable one comes first (100 bytes or more, starting with '%PDF'), then the latest. ``readable`` tells whether there was one.
    """
    _, a, ok = pdf_keys(F.col("path"))
    good = (F.octet_length("content") >= 100) & (F.hex(F.substring("content", 1, 4)) == "25504446")
    best = pdfs.where(ok).groupBy(a.alias("accession_number")).agg(
        F.max(F.struct(F.coalesce(good, F.lit(False)).alias("readable"), "modificationTime", "length", "path")).alias("w"))
    return filings.select("ticker", "accession_number").join(best, "accession_number").select(
        "ticker", "accession_number", F.col("w.path").alias("source"), "w.readable")


def due_requests(todo: DataFrame, requests: DataFrame, job: str, now: dt.datetime, wait: dt.timedelta) -> DataFrame:
    """Work whose last request did not fail a short while ago. The wait doubles with every failure of a filing.

    ``requests`` holds ``job``, ``accession_number``, ``attempted_at`` and ``stored`` of all earlier requests.
    """
    failed = requests.where((F.col("job") == job) & ~F.col("stored")).groupBy("accession_number").agg(
        F.max("attempted_at").alias("last"), F.count("*").alias("times"))
    seconds = F.unix_micros("last") / 1e6 + F.pow(F.lit(2.0), F.col("times") - 1) * wait.total_seconds()
    return todo.join(failed.where(seconds > now.timestamp()), "accession_number", "left_anti")


def csv_accessions(statements: DataFrame) -> DataFrame:
    _, a, ok = csv_keys(F.col("path"))
    return statements.where(ok).select(a.alias("accession_number")).distinct()


def report_keys(reports: DataFrame) -> DataFrame:
    t, a, ok = txt_keys(F.col("path"))
    return reports.select("path", t.alias("ticker"), a.alias("accession_number"), ok.alias("ok"))


def job_summary(job: str, checked: int, processed: int, failed: int) -> dict:
    """Counts of one run of a job; what was neither processed nor failed was skipped."""
    status = "completed_with_errors" if failed else "completed"
    return {"job": job, "checked": checked, "processed": processed, "skipped": checked - processed - failed, "failed": failed, "status": status}
