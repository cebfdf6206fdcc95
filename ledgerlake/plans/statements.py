"""Statement jobs: XBRL documents to consolidated statements, statement files to merged snapshots."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.keys import clean_accession, is_ascii
from ledgerlake.operators import filings as filing_ops
from ledgerlake.operators import prior as prior_ops
from ledgerlake.operators import statements as st
from ledgerlake.operators.worklists import job_summary
from ledgerlake.sources import xbrl
from ledgerlake.sources.artifacts import csv_keys, write_named_files
from ledgerlake.sources.statement_files import scan_statement_csvs as _scan_csvs
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.versions import append_rows, current_paths, open_store, replace_rows


def _docs(spark, root):
    return read_table(spark, root, "xbrl_docs")


def _files(spark, root):
    return read_table(spark, root, "statement_files")


def _canonical(spark, root):
    return filing_ops.canonical_filings(read_table(spark, root, "filing_metadata"))


def scan_xbrl(spark: SparkSession, root: str) -> DataFrame:
    """Per fetched XBRL document: validity, cover-page period end, statement flags."""
    return xbrl.scan_xbrl(_docs(spark, root))


def flatten_documents(spark: SparkSession, root: str) -> DataFrame:
    """Leaf rows with dotted paths of each latest valid XBRL document."""
    return xbrl.flatten_documents(_docs(spark, root))


def explode_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per fact of each latest valid XBRL document."""
    return xbrl.explode_facts(_docs(spark, root))


def extract_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share count per accession from its latest valid document."""
    return xbrl.extract_shares(_docs(spark, root))


def normalize_concept_names(spark: SparkSession, root: str) -> DataFrame:
    """Safe names and concept groups of every statement key."""
    return st.normalize_concept_names(_docs(spark, root))


def consolidate_facts(spark: SparkSession, root: str) -> DataFrame:
    """One chosen fact per filing, statement and concept."""
    return st.consolidate_facts(xbrl.explode_facts(_docs(spark, root))).drop("ticker")


def build_statements(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated long statement rows with share-count rows."""
    return st.build_statements(_docs(spark, root))


def concept_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Filings with and without a usable value per statement and concept."""
    return st.concept_coverage(st.build_statements(_docs(spark, root)))


def scan_statement_csvs(spark: SparkSession, root: str) -> DataFrame:
    """Statement CSV objects as long (path, statement, column, value) rows."""
    return _scan_csvs(_files(spark, root))


def sanitize_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Statement CSV values as finite doubles."""
    return st.sanitize_numbers(_scan_csvs(_files(spark, root)))


def merge_statements(spark: SparkSession, root: str, null_overwrites: bool = False) -> DataFrame:
    """Merged named values of each filing's three statement files."""
    return st.merge_statements(_canonical(spark, root), _files(spark, root), null_overwrites)


def clean_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Finite numeric facts of each filing's merged snapshot."""
    return st.clean_snapshot(st.snapshots(_canonical(spark, root), _files(spark, root)))


def prior_filing(spark: SparkSession, root: str) -> DataFrame:
    """Each filing's prior filing of the same ticker."""
    return prior_ops.prior_filing(_canonical(spark, root))


def attach_prior_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each filing's snapshot and its prior filing's snapshot."""
    f = _canonical(spark, root)
    return st.attach_prior_snapshot(prior_ops.prior_filing(f), st.snapshots(f, _files(spark, root)))


# ---------------------------------------------------------------- extraction job

EXTRACTION_FORMS = ["10-K", "10-Q"]


def extraction_candidates(metadata: DataFrame) -> DataFrame:
    """Canonical 10-K/10-Q filings: (ticker, accession_number)."""
    f = filing_ops.canonical_filings(metadata.where(F.col("FormType").isin(EXTRACTION_FORMS)))
    return f.select(F.col("Ticker").alias("ticker"), F.col("AccessionNumber").alias("accession_number"))


def extracted_accessions(files: DataFrame, require_all: bool = False) -> DataFrame:
    """Accessions that already have statement files ('.csv' exactly), any folder or all three."""
    _, acc, ok = csv_keys(F.col("path"))
    keyed = files.where(ok).select(acc.alias("accession_number"), F.element_at(F.split("path", "/"), -2).alias("folder"))
    if require_all:
        return keyed.where(F.col("folder").isin("income", "balance", "cashflow")).groupBy("accession_number").agg(
            F.count_distinct("folder").alias("n")).where(F.col("n") == 3).select("accession_number")
    return keyed.select("accession_number").distinct()


def pending_statements(spark: SparkSession, root: str, require_all: bool = False) -> DataFrame:
    """10-K/10-Q filings without statement files, matched on accession only."""
    cands = extraction_candidates(read_table(spark, root, "filing_metadata"))
    return cands.join(extracted_accessions(_files(spark, root), require_all), "accession_number", "left_anti").select(
        "ticker", "accession_number")


def _extraction_status(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate filing with status skipped / failed / processed."""
    cands = extraction_candidates(read_table(spark, root, "filing_metadata"))
    done = extracted_accessions(_files(spark, root)).withColumn("_done", F.lit(True))
    valid_docs = xbrl.latest_documents(_docs(spark, root)).select("accession_number").withColumn("_doc", F.lit(True))
    s = cands.join(done, "accession_number", "left").join(valid_docs, "accession_number", "left")
    ascii_ok = is_ascii(F.col("ticker")) & is_ascii(F.col("accession_number"))
    status = (
        F.when(F.col("_done").isNotNull(), F.lit("skipped"))
        .when(~ascii_ok | F.col("_doc").isNull(), F.lit("failed"))
        .otherwise(F.lit("processed"))
    )
    return s.select("ticker", "accession_number", status.alias("status"))


def extract_statements(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated long statement values of pending filings whose document is usable."""
    todo = pending_statements(spark, root).where(is_ascii(F.col("ticker")) & is_ascii(F.col("accession_number")))
    docs = _docs(spark, root).withColumn("accession_number", clean_accession(F.col("accession_number")))
    return st.build_statements(docs.join(todo.select("accession_number"), "accession_number", "left_semi"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Checked, processed, skipped and failed filings of a statement extraction run."""
    s = _extraction_status(spark, root)
    g = s.groupBy().agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("status") == "processed").alias("processed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )
    return g.select(
        F.lit("extract_statements").alias("job"), "checked", "processed", "skipped", "failed",
        F.when(F.col("failed") > 0, F.lit("completed_with_errors")).otherwise(F.lit("completed")).alias("status"),
    )


def export_statements_wide(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows over the exported concept list, one per extracted filing and statement."""
    return st.export_statements_wide(extract_statements(spark, root))


# URI column of each statement folder.
URI_COLUMNS = {"income": "IncomeStatementURI", "balance": "BalanceSheetURI", "cashflow": "CashFlowURI"}


def statement_uri_updates(files: DataFrame) -> DataFrame:
    """(ticker, accession, three URIs) from statement file paths ending exactly in '.csv'."""
    t, a, ok = csv_keys(F.col("path"))
    keyed = files.where(ok & t.isNotNull()).select(
        t.alias("_t"), a.alias("_a"), F.element_at(F.split("path", "/"), -2).alias("folder"), "path"
    )
    return keyed.groupBy("_t", "_a").agg(
        *[F.max(F.when(F.col("folder") == F.lit(k), F.col("path"))).alias(f"_new_{v}") for k, v in URI_COLUMNS.items()]
    )


def attach_statement_uris_to(metadata: DataFrame, files: DataFrame) -> DataFrame:
    """Every stored filing row, with URI columns replaced where a statement file exists."""
    upd = statement_uri_updates(files)
    j = metadata.join(upd, (metadata["Ticker"] == upd["_t"]) & (metadata["AccessionNumber"] == upd["_a"]), "left")
    cols = []
    for c in metadata.columns:
        if c in URI_COLUMNS.values():
            cols.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def attach_statement_uris(spark: SparkSession, root: str) -> DataFrame:
    """The stored filing table with statement URIs filled in for extracted filings."""
    return attach_statement_uris_to(read_table(spark, root, "filing_metadata"), _files(spark, root))


def run_extract_statements(spark: SparkSession, root: str, out_root: str | None = None, run: str | None = None,
                           written_at: dt.datetime | None = None) -> dict:
    """Extraction job: store statement files of pending filings, put their URIs into the filing table, and count.

    Jobs that read ``out_root`` afterwards find the new files and URIs, and all other tables as ``root`` has them. Without
    ``out_root`` the tables of ``root`` get the new versions themselves. The files also go to
    ``{out_root}/statements/{statement}/{TICKER}_{accession}.csv``. A filing that fails stays pending.
    """
    store, run = (out_root or root).rstrip("/"), run or uuid.uuid4().hex
    open_store(spark, root, store, list(schemas.TABLES))
    checked, pending = extraction_candidates(read_table(spark, store, "filing_metadata")).count(), pending_statements(spark, store).count()
    folder = f"{store}/statements"
    files = st.statement_csvs(extract_statements(spark, store), _canonical(spark, store), folder, written_at or dt.datetime.now(dt.timezone.utc))
    stored, count = append_rows(spark, store, "statement_files", files, run)
    if count:
        write_named_files(stored.select(F.substring("path", len(folder) + 2, 1 << 30).alias("path"), F.col("body").alias("content")), folder)
        replace_rows(spark, store, "filing_metadata", attach_statement_uris(spark, store), run)
    processed = count // len(URI_COLUMNS)
    summary = job_summary("extract_statements", checked, processed, pending - processed)
    return summary | {"files_written": count, "filing_snapshot": current_paths(spark, store, "filing_metadata")[0]}


def point_in_time_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Reported figures with the days on which each was the newest one known, so that backtests see none before its filing."""
    return st.point_in_time_fundamentals(xbrl.dated_facts(_docs(spark, root)), filing_ops.dedupe_filing_metadata(read_table(spark, root, "filing_metadata")))


BACKLOG_STATES = ("no_document", "unreadable", "no_statements", "ready")


def extraction_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Why each filing without statement files has none: its XBRL is missing, unusable or ready to extract.

    The state is that of the latest fetched document; of several latest, the one nearest to 'ready'.
    """
    todo = pending_statements(spark, root)
    docs = _docs(spark, root).withColumn("accession_number", clean_accession(F.col("accession_number")))
    scanned = xbrl.scan_xbrl(docs.join(todo.select("accession_number"), "accession_number", "left_semi"))
    usable = F.col("has_income") | F.col("has_balance") | F.col("has_cashflow")
    state = F.when(~F.col("valid"), F.lit(1)).when(~usable, F.lit(2)).otherwise(F.lit(3))
    fetched = scanned.groupBy("accession_number").agg(
        F.max(F.struct("fetched_at", state.alias("state"))).alias("last"), F.countDistinct("fetched_at").alias("fetches")
    )
    names = F.array(*map(F.lit, BACKLOG_STATES))
    return todo.join(fetched, "accession_number", "left").select(
        "accession_number", "ticker", names[F.coalesce("last.state", F.lit(0))].alias("state"),
        F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"), F.col("last.fetched_at").alias("last_fetched_at"),
    )
