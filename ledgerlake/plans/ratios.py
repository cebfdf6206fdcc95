"""Ratio jobs: formula inputs, the eleven ratios, pending work, full rebuilds and ratio-table checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import filings as filing_ops
from ledgerlake.operators import prior as prior_ops
from ledgerlake.operators import ratios as ro
from ledgerlake.operators import statements as st
from ledgerlake.sources.tables import append_table, read_or_empty, read_table, write_snapshot

DEFAULT_CREATED_AT = dt.datetime(2026, 1, 2, 0, 0, 0, tzinfo=dt.timezone.utc)

RESOLVED_COLUMNS = [
    "accession_number", "ticker", "revenue", "cost_of_revenue", "operating_income", "net_income", "inventory",
    "operating_cash_flow", "capex", "shares", "total_liabilities", "equity", "current_assets",
    "current_liabilities", "price", "prior_revenue", "prior_net_income", "prior_shares",
]


def statement_inputs(spark: SparkSession, root: str, f=None):
    """Canonical filings, merged statement values and the accessions that have statement files.

    The canonical filings are built once and shared by every branch of a job, so the
    stored filing table is de-duplicated once and its exchange is reused.
    """
    f = f if f is not None else filing_ops.canonical_filings(read_table(spark, root, "filing_metadata"))
    files = read_table(spark, root, "statement_files")
    merged_all = st.merged_values(st.filing_statement_values(f, files, keep_empty=True))
    merged = merged_all.where(F.col("value").isNotNull())
    has_files = merged_all.select("accession_number").distinct()
    return f, merged, has_files


def resolve_concepts(spark: SparkSession, root: str) -> DataFrame:
    """Formula inputs per filing with statements: own values, prior values and report-date price."""
    f, merged, has_files = statement_inputs(spark, root)
    r = ro.resolve_concepts(prior_ops.prior_filing(f), merged, has_files, read_table(spark, root, "price_data"))
    return r.select(*RESOLVED_COLUMNS)


def ratio_inputs_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often each formula input is found under each of its candidate names."""
    _, merged, has_files = statement_inputs(spark, root)
    return ro.ratio_inputs_coverage(merged, has_files)


def _one_ratio(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        f, merged, has_files = statement_inputs(spark, root)
        r = ro.resolve_concepts(prior_ops.prior_filing(f), merged, has_files, read_table(spark, root, "price_data"))
        return r.select("accession_number", "ticker", ro.ratio_columns()[name].alias(name))

    job.__name__ = name
    job.__doc__ = f"The {name} ratio of every filing with statements."
    return job


fcf_yield = _one_ratio("fcf_yield")
debt_to_equity = _one_ratio("debt_to_equity")
current_ratio = _one_ratio("current_ratio")
roe = _one_ratio("roe")
gross_margin = _one_ratio("gross_margin")
operating_margin = _one_ratio("operating_margin")
quick_ratio = _one_ratio("quick_ratio")
eps = _one_ratio("eps")
eps_change = _one_ratio("eps_change")
revenue_growth = _one_ratio("revenue_growth")


def ratio_candidates(canonical: DataFrame) -> DataFrame:
    """Canonical filings that carry both a report date and a filed date."""
    return canonical.where(F.col("ReportEndDate").isNotNull() & F.col("FiledDate").isNotNull())


def _ratios_for(spark: SparkSession, root: str, stored: DataFrame | None, created_at: dt.datetime,
                debt_basis: str = "liabilities") -> DataFrame:
    """Ratio rows for canonical filings, skipping accessions in ``stored`` when given."""
    f, merged, has_files = statement_inputs(spark, root)
    pending = ratio_candidates(f)
    if stored is not None:
        pending = pending.join(stored.select(F.col("accession_number").alias("AccessionNumber")), "AccessionNumber", "left_anti")
    priors = prior_ops.prior_filing(f)
    return ro.financial_ratios(pending, priors, merged, has_files, read_table(spark, root, "price_data"), created_at,
                               debt_basis)


def calculate_ratios(spark: SparkSession, root: str, created_at: dt.datetime = DEFAULT_CREATED_AT,
                     debt_basis: str = "liabilities") -> DataFrame:
    """Ratio rows for every filing without a stored ratio row (the rows an incremental run appends).

    ``debt_basis="borrowings"`` computes debt to equity from short- plus long-term debt.
    """
    return _ratios_for(spark, root, read_table(spark, root, "financial_ratios"), created_at, debt_basis)


def recompute_all_ratios(spark: SparkSession, root: str, created_at: dt.datetime = DEFAULT_CREATED_AT,
                         debt_basis: str = "liabilities") -> DataFrame:
    """Ratio rows for every stored filing, as a full rebuild of the ratio table."""
    return _ratios_for(spark, root, None, created_at, debt_basis)


def run_calculate_ratios(spark: SparkSession, root: str, target: str,
                         created_at: dt.datetime = DEFAULT_CREATED_AT) -> dict:
    """Append ratio rows for pending filings to the ratio table at ``target``; return counters.

    The target's existing columns are checked before writing; required columns must be
    non-null; NaN and infinity never reach the table (every ratio passes a finiteness test).
    """
    stored = read_or_empty(spark, target, schemas.FINANCIAL_RATIOS)
    rows = _ratios_for(spark, root, stored, created_at)
    f = filing_ops.canonical_filings(read_table(spark, root, "filing_metadata"))
    n_pending = ratio_candidates(f).join(
        stored.select(F.col("accession_number").alias("AccessionNumber")), "AccessionNumber", "left_anti").count()
    before = stored.count()
    append_table(spark, rows, target, schemas.FINANCIAL_RATIOS, schemas.RATIO_REQUIRED)
    written = spark.read.parquet(target).count() - before
    return {"pending": n_pending, "processed": written, "skipped_all_null": n_pending - written, "failed": 0}


def run_recompute_all_ratios(spark: SparkSession, root: str, table_root: str,
                             created_at: dt.datetime = DEFAULT_CREATED_AT) -> str:
    """Write a full rebuild of the ratio table as a new snapshot; returns its path."""
    rows = recompute_all_ratios(spark, root, created_at)
    ro_cols = [F.col(f.name).cast(f.dataType) for f in schemas.FINANCIAL_RATIOS.fields]
    return write_snapshot(rows.select(*ro_cols), table_root)


def drop_empty_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Stored ratio rows with at least one ratio present."""
    return ro.drop_empty_ratios(read_table(spark, root, "financial_ratios"))


def validate_ratio_table(spark: SparkSession, root: str) -> DataFrame:
    """Stored ratio rows that break a sink rule, with the reason."""
    return ro.validate_ratio_table(read_table(spark, root, "financial_ratios"))


def parse_ratio_responses(spark: SparkSession, root: str) -> DataFrame:
    """Ratios read from stored model responses."""
    return ro.parse_ratio_responses(read_table(spark, root, "ratio_responses"))


def ratio_history(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, stored ratio rows in report order with changes of key ratios."""
    return ro.ratio_history(read_table(spark, root, "financial_ratios"))


def ratio_quantiles_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of each stored ratio per sector."""
    meta = read_table(spark, root, "filing_metadata").where(F.col("AccessionNumber").isNotNull())
    sectors = meta.groupBy(F.col("AccessionNumber").alias("accession_number")).agg(
        F.max_by("Sector", F.struct(F.col("FiledDate").isNotNull(), "FiledDate", F.col("Sector").isNotNull(), "Sector")).alias("sector")
    )
    return ro.ratio_quantiles_by_sector(read_table(spark, root, "financial_ratios"), sectors)


def pending_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Stored filings with a ticker and report date but no stored ratio row (repeats kept)."""
    meta = read_table(spark, root, "filing_metadata").where(
        F.col("Ticker").isNotNull() & F.col("ReportEndDate").isNotNull())
    stored = read_table(spark, root, "financial_ratios").select(F.col("accession_number").alias("AccessionNumber")).where(
        F.col("AccessionNumber").isNotNull())
    return meta.join(stored, "AccessionNumber", "left_anti").select("Ticker", "ReportEndDate", "FiledDate", "AccessionNumber")


def sector_ratio_trends(spark: SparkSession, root: str) -> DataFrame:
    """Median and quartiles of each stored ratio per sector and report quarter."""
    return ro.sector_ratio_trends(read_table(spark, root, "financial_ratios"), read_table(spark, root, "filing_metadata"))
