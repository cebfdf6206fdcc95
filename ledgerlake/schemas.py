"""Declared schemas of the stored tables and landed inputs.

Every reader passes one of these to ``spark.read.schema`` so that types never depend on
inference and a column pruned by a query is never read.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, D, TS, DBL, L, I = StringType(), DateType(), TimestampType(), DoubleType(), LongType(), IntegerType()

FILING_COLUMNS = [
    "Ticker", "ReportEndDate", "FiledDate", "FormType", "AccessionNumber", "LinkToFilingDetails",
    "SIC", "Sector", "Industry", "CompanyName", "CIK", "PrimaryExchange",
    "IncomeStatementURI", "BalanceSheetURI", "CashFlowURI",
]

FILING_METADATA = _struct(
    ("Ticker", S), ("ReportEndDate", D), ("FiledDate", D), ("FormType", S), ("AccessionNumber", S),
    ("LinkToFilingDetails", S), ("SIC", S), ("Sector", S), ("Industry", S), ("CompanyName", S),
    ("CIK", S), ("PrimaryExchange", S), ("IncomeStatementURI", S), ("BalanceSheetURI", S),
    ("CashFlowURI", S),
)

PRICE_DATA = _struct(
    ("ticker", S), ("date", TS), ("open", DBL), ("high", DBL), ("low", DBL), ("adj_close", DBL),
    ("volume", L),
)

# The eleven ratios, in table order; the first ten come from statements.
STATEMENT_RATIOS = [
    "debt_to_equity", "fcf_yield", "current_ratio", "roe", "gross_margin", "operating_margin",
    "quick_ratio", "eps", "eps_change", "revenue_growth",
]
ALL_RATIOS = STATEMENT_RATIOS + ["price_trend_ratio"]

FINANCIAL_RATIOS = StructType(
    [
        StructField("ticker", S, False),
        StructField("accession_number", S, False),
        StructField("report_end_date", D, False),
        StructField("filed_date", D, True),
    ]
    + [StructField(r, DBL, True) for r in ALL_RATIOS]
    + [
        StructField("shares_outstanding", DBL, True),
        StructField("data_source", S, True),
        StructField("created_at", TS, False),
    ]
)
RATIO_REQUIRED = ["ticker", "accession_number", "report_end_date", "created_at"]

FEED_HIT = _struct(
    ("ticker", S), ("accessionNo", S), ("formType", S), ("filedAt", S), ("periodOfReport", S),
    ("linkToFilingDetails", S), ("companyName", S), ("cik", S), ("primaryExchange", S),
)
FEED_POLLS = _struct(
    ("poll_id", L), ("polled_at", TS), ("lookback_hours", I), ("query", S),
    ("filings", ArrayType(FEED_HIT, True)),
)

COMPANY_BULK = _struct(("entry_key", S), ("ticker", S), ("title", S), ("sic", S))
COMPANY_DETAILS = _struct(
    ("ticker", S), ("fetched_at", TS), ("http_status", I),
    ("results", ArrayType(_struct(("cik", S), ("sic", S), ("exchange", S), ("name", S)), True)),
)

PRICE_BARS = _struct(
    ("ticker", S), ("fetched_at", TS), ("bar_date", S), ("bar_open", S), ("bar_high", S),
    ("bar_low", S), ("bar_close", S), ("bar_volume", S), ("dividends", S), ("stock_splits", S),
)

XBRL_DOCS = _struct(("accession_number", S), ("ticker", S), ("fetched_at", TS), ("body", S))
XBRL_FETCHES = _struct(("accession_number", S), ("ticker", S), ("attempted_at", TS), ("http_status", I), ("error", S))
STATEMENT_FILES = _struct(("path", S), ("size", L), ("written_at", TS), ("body", S))
FILING_PDFS = _struct(("path", S), ("length", L), ("modificationTime", TS), ("content", BinaryType()))
REPORT_FILES = _struct(("path", S), ("written_at", TS), ("body", S))
RATIO_RESPONSES = _struct(("ticker", S), ("accession_number", S), ("requested_at", TS), ("response", S))

TABLES = {
    "filing_metadata": FILING_METADATA,
    "price_data": PRICE_DATA,
    "financial_ratios": FINANCIAL_RATIOS,
    "feed_polls": FEED_POLLS,
    "company_bulk": COMPANY_BULK,
    "company_details": COMPANY_DETAILS,
    "price_bars": PRICE_BARS,
    "xbrl_docs": XBRL_DOCS,
    "xbrl_fetches": XBRL_FETCHES,
    "statement_files": STATEMENT_FILES,
    "filing_pdfs": FILING_PDFS,
    "report_files": REPORT_FILES,
    "ratio_responses": RATIO_RESPONSES,
}


def nullable(schema: StructType) -> StructType:
    """The same schema with every field nullable, for reading files written by others."""
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def with_batch(schema: StructType) -> StructType:
    """A copy of ``schema`` with the ``batch`` partition column of streamed outputs."""
    return StructType(list(schema.fields) + [StructField("batch", LongType(), True)])
