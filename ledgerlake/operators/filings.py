"""Stored and landed filings: canonical rows, filters, normalization, validation and work lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlake.functions.dates import iso_instant, leading_date
from ledgerlake.functions.keys import blank_to_null, clean_accession, feed_ticker, is_ascii, is_blank, is_filled
from ledgerlake.schemas import FILING_COLUMNS

DEFAULT_FORMS = ["10-K", "10-Q"]


def as_utc(instant: dt.datetime) -> dt.datetime:
    """An aware datetime; a naive one is read as UTC (never as the driver's local time)."""
    return instant.replace(tzinfo=dt.timezone.utc) if instant.tzinfo is None else instant


def _latest_then_lowest_ticker(filed: Column, ticker: Column, rest: list[Column]) -> Column:
    """Sort key whose minimum is the latest filed date (nulls last), then the lowest ticker (nulls last)."""
    return F.struct(
        filed.isNull(), -F.unix_date(filed), ticker.isNull(), ticker, *rest
    )


def one_per_accession(df: DataFrame, accession: Column | None = None) -> DataFrame:
    """One filing row per accession: latest FiledDate, then lowest Ticker; other columns break ties.

    A grouped ``min_by`` so the choice is partially aggregated before the shuffle.
    """
    acc = accession if accession is not None else F.col("AccessionNumber")
    cols = [c for c in FILING_COLUMNS if c in df.columns]
    keyed = df.withColumn("_acc", acc)
    key = _latest_then_lowest_ticker(F.col("FiledDate"), F.col("Ticker"), [F.col(c) for c in cols])
    best = keyed.groupBy("_acc").agg(F.min_by(F.struct(*cols), key).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def canonical_filings(metadata: DataFrame) -> DataFrame:
    """Filings with non-empty Ticker and AccessionNumber, one row per AccessionNumber."""
    return one_per_accession(metadata.where(is_filled(F.col("Ticker")) & is_filled(F.col("AccessionNumber"))))


def dedupe_filing_metadata(metadata: DataFrame) -> DataFrame:
    """One stored row per non-empty AccessionNumber: latest FiledDate, then lowest Ticker."""
    return one_per_accession(metadata.where(is_filled(F.col("AccessionNumber"))))


def parse_forms(forms: str | list[str] | None) -> list[str]:
    """A comma list (or list) of form types: items trimmed, blanks dropped; empty means the default."""
    if forms is None:
        return list(DEFAULT_FORMS)
    items = forms.split(",") if isinstance(forms, str) else list(forms)
    cleaned = [f.strip() for f in items if f and f.strip()]
    return cleaned or list(DEFAULT_FORMS)


def filter_form_types(metadata: DataFrame, forms: str | list[str] | None = None) -> DataFrame:
    """Stored rows whose FormType equals a listed form exactly; null never passes."""
    return metadata.where(F.col("FormType").isin(parse_forms(forms)))


def filter_recent_filings(
    hits: DataFrame,
    as_of: dt.datetime,
    hours: int = 24,
    forms: list[str] | None = None,
    tickers: list[str] | None = None,
) -> DataFrame:
    """Feed hits of the wanted forms filed in [as_of - hours, as_of], optionally for listed tickers.

    ``hits`` is the output of ``scan_filing_feed``. A filedAt that cannot be read as an
    instant never passes; a naive ``as_of`` is taken as UTC.
    """
    forms = DEFAULT_FORMS if forms is None else forms
    as_of = as_utc(as_of)
    end = F.lit(as_of).cast("timestamp")
    start = F.lit(as_of - dt.timedelta(hours=hours)).cast("timestamp")
    out = hits.withColumn("filed_at", iso_instant(F.col("filedAt"))).where(
        F.col("filed_at").between(start, end) & F.col("formType").isin(forms)
    )
    if tickers is not None:
        wanted = sorted({t.strip().upper() for t in tickers if t and t.strip()})
        out = out.where(F.upper(F.trim(F.col("ticker"))).isin(wanted))
    return out.select(
        "poll_id", F.col("position").cast("int").alias("position"), F.col("ticker"),
        clean_accession(F.col("accessionNo")).alias("accession_number"),
        F.col("formType").alias("form_type"), "filed_at",
    )


def normalize_filings(hits: DataFrame) -> DataFrame:
    """Each feed hit as the 15-column filing row (before enrichment), keyed by poll and position."""
    return hits.select(
        "poll_id", F.col("position").cast("int").alias("position"),
        blank_to_null(feed_ticker(F.col("ticker"))).alias("Ticker"),
        leading_date(F.col("periodOfReport")).alias("ReportEndDate"),
        leading_date(F.col("filedAt")).alias("FiledDate"),
        blank_to_null(F.col("formType")).alias("FormType"),
        blank_to_null(clean_accession(F.col("accessionNo"))).alias("AccessionNumber"),
        blank_to_null(F.col("linkToFilingDetails")).alias("LinkToFilingDetails"),
        F.lit(None).cast("string").alias("SIC"),
        F.lit(None).cast("string").alias("Sector"),
        F.lit(None).cast("string").alias("Industry"),
        blank_to_null(F.col("companyName")).alias("CompanyName"),
        blank_to_null(F.col("cik")).alias("CIK"),
        blank_to_null(F.col("primaryExchange")).alias("PrimaryExchange"),
        F.lit(None).cast("string").alias("IncomeStatementURI"),
        F.lit(None).cast("string").alias("BalanceSheetURI"),
        F.lit(None).cast("string").alias("CashFlowURI"),
    )


# Required fields per stage, in the order they are checked.
STAGE_FIELDS = {
    "download": ["Ticker", "AccessionNumber", "LinkToFilingDetails"],
    "ratios": ["Ticker", "AccessionNumber", "ReportEndDate", "FiledDate"],
    "extraction": ["Ticker", "AccessionNumber"],
}


def _missing(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    return is_blank(c) if dict(df.dtypes)[col] == "string" else c.isNull()


def validate_filings(metadata: DataFrame) -> DataFrame:
    """Every stored row once per stage, with the first missing field (or null when it passes)."""
    stages = []
    for stage, fields in STAGE_FIELDS.items():
        reason = F.lit(None).cast("string")
        checks = [(_missing(metadata, f), F.lit(f)) for f in fields]
        if stage == "extraction":
            checks.append((~(is_ascii(F.col("Ticker")) & is_ascii(F.col("AccessionNumber"))), F.lit("non_ascii")))
        for cond, val in reversed(checks):
            reason = F.when(cond, val).otherwise(reason)
        stages.append(F.struct(F.lit(stage).alias("stage"), reason.alias("reject_reason")))
    return metadata.select("Ticker", "AccessionNumber", F.explode(F.array(*stages)).alias("s")).select(
        "Ticker", "AccessionNumber", "s.stage", "s.reject_reason"
    )


def new_filings(hits: DataFrame, metadata: DataFrame) -> DataFrame:
    """Feed hits whose cleaned accession is non-empty and not yet stored (left anti join)."""
    h = hits.select(
        "poll_id", F.col("position").cast("int").alias("position"),
        F.upper("ticker").alias("ticker"), clean_accession(F.col("accessionNo")).alias("accession_number"),
    ).where(is_filled(F.col("accession_number")))
    stored = metadata.select(F.col("AccessionNumber").alias("accession_number")).where(F.col("accession_number").isNotNull())
    return h.join(stored, "accession_number", "left_anti").select("poll_id", "position", "ticker", "accession_number")


def latest_filings(metadata: DataFrame, n: int = 100) -> DataFrame:
    """The newest n canonical filings (0 = all), ranked by FiledDate desc nulls last, Ticker, accession.

    A filing's rank adds up the filings of later dates, those of lower tickers on its own date and its
    place among its ticker's filings of that date. Only counts are ordered over all dates, one row each,
    so no task sorts the whole table.
    """
    f = canonical_filings(metadata).select(
        F.col("Ticker").alias("ticker"), F.col("AccessionNumber").alias("accession_number"),
        F.col("FiledDate").alias("filed_date"),
    )
    if n and n > 0:
        f = f.orderBy(F.col("filed_date").desc_nulls_last(), "ticker", "accession_number").limit(n)

    def sum_before(count: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(count).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    counts = f.groupBy(F.col("filed_date").alias("date"), F.col("ticker").alias("of")).agg(F.count("*").alias("own"))
    dates = counts.groupBy(F.col("date").alias("on")).agg(F.sum("own").alias("filed")).select(
        "on", sum_before("filed", Window.orderBy(F.col("on").desc_nulls_last())).alias("later"))
    before = counts.withColumn("lower", sum_before("own", Window.partitionBy("date").orderBy("of"))).join(
        dates, F.col("date").eqNullSafe(F.col("on")))
    place = F.row_number().over(Window.partitionBy("filed_date", "ticker").orderBy("accession_number"))
    return f.withColumn("place", place).join(
        before, F.col("filed_date").eqNullSafe(F.col("date")) & (F.col("ticker") == F.col("of"))
    ).select((F.col("later") + F.col("lower") + F.col("place")).cast("int").alias("rank"), "ticker", "accession_number", "filed_date")


def news_windows(metadata: DataFrame, days: int = 30) -> DataFrame:
    """For each 10-K/10-Q filing, the inclusive window of ``days`` days before its filed date."""
    f = canonical_filings(metadata.where(F.col("FormType").isin(DEFAULT_FORMS) & F.col("FiledDate").isNotNull()))
    return f.select(
        F.col("AccessionNumber").alias("accession_number"), F.col("Ticker").alias("ticker"),
        F.date_sub("FiledDate", days).alias("start_date"), F.col("FiledDate").alias("end_date"),
    )


def ticker_universe(metadata: DataFrame) -> DataFrame:
    """Distinct stored tickers, neither null nor '', exactly as stored."""
    return metadata.where(is_filled(F.col("Ticker"))).select(F.col("Ticker").alias("ticker")).distinct()


def duplicate_accessions(metadata: DataFrame) -> DataFrame:
    """Accessions stored more than once, with how their copies differ."""
    return (
        metadata.where(F.col("AccessionNumber").isNotNull())
        .groupBy(F.col("AccessionNumber").alias("accession_number"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("Ticker").alias("tickers"),
            F.count_distinct("FiledDate").alias("filed_dates"),
            F.min("FiledDate").alias("first_filed"),
            F.max("FiledDate").alias("last_filed"),
        )
        .where(F.col("copies") >= 2)
    )


# Filing deadlines in days after the period end, by form (the longest, non-accelerated limits).
FILING_DEADLINE_DAYS = {"10-K": 90, "10-Q": 45}


def filing_latency(filings: DataFrame) -> DataFrame:
    """Days from report end to filing for each canonical 10-K/10-Q filing, against its deadline.

    ``late`` is true when the filing came after the form's deadline; filings without
    either date are left out.
    """
    f = filings.where(F.col("FormType").isin(list(FILING_DEADLINE_DAYS))
                      & F.col("ReportEndDate").isNotNull() & F.col("FiledDate").isNotNull())
    deadline = F.lit(None).cast("int")
    for form, days in FILING_DEADLINE_DAYS.items():
        deadline = F.when(F.col("FormType") == F.lit(form), F.lit(days)).otherwise(deadline)
    days = F.datediff("FiledDate", "ReportEndDate")
    return f.select(
        F.col("AccessionNumber").alias("accession_number"), F.col("Ticker").alias("ticker"),
        F.col("FormType").alias("form_type"), F.col("Sector").alias("sector"),
        F.col("ReportEndDate").alias("report_end_date"), F.col("FiledDate").alias("filed_date"),
        days.alias("latency_days"), deadline.alias("deadline_days"), (days > deadline).alias("late"),
    )
