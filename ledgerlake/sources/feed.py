"""Landed filing-search responses and company lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import blank_to_null, is_filled


def scan_filing_feed(polls: DataFrame) -> DataFrame:
    """One row per hit of every poll, copied exactly as landed; repeats stay.

    ``posexplode`` keeps the hit's position in its list; a null or empty list gives no row.
    """
    hits = polls.select("poll_id", "polled_at", "lookback_hours", F.posexplode("filings").alias("position", "hit"))
    return hits.select(
        "poll_id", "polled_at", "lookback_hours", "position",
        *[F.col(f"hit.{c}").alias(c) for c in (
            "ticker", "accessionNo", "formType", "filedAt", "periodOfReport",
            "linkToFilingDetails", "companyName", "cik", "primaryExchange")],
    )


def bulk_lookups(bulk: DataFrame) -> DataFrame:
    """Bulk file: entries with a SIC, keyed by upper-cased ticker; the greatest entry_key wins."""
    entries = bulk.where(is_filled(F.col("sic"))).select(
        F.upper("ticker").alias("ticker"),
        F.col("entry_key").try_cast("long").alias("entry_no"),
        "entry_key", "sic",
    )
    return entries.groupBy("ticker").agg(
        F.max_by(F.struct("entry_key", "sic"), F.struct("entry_no", "entry_key")).alias("w")
    ).select("ticker", F.col("w.sic").alias("sic"))


def detail_lookups(details: DataFrame) -> DataFrame:
    """Detail responses: per ticker as given, the latest fetch with a non-empty result list."""
    ok = details.where(F.size("results") > 0).select(
        "ticker", "fetched_at", F.col("results")[0].alias("first")
    )
    best = ok.groupBy("ticker").agg(
        F.max_by("first", F.struct("fetched_at", F.col("first.cik"), F.col("first.sic"))).alias("r")
    )
    return best.select(
        "ticker",
        blank_to_null(F.col("r.cik")).alias("cik"),
        blank_to_null(F.col("r.sic")).alias("sic"),
        blank_to_null(F.col("r.exchange")).alias("exchange"),
    )


def scan_company_lookups(bulk: DataFrame, details: DataFrame) -> DataFrame:
    """One lookup row per (ticker, source) from the bulk file and the detail responses."""
    b = bulk_lookups(bulk).select(
        "ticker", F.lit("bulk").alias("source"), F.lit(None).cast("string").alias("cik"), "sic",
        F.lit(None).cast("string").alias("exchange"),
    )
    d = detail_lookups(details).select("ticker", F.lit("detail").alias("source"), "cik", "sic", "exchange")
    return b.unionByName(d)
