"""Company profiles: lookup resolution, SIC classification and filing enrichment.

Profiles are a dimension keyed by ticker. Joins against them are plain equi-joins; AQE
turns them into broadcast joins when the measured profile table is small, and keeps a
shuffle join when it is not, so no size is assumed up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import blank_to_null, feed_ticker, is_filled
from ledgerlake.functions.sic import normalize_sic, sic_industry, sic_sector
from ledgerlake.sources.feed import bulk_lookups, detail_lookups


def classify_sic(entries: DataFrame, code_col: str = "code", precedence: str = "range") -> DataFrame:
    """Add sector and industry for a normalized SIC code column; no match gives nulls."""
    return entries.withColumn("sector", sic_sector(F.col(code_col), precedence)).withColumn(
        "industry", sic_industry(F.col(code_col), precedence)
    )


def resolve_profiles(tickers: DataFrame, bulk: DataFrame, details: DataFrame, precedence: str = "range") -> DataFrame:
    """One profile per ticker: bulk when its SIC normalizes, else detail, else none.

    ``tickers`` has one column ``ticker`` (distinct). Bulk entries are keyed by the
    upper-cased ticker, detail responses by the ticker as given.
    """
    b = bulk_lookups(bulk).select(F.col("ticker"), normalize_sic(F.col("sic")).alias("_bulk_code")).where(
        F.col("_bulk_code").isNotNull()
    )
    d = detail_lookups(details).select(
        "ticker", F.col("cik").alias("_d_cik"), normalize_sic(F.col("sic")).alias("_d_code"),
        F.col("exchange").alias("_d_exchange"), F.lit(True).alias("_d"),
    )
    j = tickers.join(b, "ticker", "left").join(d, "ticker", "left")
    use_bulk = F.col("_bulk_code").isNotNull()
    use_detail = ~use_bulk & F.col("_d").isNotNull()
    prof = j.select(
        "ticker",
        F.when(use_bulk, F.lit("bulk")).when(use_detail, F.lit("detail")).otherwise(F.lit("none")).alias("source"),
        F.when(use_detail, blank_to_null(F.col("_d_cik"))).alias("cik"),
        F.when(use_bulk, F.col("_bulk_code")).when(use_detail, F.col("_d_code")).alias("sic"),
        F.when(use_detail, blank_to_null(F.col("_d_exchange"))).alias("exchange"),
    )
    return classify_sic(prof, "sic", precedence)


def feed_tickers(hits: DataFrame) -> DataFrame:
    """Distinct upper-cased (not trimmed) feed tickers, neither null nor ''."""
    return hits.select(feed_ticker(F.col("ticker")).alias("ticker")).where(is_filled(F.col("ticker"))).distinct()


def resolve_companies(hits: DataFrame, bulk: DataFrame, details: DataFrame, precedence: str = "range") -> DataFrame:
    """A company profile for every ticker seen in the feed."""
    return resolve_profiles(feed_tickers(hits), bulk, details, precedence)


def unseen_tickers(hits: DataFrame, bulk: DataFrame) -> DataFrame:
    """Feed tickers whose bulk entry gives no usable SIC, so a detail lookup is needed."""
    known = bulk_lookups(bulk).where(normalize_sic(F.col("sic")).isNotNull()).select("ticker")
    return feed_tickers(hits).join(known, "ticker", "left_anti")


def enrich_filings(normalized: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add SIC, sector and industry from the profile; CIK prefers the filing, exchange the profile."""
    p = profiles.select(
        F.col("ticker").alias("_pt"), F.col("sic").alias("_sic"), F.col("sector").alias("_sector"),
        F.col("industry").alias("_industry"), F.col("cik").alias("_cik"), F.col("exchange").alias("_exchange"),
    )
    j = normalized.join(p, normalized["Ticker"] == p["_pt"], "left")
    out = []
    for c in normalized.columns:
        if c == "SIC":
            out.append(F.col("_sic").alias("SIC"))
        elif c == "Sector":
            out.append(F.col("_sector").alias("Sector"))
        elif c == "Industry":
            out.append(F.col("_industry").alias("Industry"))
        elif c == "CIK":
            out.append(F.coalesce(blank_to_null(F.col("CIK")), F.col("_cik")).alias("CIK"))
        elif c == "PrimaryExchange":
            out.append(F.coalesce(blank_to_null(F.col("_exchange")), blank_to_null(F.col("PrimaryExchange"))).alias("PrimaryExchange"))
        else:
            out.append(F.col(c))
    return j.select(*out)


def company_profiles(metadata: DataFrame, bulk: DataFrame, details: DataFrame) -> DataFrame:
    """A company dimension for every stored ticker, falling back to the latest stored CIK and exchange."""
    stored = metadata.where(is_filled(F.col("Ticker"))).select(
        F.upper("Ticker").alias("ticker"), "FiledDate", "AccessionNumber", "CIK", "PrimaryExchange"
    )
    latest = stored.groupBy("ticker").agg(
        F.min_by(F.struct("CIK", "PrimaryExchange"),
                 F.struct(F.col("FiledDate").isNull(), -F.unix_date("FiledDate"),
                          F.col("AccessionNumber").isNull(), "AccessionNumber")).alias("_s")
    )
    prof = resolve_profiles(stored.select("ticker").distinct(), bulk, details)
    j = prof.join(latest, "ticker", "left")
    return j.select(
        "ticker", "source",
        F.coalesce(F.col("cik"), F.col("_s.CIK")).alias("cik"),
        "sic",
        F.coalesce(F.col("exchange"), F.col("_s.PrimaryExchange")).alias("exchange"),
        "sector", "industry",
    )
