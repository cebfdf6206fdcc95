"""As-of price lookup: the latest stored close on or up to N days before a probe date.

Spark has no as-of join in its DataFrame API. Because the look-back is a small, fixed
number of calendar days, each probe is expanded to its N + 1 candidate days and joined to
the daily closes on (ticker, day). That is an ordinary equi-join, so the work spreads by
(ticker, day) and a ticker holding a large share of all prices is not sorted in one task
(a window over ticker would be). Prices are first reduced to one row per (ticker, day)
with a partially aggregated ``max``, which also collapses repeated and restated loads.
Prices are semi-joined to the probed days before that, so only those days are reduced.
Spark picks the join by the sizes it meets: few probe days filter prices on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_date

DEFAULT_TOLERANCE_DAYS = 7


def daily_closes(prices: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row per (ticker, UTC day): the latest timestamp, then the highest adj_close (nulls lowest).

    ``w`` holds (date, adj_close) of the winning row; a null close stays null. Only the
    (ticker, day) pairs in ``wanted`` are reduced.
    """
    p = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).select(
        "ticker", utc_date(F.col("date")).alias("day"), "date", "adj_close"
    )
    p = p.join(wanted, ["ticker", "day"], "left_semi")
    return p.groupBy("ticker", "day").agg(F.max(F.struct("date", "adj_close")).alias("w"))


def attach_asof_prices(
    keys: DataFrame,
    prices: DataFrame,
    probes: dict[str, Column],
    key_cols: list[str],
    ticker_col: str = "ticker",
    tolerance_days: int = DEFAULT_TOLERANCE_DAYS,
) -> DataFrame:
    """Add ``{name}_date`` and ``{name}_price`` for each named probe date to every key row.

    The winner among a probe's candidates is the latest day, then the latest timestamp,
    then the highest close; its close is returned even when null (no fallback to an
    earlier row). Every probe of every key row is resolved in one join and one aggregation.
    """
    names = list(probes)
    exploded = keys.select(
        *key_cols,
        F.col(ticker_col).alias("_ticker"),
        F.explode_outer(F.array(*[
            F.struct(F.lit(n).alias("kind"), c.cast("date").alias("probe")) for n, c in probes.items()
        ])).alias("_p"),
    ).select(
        *key_cols, "_ticker", F.col("_p.kind").alias("_kind"),
        F.explode_outer(F.sequence(F.date_sub(F.col("_p.probe"), tolerance_days), F.col("_p.probe"))).alias("_day"),
    )
    wanted = exploded.where(F.col("_day").isNotNull()).select(
        F.col("_ticker").alias("ticker"), F.col("_day").alias("day")).distinct()
    daily = daily_closes(prices, wanted).select(
        F.col("ticker").alias("_ticker"), F.col("day").alias("_day"), F.col("w").alias("_w")
    )
    joined = exploded.join(daily, ["_ticker", "_day"], "left")
    aggs = [
        F.max(F.when((F.col("_kind") == F.lit(n)) & F.col("_w").isNotNull(),
                     F.struct(F.col("_day").alias("day"), F.col("_w.date").alias("ts"), F.col("_w.adj_close").alias("close"))))
        .alias(f"_{n}")
        for n in names
    ]
    out = joined.groupBy(*key_cols).agg(*aggs)
    return out.select(
        *key_cols,
        *[c for n in names for c in (F.col(f"_{n}.day").alias(f"{n}_date"), F.col(f"_{n}.close").alias(f"{n}_price"))],
    )


def asof_price(filings: DataFrame, prices: DataFrame, tolerance_days: int = DEFAULT_TOLERANCE_DAYS) -> DataFrame:
    """Each canonical filing's latest close within [ReportEndDate - tolerance, ReportEndDate]."""
    f = filings.where(F.col("ReportEndDate").isNotNull()).select(
        F.col("AccessionNumber").alias("accession_number"), F.col("Ticker").alias("ticker"),
        F.col("ReportEndDate").alias("probe_date"),
    )
    out = attach_asof_prices(
        f, prices, {"p": F.col("probe_date")}, ["accession_number", "ticker", "probe_date"],
        tolerance_days=tolerance_days,
    )
    return out.select("accession_number", "ticker", "probe_date", F.col("p_date").alias("price_date"), F.col("p_price").alias("price"))


def price_trend_ratio(filings: DataFrame, prices: DataFrame, tolerance_days: int = DEFAULT_TOLERANCE_DAYS) -> DataFrame:
    """Close 20 days before filing over close 50 days before filing (calendar days)."""
    from ledgerlake.functions.numbers import safe_divide

    f = filings.where(F.col("FiledDate").isNotNull()).select(
        F.col("AccessionNumber").alias("accession_number"), F.col("Ticker").alias("ticker"), "FiledDate"
    )
    out = attach_asof_prices(
        f, prices,
        {"p20": F.date_sub("FiledDate", 20), "p50": F.date_sub("FiledDate", 50)},
        ["accession_number", "ticker"], tolerance_days=tolerance_days,
    )
    return out.select(
        "accession_number", "ticker", F.col("p20_price").alias("p20"), F.col("p50_price").alias("p50"),
        safe_divide(F.col("p20_price"), F.col("p50_price")).alias("price_trend_ratio"),
    )
