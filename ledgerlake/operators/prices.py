"""Daily prices: vendor bar normalization, daily series, high-water marks and fetch windows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import bar_instant, utc_date
from ledgerlake.functions.numbers import finite_or_null, is_finite, safe_divide, text_to_double, text_to_long

BACKFILL_DAYS = 3652


def normalize_prices(bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Landed bars in the stored price schema, with ``keep`` columns; bars without a readable date are dropped."""
    return bars.select(
        "ticker",
        bar_instant(F.col("bar_date")).alias("date"),
        text_to_double(F.col("bar_open")).alias("open"),
        text_to_double(F.col("bar_high")).alias("high"),
        text_to_double(F.col("bar_low")).alias("low"),
        text_to_double(F.col("bar_close")).alias("adj_close"),
        text_to_long(F.col("bar_volume")).alias("volume"), *keep,
    ).where(F.col("date").isNotNull())


def daily_price_series(prices: DataFrame) -> DataFrame:
    """One row per (ticker, UTC day): the latest load, then the highest close, then the highest volume.

    A partially aggregated ``max`` over a struct, so repeated and restated loads of a hot
    ticker are collapsed on the map side before the shuffle.
    """
    p = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    best = p.groupBy("ticker", utc_date(F.col("date")).alias("day")).agg(
        F.max(F.struct("date", "adj_close", "volume", "open", "high", "low")).alias("w"),
        F.count(F.lit(1)).alias("loads"),
    )
    return best.select(
        "ticker", "day", F.col("w.open").alias("open"), F.col("w.high").alias("high"), F.col("w.low").alias("low"),
        F.col("w.adj_close").alias("adj_close"), F.col("w.volume").alias("volume"), "loads",
    )


def price_high_water(prices: DataFrame) -> DataFrame:
    """Latest stored UTC date per non-null ticker; only null dates give a null date."""
    return prices.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        utc_date(F.max("date")).alias("last_date")
    )


def price_fetch_windows(universe: DataFrame, marks: DataFrame, as_of: dt.date) -> DataFrame:
    """Half-open [start, end) windows of days still to fetch, per universe ticker.

    start is the day after the ticker's last stored day, or ``as_of`` minus the backfill
    span when nothing is stored; end is ``as_of`` + 1. Empty windows are dropped.
    """
    end = F.date_add(F.lit(as_of), 1)
    w = universe.join(marks, "ticker", "left").select(
        "ticker",
        F.coalesce(F.date_add("last_date", 1), F.date_sub(F.lit(as_of), BACKFILL_DAYS)).alias("start_date"),
        end.alias("end_date"),
    )
    return w.where(F.col("start_date") < F.col("end_date"))


def incremental_prices(normalized_bars: DataFrame, windows: DataFrame) -> DataFrame:
    """Normalized bars whose UTC day lies in their ticker's window; tickers without one give none."""
    day = utc_date(F.col("date"))
    return normalized_bars.join(windows, "ticker", "inner").where(
        (day >= F.col("start_date")) & (day < F.col("end_date"))
    ).select("ticker", "date", "open", "high", "low", "adj_close", "volume")


def price_restatement_check(prices: DataFrame) -> DataFrame:
    """Ticker-days whose stored closes disagree: counts, range and max/min spread."""
    p = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("adj_close").isNotNull())
    g = p.groupBy("ticker", utc_date(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("adj_close").alias("n_values"),
        F.min("adj_close").alias("min_close"),
        F.max("adj_close").alias("max_close"),
    ).where(F.col("n_values") >= 2)
    return g.withColumn(
        "spread", F.when(F.col("min_close") > 0, safe_divide(F.col("max_close"), F.col("min_close")))
    )


def distinct_price_tickers_by_month(prices: DataFrame) -> DataFrame:
    """Distinct tickers and rows with a stored close per UTC month.

    Distinct pairs (month, ticker) are formed first with a partially aggregated group-by,
    so the count is exact and no month's rows meet in one task; the pair set is bounded by
    tickers x months.
    """
    p = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("adj_close").isNotNull())
    pairs = p.groupBy(F.trunc(utc_date(F.col("date")), "month").alias("month"), "ticker").agg(
        F.count(F.lit(1)).alias("n")
    )
    return pairs.groupBy("month").agg(F.count(F.lit(1)).alias("tickers"), F.sum("n").alias("rows"))


def price_gap_report(prices: DataFrame, as_of: dt.date, stale_after_days: int = 7) -> DataFrame:
    """Per ticker: stored span, weekdays inside it with no stored price, and staleness at ``as_of``.

    Days are UTC calendar days of stored rows; weekdays are Monday to Friday (market
    holidays count as missing). Stored days are first reduced to distinct (ticker, day)
    pairs with a partially aggregated group-by, so restated loads of a hot ticker collapse
    before the shuffle; the weekday count runs over the span's dates, a calendar-bounded
    sequence per ticker.
    """
    days = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).groupBy(
        "ticker", utc_date(F.col("date")).alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    weekday = F.dayofweek("day").between(2, 6)
    per = days.groupBy("ticker").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("stored_days"), F.count_if(weekday).alias("_stored_weekdays"),
    )
    span_weekdays = F.size(F.filter(F.sequence("first_day", "last_day"), lambda d: F.dayofweek(d).between(2, 6)))
    since = F.datediff(F.lit(as_of), F.col("last_day"))
    return per.select(
        "ticker", "first_day", "last_day", "stored_days",
        (span_weekdays - F.col("_stored_weekdays")).cast("long").alias("missing_weekdays"),
        since.alias("days_since_last"), (since > stale_after_days).alias("stale"),
    )


PRICES = ["open", "high", "low", "adj_close"]


def restate_prices(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Each ticker's stored days as one series on the vendor's current adjustment, given by the landed bars.

    Days that were landed take the landed values. Others are scaled by what the next day in both says about the
    adjustment (the last such day, after it). Tickers without such a day stay as stored. The series is ordered per ticker
    after it was reduced to days, a set bounded by the calendar.
    """
    newest = F.max(F.struct("fetched_at", "date", "adj_close", "volume", "open", "high", "low"))
    landed = normalize_prices(bars, ["fetched_at"]).where("ticker is not null and adj_close > 0").groupBy(
        "ticker", utc_date(F.col("date")).alias("day")).agg(newest.alias("landed"))
    stored = daily_price_series(prices).select("ticker", "day", F.struct(*PRICES, "volume").alias("stored"))
    days = stored.join(landed, ["ticker", "day"], "full")
    own = F.col("stored.adj_close")
    scale = F.when(is_finite(own) & (own > 0), safe_divide(F.col("landed.adj_close"), own))
    order = Window.partitionBy("ticker").orderBy("day")
    after, before = order.rowsBetween(1, Window.unboundedFollowing), order.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("scale", scale).withColumn(
        "near", F.coalesce(F.first("scale", ignorenulls=True).over(after), F.last("scale", ignorenulls=True).over(before)))
    new = F.col("landed").isNotNull()
    factor = F.when(new | F.col("near").isNull(), F.lit(1.0)).otherwise(F.col("near"))
    value = lambda c: finite_or_null(F.when(new, F.col(f"landed.{c}")).otherwise(F.col(f"stored.{c}") * factor)).alias(c)
    return days.select(
        "ticker", "day", *map(value, PRICES), F.when(new, F.col("landed.volume")).otherwise(F.col("stored.volume")).alias("volume"), factor.alias("factor"),
        F.when(new, "landed").when(F.col("near").isNull(), "stored").otherwise("restated").alias("basis"),
    )


def daily_valuations(prices: DataFrame, filings: DataFrame) -> DataFrame:
    """Each trading day's company value, and the newest figures filed before that day in relation to it.

    ``filings`` has ``ticker``, ``accession_number``, ``report_end_date``, ``filed_date`` and the ratio inputs. Filings enter
    the ordered days of their ticker on the day after they were filed; the newest so far is a running maximum.
    """
    newest = F.struct("report_end_date", "filed_date", "accession_number", "shares", "net_income", "equity", "revenue", "operating_cash_flow", "capex")
    known = filings.where("filed_date is not null").groupBy("ticker", F.date_add("filed_date", 1).alias("day")).agg(F.max(newest).alias("filing"))
    days = daily_price_series(prices).where(is_finite(F.col("adj_close")) & (F.col("adj_close") > 0)).select("ticker", "day", "adj_close")
    so_far = F.max("filing").over(Window.partitionBy("ticker").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    valued = days.unionByName(known, allowMissingColumns=True).withColumn("f", so_far).where("adj_close is not null and f is not null")
    value = finite_or_null(F.col("adj_close") * F.col("f.shares"))
    valued = valued.withColumn("market_cap", F.when(value > 0, value))
    per_value = lambda c, name: safe_divide(c, F.col("market_cap")).alias(name)
    return valued.select(
        "ticker", "day", "adj_close", "f.accession_number", "market_cap", per_value(F.col("f.net_income"), "earnings_yield"),
        per_value(F.col("f.equity"), "book_to_market"), per_value(F.col("f.revenue"), "sales_yield"),
        per_value(F.col("f.operating_cash_flow") - F.col("f.capex"), "fcf_yield"),
    )


def unusual_moves(prices: DataFrame, window: int, threshold: float) -> DataFrame:
    """Days whose price change lies ``threshold`` standard deviations or more from the ticker's ``window`` changes before."""
    days = daily_price_series(prices).where(is_finite(F.col("adj_close")) & (F.col("adj_close") > 0))
    order = Window.partitionBy("ticker").orderBy("day")
    past = order.rowsBetween(-window, -1)
    change = days.select("ticker", "day", (F.col("adj_close") / F.lag("adj_close").over(order) - 1).alias("change"))
    seen = change.select("*", F.count("change").over(past).alias("n"), F.avg("change").over(past).alias("mean"), F.stddev_samp("change").over(past).alias("spread"))
    z = F.when((F.col("n") == window) & (F.col("spread") > 0), safe_divide(F.col("change") - F.col("mean"), F.col("spread")))
    return seen.select("ticker", "day", "change", z.alias("z")).where(F.abs("z") >= threshold)


def explain_moves(moves: DataFrame, filings: DataFrame, events: DataFrame, days: int) -> DataFrame:
    """Each move with the latest filing and all news events of its ticker on its day or up to ``days`` days before.

    ``filings``: one row per accession of the stored table. ``events``: news events. Both are joined day by day.
    """
    span = moves.select("ticker", "day", F.explode(F.sequence(F.date_sub("day", days), F.col("day"))).alias("on"))
    stored = filings.select(F.col("Ticker").alias("of"), "FiledDate", "AccessionNumber", "FormType")
    filed = span.join(stored, (F.col("ticker") == F.col("of")) & (F.col("on") == F.col("FiledDate"))).groupBy("ticker", "day").agg(
        F.max(F.struct("FiledDate", "AccessionNumber", "FormType")).alias("f"))
    news = span.join(events.select(F.col("ticker").alias("of"), "event_date", "event"), (F.col("ticker") == F.col("of")) & (F.col("on") == F.col("event_date")))
    news = news.groupBy("ticker", "day").agg(F.array_sort(F.collect_set("event")).alias("events"))
    return moves.join(filed, ["ticker", "day"], "left").join(news, ["ticker", "day"], "left").select(
        "ticker", "day", "change", "z", F.col("f.AccessionNumber").alias("accession_number"), F.col("f.FormType").alias("form_type"),
        F.coalesce("events", F.array().cast("array<string>")).alias("events"))
