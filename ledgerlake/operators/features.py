"""Tables for analysis and prediction: features of filings, training rows, checks of model answers and of forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_date
from ledgerlake.functions.keys import is_filled
from ledgerlake.functions.numbers import finite_or_null, is_finite, safe_divide
from ledgerlake.operators.asof import attach_asof_prices
from ledgerlake.operators.ratios import input_columns, parse_ratio_responses
from ledgerlake.operators.reports import parse_filing_reports, parse_headline_reports
from ledgerlake.schemas import ALL_RATIOS, STATEMENT_RATIOS
from ledgerlake.sources.artifacts import txt_keys

FORECAST_DAYS = 90


def first_values(rows: DataFrame, key: str, order: list[Column], columns: dict[str, Column]) -> DataFrame:
    """One row per non-null ``key``: the first by ``order``. Rows that tie give each column's lowest non-null value.

    Two partial aggregations, so that repeated rows collapse before they are shuffled and no key is sorted.
    """
    tied = rows.where(F.col(key).isNotNull()).groupBy(key, F.struct(*[c.alias(f"o{k}") for k, c in enumerate(order)]).alias("place")).agg(
        *[F.min(c).alias(name) for name, c in columns.items()])
    return tied.groupBy(key).agg(F.min_by(F.struct(*columns), "place").alias("first")).select(key, "first.*")


def newest(column: str) -> list[Column]:
    """Order of a timestamp, latest first and nulls last."""
    return [F.col(column).isNull(), -F.unix_micros(column)]


def _report_accession(reports: DataFrame) -> DataFrame:
    return reports.withColumn("accession_number", txt_keys(F.col("path"))[1])


def report_sentiments(reports: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per accession, what its latest filing report and its latest readable news report say.

    ``known`` (``accession_number``, ``known_at``) leaves out reports written after that instant, and other accessions.
    """
    keep = ["written_at"]
    filing, news = _report_accession(parse_filing_reports(reports, keep)), _report_accession(parse_headline_reports(reports, keep)).where("parsed")
    if known is not None:
        filing, news = (r.join(known.select("accession_number", "known_at"), "accession_number").where("written_at <= known_at") for r in (filing, news))
    events = lambda impact: F.size(F.filter("events", lambda e: F.lower(e.impact) == impact))
    return first_values(filing, "accession_number", newest("written_at"), {c: F.col(c) for c in ("sentiment", "tone", "outlook", "catalyst")}).join(
        first_values(news, "accession_number", newest("written_at"), {
            "news_sentiment": F.col("sentiment"), "upward_events": events("upward"), "downward_events": events("downward")}),
        "accession_number", "full")


def filing_features(metadata: DataFrame, ratios: DataFrame, reports: DataFrame) -> DataFrame:
    """Each stored filing with its latest ratios and the sentiment of its reports, null where there is none."""
    stored = metadata.where(is_filled(F.col("Ticker")) & is_filled(F.col("AccessionNumber"))).withColumnRenamed("AccessionNumber", "accession_number")
    filings = first_values(stored, "accession_number", [F.col("FiledDate").isNull(), -F.unix_date("FiledDate"), F.col("Ticker")], {
        "ticker": F.col("Ticker"), "form_type": F.col("FormType"), "report_end_date": F.col("ReportEndDate"),
        "filed_date": F.col("FiledDate"), "sector": F.col("Sector")})
    latest = first_values(ratios, "accession_number", newest("created_at"), {r: finite_or_null(F.col(r)) for r in ALL_RATIOS})
    return filings.join(latest, "accession_number", "left").join(report_sentiments(reports), "accession_number", "left").select(
        "accession_number", "ticker", "form_type", "report_end_date", "filed_date", "sector", *ALL_RATIOS,
        "sentiment", "tone", "outlook", "catalyst", "news_sentiment", "upward_events", "downward_events")


def training_set(ratios: DataFrame, reports: DataFrame, prices: DataFrame, test_from: dt.date) -> DataFrame:
    """Filings as they were first known, with the return of the 90 days that followed.

    Returns that would reach from the training period into the test period are left out, and so are unknown ones.
    """
    first = first_values(ratios, "accession_number", [F.col("created_at")], {
        "ticker": F.col("ticker"), "known_at": F.col("created_at"), **{r: finite_or_null(F.col(r)) for r in ALL_RATIOS}})
    day = utc_date(F.col("known_at"))
    end = F.date_add(day, FORECAST_DAYS)
    priced = attach_asof_prices(first, prices, {"start": day, "end": end}, ["accession_number"]).select("accession_number", "start_price", "end_price")
    split = F.when(day >= F.lit(test_from), "test").when(end < F.lit(test_from), "train")
    known = first.join(priced, "accession_number").select("*", (safe_divide(F.col("end_price"), F.col("start_price")) - 1).alias("return_90d"), split.alias("split"))
    known = known.where(is_finite(F.col("return_90d")) & F.col("split").isNotNull())
    return known.join(report_sentiments(reports, first), "accession_number", "left").select(
        "accession_number", "ticker", "known_at", *ALL_RATIOS, "sentiment", "tone", "outlook", "catalyst", "news_sentiment",
        "start_price", "return_90d", "split")


def audit_ratio_responses(responses: DataFrame, computed: DataFrame, tolerance: float) -> DataFrame:
    """The ratios that a model answered last for each filing beside those computed from its statements."""
    answered = first_values(parse_ratio_responses(responses), "accession_number", newest("requested_at"), {r: F.col(r) for r in STATEMENT_RATIOS})
    exact = computed.select("accession_number", F.struct(*STATEMENT_RATIOS).alias("exact"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(r).alias("ratio"), F.col(r).alias("answered"), F.col(f"exact.{r}").alias("computed")) for r in STATEMENT_RATIOS]))
    verdict = (
        F.when(F.col("computed").isNull(), "only_answered").when(F.col("answered").isNull(), "only_computed")
        .when(F.abs(F.col("answered") - F.col("computed")) <= tolerance * F.abs("computed"), "agrees").otherwise("differs")
    )
    return answered.join(exact, "accession_number", "left").select("accession_number", pairs.alias("p")).select("accession_number", "p.*").where(
        "answered is not null or computed is not null").withColumn("verdict", verdict)


def forecast_backtest(reports: DataFrame, prices: DataFrame) -> DataFrame:
    """For each direction that news reports forecast, how often the price rose or fell over the 90 days after the report."""
    named = F.regexp_extract(F.lower("outlook"), "upward|downward|stable", 0)
    forecasts = parse_headline_reports(reports).where("parsed and outlook is not null and end_date is not null").select(
        "path", txt_keys(F.col("path"))[0].alias("ticker"), "end_date", F.when(named == "", "other").otherwise(named).alias("direction"))
    probes = {"start": F.col("end_date"), "end": F.date_add("end_date", FORECAST_DAYS)}
    priced = attach_asof_prices(forecasts, prices, probes, ["path", "direction"])
    change = finite_or_null(safe_divide(F.col("end_price"), F.col("start_price")) - 1)
    return priced.select("direction", change.alias("change")).groupBy("direction").agg(
        F.count("*").alias("reports"), F.count("change").alias("priced"), F.count_if(F.col("change") > 0).alias("rose"),
        F.count_if(F.col("change") < 0).alias("fell"), F.avg("change").alias("mean_change"))


# Per identity: the total, and two ratio inputs with their signs that add up to it.
IDENTITIES = {
    "gross_profit": ("grossprofit", {"revenue": 1, "cost_of_revenue": -1}),
    "balance_sheet": ("assets", {"total_liabilities": 1, "equity": 1}),
}


def derive_ratio_inputs(filings: DataFrame, merged: DataFrame, aliases: dict[str, list[str]]) -> DataFrame:
    """Ratio inputs that a filing leaves out but that follow from its other totals, with the identity that gives them.

    ``filings`` are those with statements. Only reported values are used, never derived ones.
    """
    inputs = {name: aliases[name] for _, terms in IDENTITIES.values() for name in terms}
    reported = input_columns(merged, inputs | {total: [total] for total, _ in IDENTITIES.values()})
    solved = []
    for identity, (total, terms) in IDENTITIES.items():
        for name, other in (tuple(terms), tuple(terms)[::-1]):
            value = F.when(F.col(name).isNull(), (F.col(total) - terms[other] * F.col(other)) * terms[name])
            solved.append(F.struct(F.lit(name).alias("input"), value.alias("value"), F.lit(identity).alias("identity")))
    return filings.join(reported, "accession_number").select("accession_number", "ticker", F.explode(F.array(*solved)).alias("s")).select(
        "accession_number", "ticker", "s.*").where("value is not null")
