"""Financial ratios from merged statement values, prior filings and as-of prices.

The formulas are computed exactly with JVM expressions: every ratio is null when an
input is null, a denominator is zero or the result is not finite; negatives are valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.xbrl import STRICT_JSON, is_json_object
from ledgerlake.functions.keys import is_blank
from ledgerlake.functions.numbers import finite_or_null, is_finite, text_to_double
from ledgerlake.operators.asof import attach_asof_prices
from ledgerlake.operators.filings import as_utc
from ledgerlake.schemas import ALL_RATIOS, STATEMENT_RATIOS

# Formula inputs and the merged statement names they are read from, first name first;
# a later name is used only when the earlier ones are absent or null.
CONCEPT_ALIASES = {
    "revenue": ["revenuefromcontractwithcustomerexcludingassessedtax"],
    "cost_of_revenue": ["costofrevenue"],
    "operating_income": ["operatingincomeloss"],
    "net_income": ["netincomeloss"],
    "inventory": ["inventorynet"],
    "operating_cash_flow": ["netcashprovidedbyusedinoperatingactivities"],
    "capex": ["paymentstoacquireotherproductiveassets"],
    "shares": ["shares_outstanding"],
    "total_liabilities": ["total_liabilities", "liabilities"],
    "equity": ["total_equity", "stockholdersequity"],
    "current_assets": ["current_assets", "assetscurrent"],
    "current_liabilities": ["current_liabilities", "liabilitiescurrent"],
}
# Borrowings, used for debt_to_equity only with debt_basis="borrowings".
BORROWING_ALIASES = {
    "short_term_debt": ["short_term_debt", "debtcurrent"],
    "long_term_debt": ["long_term_debt", "longtermdebtnoncurrent"],
}
PRIOR_INPUTS = ["revenue", "net_income", "shares"]


def input_columns(merged: DataFrame, aliases: dict[str, list[str]]) -> DataFrame:
    """One row per filing with one column per formula input, from long merged values.

    A single partially aggregated group-by with conditional columns; no map is built.
    """
    names = sorted({n for ns in aliases.values() for n in ns})
    wide = merged.where(F.col("name").isin(names)).groupBy("accession_number").agg(
        *[F.expr(f"max(CASE WHEN name = '{n}' THEN value END)").alias(f"_n_{n}") for n in names]
    )
    return wide.select(
        "accession_number",
        *[F.expr(f"coalesce({', '.join(f'_n_{n}' for n in ns)})").alias(inp) for inp, ns in aliases.items()],
    )


def ratio_inputs_coverage(merged: DataFrame, has_files: DataFrame,
                          aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Per formula input and candidate name: filings with a usable value, and their share.

    ``rank`` is the name's place in the input's alias list (0 = first choice); ``used``
    counts the filings where this name is the one the ratio jobs would read (no earlier
    name has a value). The alias table is a literal of a few dozen rows, exploded inside
    the plan and joined as a broadcast of that fixed size.
    """
    aliases = aliases or {**CONCEPT_ALIASES, **BORROWING_ALIASES}
    table = F.explode(F.array(*[
        F.struct(F.lit(inp).alias("input"), F.lit(i).alias("rank"), F.lit(n).alias("name"))
        for inp, names in aliases.items() for i, n in enumerate(names)
    ]))
    alias_df = merged.sparkSession.range(1).select(table.alias("a")).select("a.*")
    hits = merged.join(F.broadcast(alias_df), "name").select("accession_number", "input", "rank", "name")
    first = hits.groupBy("accession_number", "input").agg(F.min("rank").alias("_first"))
    j = hits.join(first, ["accession_number", "input"])
    total = has_files.select("accession_number").distinct().count()
    per = j.groupBy("input", "rank", "name").agg(
        F.count(F.lit(1)).alias("filings"),
        F.count_if(F.col("rank") == F.col("_first")).alias("used"),
    )
    return per.select(
        "input", "rank", "name", "filings", "used",
        (F.col("filings") / F.lit(total)).alias("share") if total else F.lit(None).cast("double").alias("share"),
    )


def resolve_concepts(priors: DataFrame, merged: DataFrame, has_files: DataFrame, prices: DataFrame,
                     aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Formula inputs of each filing with statements, its prior's inputs and its report-date price.

    ``priors``: prior_filing rows. ``merged``: merge_statements rows. ``has_files``: the
    accessions with at least one statement file.
    """
    aliases = aliases or {**CONCEPT_ALIASES, **BORROWING_ALIASES}
    inputs = input_columns(merged, aliases)
    base = priors.join(has_files.select("accession_number").distinct(), "accession_number", "left_semi")
    prior_inputs = inputs.select(
        F.col("accession_number").alias("prior_accession_number"),
        *[F.col(c).alias(f"prior_{c}") for c in PRIOR_INPUTS],
    )
    price = attach_asof_prices(
        base.select("accession_number", "ticker", "report_end_date"), prices,
        {"report": F.col("report_end_date")}, ["accession_number"],
    ).select("accession_number", F.col("report_price").alias("price"))
    return (
        base.join(inputs, "accession_number", "left")
        .join(prior_inputs, "prior_accession_number", "left")
        .join(price, "accession_number", "left")
    )


def _finite_div(num: str, den: str) -> str:
    """SQL for num / den that is null unless the result is a finite number (NaN compares above infinity)."""
    q = f"try_divide({num}, {den})"
    return f"(CASE WHEN abs({q}) < CAST('Infinity' AS DOUBLE) THEN {q} END)"


def ratio_sql(debt_basis: str = "liabilities") -> dict[str, str]:
    """The ten statement ratios as SQL expressions over resolved inputs.

    Each is one expression string, so a ratio costs one call to build however deep it is.
    """
    if debt_basis == "liabilities":
        debt = "total_liabilities"
    elif debt_basis == "borrowings":
        debt = "(short_term_debt + long_term_debt)"
    else:
        raise ValueError("debt_basis must be 'liabilities' or 'borrowings'")
    eps = _finite_div("net_income", "shares")
    prior_eps = _finite_div("prior_net_income", "prior_shares")
    return {
        "debt_to_equity": _finite_div(debt, "equity"),
        "fcf_yield": f"(CASE WHEN shares * price > 0 THEN {_finite_div('(operating_cash_flow - capex)', '(shares * price)')} END)",
        "current_ratio": _finite_div("current_assets", "current_liabilities"),
        "roe": _finite_div("net_income", "equity"),
        "gross_margin": _finite_div("(revenue - cost_of_revenue)", "revenue"),
        "operating_margin": _finite_div("operating_income", "revenue"),
        "quick_ratio": _finite_div("(current_assets - inventory)", "current_liabilities"),
        "eps": eps,
        "eps_change": _finite_div(f"({eps} - {prior_eps})", prior_eps),
        "revenue_growth": _finite_div("(revenue - prior_revenue)", "prior_revenue"),
    }


def ratio_columns(debt_basis: str = "liabilities") -> dict[str, Column]:
    """The ten statement ratios as columns over resolved inputs."""
    return {k: F.expr(v) for k, v in ratio_sql(debt_basis).items()}


def any_ratio_present(cols: list[str] | None = None) -> Column:
    """True when at least one of the ratio columns is non-null and finite."""
    cols = cols or ALL_RATIOS
    return F.expr(" OR ".join(f"coalesce(abs({r}) < CAST('Infinity' AS DOUBLE), false)" for r in cols))


def financial_ratios(pending: DataFrame, priors: DataFrame, merged: DataFrame, has_files: DataFrame,
                     prices: DataFrame, created_at: dt.datetime, debt_basis: str = "liabilities") -> DataFrame:
    """Ratio rows for the ``pending`` canonical filings (report and filed dates present).

    Three as-of probes per filing (report end, filed - 20, filed - 50) are resolved in a
    single join; statement inputs come from conditional aggregation of merged values; rows
    whose eleven ratios are all null are dropped.
    """
    f = pending.select(
        F.col("AccessionNumber").alias("accession_number"), F.col("Ticker").alias("ticker"),
        F.col("ReportEndDate").alias("report_end_date"), F.col("FiledDate").alias("filed_date"),
    )
    px = attach_asof_prices(
        f, prices,
        {"report": F.col("report_end_date"), "p20": F.date_sub("filed_date", 20), "p50": F.date_sub("filed_date", 50)},
        ["accession_number"],
    )
    inputs = input_columns(merged, {**CONCEPT_ALIASES, **BORROWING_ALIASES})
    prior_inputs = inputs.select(
        F.col("accession_number").alias("prior_accession_number"),
        *[F.col(c).alias(f"prior_{c}") for c in PRIOR_INPUTS],
    )
    files = has_files.select("accession_number").distinct().withColumn("_files", F.lit(True))
    rows = (
        f.join(priors.select("accession_number", "prior_accession_number"), "accession_number", "left")
        .join(files, "accession_number", "left")
        .join(inputs, "accession_number", "left")
        .join(prior_inputs, "prior_accession_number", "left")
        .join(px, "accession_number", "left")
        .withColumn("price", F.col("report_price"))
    )
    gcs = F.coalesce(F.col("_files"), F.lit(False))
    sql = ratio_sql(debt_basis)
    out = rows.select(
        "ticker", "accession_number", "report_end_date", "filed_date",
        *[F.expr(f"CASE WHEN coalesce(_files, false) THEN {sql[r]} END").alias(r) for r in STATEMENT_RATIOS],
        F.expr(_finite_div("p20_price", "p50_price")).alias("price_trend_ratio"),
        F.when(gcs, finite_or_null(F.col("shares"))).alias("shares_outstanding"),
        F.when(gcs, F.lit("gcs")).otherwise(F.lit("none")).alias("data_source"),
        F.lit(as_utc(created_at)).cast("timestamp").alias("created_at"),
    )
    return out.where(any_ratio_present())


def drop_empty_ratios(ratios: DataFrame) -> DataFrame:
    """Stored ratio rows with at least one of the eleven ratios non-null and finite."""
    return ratios.where(any_ratio_present())


def validate_ratio_table(ratios: DataFrame) -> DataFrame:
    """Each stored ratio row that breaks a sink rule, with the first failing rule."""
    non_finite = F.lit(False)
    for r in ALL_RATIOS + ["shares_outstanding"]:
        non_finite = non_finite | F.coalesce(F.isnan(F.col(r)) | (F.abs(F.col(r)) == F.lit(float("inf"))), F.lit(False))
    rules = [
        (is_blank(F.col("ticker")), "missing_ticker"),
        (is_blank(F.col("accession_number")), "missing_accession"),
        (F.col("report_end_date").isNull(), "missing_report_end_date"),
        (F.col("created_at").isNull(), "missing_created_at"),
        (non_finite, "non_finite"),
        (~F.coalesce(F.col("data_source").isin("gcs", "none"), F.lit(False)), "bad_data_source"),
        (~any_ratio_present(), "all_null"),
    ]
    reason = F.lit(None).cast("string")
    for cond, name in reversed(rules):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return ratios.select("ticker", "accession_number", "report_end_date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


RESPONSE_SCHEMA = "struct<" + ", ".join(f"{r}: string" for r in STATEMENT_RATIOS) + ">"


def parse_ratio_responses(responses: DataFrame) -> DataFrame:
    """Ten ratios read from each stored model response; anything but a strict JSON object gives nulls."""
    parsed = F.when(is_json_object(F.col("response")), F.from_json(F.col("response"), RESPONSE_SCHEMA, STRICT_JSON))
    return responses.select(
        "ticker", "accession_number", "requested_at",
        *[text_to_double(parsed[r]).alias(r) for r in STATEMENT_RATIOS],
    )


def ratio_history(ratios: DataFrame) -> DataFrame:
    """Each ticker's statement-based ratio rows in report order, with changes since the previous row.

    No window spans a whole ticker. Rows are reduced to one per accession, then ranked
    within (ticker, report date) groups; a per-date summary (row count and last row) is
    ordered per ticker, a set bounded by the calendar; each row's sequence number is its
    date's offset plus its rank, and its predecessor is the previous row of its own date
    or the last row of the previous date.
    """
    from pyspark.sql import Window

    g = ratios.where(F.col("data_source") == F.lit("gcs"))
    one = g.groupBy("accession_number").agg(
        F.max_by(F.struct("ticker", "report_end_date", "roe", "gross_margin", "debt_to_equity"),
                 F.struct("created_at", F.col("roe").isNotNull(), "roe", "ticker")).alias("r")
    ).select("accession_number", "r.*")
    row = F.struct("accession_number", "roe", "gross_margin", "debt_to_equity")
    w_in = Window.partitionBy("ticker", "report_end_date").orderBy("accession_number")
    within = one.select("*", F.row_number().over(w_in).alias("_rank"), F.lag(row).over(w_in).alias("_prev_in"))
    per_date = one.groupBy("ticker", "report_end_date").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(row, F.col("accession_number")).alias("_last"))
    w_d = Window.partitionBy("ticker").orderBy("report_end_date")
    dates = per_date.select(
        "ticker", "report_end_date",
        F.coalesce(F.sum("_n").over(w_d.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(w_d).alias("_prev_date"),
    )
    h = within.join(dates, ["ticker", "report_end_date"]).withColumn(
        "prev", F.when(F.col("_rank") == 1, F.col("_prev_date")).otherwise(F.col("_prev_in")))
    return h.select(
        "ticker", "accession_number", "report_end_date", (F.col("_offset") + F.col("_rank")).cast("int").alias("seq"),
        F.col("prev.accession_number").alias("prev_accession_number"),
        (F.col("roe") - F.col("prev.roe")).alias("roe_change"),
        (F.col("gross_margin") - F.col("prev.gross_margin")).alias("gross_margin_change"),
        (F.col("debt_to_equity") - F.col("prev.debt_to_equity")).alias("debt_to_equity_change"),
    )


def ratio_quantiles_by_sector(ratios: DataFrame, sectors: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each ratio per sector.

    ``percentile_approx`` keeps a mergeable sketch per group (partial aggregation), so a
    large sector never needs its values in one task; with ``accuracy`` 10000 the rank error
    is at most n / 10000.
    """
    r = ratios.join(sectors, "accession_number", "left").withColumn(
        "sector", F.coalesce(F.col("sector"), F.lit("Unclassified"))
    )
    stacked = r.select(
        "sector",
        F.explode(F.array(*[F.struct(F.lit(n).alias("ratio"), F.col(n).alias("v")) for n in ALL_RATIOS])).alias("x"),
    ).select("sector", "x.ratio", "x.v").where(is_finite(F.col("v")))
    q = stacked.groupBy("sector", "ratio").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select("sector", "ratio", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def sector_ratio_trends(ratios: DataFrame, metadata: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count, median and quartiles of each ratio per sector and calendar quarter of the report date.

    A filing counts once, with its latest stored row; where several are latest, with the lowest finite value of each
    ratio. Its sector is that of its latest filed metadata row, or 'Unclassified'. Quartiles come from mergeable
    sketches, so no task holds all values of a sector.
    """
    version = F.struct("created_at", "report_end_date")
    latest = ratios.groupBy(F.col("accession_number").alias("of_filing")).agg(F.max(version).alias("latest"))
    one = (
        ratios.join(latest, (F.col("accession_number") == F.col("of_filing")) & (version == F.col("latest")))
        .groupBy("accession_number", "report_end_date")
        .agg(*[F.min(F.when(is_finite(F.col(n)), F.col(n))).alias(n) for n in ALL_RATIOS])
    )
    named = F.when(F.col("Sector") != "", F.col("Sector"))
    sectors = metadata.where(F.col("AccessionNumber").isNotNull()).groupBy(F.col("AccessionNumber").alias("accession_number")).agg(
        F.min(F.struct(F.col("FiledDate").isNull().alias("undated"), (-F.unix_date("FiledDate")).alias("age"), named.isNull().alias("unnamed"), named.alias("sector"))).alias("s")
    ).select("accession_number", "s.sector")
    stacked = one.join(sectors, "accession_number", "left").select(
        F.coalesce("sector", F.lit("Unclassified")).alias("sector"), F.trunc("report_end_date", "quarter").alias("quarter"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("ratio"), F.col(n).alias("v")) for n in ALL_RATIOS])).alias("x"),
    ).select("sector", "quarter", "x.ratio", "x.v").where("v is not null")
    q = stacked.groupBy("sector", "quarter", "ratio").agg(F.count("*").alias("n"), F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("sector", "quarter", "ratio", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
