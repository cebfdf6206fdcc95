"""Financial statements: concept names, fact choice, long statement rows, merged snapshots.

Statements stay long (one row per filing, statement and concept) throughout; a wide row
per filing exists only when exporting a fixed concept list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.concepts import concept_group, concept_name
from ledgerlake.functions.numbers import text_to_double
from ledgerlake.operators.filings import as_utc
from ledgerlake.sources import xbrl
from ledgerlake.sources.statement_files import csv_pairs, file_name, statement_folder

SHARES = "shares_outstanding"

# Keys written into every statement file that are not financial values.
METADATA_NAMES = ["ticker", "accession_number", "period_end_date", "filing_date", "reported_currency", "bq_report_end_date"]

# Merge order of statement files: on a name clash the later file wins.
MERGE_ORDER = ["balance", "income", "cashflow"]


def normalize_concept_names(docs: DataFrame) -> DataFrame:
    """Every concept key of every statement of the latest valid documents, with its name and concept."""
    keys = xbrl.statement_keys(xbrl.latest_documents(docs))
    name = concept_name(F.col("raw_key"), F.col("key_position"))
    return keys.select(
        "accession_number", "statement", "raw_key", name.alias("name"), concept_group(name).alias("concept")
    )


def _choose(facts: DataFrame) -> DataFrame:
    """One fact per (accession, statement, concept) by tier, recency and source order.

    Share-count rows (key_position -1) form tier 0 and so replace a fact group of the
    same name.
    """
    f = facts.withColumn("concept", F.when(
        F.col("key_position") < 0, F.col("raw_key")
    ).otherwise(concept_group(concept_name(F.col("raw_key"), F.col("key_position")))))
    tier = (
        F.when(F.col("key_position") < 0, F.lit(0))
        .when(F.col("report_end").isNotNull() & (F.col("period_end") == F.col("report_end")), F.lit(1))
        .when(~F.col("has_segment"), F.lit(2))
        .otherwise(F.lit(3))
    )
    later = tier > 1
    key = F.struct(
        tier.alias("tier"),
        F.when(later, F.col("period_end").isNull()).alias("undated"),
        F.when(later, -F.unix_date("period_end")).alias("recency"),
        F.col("key_position"), F.col("position"),
    )
    best = f.groupBy("accession_number", "statement", "concept").agg(
        F.min_by(F.struct("raw_key", "position", "value", "number", "ticker"), key).alias("w")
    )
    return best.select(
        "accession_number", "statement", "concept", F.col("w.raw_key").alias("raw_key"),
        F.col("w.position").alias("position"),
        F.coalesce(F.col("w.number"), text_to_double(F.col("w.value"))).alias("value"),
        F.col("w.ticker").alias("ticker"),
    )


def consolidate_facts(facts: DataFrame) -> DataFrame:
    """One fact per (accession, statement, concept) from ``explode_facts`` rows.

    Tier 1: the period end equals the report's (segment ignored); tier 2: other plain
    facts; tier 3: other segmented facts. Lowest tier wins, then for tiers 2 and 3 the
    latest period end (undated last), then source order. The winner's text is read as a
    number afterwards, so a non-numeric winner gives null. A partially aggregated
    ``min_by`` over a sort key, so a concept's facts never need ordering in one task.
    """
    return _choose(facts.withColumn("number", F.lit(None).cast("double")))


def build_statements(docs: DataFrame) -> DataFrame:
    """Long statement rows per latest valid document: chosen facts plus a share-count row per statement.

    Each document is parsed once: facts and the three share-count rows come out of the
    same projection, and one aggregation chooses among them. The share count is the
    document's for the balance sheet and null for the other two; it replaces any fact
    group of the same name.
    """
    facts = xbrl.document_facts(xbrl.latest_documents(docs), with_shares=True).where(
        F.col("value").isNotNull() | (F.col("key_position") < 0))
    return _choose(facts).select("ticker", "accession_number", "statement", "concept", "value")


def concept_coverage(statements: DataFrame) -> DataFrame:
    """Per (statement, concept): filings with a usable value and filings with a null one."""
    return statements.groupBy("statement", "concept").agg(
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("accession_number"))).alias("filings"),
        F.count_distinct(F.when(F.col("value").isNull(), F.col("accession_number"))).alias("null_filings"),
    )


def sanitize_numbers(long_values: DataFrame) -> DataFrame:
    """Statement CSV values as finite doubles; anything else is null. No rescaling."""
    return long_values.select("path", "column_name", text_to_double(F.col("value")).alias("value"))


def filing_files(filings: DataFrame, files: DataFrame) -> DataFrame:
    """One row per statement file of a filing, whatever its content.

    A filing's files are exactly '{balance|income|cashflow}/{Ticker}_{AccessionNumber}.csv'.
    The join key is the accession read from the file name (after its last '_'), with the
    whole name compared as an extra condition; keying by accession lets every later
    per-filing aggregation reuse this partitioning instead of shuffling again.
    """
    name = file_name(F.col("path"))
    f = files.select(
        "path", "body", statement_folder(F.col("path")).alias("statement"), name.alias("_name"),
        F.regexp_extract(name, r"_([^_]*)\.csv$", 1).alias("accession_number"),
    ).where(F.col("statement").isin(MERGE_ORDER) & F.col("_name").endswith(".csv"))
    keys = filings.select(F.col("AccessionNumber").alias("accession_number"), F.col("Ticker").alias("ticker"))
    rank = F.when(F.col("statement") == "balance", 1).when(F.col("statement") == "income", 2).otherwise(3)
    # The exact-name test mixes columns of both sides (the file name and the filing's
    # ticker), so Catalyst keeps it as a join condition instead of promoting it to a
    # join key, and the join stays partitioned by accession alone.
    exact = F.col("_name").startswith(F.col("ticker")) & (
        F.expr("substring(_name, length(ticker) + 1)") == F.concat(F.lit("_"), F.col("accession_number"), F.lit(".csv")))
    j = keys.join(f, "accession_number").where(exact)
    return j.select("accession_number", "ticker", "path", "statement", rank.alias("rank"), "body")


def filing_statement_values(filings: DataFrame, files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Long values of each filing's own statement files, with the file's merge rank.

    With ``keep_empty`` a file without fields still gives one row (null name), so the
    filing counts as having a statement file.
    """
    ff = filing_files(filings, files)
    long = csv_pairs(ff, ["accession_number", "ticker", "path", "statement", "rank"], outer=keep_empty)
    return long.select(
        "accession_number", "ticker", "path", "statement", "rank",
        F.col("column_name").alias("name"), text_to_double(F.col("value")).alias("value"),
    )


def merged_values(values: DataFrame, null_overwrites: bool = False) -> DataFrame:
    """One value per (filing, name): the last file in merge order wins.

    By default a later null does not overwrite an earlier value; with ``null_overwrites``
    it does. Metadata names become a null-named marker row; rows with a null merged value
    are kept here so that a filing with files but no values still has an (empty) snapshot.
    ``values`` arrives partitioned by accession, so this group-by adds no shuffle.
    """
    # Metadata names and fieldless files keep one marker row (null name) per filing, so a
    # filing whose files hold no values still has an (empty) snapshot.
    meta = F.col("name").isin(METADATA_NAMES)
    v = values.select(
        "accession_number", "ticker", "path", "rank",
        F.when(~meta, F.col("name")).alias("name"), F.when(~meta, F.col("value")).alias("value"),
    )
    order = F.struct("rank", "path")
    if null_overwrites:
        merged = F.max_by("value", order)
    else:
        merged = F.max_by(F.when(F.col("value").isNotNull(), F.col("value")),
                          F.when(F.col("value").isNotNull(), order))
    return v.groupBy("accession_number", "ticker", "name").agg(merged.alias("value"))


def merge_statements(filings: DataFrame, files: DataFrame, null_overwrites: bool = False) -> DataFrame:
    """Per filing and name, the merged non-null value of its balance, income and cash-flow files."""
    merged = merged_values(filing_statement_values(filings, files), null_overwrites)
    return merged.where(F.col("value").isNotNull()).select("accession_number", "ticker", "name", "value")


def snapshots(filings: DataFrame, files: DataFrame, null_overwrites: bool = False) -> DataFrame:
    """One row per filing that has a statement file: its merged values as map<name, value>.

    A filing with files but no values has an empty map; a filing with no file has no row.
    """
    values = filing_statement_values(filings, files, keep_empty=True)
    merged = merged_values(values, null_overwrites)
    kept = F.when(F.col("value").isNotNull(), F.struct("name", "value"))
    return merged.groupBy("accession_number").agg(
        F.first("ticker").alias("ticker"),
        F.map_from_entries(F.collect_list(kept)).alias("facts"),
    ).select("accession_number", "ticker", "facts")


def clean_snapshot(snaps: DataFrame) -> DataFrame:
    """Snapshots without metadata names and without null, NaN or infinite values."""
    keep = F.map_filter(
        "facts",
        lambda k, v: ~k.isin(METADATA_NAMES) & v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))),
    )
    return snaps.select("ticker", "accession_number", keep.alias("facts"))


def attach_prior_snapshot(priors: DataFrame, snaps: DataFrame) -> DataFrame:
    """Each filing of ``prior_filing`` with its own snapshot and its prior's (null when absent)."""
    cur = snaps.select("accession_number", "facts")
    prev = snaps.select(F.col("accession_number").alias("prior_accession_number"), F.col("facts").alias("prior_facts"))
    return priors.join(cur, "accession_number", "left").join(prev, "prior_accession_number", "left").select(
        "accession_number", "ticker", "facts", "prior_accession_number", "prior_facts"
    )


# Concepts written to exported wide statement files, in column order.
EXPORT_CONCEPTS = [
    "revenuefromcontractwithcustomerexcludingassessedtax", "costofrevenue", "operatingincomeloss",
    "netincomeloss", "liabilities", "stockholdersequity", "assetscurrent", "liabilitiescurrent",
    "inventorynet", "netcashprovidedbyusedinoperatingactivities", "paymentstoacquireotherproductiveassets",
    SHARES,
]


def export_statements_wide(statements: DataFrame, concepts: list[str] | None = None) -> DataFrame:
    """One wide row per (filing, statement) over a fixed concept list, with its file path.

    A fixed list makes the pivot a single partially aggregated group-by with conditional
    columns; concepts outside the list are not exported.
    """
    concepts = concepts or EXPORT_CONCEPTS
    wide = statements.groupBy("accession_number", "statement").agg(
        F.first("ticker").alias("ticker"),
        *[F.max(F.when(F.col("concept") == F.lit(c), F.col("value"))).alias(c) for c in concepts],
    )
    return wide.select(
        "ticker", "accession_number", "statement", *concepts,
        F.concat(F.col("statement"), F.lit("/"), F.col("ticker"), F.lit("_"), F.col("accession_number"), F.lit(".csv")).alias("path"),
    )


def statement_csvs(statements: DataFrame, filings: DataFrame, folder: str, written_at: dt.datetime) -> DataFrame:
    """Statement files of extracted filings, with all concepts: ``path``, ``size``, ``written_at`` and ``body``.

    A file holds a header and one row. It is named after the Ticker under which the filing is stored, whatever the document says.
    """
    keys = filings.select(F.col("AccessionNumber").alias("accession_number"), F.col("Ticker").alias("stored_ticker"))
    fields = F.sort_array(F.collect_list(F.struct("concept", F.coalesce(F.col("value").cast("string"), F.lit("")).alias("value"))))
    files = statements.join(keys, "accession_number").groupBy("accession_number", "statement", "stored_ticker").agg(fields.alias("fields"))
    line = lambda part, *keys: F.concat(F.array_join(F.concat(part, F.array(*keys)), ","), F.lit("\n"))
    body = F.concat(line("fields.concept", F.lit("ticker"), F.lit("accession_number")), line("fields.value", "stored_ticker", "accession_number"))
    name = F.concat("statement", F.lit("/"), "stored_ticker", F.lit("_"), "accession_number", F.lit(".csv"))
    return files.select(
        F.concat(F.lit(f"{folder.rstrip('/')}/"), name).alias("path"), F.octet_length(body).cast("long").alias("size"),
        F.lit(as_utc(written_at)).cast("timestamp").alias("written_at"), body.alias("body"),
    )


def point_in_time_fundamentals(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Every reported figure with the days on which it was the newest one known.

    ``facts``: dated facts. ``filings``: one row per accession. A figure is a ticker's concept over one period. It gets a
    row when it is first filed and whenever a later filing changes it; ``known_until`` is the day of the next change. The
    ordered filings of one figure are few, as they all report the same period.
    """
    stored = filings.where((F.col("Ticker") != "") & F.col("FiledDate").isNotNull()).select(
        F.col("AccessionNumber").alias("accession_number"), F.col("Ticker").alias("ticker"), F.col("FiledDate").alias("known_from"))
    named = facts.withColumn("concept", concept_group(concept_name(F.col("raw_key"), F.col("key_position")))).join(stored, "accession_number")
    figure = ["ticker", "statement", "concept", "period_start", "period_end"]
    order = F.struct("accession_number", -F.col("key_position"), -F.col("position"))
    daily = named.groupBy(*figure, "known_from").agg(F.max_by(F.struct("value", "accession_number"), order).alias("f"))
    by_day = Window.partitionBy(*figure).orderBy("known_from")
    before = F.lag("f.value").over(by_day)
    changes = daily.withColumn("changed", before.isNull() | (before != F.col("f.value"))).where("changed")
    return changes.select(*figure, "known_from", F.lead("known_from").over(by_day).alias("known_until"), "f.value", "f.accession_number")
