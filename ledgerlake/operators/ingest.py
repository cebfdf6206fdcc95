"""Filing ingestion: landed feed hits to new, enriched rows of the stored filing table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import iso_instant
from ledgerlake.functions.keys import clean_accession, feed_ticker, is_filled
from ledgerlake.operators.companies import enrich_filings
from ledgerlake.operators.filings import DEFAULT_FORMS, normalize_filings
from ledgerlake.schemas import FILING_COLUMNS


def in_poll_window(filed_at: Column) -> Column:
    """The filed instant lies in [polled_at - lookback_hours, polled_at]."""
    polled = F.unix_micros(F.col("polled_at"))
    filed = F.unix_micros(filed_at)
    return F.coalesce(
        (filed >= polled - F.col("lookback_hours").cast("long") * F.lit(3_600_000_000)) & (filed <= polled), F.lit(False)
    )


def required_hit_fields() -> Column:
    return (
        is_filled(F.col("ticker")) & is_filled(F.col("filedAt")) & is_filled(F.col("periodOfReport"))
        & is_filled(F.col("formType")) & is_filled(clean_accession(F.col("accessionNo")))
        & is_filled(F.col("linkToFilingDetails"))
    )


def ingest_candidates(hits: DataFrame) -> DataFrame:
    """Hits inside their poll's window, of a wanted form, with every required field filled."""
    return hits.withColumn("_filed", iso_instant(F.col("filedAt"))).where(
        in_poll_window(F.col("_filed")) & F.col("formType").isin(DEFAULT_FORMS) & required_hit_fields()
    )


def first_hit_per_accession(candidates: DataFrame) -> DataFrame:
    """One hit per cleaned accession: latest filedAt, then lowest upper-cased ticker, poll, position."""
    keyed = candidates.withColumn("_acc", clean_accession(F.col("accessionNo")))
    hit_cols = [c for c in candidates.columns if not c.startswith("_")]
    key = F.struct(-F.unix_micros(F.col("_filed")), feed_ticker(F.col("ticker")), F.col("poll_id"), F.col("position"))
    best = keyed.groupBy("_acc").agg(F.min_by(F.struct(*hit_cols), key).alias("_h"))
    return best.select("_h.*")


def ingest_filings(hits: DataFrame, metadata: DataFrame, profiles: DataFrame) -> DataFrame:
    """New filing rows: candidates not yet stored, one per accession, normalized and enriched."""
    stored = metadata.select(F.col("AccessionNumber").alias("_acc")).where(F.col("_acc").isNotNull())
    cands = ingest_candidates(hits).withColumn("_acc", clean_accession(F.col("accessionNo"))).join(
        stored, "_acc", "left_anti"
    )
    firsts = first_hit_per_accession(cands)
    enriched = enrich_filings(normalize_filings(firsts), profiles)
    return enriched.select(*FILING_COLUMNS)


def new_filing_manifest(new_rows: DataFrame) -> DataFrame:
    """(ticker, accession, link) of appended rows that carry all three."""
    return new_rows.where(
        is_filled(F.col("Ticker")) & is_filled(F.col("AccessionNumber")) & is_filled(F.col("LinkToFilingDetails"))
    ).select(
        F.col("Ticker").alias("ticker"), F.col("AccessionNumber").alias("accession_number"),
        F.col("LinkToFilingDetails").alias("link"),
    )


def feed_coverage(hits: DataFrame, polls: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per poll: hits, in-window hits, amendments, distinct accessions, already stored, seen before."""
    h = hits.withColumn("_acc", clean_accession(F.col("accessionNo"))).withColumn(
        "_in", in_poll_window(iso_instant(F.col("filedAt")))
    )
    firsts = h.where(is_filled(F.col("_acc"))).groupBy("_acc").agg(
        F.min(F.struct("polled_at", "poll_id")).alias("_first")
    )
    stored = metadata.select(F.col("AccessionNumber").alias("_acc")).where(F.col("_acc").isNotNull()).distinct().withColumn(
        "_stored", F.lit(True))
    j = h.join(firsts, "_acc", "left").join(stored, "_acc", "left")
    seen = F.coalesce(F.struct("polled_at", "poll_id") > F.col("_first"), F.lit(False))
    per_poll = j.groupBy("poll_id").agg(
        F.count_if(F.col("_in")).alias("in_window"),
        F.count_if(F.coalesce(F.col("formType").endswith("/A"), F.lit(False))).alias("amendments"),
        F.count_distinct(F.when(is_filled(F.col("_acc")), F.col("_acc"))).alias("distinct_accessions"),
        F.count_if(F.coalesce(F.col("_stored"), F.lit(False))).alias("already_stored"),
        F.count_if(seen).alias("seen_before"),
    )
    base = polls.select("poll_id", "polled_at", F.coalesce(F.size("filings"), F.lit(0)).cast("long").alias("hits"))
    base = base.withColumn("hits", F.when(F.col("hits") < 0, F.lit(0)).otherwise(F.col("hits")))
    out = base.join(per_poll, "poll_id", "left")
    return out.select(
        "poll_id", "polled_at", "hits",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("in_window", "amendments", "distinct_accessions", "already_stored", "seen_before")],
    )
