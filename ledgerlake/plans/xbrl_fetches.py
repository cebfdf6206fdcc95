"""Requesting XBRL documents for filings that lack a usable one, with a log of every attempt."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.keys import clean_accession
from ledgerlake.operators.documents import spread
from ledgerlake.plans.statements import extraction_backlog
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.versions import current_paths, open_store, publish

TRIES = 3
ATTEMPT = "accession_number string, ticker string, attempted_at timestamp, fetched_at timestamp, http_status int, error string, body string, received boolean"


def fetch_states(backlog: DataFrame, fetches: DataFrame) -> DataFrame:
    """Each filing without statement files with what is known of its XBRL, its attempts so far and how the latest ended.

    Attempts logged twice count once. Of several latest ones, the highest status counts, then the lowest error text.
    """
    tried = fetches.select(clean_accession(F.col("accession_number")).alias("accession_number"), "attempted_at", "http_status", "error").distinct()
    worst = F.struct(-F.unix_micros("attempted_at"), F.col("http_status").isNull(), -F.col("http_status"), F.col("error").isNull(), F.col("error"))
    last = tried.groupBy("accession_number").agg(
        F.count("*").alias("attempts"), F.max("attempted_at").alias("last_attempted_at"), F.min_by(F.struct("http_status", "error"), worst).alias("last"))
    missing = F.when(F.col("attempts") > 0, "failed").otherwise("never_requested")
    state = F.when(F.col("state") == "ready", "ready").when(F.col("state") == "no_document", missing).otherwise("unusable")
    return backlog.join(last, "accession_number", "left").select(
        "accession_number", "ticker", state.alias("state"), F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_attempted_at",
        F.col("last.http_status").alias("last_status"), F.col("last.error").alias("last_error"))


def request_documents(filings: DataFrame, client: Callable[[str], tuple[int, str | None]], tries: int = TRIES) -> DataFrame:
    """One row per attempt to get each filing's document; a filing is tried until its document comes, ``tries`` times at most."""

    def attempt(accession: str, ticker: str) -> dict:
        row = dict.fromkeys(("http_status", "error", "body")) | {"accession_number": accession, "ticker": ticker, "attempted_at": dt.datetime.now(dt.timezone.utc)}
        try:
            row["http_status"], row["body"] = client(accession)
            if row["http_status"] != 200 or not row["body"]:
                row |= {"error": f"no document, status {row['http_status']}", "body": None}
        except Exception as error:  # the attempt records the failure; the run goes on
            row["error"] = f"{type(error).__name__}: {error}"
        return row | {"fetched_at": dt.datetime.now(dt.timezone.utc), "received": row["error"] is None}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for accession, ticker in zip(batch["accession_number"], batch["ticker"]):
                rows = [attempt(accession, ticker)]
                while not rows[-1]["received"] and len(rows) < tries:
                    rows.append(attempt(accession, ticker))
                yield pd.DataFrame(rows).astype({"http_status": "Int32"})

    return spread(filings.select("accession_number", "ticker")).mapInPandas(run, ATTEMPT)


def fetch_xbrl(spark: SparkSession, root: str, client: Callable[[str], tuple[int, str | None]], store: str | None = None) -> DataFrame:
    """Request a document for every filing that lacks a usable one; returns the filings as they stood before.

    ``client`` takes an accession number and returns the HTTP status and the document. Attempts are added to
    ``xbrl_fetches`` and documents to ``xbrl_docs``, in the tables of ``store`` (by default those of ``root``).
    """
    store = (store or root).rstrip("/")
    open_store(spark, root, store, list(schemas.TABLES))
    before = fetch_states(extraction_backlog(spark, store), read_table(spark, store, "xbrl_fetches"))
    folder, seen = f"{store}/xbrl_fetches.versions/requests-{uuid.uuid4().hex}", Observation()
    attempts = request_documents(before.where("state <> 'ready'"), client).withColumn("kept", F.col("received"))
    attempts.observe(seen, F.count_if("received").alias("received"), F.count_if(~F.col("received")).alias("failed")).write.partitionBy("kept").parquet(folder)
    parts = [f"{folder}/kept={kept}" for kept, count in (("true", seen.get["received"]), ("false", seen.get["failed"])) if count]
    if parts:
        publish(spark, store, "xbrl_fetches", [*current_paths(spark, store, "xbrl_fetches"), *parts])
    if seen.get["received"]:
        publish(spark, store, "xbrl_docs", [*current_paths(spark, store, "xbrl_docs"), parts[0]])
    return before
