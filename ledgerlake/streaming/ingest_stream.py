"""Filing ingestion as a stream of landed feed polls."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import schemas
from ledgerlake.operators import companies, ingest
from ledgerlake.sources.feed import scan_filing_feed


def _batches(spark: SparkSession, out_path: str, below: int) -> DataFrame | None:
    try:
        done = spark.read.schema(schemas.with_batch(schemas.FILING_METADATA)).parquet(out_path)
    except Exception:
        return None
    return done.where(F.col("batch") < below).drop("batch")


def ingest_filings_stream(
    spark: SparkSession,
    polls_path: str,
    stored: DataFrame,
    out_path: str,
    checkpoint: str,
    bulk: DataFrame,
    details: DataFrame,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    summary_path: str | None = None,
) -> StreamingQuery:
    """Start the stream; it appends each new accession once under ``out_path/batch=<id>``.

    Known accessions are the ``stored`` filing table plus every earlier batch, so an
    accession seen again in a later poll is skipped, and a replayed batch sees exactly
    what its first attempt saw. Runs until the landed polls are consumed
    (``availableNow``); restart with the same ``checkpoint`` to continue.
    """
    reader = spark.readStream.schema(schemas.FEED_POLLS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    polls = reader.parquet(polls_path)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        hits = scan_filing_feed(batch)
        earlier = _batches(batch.sparkSession, out_path, batch_id)
        known = stored.select("AccessionNumber")
        if earlier is not None:
            known = known.unionByName(earlier.select("AccessionNumber"))
        prof = companies.resolve_companies(hits, bulk, details)
        rows = ingest.ingest_filings(hits, known, prof)
        rows.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch={batch_id}")
        if summary_path:
            spark_ = batch.sparkSession
            n_hits = hits.count()
            n_new = spark_.read.parquet(f"{out_path.rstrip('/')}/batch={batch_id}").count()
            summary = spark_.createDataFrame(
                [(int(batch_id), int(n_hits), int(n_new))], "batch long, hits long, appended long")
            summary.write.mode("overwrite").parquet(f"{summary_path.rstrip('/')}/batch={batch_id}")

    return (
        polls.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_stream_output(spark: SparkSession, out_path: str) -> DataFrame:
    """All rows appended by the stream so far, in the filing table's 15 columns."""
    if not os.path.exists(out_path.removeprefix("file:")) and "://" not in out_path:
        return spark.createDataFrame([], schemas.FILING_METADATA)
    return spark.read.schema(schemas.with_batch(schemas.FILING_METADATA)).parquet(out_path).select(*schemas.FILING_COLUMNS)
