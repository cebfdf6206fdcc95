"""Streaming jobs run to completion over a folder of landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import filings, prices
from ledgerlake.session import fresh_subdir
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import ingest_stream, price_stream

DEFAULT_AS_OF = dt.date(2026, 1, 2)


def _landing(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """(folder to stream, file-name filter) for a landed table stored as one file or as a folder."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, None
    return root, f"{name}.parquet"


def ingest_filings_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed polls of ``root`` into new filing rows; return every row the stream appended.

    ``work_dir`` holds the output and the checkpoint; rerunning with the same folder
    resumes from the checkpoint. Without it a fresh folder under the shared folder is used.
    """
    base = (work_dir or fresh_subdir(spark, "ingest-filings-stream")).rstrip("/")
    folder, glob = _landing(spark, root, "feed_polls")
    q = ingest_stream.ingest_filings_stream(
        spark, folder, read_table(spark, root, "filing_metadata"), f"{base}/rows", f"{base}/checkpoint",
        read_table(spark, root, "company_bulk"), read_table(spark, root, "company_details"),
        file_glob=glob, max_files_per_trigger=max_files_per_trigger, summary_path=f"{base}/summary",
    )
    q.awaitTermination()
    return ingest_stream.read_stream_output(spark, f"{base}/rows")


def load_prices_stream(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                       work_dir: str | None = None) -> DataFrame:
    """Stream the landed bars of ``root`` through fixed fetch windows; return every appended row."""
    base = (work_dir or fresh_subdir(spark, "load-prices-stream")).rstrip("/")
    universe = filings.ticker_universe(read_table(spark, root, "filing_metadata"))
    windows = prices.price_fetch_windows(universe, prices.price_high_water(read_table(spark, root, "price_data")), as_of)
    folder, glob = _landing(spark, root, "price_bars")
    q = price_stream.load_prices_stream(spark, folder, windows, f"{base}/rows", f"{base}/checkpoint", file_glob=glob)
    q.awaitTermination()
    return price_stream.read_stream_output(spark, f"{base}/rows")
