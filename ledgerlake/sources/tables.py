"""Stored tables: declared-schema reads, filtered scans, checked appends and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake import schemas
from ledgerlake.functions.dates import utc_date
from ledgerlake.sources.versions import current_paths


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of one stored table or landed input with its declared schema."""
    return spark.read.schema(schemas.nullable(schemas.TABLES[name])).parquet(*current_paths(spark, root, name))


# Ticker and date columns used by the filtered scan of each stored table.
_SCAN_KEYS = {
    "filing_metadata": ("Ticker", "FiledDate"),
    "price_data": ("ticker", "date"),
    "financial_ratios": ("ticker", "report_end_date"),
}


def scan_stored_tables(
    spark: SparkSession,
    root: str,
    table: str,
    columns: list[str] | None = None,
    ticker: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Rows of a stored table for one ticker and an inclusive date range, projected.

    The filters are plain column predicates so they reach the Parquet scan as pushed
    filters; nulls never match. For ``price_data`` the range is on the UTC calendar day,
    expressed as an instant range so it can still be pushed down.
    """
    if table not in _SCAN_KEYS:
        raise ValueError(f"unknown stored table {table!r}")
    tcol, dcol = _SCAN_KEYS[table]
    df = read_table(spark, root, table)
    if ticker is not None:
        df = df.where(F.col(tcol) == F.lit(ticker))
    if table == "price_data":
        if start is not None:
            df = df.where(F.col(dcol) >= F.to_utc_timestamp(F.lit(start).cast("timestamp_ntz"), "UTC"))
        if end is not None:
            df = df.where(
                F.col(dcol) < F.to_utc_timestamp(F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz"), "UTC")
            )
        if start is not None or end is not None:
            df = df.where(utc_date(F.col(dcol)).between(F.lit(start or dt.date.min), F.lit(end or dt.date.max)))
    else:
        if start is not None:
            df = df.where(F.col(dcol) >= F.lit(start))
        if end is not None:
            df = df.where(F.col(dcol) <= F.lit(end))
    return df.select(*(columns or df.columns))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table read with its schema, or an empty table when nothing is stored yet."""
    try:
        return spark.read.schema(schemas.nullable(schema)).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schemas.nullable(schema))
        raise


def stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Columns of the table at ``path``, none when nothing is stored there yet. Any other read error is raised."""
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return []
        raise


def latest_snapshot(spark: SparkSession, table_root: str) -> DataFrame:
    """The current version of a table that is kept as snapshots: the rows of its newest one."""
    every = spark.read.option("basePath", table_root).option("inferSchema", "false").parquet(table_root)
    newest = every.agg(F.max("snapshot")).first()[0]
    return every.where(F.col("snapshot") == newest).drop("snapshot")


def check_columns(df: DataFrame, target: StructType, required: list[str] | None = None) -> None:
    """Raise when ``df`` lacks a column of the target schema or a required value is null-typed away."""
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for the target table: {missing}")
    for name in required or []:
        if name not in df.columns:
            raise ValueError(f"missing required column {name!r}")


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """Select and cast the target's columns, in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def append_table(spark: SparkSession, df: DataFrame, path: str, target: StructType,
                 required: list[str] | None = None) -> None:
    """Append rows to a Parquet table after checking both the rows and the existing table.

    The rows must carry every target column. When the table already exists its own
    columns must include every target column too, else the append is refused. A null in a
    ``required`` column fails the write, and nothing is added.
    """
    check_columns(df, target, required)
    existing = stored_columns(spark, path)
    if existing:
        lacking = [f.name for f in target.fields if f.name not in existing]
        if lacking:
            raise ValueError(f"target table at {path} lacks expected columns: {lacking}")
    out = conform(df, target)
    for name in required or []:
        out = out.withColumn(name, F.coalesce(name, F.raise_error(F.lit(f"null in required column {name}")).cast(target[name].dataType)))
    out.write.mode("append").parquet(path)


def write_snapshot(df: DataFrame, table_root: str) -> str:
    """Write a table as a new snapshot folder and return its path; older snapshots stay."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    path = f"{table_root.rstrip('/')}/snapshot={stamp}"
    df.write.mode("errorifexists").parquet(path)
    return path
