"""Reading the corpus tables, and cutting lineage in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``labels`` or ``benchmark``) of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder, so that a lost executor costs a reread."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fold(column: str, folds: int):
    """Hash fold of an id: crc32 of its decimal text modulo ``folds`` (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds
