"""Stored artifacts (PDFs, reports, statement files): listing, key parsing, paths and writing."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from ledgerlake.functions.keys import is_filled


def object_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def _split_stem(stem: Column, upper: bool = True) -> tuple[Column, Column, Column]:
    """Split at the first '_' into (ticker, accession, ok)."""
    has = F.instr(stem, "_") > 0
    before = F.substring_index(stem, "_", 1)
    rest = F.when(has, stem.substr(F.instr(stem, "_") + 1, F.lit(1 << 30)))
    ok = has & (F.length(before) > 0) & (F.length(rest) > 0)
    ticker = F.upper(before) if upper else before
    return F.when(ok, ticker), F.when(ok, rest), ok


def pdf_keys(path: Column) -> tuple[Column, Column, Column]:
    """PDF object name: drop a final '.pdf' in any case, split at the first '_', ticker upper-cased."""
    stem = F.regexp_replace(object_name(path), r"(?i)\.pdf$", "")
    return _split_stem(stem)


def txt_keys(path: Column) -> tuple[Column, Column, Column]:
    """Report object name: drop a final '.txt' in any case, split at the first '_', ticker upper-cased."""
    stem = F.regexp_replace(object_name(path), r"(?i)\.txt$", "")
    return _split_stem(stem)


def csv_keys(path: Column) -> tuple[Column, Column, Column]:
    """Statement object name ending exactly in '.csv': ticker before, accession after the last '_'."""
    name = object_name(path)
    ok = name.endswith(".csv")
    stem = F.regexp_replace(name, r"\.csv$", "")
    has = F.instr(stem, "_") > 0
    ticker = F.when(has, F.regexp_extract(stem, r"^(.*)_[^_]*$", 1))
    acc = F.substring_index(stem, "_", -1)
    return F.when(ok, ticker), F.when(ok, acc), ok


def parse_artifact_paths(pdfs: DataFrame, statements: DataFrame, reports: DataFrame) -> DataFrame:
    """Ticker and accession recovered from every stored object name, with a parse status."""
    parts = []
    for df, kind, fn in ((pdfs, "pdf", pdf_keys), (statements, "csv", csv_keys), (reports, "txt", txt_keys)):
        t, a, ok = fn(F.col("path"))
        parts.append(df.select(
            "path", F.lit(kind).alias("kind"), t.alias("ticker"), a.alias("accession_number"),
            F.when(ok, F.lit("ok")).otherwise(F.lit("skipped_parse")).alias("status"),
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def scan_artifacts(pdfs: DataFrame, reports: DataFrame, statements: DataFrame) -> DataFrame:
    """Stored objects that count as artifacts, with kind and byte length."""
    p = pdfs.where(F.col("path").rlike(r"(?i)\.pdf$")).select(
        F.lit("pdf").alias("kind"), "path", F.col("length").cast("long").alias("length"))
    r = reports.where(F.col("path").rlike(r"(?i)\.txt$")).select(
        F.when(F.col("path").contains("/filing-analysis/"), F.lit("filing_report"))
        .when(F.col("path").contains("/headline-assessment/"), F.lit("news_report")).alias("kind"),
        "path", F.octet_length("body").cast("long").alias("length"),
    ).where(F.col("kind").isNotNull())
    s = statements.where(F.col("path").endswith(".csv")).select(
        F.lit("statement").alias("kind"), "path", F.col("size").cast("long").alias("length"))
    return p.unionByName(r).unionByName(s)


def list_objects(spark, folder: str, suffix: str, with_content: bool = False) -> DataFrame:
    """Objects under ``folder`` (recursively) whose name ends in ``suffix``, any case.

    Spark's ``binaryFile`` source lists the files; without ``with_content`` the bytes are
    never read, because the ``content`` column is pruned from the scan.
    """
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", "*" + "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in suffix))
          .load(folder))
    cols = ["path", "length", "modificationTime"] + (["content"] if with_content else [])
    return df.select(*cols)


def with_prefix(prefix: str) -> str:
    """A storage prefix with exactly one trailing slash."""
    return prefix.rstrip("/") + "/"


def artifact_path(prefix: str, ticker: Column, accession: Column, ext: str) -> Column:
    """'{prefix}/{ticker}_{accession}.{ext}' with one slash after the prefix."""
    return F.concat(F.lit(with_prefix(prefix)), ticker, F.lit("_"), accession, F.lit(f".{ext}"))


def _filesystem(root: str):
    """(pyarrow filesystem, base path) for a folder given as a path or URI (file:, hdfs:, s3:, ...)."""
    from pyarrow import fs

    uri = root.rstrip("/")
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    return fs.FileSystem.from_uri(uri)


@dataclass
class FilesWritten(WriterCommitMessage):
    """How many files a task moved into place."""

    files: int


class NamedFileWriter(DataSourceWriter):
    """Writes each row's content to the path it names, below one folder.

    A task writes its files under draft names and moves them into place when all are whole, so a retried task repeats
    whole files, and a failed one removes its drafts.
    """

    def __init__(self, root: str):
        self.root = root

    def write(self, rows: Iterator[Row]) -> FilesWritten:
        files, base = _filesystem(self.root)
        drafts: list[tuple[str, str]] = []
        try:
            for path, content in rows:
                target = f"{base}/{path}"
                files.create_dir(target.rsplit("/", 1)[0], recursive=True)
                drafts.append((f"{target}.{uuid.uuid4().hex}.part", target))
                with files.open_output_stream(drafts[-1][0]) as out:
                    out.write(bytes(content))
            moved = len(drafts)
            while drafts:
                files.move(*drafts[0])
                drafts.pop(0)
            return FilesWritten(moved)
        finally:
            for draft, _ in drafts:
                if files.get_file_info(draft).is_file:
                    files.delete_file(draft)


class NamedFiles(DataSource):
    """Spark format ``named_files``: rows of a path and its bytes, stored as files below the folder ``root``."""

    @classmethod
    def name(cls) -> str:
        return "named_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return NamedFileWriter(self.options["root"])


def write_named_files(df: DataFrame, root: str, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Store each row's bytes or text as ``root/<path>``, from the executors, before this returns.

    ``root`` is a folder every executor can reach, as a path or URI understood by ``pyarrow.fs`` (local, HDFS, S3, GCS
    where available). Returns the path and length of each file, read from ``df`` again.
    """
    df.sparkSession.dataSource.register(NamedFiles)
    files = df.select(F.col(path_col).alias("path"), F.col(content_col).cast("binary").alias("content"))
    files.write.format(NamedFiles.name()).option("root", root.rstrip("/")).mode("append").save()
    return files.select("path", F.octet_length("content").cast("long").alias("length"))


def filled_key(t: Column, a: Column) -> Column:
    return is_filled(t) & is_filled(a)
