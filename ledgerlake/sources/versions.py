"""One current version per table, so that jobs which run one after another read what the last one left.

A version is a small file that lists the Parquet folders of a table. It appears under its number in one step, and every
reader takes the highest number. An append lists the old folders and a new one; a replacement lists the new one alone.
Rows are written before their version appears, so a run that dies leaves no half-written table, and readers that started
on an older version keep its folders. One writer per table is assumed: a version that exists already is never replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.versions"


def _files(spark: SparkSession, path: str):
    """The file system of a path, and the path as Hadoop's readers and writers take it."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()), place


def version_numbers(spark: SparkSession, root: str, name: str) -> list[int]:
    """Versions of a table, oldest first; none where the table is a plain one."""
    files, folder = _files(spark, _folder(root, name))
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(n.removesuffix(".paths")) for n in names if n.endswith(".paths"))


def current_paths(spark: SparkSession, root: str, name: str) -> list[str]:
    """Parquet folders of a table's newest version, or the plain table where there is no version."""
    numbers = version_numbers(spark, root, name)
    if not numbers:
        return [f"{root.rstrip('/')}/{name}.parquet"]
    files, path = _files(spark, f"{_folder(root, name)}/{numbers[-1]:08}.paths")
    stream = files.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
    finally:
        stream.close()


def publish(spark: SparkSession, root: str, name: str, paths: list[str]) -> int:
    """Make these folders the current version of a table; returns its number."""
    number = (version_numbers(spark, root, name) or [0])[-1] + 1
    files, target = _files(spark, f"{_folder(root, name)}/{number:08}.paths")
    _, draft = _files(spark, f"{_folder(root, name)}/{uuid.uuid4().hex}.draft")
    stream = files.create(draft, False)
    stream.write(bytearray("\n".join(paths).encode()))
    stream.close()
    if files.exists(target) or not files.rename(draft, target):
        raise FileExistsError(f"version {number} of {name} was written by another run")
    return number


def open_store(spark: SparkSession, root: str, store: str, names: list[str]) -> None:
    """Let the tables of ``store`` start as those of ``root``. No rows are copied, and tables that ``store`` has stay as they are."""
    for name in names if root.rstrip("/") != store.rstrip("/") else []:
        if not version_numbers(spark, store, name):
            publish(spark, store, name, current_paths(spark, root, name))


def _written(df: DataFrame, path: str) -> int:
    """Write rows and return how many there were, counted on the way."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return seen.get["rows"]


def append_rows(spark: SparkSession, root: str, name: str, df: DataFrame, run: str) -> tuple[DataFrame, int]:
    """Append the rows of a run to a table; returns them as stored, and their number.

    A run that is repeated with the same ``run`` finds its rows in place and appends nothing. Without rows there is no new version.
    """
    paths = current_paths(spark, root, name)
    for path in paths:
        if path.rsplit("/", 1)[-1].startswith(f"{run}-"):
            return spark.read.schema(df.schema).parquet(path), 0
    path = f"{_folder(root, name)}/{run}-{uuid.uuid4().hex}"
    count = _written(df, path)
    if count:
        publish(spark, root, name, [*paths, path])
    return spark.read.schema(df.schema).parquet(path), count


def replace_rows(spark: SparkSession, root: str, name: str, df: DataFrame, run: str) -> int:
    """Make these rows the whole table; returns their number. ``df`` may read the version that it replaces."""
    path = f"{_folder(root, name)}/{run}-{uuid.uuid4().hex}"
    count = _written(df, path)
    publish(spark, root, name, [path])
    return count
