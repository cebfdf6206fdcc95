"""Embeddings turned onto their leading principal components and scaled to variance 1.

Vectors are read on a grid of 1/256, so that sums are exact whole numbers. The components are those of the distinct
vectors: a text that was embedded a thousand times weighs as much as any other. Spark gathers the sums; only matrices
of the vectors' dimension reach the driver, whatever the number of rows.

Rows whose vector is null or holds null or non-finite entries are left out, and so are vectors that are shorter or
longer than the most usual length. Repeated rows and null ids are kept. Columns other than the id and vector are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.contour import leading_eigenvectors
from ledgerlake.llm.tables import corpus_table
from ledgerlake.session import fresh_subdir

GRID = 256
COMPONENTS = 4
_FINITE = "embedding is not null and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('Infinity'))"


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Covariance of ``n`` vectors, turned by the matrix ``onto``. They are centred before they are multiplied.

    Each task adds up its vectors, and Spark adds the tasks' sums cell by cell.
    """
    width = onto.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            turned = (_matrix(batch.column(0), len(mean)) - mean) @ onto
            total += turned.T @ turned
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2)), pa.array(total.ravel())], names=["cell", "part"])

    cells = vectors.select("x").mapInArrow(add, "cell bigint, part double").groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    covariance = np.zeros(width**2)
    covariance[cells.column("cell").to_numpy()] = cells.column("total").to_numpy()
    return covariance.reshape(width, width) / n


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened embeddings, one row per row of ``vectors`` (``vec_id``, ``embedding``) and component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean on the grid, times n squared; null where it does not fit a long), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (how far the covariance of the whitened vectors is
    from the identity). Vectors that span fewer dimensions than ``components`` have fewer components; equal ones none.
    """
    spark = vectors.sparkSession
    on_grid = vectors.where(_FINITE).select("vec_id", F.expr(f"transform(embedding, c -> bigint(floor({GRID} * double(c))))").alias("x"))
    path = f"{fresh_subdir(spark, 'vectors')}/distinct"
    on_grid.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    usual = distinct.groupBy(F.size("x").alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    size, n = usual
    fitted = distinct.where(F.size("x") == size)
    sums = np.zeros(size, np.int64)
    for place, total in fitted.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.sum("value")).collect():
        sums[place] = total
    mean = sums / n
    covariance = _covariance(fitted, n, mean, np.eye(size))
    variances, directions = leading_eigenvectors(covariance, components)
    turn, shares, found = directions / np.sqrt(variances), variances / max(np.trace(covariance), np.finfo(float).tiny), len(variances)
    error = float(np.abs(_covariance(fitted, n, mean, turn) - np.eye(found)).max()) if found else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = _matrix(batch.column(1), size), batch.num_rows
            far = ((n * x.astype(float) - sums) ** 2).sum(1) > 2.0**62
            deviation = pa.array(((n * x - sums) ** 2).sum(1), mask=far)
            each = np.repeat(np.arange(rows), found)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), rows)),
                pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array(((x - mean) @ turn).ravel()),
                pa.array(np.tile(shares, rows)), pa.array(np.full(len(each), error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return on_grid.where(F.size("x") == size).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All stored embeddings, whitened."""
    return whiten(corpus_table(spark, root, "embeddings"))
