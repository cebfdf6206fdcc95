"""Bounded samples of labelled documents, for fitting classifiers on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import fold

MAX_LABELLED_ROWS = 20_000
HELD_OUT_FOLDS = 5


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_LABELLED_ROWS, folds: int = HELD_OUT_FOLDS) -> DataFrame:
    """``doc_id``, ``text`` (UTF-8 bytes) and ``label`` of at most ``max_rows`` labelled documents outside fold 0.

    The sample is the ``max_rows`` labels with the least hash of their id, so it is the same in every run.
    Its size bound is what makes the broadcast of the chosen ids safe. Null labels and null ids do not count.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != 0))
        .select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(max_rows)
        .groupBy("labelled_id").agg(F.max("label").alias("label"))
    )
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")


def map_texts(docs: DataFrame, columns: list[str], schema: str, rows_of: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Apply ``rows_of`` to Arrow batches of ``columns`` and the text as UTF-8 bytes (a null text is empty).

    ``rows_of`` returns the new columns as a dict of arrays or lists; ``columns`` are handed through.
    """
    source = docs.select(*columns, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = {k: pa.array(v) for k, v in rows_of(batch).items()}
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made.values()], names=[*batch.schema.names[:-1], *made])

    return source.mapInArrow(run, f"{kept}, {schema}")
