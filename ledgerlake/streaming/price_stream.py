"""Price loading as a stream of landed vendor bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import schemas
from ledgerlake.operators import prices
from ledgerlake.session import shared_dir


def load_prices_stream(
    spark: SparkSession,
    bars_path: str,
    windows: DataFrame,
    out_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; bars inside their ticker's window go to ``out_path/batch=<id>``.

    ``windows`` (from ``price_fetch_windows``) is computed once before the stream starts;
    it is a per-ticker table, and the join against it is an ordinary stream-static join.
    """
    reader = spark.readStream.schema(schemas.PRICE_BARS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bars = reader.parquet(bars_path)
    # Materialize the windows once, in the session's checkpoint folder, so every batch
    # joins the same table whatever is appended meanwhile.
    shared_dir(spark)
    fixed = windows.select("ticker", "start_date", "end_date").checkpoint(eager=True)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        rows = prices.incremental_prices(prices.normalize_prices(batch), fixed)
        rows.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch={batch_id}")

    return (
        bars.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_stream_output(spark: SparkSession, out_path: str) -> DataFrame:
    """All price rows appended by the stream so far."""
    cols = [f.name for f in schemas.PRICE_DATA.fields]
    return spark.read.schema(schemas.with_batch(schemas.PRICE_DATA)).parquet(out_path).select(*cols)
