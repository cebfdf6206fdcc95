"""Document enrichment through user-supplied callables: fetch PDFs, write filing reports, assess news.

The callables talk to outside services, so they run inside ``mapInPandas`` on the
executors, one Arrow batch at a time. A failing call marks its own row; it never stops the
batch. Results should be written once and read back, because Spark may rerun a task.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

MIN_DOWNLOAD_BYTES = 101  # a downloaded document must be over 100 bytes
MIN_ANALYSIS_BYTES = 100  # a stored document of 100 bytes or more can be analyzed

FETCHED = StructType([
    StructField("ticker", StringType()), StructField("accession_number", StringType()),
    StructField("link", StringType()), StructField("content", BinaryType()), StructField("size", LongType()),
    StructField("status", StringType()), StructField("error", StringType()),
])


# Documents are handed on in frames of about this many bytes.
FRAME_BYTES = 32 << 20


def spread(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal service requests over ``partitions`` tasks, by default the session's shuffle width: rows are small, calls slow."""
    return rows.repartition(partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def fetch_documents(pending: DataFrame, fetcher: Callable[[str], bytes], partitions: int | None = None) -> DataFrame:
    """Fetch bytes for every pending (ticker, accession_number, link) row.

    status: 'ok' (over 100 bytes), 'too_small' or 'error' (the call raised; ``error``
    holds the message). ``partitions`` spreads the calls over that many tasks.
    """
    rows = pending.select("ticker", "accession_number", "link")
    rows = spread(rows, partitions)

    def run(batches):
        import pandas as pd

        for pdf in batches:
            out, held = [], 0
            for t, a, link in zip(pdf["ticker"], pdf["accession_number"], pdf["link"]):
                try:
                    data = fetcher(link)
                    data = bytes(data) if data is not None else b""
                    status = "ok" if len(data) >= MIN_DOWNLOAD_BYTES else "too_small"
                    out.append((t, a, link, data, len(data), status, None))
                    held += len(data)
                except Exception as exc:  # the row records the failure; the batch goes on
                    out.append((t, a, link, None, None, "error", f"{type(exc).__name__}: {exc}"))
                if held > FRAME_BYTES:
                    yield pd.DataFrame(out, columns=[f.name for f in FETCHED.fields])
                    out, held = [], 0
            yield pd.DataFrame(out, columns=[f.name for f in FETCHED.fields])

    return rows.mapInPandas(run, FETCHED)


ANALYZED = StructType([
    StructField("ticker", StringType()), StructField("accession_number", StringType()),
    StructField("report", StringType()), StructField("status", StringType()), StructField("error", StringType()),
])


def status_summary(results: DataFrame, job: str) -> DataFrame:
    """One row per job: rows checked, ``ok`` rows, and a count per non-ok status (as a map)."""
    per = results.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy().agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("checked"),
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("n"))), F.lit(0)).alias("processed"),
        F.map_from_entries(F.collect_list(F.when(F.col("status") != "ok", F.struct("status", "n")))).alias("failed_by_status"),
    ).select(F.lit(job).alias("job"), "checked", "processed", "failed_by_status",
             F.when(F.col("checked") > F.col("processed"), F.lit("completed_with_errors"))
             .otherwise(F.lit("completed")).alias("status"))


def _response_text(resp) -> str | None:
    """Text of a model response: its ``text``, else its parts joined, else the value as text."""
    if resp is None:
        return None
    if isinstance(resp, str):
        return resp
    text = getattr(resp, "text", None)
    if text:
        return text
    parts = getattr(resp, "parts", None)
    if parts:
        return "".join(getattr(p, "text", str(p)) or "" for p in parts)
    return str(resp)


def analyze_filings(docs: DataFrame, model: Callable[[bytes], object], partitions: int | None = None) -> DataFrame:
    """One filing report per (ticker, accession_number, content) row.

    status: 'ok'; 'error_generate_bad_pdf' for documents under 100 bytes;
    'error_generate' when the model call raises or returns no text; 'error_worker' when
    anything else in the row's handling fails.
    """
    rows = docs.select("ticker", "accession_number", "content")
    rows = spread(rows, partitions)

    def run(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for t, a, content in zip(pdf["ticker"], pdf["accession_number"], pdf["content"]):
                try:
                    data = bytes(content) if content is not None else b""
                    if len(data) < MIN_ANALYSIS_BYTES:
                        out.append((t, a, None, "error_generate_bad_pdf", f"document has {len(data)} bytes"))
                        continue
                    try:
                        text = _response_text(model(data))
                    except Exception as exc:
                        out.append((t, a, None, "error_generate", f"{type(exc).__name__}: {exc}"))
                        continue
                    if not text:
                        out.append((t, a, None, "error_generate", "empty response"))
                    else:
                        out.append((t, a, text, "ok", None))
                except Exception as exc:
                    out.append((t, a, None, "error_worker", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=[f.name for f in ANALYZED.fields])

    return rows.mapInPandas(run, ANALYZED)


# The request sent for a news assessment of one filing.
NEWS_REQUEST = (
    "Assess news and headlines for %s between %s and %s inclusive: date range, key news events "
    "with directional impact, sentiment and drivers, 90-day outlook, growth catalysts and potential challenges."
)


def news_requests(windows: DataFrame) -> DataFrame:
    """A request text per filing window (ticker, accession_number, start_date, end_date)."""
    return windows.select(
        "ticker", "accession_number", "start_date", "end_date",
        F.format_string(NEWS_REQUEST, F.col("ticker"), F.col("start_date").cast("string"), F.col("end_date").cast("string")).alias("request"),
    )


def assess_headlines(windows: DataFrame, model: Callable[[str, str, str, str], object],
                     partitions: int | None = None) -> DataFrame:
    """One news report per filing window; a failed call gives status 'error' and no report.

    ``model(ticker, start_date, end_date, request)`` returns the report text. A failed
    call is stored as an error, not as the report, so the filing stays pending.
    """
    rows = news_requests(windows).select(
        "ticker", "accession_number", F.col("start_date").cast("string").alias("start_date"),
        F.col("end_date").cast("string").alias("end_date"), "request")
    rows = spread(rows, partitions)

    def run(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for t, a, s, e, req in zip(pdf["ticker"], pdf["accession_number"], pdf["start_date"], pdf["end_date"], pdf["request"]):
                try:
                    text = _response_text(model(t, s, e, req))
                    out.append((t, a, text, "ok", None) if text else (t, a, None, "error", "empty response"))
                except Exception as exc:
                    out.append((t, a, None, "error", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=[f.name for f in ANALYZED.fields])

    return rows.mapInPandas(run, ANALYZED)
