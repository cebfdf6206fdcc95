"""Prior filing: the same ticker's filing with the latest report date strictly before a filing's own.

Filings are first reduced to distinct (ticker, report date) pairs, keeping the highest
accession of each (partially aggregated). The ordered look-back then runs over those
pairs only, whose count per ticker is bounded by the calendar, not by the number of
filings, and the answer is joined back on (ticker, report date). Filings sharing a report
date therefore never become each other's prior, and ties go to the highest accession.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prior_filing(filings: DataFrame) -> DataFrame:
    """``filings``: canonical filing rows. Returns one row per filing with a report date."""
    f = filings.where(F.col("ReportEndDate").isNotNull()).select(
        F.col("AccessionNumber").alias("accession_number"), F.col("Ticker").alias("ticker"),
        F.col("ReportEndDate").alias("report_end_date"),
    )
    dates = f.groupBy("ticker", "report_end_date").agg(F.max("accession_number").alias("last_accession"))
    w = Window.partitionBy("ticker").orderBy("report_end_date")
    prev = dates.select(
        "ticker", "report_end_date",
        F.lag(F.struct("report_end_date", "last_accession")).over(w).alias("prev"),
    )
    return f.join(prev, ["ticker", "report_end_date"], "left").select(
        "accession_number", "ticker", "report_end_date",
        F.col("prev.last_accession").alias("prior_accession_number"),
        F.col("prev.report_end_date").alias("prior_report_end_date"),
    )
