"""Filing keys: accession numbers, tickers and blank handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """'' becomes null; everything else is kept as it is (no trimming)."""
    return F.when(c != F.lit(""), c)


def is_filled(c: Column) -> Column:
    """Neither null nor the empty string."""
    return c.isNotNull() & (c != F.lit(""))


def is_blank(c: Column) -> Column:
    """Null, or empty after trimming spaces, tabs and line breaks."""
    return c.isNull() | (F.regexp_replace(c, r"^\s+|\s+$", "") == F.lit(""))


def clean_accession(c: Column) -> Column:
    """Accession number without hyphens."""
    return F.regexp_replace(c, "-", "")


def strip_non_ascii(c: Column) -> Column:
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


def is_ascii(c: Column) -> Column:
    return ~c.rlike(r"[^\x00-\x7F]")


def feed_ticker(c: Column) -> Column:
    """Ticker as the feed jobs key it: upper-cased, not trimmed."""
    return F.upper(c)
