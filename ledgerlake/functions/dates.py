"""Dates and instants that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFSET_INSTANT = "yyyy-MM-dd'T'HH:mm:ssXXX"
SPACED_OFFSET_INSTANT = "yyyy-MM-dd HH:mm:ssXXX"


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def leading_date(text: Column) -> Column:
    """The first ten characters read as yyyy-MM-dd (the local date of an ISO timestamp)."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def iso_instant(text: Column) -> Column:
    """An ISO-8601 timestamp with offset ('2024-05-02T21:30:00-04:00' or '...Z') as an instant."""
    t = F.regexp_replace(text, "Z$", "+00:00")
    return F.coalesce(
        F.try_to_timestamp(t, F.lit(OFFSET_INSTANT)),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )


def bar_instant(text: Column) -> Column:
    """A vendor bar date as an instant: a plain date is UTC midnight, else its own offset."""
    t = F.trim(text)
    plain = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(
        plain, F.try_to_timestamp(F.concat(t, F.lit(" 00:00:00+00:00")), F.lit(SPACED_OFFSET_INSTANT))
    ).otherwise(
        F.coalesce(
            F.try_to_timestamp(t, F.lit(SPACED_OFFSET_INSTANT)),
            F.try_to_timestamp(F.regexp_replace(t, "Z$", "+00:00"), F.lit(OFFSET_INSTANT)),
        )
    )
