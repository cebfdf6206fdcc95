"""Number parsing that never raises and never lets NaN or infinity through."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a fraction alone), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_TEXT = r"^[+-]?[0-9]+$"


def is_finite(c: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def finite_or_null(c: Column) -> Column:
    """The double itself when finite, else null."""
    return F.when(is_finite(c), c)


def text_to_double(text: Column) -> Column:
    """Decimal text to a finite double; anything else (NaN, inf, n/a, '', '1,234') is null."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    parsed = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return finite_or_null(parsed)


def text_to_long(text: Column) -> Column:
    """Whole-number text to a long; fractions, words and overflow give null."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(WHOLE_TEXT), t.try_cast("long"))


def safe_divide(num: Column, den: Column) -> Column:
    """num / den, null when an input is null, the denominator is zero or the result is not finite."""
    return finite_or_null(F.try_divide(num, den))
