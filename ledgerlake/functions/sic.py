"""SIC codes: normalization and the sector / industry classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# SIC ranges to (sector, industry); lower bound included, upper bound excluded,
# tested in this order. Codes below 100, 1800-1999 and 6800-6999 fall in no range.
SIC_RANGES = [
    (100, 1000, "Basic Materials", "Agriculture"),
    (1000, 1500, "Basic Materials", "Mining"),
    (1500, 1800, "Industrials", "Construction"),
    (2000, 4000, "Industrials", "Manufacturing"),
    (4000, 5000, "Industrials", "Transportation & Utilities"),
    (5000, 5200, "Consumer Cyclical", "Wholesale Trade"),
    (5200, 6000, "Consumer Cyclical", "Retail"),
    (6000, 6800, "Financial Services", "Finance & Insurance"),
    (7000, 9000, "Consumer Defensive", "Services"),
    (9000, 10000, "Industrials", "Public Administration"),
]

# Exact SIC codes to (sector, industry). With the default range precedence they never
# apply, because every one of them also lies in a range above.
SIC_EXACT = [
    (1311, "Basic Materials", "Oil & Gas Extraction"),
    (2821, "Basic Materials", "Plastic Materials & Synthetics"),
    (2834, "Healthcare", "Pharmaceutical Preparations"),
    (3550, "Industrials", "Special Industry Machinery"),
    (3560, "Industrials", "General Industrial Machinery"),
    (3571, "Technology", "Electronic Computers"),
    (3572, "Technology", "Computer Storage Devices"),
    (3714, "Industrials", "Motor Vehicle Parts"),
    (4899, "Industrials", "Communications Services"),
    (6411, "Financial Services", "Insurance Agents & Brokers"),
    (7372, "Technology", "Prepackaged Software"),
    (6770, "Financial Services", "Blank Checks"),
    (6221, "Financial Services", "Commodity Contracts Dealing"),
    (2860, "Industrials", "Industrial Organic Chemicals"),
    (3823, "Industrials", "Instruments for Measurement"),
]


def normalize_sic(raw: Column) -> Column:
    """Trim; take 3 or 4 leading ASCII digits and left-pad to four; otherwise null."""
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    digits = F.regexp_extract(trimmed, r"^([0-9]{3,4})", 1)
    return F.when(raw.isNotNull() & (digits != F.lit("")), F.lpad(digits, 4, "0"))


def _classify(code: Column, field: int, precedence: str) -> Column:
    num = F.when(code.rlike(r"^[0-9]+$"), code.try_cast("int"))
    ranges = [(num >= lo) & (num < hi) for lo, hi, *_ in SIC_RANGES]
    range_vals = [r[field + 2] for r in SIC_RANGES]
    exact = [num == F.lit(c) for c, *_ in SIC_EXACT]
    exact_vals = [e[field + 1] for e in SIC_EXACT]
    if precedence == "range":
        rules = list(zip(ranges, range_vals)) + list(zip(exact, exact_vals))
    elif precedence == "exact":
        rules = list(zip(exact, exact_vals)) + list(zip(ranges, range_vals))
    else:
        raise ValueError(f"precedence must be 'range' or 'exact', not {precedence!r}")
    out = F.lit(None).cast("string")
    for cond, val in reversed(rules):
        out = F.when(cond, F.lit(val)).otherwise(out)
    return out


def sic_sector(code: Column, precedence: str = "range") -> Column:
    """Sector of a normalized four-digit SIC code; first matching rule wins."""
    return _classify(code, 0, precedence)


def sic_industry(code: Column, precedence: str = "range") -> Column:
    """Industry of a normalized four-digit SIC code; first matching rule wins."""
    return _classify(code, 1, precedence)
