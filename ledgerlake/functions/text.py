"""Section and bullet extraction from model-written text reports, as JVM regular expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def section_text(body: Column, header: str, all_headers: list[str]) -> Column:
    """Text of the lines after the first line containing ``**header**``, up to the next header line."""
    others = "|".join(re.escape(h) for h in all_headers)
    pattern = r"(?s)\*\*" + re.escape(header) + r"\*\*[^\n]*(.*?)(?=\n[^\n]*\*\*(?:" + others + r")\*\*|\z)"
    found = body.rlike(r"\*\*" + re.escape(header) + r"\*\*")
    return F.when(found, F.regexp_extract(body, pattern, 1))


def bullets(block: Column) -> Column:
    """Trimmed texts of the lines that start, after spaces, with '* '."""
    return F.regexp_extract_all(block, F.lit(r"(?m)^[ \t]*\* (.*?)[ \t\r]*$"), 1)


def first_line_match(body: Column, pattern: str, group: int = 1) -> Column:
    """Group of the first match of a line pattern, null when nothing matches."""
    return F.try_element_at(F.regexp_extract_all(body, F.lit(pattern), group), F.lit(1))


def trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def label_detail(items: Column) -> Column:
    """Each 'label: detail' bullet as (label before the first ':', detail after), trimmed."""
    return F.transform(items, lambda s: F.struct(
        trimmed(F.substring_index(s, ":", 1)).alias("label"),
        F.when(F.instr(s, ":") > 0, trimmed(s.substr(F.instr(s, ":") + 1, F.lit(1 << 30)))).alias("detail"),
    ))
