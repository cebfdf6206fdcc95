"""XBRL concept keys to safe lower-case column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that cannot start a column name unprefixed.
RESERVED_NAMES = ["select", "from", "where"]


def concept_name(raw_key: Column, key_position: Column) -> Column:
    """Naming rule for a raw concept key.

    Trim; a run of ``: / \\ ( ) , % .`` with the whitespace around it becomes one '_';
    other whitespace becomes '_'; everything but ASCII letters, digits and '_' is deleted;
    lower-case; strip '_' at both ends; prefix 'col_' to a leading digit or a reserved
    word; an empty result is 'col_' plus the key's position in its statement.
    """
    n = F.regexp_replace(raw_key, r"(?U)^\s+|\s+$", "")
    n = F.regexp_replace(n, r"(?U)\s*[:/\\(),%.]+\s*", "_")
    n = F.regexp_replace(n, r"(?U)\s+", "_")
    n = F.regexp_replace(n, r"[^A-Za-z0-9_]", "")
    n = F.regexp_replace(F.lower(n), r"^_+|_+$", "")
    n = F.when(n.rlike(r"^[0-9]") | n.isin(*RESERVED_NAMES), F.concat(F.lit("col_"), n)).otherwise(n)
    return F.when(n == F.lit(""), F.concat(F.lit("col_"), key_position.cast("string"))).otherwise(n)


def concept_group(name: Column) -> Column:
    """The concept a name belongs to: its text before the first '_'."""
    return F.substring_index(name, "_", 1)
