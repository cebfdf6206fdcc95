"""One-row statement CSV objects whose headers differ from file to file.

A folder-level CSV read would apply one header to every file by position, so each
object's header and first data row are split and paired inside its own row instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A CSV field: a quoted value (doubled quotes inside) or plain text up to the next comma.
_FIELD = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,]*)'

# A CSV record: its fields up to a line break outside quotes.
_RECORD_FIELD = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|[^,\n]*)'
_RECORD = rf"{_RECORD_FIELD}(?:,{_RECORD_FIELD})*+"


def csv_fields(line: Column) -> Column:
    """Split one CSV record into its fields under standard quoting."""
    raw = F.regexp_extract_all(line, F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def statement_folder(path: Column) -> Column:
    """The folder holding a statement file: income, balance or cashflow."""
    return F.element_at(F.split(path, "/"), -2)


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def csv_pairs(files: DataFrame, keep: list[str], outer: bool = False) -> DataFrame:
    """Pair each file's header fields with its first data row, keeping the ``keep`` columns.

    One row per header field: ``column_name`` and ``value`` ('' becomes null). A file with
    only a header gives null values. An empty body gives no row, or, with ``outer``, one
    row with null ``column_name`` so the file itself is still seen.
    """
    def record(pattern: str) -> Column:
        return F.regexp_replace(F.regexp_extract("body", pattern, 1), r"\r\z", "")

    lines = files.select(*keep, record(rf"\A({_RECORD})").alias("_first"), record(rf"\A{_RECORD}\r?\n({_RECORD})").alias("_second"))
    paired = lines.select(
        *keep,
        F.when(F.length("_first") > 0, csv_fields(F.col("_first"))).alias("_header"),
        csv_fields(F.col("_second")).alias("_values"),
    )
    explode = F.posexplode_outer if outer else F.posexplode
    out = paired.select(*keep, explode("_header").alias("_i", "column_name"), "_values")
    v = F.try_element_at("_values", F.col("_i") + 1)
    return out.select(*keep, "column_name", F.when(v != F.lit(""), v).alias("value"))


def scan_statement_csvs(files: DataFrame) -> DataFrame:
    """Long (path, statement, column_name, value) rows, one per header field of each '.csv' object.

    Values are paired with header fields of the same file only; '' becomes null; a file
    holding only a header gives null values; an empty body gives no row.
    """
    csvs = files.where(F.col("path").endswith(".csv")).select(
        "path", statement_folder(F.col("path")).alias("statement"), "body")
    return csv_pairs(csvs, ["path", "statement"])
