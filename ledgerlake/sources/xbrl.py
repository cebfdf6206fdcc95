"""XBRL-to-JSON documents: validity, statements, facts, share counts and flattening.

Documents are parsed on the executors with Spark's own JSON readers. Statement sections
are taken as raw JSON text and re-read with ``from_json`` into maps, which keep the
document order of keys (concept positions depend on it). Values that need their JSON
type (list, object, string, number) are read as ``variant``. Only the flattening of whole
documents, whose depth is unbounded, walks each parsed document in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import clean_accession
from ledgerlake.functions.numbers import finite_or_null, text_to_double

# Statement sections of a document and the names the jobs give them.
STATEMENT_SECTIONS = [
    ("StatementsOfIncome", "income"),
    ("BalanceSheets", "balance"),
    ("StatementsOfCashFlows", "cashflow"),
]

# Reader options that refuse what JSON itself does not allow.
STRICT_JSON = {"allowSingleQuotes": "false"}

# The parts of a document the jobs read: share-count sources typed, statements as text.
DOC_SCHEMA = (
    "struct<CoverPage: variant, DocumentAndEntityInformation: variant, "
    "CommonStockSharesOutstanding: variant, StatementsOfIncome: string, "
    "BalanceSheets: string, StatementsOfCashFlows: string>"
)


def is_json_object(body: Column) -> Column:
    """The whole text is one JSON object (nothing before or after it)."""
    t = F.regexp_replace(body, r"^\s+|\s+$", "")
    # As the only item of a list, text that goes on after the object no longer parses.
    alone = F.size(F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>", STRICT_JSON)) == 1
    return F.coalesce(t.startswith("{") & t.endswith("}") & alone, F.lit(False))


def parse_document(body: Column) -> Column:
    """The read parts of a document as a struct; null unless the body is a JSON object."""
    return F.when(is_json_object(body), F.from_json(body, DOC_SCHEMA, STRICT_JSON))


def as_object(v: Column) -> Column:
    """A variant holding a JSON object, as map<string, variant>; null otherwise."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_list(v: Column) -> Column:
    """A variant holding a JSON list, as array<variant>; null otherwise."""
    return F.try_variant_get(v, "$", "array<variant>")


def date_text(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-MM-dd")


def with_documents(docs: DataFrame) -> DataFrame:
    """Add the cleaned accession and the parsed document ``doc`` (null when invalid)."""
    return docs.withColumn("accession_number", clean_accession(F.col("accession_number"))).withColumn(
        "doc", parse_document(F.col("body"))
    )


def latest_documents(docs: DataFrame, parse_partitions: int | None = None) -> DataFrame:
    """Per cleaned accession the latest-fetched document, parsed; invalid bodies give no row.

    The choice is a grouped ``max_by``: partial aggregation collapses repeated fetches of
    a document on the map side, so even an accession fetched very many times reaches one
    reducer as one row per map task. The winners are then spread round-robin over
    ``parse_partitions`` tasks (default: the session's shuffle width; 0 keeps the
    aggregation's partitions), because parsing is CPU-heavy per byte and byte-based
    partition coalescing would otherwise leave it to a few tasks.
    """
    keyed = docs.select(
        clean_accession(F.col("accession_number")).alias("accession_number"), "ticker", "fetched_at", "body"
    )
    latest = keyed.groupBy("accession_number").agg(
        F.max_by(F.struct("ticker", "fetched_at", "body"), F.struct("fetched_at", "ticker", "body")).alias("d")
    ).select("accession_number", "d.ticker", "d.fetched_at", "d.body")
    width = parse_partitions
    if width is None:
        width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if width:
        latest = latest.repartition(width)
    return latest.withColumn("doc", parse_document(F.col("body"))).where(F.col("doc").isNotNull())


def cover_period_end(doc: Column) -> Column:
    return date_text(F.try_variant_get(doc["CoverPage"], "$.DocumentPeriodEndDate", "string"))


def statement_object_text(section_text: Column) -> Column:
    """JSON text of a statement object; a statement given as a list uses its first item."""
    t = F.regexp_replace(section_text, r"^\s+", "")
    return F.when(t.startswith("["), F.try_element_at(F.from_json(section_text, "array<string>"), F.lit(1))).otherwise(
        section_text
    )


def statement_entries(section_text: Column) -> Column:
    """Statement object as map<string, variant> in document key order; null if not an object."""
    obj = statement_object_text(section_text)
    return F.when(F.regexp_replace(obj, r"^\s+", "").startswith("{"), F.from_json(obj, "map<string,variant>"))


def scan_xbrl(docs: DataFrame) -> DataFrame:
    """Per fetched document: cleaned key, validity, cover-page period end and statement flags."""
    d = with_documents(docs)
    valid = F.col("doc").isNotNull()
    flags = [
        F.when(valid, F.coalesce(F.size(statement_entries(F.col("doc")[sec])) > 0, F.lit(False)))
        .otherwise(F.lit(False))
        .alias(f"has_{name}")
        for sec, name in STATEMENT_SECTIONS
    ]
    return d.select(
        "accession_number", "ticker", "fetched_at", valid.alias("valid"),
        F.when(valid, cover_period_end(F.col("doc"))).alias("period_end"),
        *flags,
    )


def statement_keys(latest: DataFrame) -> DataFrame:
    """One row per (document, statement, concept key): key position, raw key, value node."""
    stacked = latest.select(
        "accession_number", "ticker", "doc",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("statement"), statement_entries(F.col("doc")[sec]).alias("entries"))
            for sec, name in STATEMENT_SECTIONS
        ])).alias("s"),
    )
    return stacked.select(
        "accession_number", "ticker", "doc", F.col("s.statement").alias("statement"),
        F.posexplode("s.entries").alias("key_position", "raw_key", "node"),
    )


SHARES_KEY = "shares_outstanding"


def document_facts(latest: DataFrame, with_shares: bool = False) -> DataFrame:
    """Fact rows of parsed latest documents: two generators over each parsed document.

    With ``with_shares`` each statement also gets one share-count row (raw_key
    'shares_outstanding', key_position -1, ``number`` set on the balance sheet only),
    appended as a marker entry to the statement's keys, so facts and share counts come
    from a single parse of each document.
    """
    marker = F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value"))
    stacked = latest.select(
        "accession_number", "ticker", cover_period_end(F.col("doc")).alias("report_end"),
        (share_count(F.col("doc")) if with_shares else F.lit(None).cast("double")).alias("_shares"),
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("statement"), statement_entries(F.col("doc")[sec]).alias("entries"))
            for sec, name in STATEMENT_SECTIONS
        ])).alias("s"),
    )
    entries = F.coalesce(F.map_entries("s.entries"), F.array().cast("array<struct<key:string,value:variant>>"))
    if with_shares:
        entries = F.concat(entries, F.array(marker))
    keyed = stacked.select(
        "accession_number", "ticker", "report_end", "_shares", F.col("s.statement").alias("statement"),
        F.posexplode(entries).alias("key_position", "e"),
    )
    share_row = F.col("e.key").isNull()
    lst = as_list(F.col("e.value"))
    items = (
        F.when(share_row, F.array(F.lit(None).cast("variant")))
        .otherwise(F.coalesce(lst, F.when(as_object(F.col("e.value")).isNotNull(), F.array(F.col("e.value")))))
    )
    rows = keyed.select(
        "accession_number", "ticker", "report_end", "_shares", "statement", "key_position",
        F.col("e.key").alias("raw_key"), lst.isNull().alias("single"),
        F.posexplode(items).alias("position", "item"),
    )
    share = F.col("raw_key").isNull()
    return rows.select(
        "accession_number", "ticker", "statement",
        F.coalesce(F.col("raw_key"), F.lit(SHARES_KEY)).alias("raw_key"),
        F.when(share, F.lit(-1)).otherwise(F.col("key_position")).cast("int").alias("key_position"),
        F.col("position").cast("int").alias("position"),
        F.try_variant_get(F.col("item"), "$.value", "string").alias("value"),
        F.when(~F.col("single") & ~share, date_text(F.try_variant_get(F.col("item"), "$.period.endDate", "string"))).alias("period_end"),
        (~F.col("single") & ~share & F.try_variant_get(F.col("item"), "$.segment.dimension", "string").isNotNull()).alias("has_segment"),
        "report_end",
        F.when(share & (F.col("statement") == F.lit("balance")), F.col("_shares")).alias("number"),
    )


def explode_facts(docs: DataFrame) -> DataFrame:
    """One row per fact of the latest valid document of each accession.

    A concept holding a list gives one fact per item (0-based position); a concept holding
    one object is one undated, unsegmented fact at position 0. Items without a value are
    dropped. Only ``period.endDate`` dates a fact, and only an object ``segment`` with a
    non-null ``dimension`` marks it segmented.
    """
    return document_facts(latest_documents(docs)).where(F.col("value").isNotNull()).drop("number")


def dated_facts(docs: DataFrame) -> DataFrame:
    """Numbers of the latest valid documents with the period each covers, leaving out those of segments and without an end.

    A balance-sheet figure ends at its instant and has no start. A concept holding one object is a list of one.
    """
    keys = statement_keys(latest_documents(docs))
    node = F.col("node")
    items = F.coalesce(as_list(node), F.when(as_object(node).isNotNull(), F.array(node)))
    facts = keys.select("accession_number", "statement", "raw_key", "key_position", F.posexplode(items).alias("position", "item"))
    part = lambda path, kind="string": F.try_variant_get(F.col("item"), path, kind)
    segment = part("$.segment", "variant")
    return facts.where(segment.isNull() | F.is_variant_null(segment)).select(
        "accession_number", "statement", "raw_key", "key_position", "position", date_text(part("$.period.startDate")).alias("period_start"),
        F.coalesce(date_text(part("$.period.endDate")), date_text(part("$.period.instant"))).alias("period_end"), text_to_double(part("$.value")).alias("value"),
    ).where("period_end is not null and value is not null")


def _share_candidate(v: Column) -> tuple[Column, Column]:
    """(decides, shares) for one share-count candidate."""
    kind = F.schema_of_variant(v)
    is_num = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    is_str = kind == F.lit("STRING")
    as_text = F.try_variant_get(v, "$", "string")
    num = finite_or_null(F.try_variant_get(v, "$", "double"))
    obj = as_object(v)
    lst = as_list(v)
    skipped = (
        v.isNull()
        | F.coalesce(F.is_variant_null(v), F.lit(False))
        | F.coalesce(is_num & (num == F.lit(0.0)), F.lit(False))
        | F.coalesce(is_str & (as_text == F.lit("")), F.lit(False))
        | F.coalesce(F.size(obj) == 0, F.lit(False))
        | F.coalesce(F.size(lst) == 0, F.lit(False))
    )
    inner = F.try_variant_get(v, "$.value", "variant")
    inner_kind = F.schema_of_variant(inner)
    inner_num = inner_kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    inner_shares = (
        F.when(inner_num, finite_or_null(F.try_variant_get(inner, "$", "double")))
        .when(inner_kind == F.lit("STRING"), text_to_double(F.try_variant_get(inner, "$", "string")))
    )
    has_value = obj.isNotNull() & inner.isNotNull()
    decides = ~skipped & F.coalesce(is_num | is_str | has_value, F.lit(False))
    shares = F.when(is_num, num).when(is_str, text_to_double(as_text)).when(has_value, inner_shares)
    return decides, shares


def share_count(doc: Column) -> Column:
    """Share count from the cover page, the entity section, then the top level; first usable wins."""
    cands = [
        F.try_variant_get(doc["CoverPage"], "$.EntityCommonStockSharesOutstanding", "variant"),
        F.try_variant_get(doc["DocumentAndEntityInformation"], "$.EntityCommonStockSharesOutstanding", "variant"),
        doc["CommonStockSharesOutstanding"],
    ]
    out = F.lit(None).cast("double")
    for decides, shares in reversed([_share_candidate(c) for c in cands]):
        out = F.when(decides, shares).otherwise(out)
    return out


def extract_shares(docs: DataFrame) -> DataFrame:
    """Share count per accession from its latest valid document."""
    return latest_documents(docs).select("accession_number", share_count(F.col("doc")).alias("shares"))


FLAT = "accession_number string, path string, value string"


class _Raw(str):
    """A JSON number kept as the text it was written with."""


def _compact(v) -> str:
    if isinstance(v, _Raw):
        return str(v)
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    if isinstance(v, dict):
        import json

        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v.items()) + "}"
    import json

    return json.dumps(v, ensure_ascii=False)


def _leaves(node, path, out):
    if isinstance(node, dict):
        for k, v in node.items():
            _leaves(v, k if path is None else f"{path}.{k}", out)
    elif isinstance(node, list):
        for i, v in enumerate(node):
            p = str(i) if path is None else f"{path}.{i}"
            if isinstance(v, list) and v:
                out.append((p, _compact(v)))
            elif isinstance(v, list):
                continue
            else:
                _leaves(v, p, out)
    elif node is None:
        out.append((path, None))
    elif isinstance(node, bool):
        out.append((path, "true" if node else "false"))
    else:
        out.append((path, str(node)))


def flatten_documents(docs: DataFrame) -> DataFrame:
    """Leaf rows (accession, dotted path, value) of each latest valid document.

    Object keys and 0-based list indices are joined with '.'; empty containers give no
    row; a list directly inside a list is one leaf holding its compact JSON; numbers keep
    the text they were written with. Nesting depth is unbounded, which the built-in
    generators cannot express without a fixed cap, so each document is walked by a small
    recursive helper inside ``mapInPandas``; Spark still partitions the documents.
    """
    latest = latest_documents(docs).select("accession_number", "body")

    def run(batches):
        import json

        import pandas as pd

        for pdf in batches:
            accs, paths, vals = [], [], []
            for acc, body in zip(pdf["accession_number"], pdf["body"]):
                out = []
                try:
                    tree = json.loads(body, parse_float=_Raw, parse_int=_Raw)
                except ValueError:
                    continue
                _leaves(tree, None, out)
                for p, v in out:
                    accs.append(acc)
                    paths.append(p)
                    vals.append(v)
            if accs:
                yield pd.DataFrame({"accession_number": accs, "path": paths, "value": vals})

    return latest.mapInPandas(run, FLAT)
