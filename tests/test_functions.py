"""Column helpers on hand-picked inputs, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.concepts import concept_group, concept_name
from ledgerlake.functions.dates import bar_instant, iso_instant, leading_date, utc_date
from ledgerlake.functions.numbers import text_to_double, text_to_long
from ledgerlake.functions.sic import normalize_sic, sic_industry, sic_sector
from ledgerlake.sources.artifacts import csv_keys, pdf_keys, txt_keys
from ledgerlake.sources.statement_files import csv_fields


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_normalize_sic(spark):
    got = col_values(spark, ["100", "3571 Computers", "12345", "12", "", None, " 2834", "\t4911", "abc1234"], normalize_sic)
    assert got == ["0100", "3571", "1234", None, None, None, "2834", "4911", None]


def test_classify_sic_ranges_first(spark):
    codes = ["0999", "1000", "1800", "6800", "3571", "0099", "9999", None]
    assert col_values(spark, codes, sic_industry) == [
        "Agriculture", "Mining", None, None, "Manufacturing", None, "Public Administration", None]
    assert col_values(spark, ["3571"], lambda c: sic_sector(c, "exact")) == ["Technology"]
    assert col_values(spark, ["3571"], lambda c: sic_industry(c, "exact")) == ["Electronic Computers"]


def test_concept_names(spark):
    keys = ["NetIncomeLoss", "Cost (Net), %", "2024 Sales", "From", "  ", "Ümlaut Value", "a\tb", "_x_"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int")
    got = [r[0] for r in df.orderBy("i").select(concept_name(F.col("k"), F.col("i"))).collect()]
    assert got == ["netincomeloss", "cost_net", "col_2024_sales", "col_from", "col_4", "mlaut_value", "a_b", "x"]
    groups = [r[0] for r in df.orderBy("i").select(concept_group(concept_name(F.col("k"), F.col("i")))).collect()]
    assert groups[1] == "cost" and groups[2] == "col" and groups[0] == "netincomeloss"


def test_numbers(spark):
    texts = ["1", "-2.5", ".5", "1e3", "1.", "NaN", "inf", "n/a", "", "1,234", None, " 7 ", "1e999", "+3"]
    assert col_values(spark, texts, text_to_double) == [
        1.0, -2.5, 0.5, 1000.0, 1.0, None, None, None, None, None, None, 7.0, None, 3.0]
    assert col_values(spark, ["12", "1.5", "x", None, "-3"], text_to_long) == [12, None, None, None, -3]


def test_dates(spark):
    assert col_values(spark, ["2024-05-02T21:30:00-04:00", "2024-5-2", None], leading_date) == [
        dt.date(2024, 5, 2), None, None]
    assert col_values(spark, ["2024-05-02T21:30:00-04:00"], iso_instant) == [dt.datetime(2024, 5, 3, 1, 30)]
    assert col_values(spark, ["2025-12-08", "2025-12-08 00:00:00-05:00", "", "junk"], bar_instant) == [
        dt.datetime(2025, 12, 8), dt.datetime(2025, 12, 8, 5), None, None]


def test_utc_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT to_timestamp('2024-05-03 01:30:00+00:00', 'yyyy-MM-dd HH:mm:ssXXX') AS t")
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 5, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_csv_fields(spark):
    got = col_values(spark, ['a,"1,234",,"say ""hi""",x', "", "only"], csv_fields)
    assert got == [["a", "1,234", "", 'say "hi"', "x"], [""], ["only"]]


@pytest.mark.parametrize("path,want", [
    ("x/aaa_001.PDF", ("AAA", "001", True)),
    ("x/A_B_001.pdf", ("A", "B_001", True)),
    ("x/plain.pdf", (None, None, False)),
    ("x/_001.pdf", (None, None, False)),
    ("x/AAA_.pdf", (None, None, False)),
])
def test_pdf_keys(spark, path, want):
    df = spark.createDataFrame([(path,)], "path string")
    t, a, ok = pdf_keys(F.col("path"))
    assert tuple(df.select(t, a, ok).first()) == want


def test_csv_and_txt_keys(spark):
    df = spark.createDataFrame([("b/income/A_B_001.csv",), ("b/income/X_1.CSV",), ("r/filing-analysis/abc_9.TXT",)], "path string")
    t, a, ok = csv_keys(F.col("path"))
    assert [tuple(r) for r in df.select(t, a, ok).collect()][:2] == [("A_B", "001", True), (None, None, False)]
    t, a, ok = txt_keys(F.col("path"))
    assert tuple(df.select(t, a, ok).collect()[2]) == ("ABC", "9", True)
