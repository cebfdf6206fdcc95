"""XBRL documents on small made-up bodies: validity, facts, fact choice, shares, flattening."""

import datetime as dt
import json

from ledgerlake.operators import statements as st
from ledgerlake.sources import xbrl

# The worked XBRL example: made up for the test.
EXAMPLE = {
    "CoverPage": {"DocumentPeriodEndDate": "2024-03-31", "EntityCommonStockSharesOutstanding": "100"},
    "StatementsOfIncome": {
        "NetIncomeLoss": [
            {"period": {"endDate": "2023-03-31"}, "value": "60"},
            {"period": {"endDate": "2024-03-31"}, "value": "80"},
            {"period": {"endDate": "2024-03-31"}, "segment": {"dimension": "Region"}, "value": "30"},
        ]
    },
    "BalanceSheets": [{"Liabilities": [{"value": "600"}]}],
    "StatementsOfCashFlows": {"NetCashProvidedByUsedInOperatingActivities": [{"value": "300"}]},
}


def docs(spark, bodies):
    rows = [(acc, "TCK", dt.datetime(2024, 5, 1, i % 24), b) for i, (acc, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, "accession_number string, ticker string, fetched_at timestamp, body string")


def chosen(spark, body):
    df = st.consolidate_facts(xbrl.explode_facts(docs(spark, [("A-1", json.dumps(body))])))
    return {(r["statement"], r["concept"]): r["value"] for r in df.collect()}


def test_worked_example(spark):
    got = chosen(spark, EXAMPLE)
    assert got[("income", "netincomeloss")] == 80
    assert got[("balance", "liabilities")] == 600
    assert got[("cashflow", "netcashprovidedbyusedinoperatingactivities")] == 300


def test_period_match_ignores_segment(spark):
    body = {"CoverPage": {"DocumentPeriodEndDate": "2024-03-31"}, "StatementsOfIncome": {"X": [
        {"period": {"endDate": "2024-03-31"}, "segment": {"dimension": "R"}, "value": "1"},
        {"period": {"endDate": "2024-03-31"}, "value": "2"}]}}
    assert chosen(spark, body)[("income", "x")] == 1


def test_latest_plain_before_segmented(spark):
    body = {"CoverPage": {"DocumentPeriodEndDate": "2024-03-31"}, "StatementsOfIncome": {"X": [
        {"period": {"endDate": "2022-12-31"}, "value": "5"},
        {"period": {"endDate": "2023-12-31"}, "segment": {"dimension": "R"}, "value": "6"},
        {"period": {"instant": "2024-03-31"}, "value": "7"}]}}
    assert chosen(spark, body)[("income", "x")] == 5


def test_undated_plain_facts_take_the_first(spark):
    body = {"StatementsOfIncome": {"X": [{"value": "3"}, {"value": "4"}]}}
    assert chosen(spark, body)[("income", "x")] == 3


def test_non_numeric_winner_gives_null(spark):
    body = {"CoverPage": {"DocumentPeriodEndDate": "2024-03-31"}, "StatementsOfIncome": {"X": [
        {"period": {"endDate": "2024-03-31"}, "value": "n/a"}, {"period": {"endDate": "2024-03-31"}, "value": "5"}]}}
    assert chosen(spark, body)[("income", "x")] is None


def test_keys_sharing_a_concept_form_one_group(spark):
    body = {"StatementsOfIncome": {"Revenue_Net": [{"value": "1"}], "Revenue": [{"value": "2"}]}}
    assert chosen(spark, body) == {("income", "revenue"): 1}


def test_explode_facts_shapes(spark):
    body = {"CoverPage": {"DocumentPeriodEndDate": "bad"}, "BalanceSheets": {
        "One": {"period": {"endDate": "2024-01-01"}, "value": 7},
        "Segs": [{"segment": [{"dimension": "x"}], "value": "1"}, {"segment": {"dimension": None}, "value": "2"},
                 {"value": None}, {"segment": {"dimension": "d"}, "value": "3"}],
        "Scalar": "text"}}
    rows = xbrl.explode_facts(docs(spark, [("A1", json.dumps(body))])).orderBy("key_position", "position").collect()
    got = [(r["raw_key"], r["key_position"], r["position"], r["value"], r["period_end"], r["has_segment"], r["report_end"])
           for r in rows]
    assert got == [
        ("One", 0, 0, "7", None, False, None),
        ("Segs", 1, 0, "1", None, False, None),
        ("Segs", 1, 1, "2", None, False, None),
        ("Segs", 1, 3, "3", None, True, None),
    ]


def test_latest_fetch_decides_and_invalid_bodies_give_nothing(spark):
    d = spark.createDataFrame([
        ("A-1", "T", dt.datetime(2024, 1, 1), json.dumps(EXAMPLE)),
        ("A1", "T", dt.datetime(2024, 2, 1), '{"truncated": '),
        ("B1", "T", dt.datetime(2024, 1, 1), "[]"),
        ("C1", "T", dt.datetime(2024, 1, 1), '{"a": 1} trailing'),
    ], "accession_number string, ticker string, fetched_at timestamp, body string")
    assert xbrl.latest_documents(d).count() == 0
    scan = {(r["accession_number"], r["fetched_at"].month): r for r in xbrl.scan_xbrl(d).collect()}
    first = scan[("A1", 1)]
    assert first["valid"] and first["period_end"] == dt.date(2024, 3, 31)
    assert (first["has_income"], first["has_balance"], first["has_cashflow"]) == (True, True, True)
    assert not scan[("A1", 2)]["valid"] and not scan[("B1", 1)]["valid"] and not scan[("C1", 1)]["valid"]


def test_build_statements_adds_share_rows(spark):
    body = dict(EXAMPLE)
    body["StatementsOfCashFlows"] = "error"
    rows = st.build_statements(docs(spark, [("A1", json.dumps(body))])).collect()
    got = {(r["statement"], r["concept"]): r["value"] for r in rows}
    assert got[("balance", "shares_outstanding")] == 100
    assert got[("income", "shares_outstanding")] is None
    assert [k for k in got if k[0] == "cashflow"] == [("cashflow", "shares_outstanding")]


def test_flatten(spark):
    body = {"a": {"b": [1, [2, 3], {"c": None}], "e": {}, "f": []}, "g.h": "x"}
    rows = xbrl.flatten_documents(docs(spark, [("A1", json.dumps(body))])).collect()
    assert sorted((r["path"], r["value"]) for r in rows) == sorted([
        ("a.b.0", "1"), ("a.b.1", "[2,3]"), ("a.b.2.c", None), ("g.h", "x")])


def test_flatten_any_depth_and_numbers_as_written(spark):
    deep = 1
    for i in range(40):
        deep = {f"k{i}": deep}
    body = '{"deep": %s, "n": [1.50, 2e3, -0, [1.0, {"z": 2}]], "t": true}' % json.dumps(deep)
    rows = {r["path"]: r["value"] for r in xbrl.flatten_documents(docs(spark, [("A1", body)])).collect()}
    assert rows["deep." + ".".join(f"k{i}" for i in reversed(range(40)))] == "1"
    assert (rows["n.0"], rows["n.1"], rows["n.2"], rows["n.3"], rows["t"]) == ("1.50", "2e3", "-0", '[1.0,{"z":2}]', "true")
