"""Strict JSON, second runs and refused appends, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators.ratios import parse_ratio_responses, sector_ratio_trends
from ledgerlake.plans import ratios as ratio_jobs
from ledgerlake.sources import xbrl
from ledgerlake.sources.tables import append_table, latest_snapshot

WHEN = dt.datetime(2026, 1, 2)


def documents(spark, *bodies):
    rows = [(f"0000000000-26-{k:06}", "AB", WHEN, body) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "accession_number string, ticker string, fetched_at timestamp, body string")


def test_only_one_whole_object_is_valid(spark):
    docs = documents(spark, '{"a":1}', ' {} ', '{"a":1}{"b":2}', "{'a':1}", '{"a":1},{"b":2}', "[]", "", '{"a":')
    valid = [r.valid for r in xbrl.scan_xbrl(docs).orderBy("accession_number").collect()]
    assert valid == [True, True, False, False, False, False, False, False]


def test_flatten_without_leaves_and_non_ascii(spark):
    assert xbrl.flatten_documents(documents(spark, "{}", '{"a":{}}')).collect() == []
    rows = xbrl.flatten_documents(documents(spark, '{"a":[["\u00e9"]]}')).collect()
    assert [(r.path, r.value) for r in rows] == [("a.0", '["\u00e9"]')]


def test_two_answers_in_one_response_give_nulls(spark):
    df = spark.createDataFrame([("AB", "1", WHEN, '{"roe": 1}{"eps": 2}'), ("AB", "2", WHEN, '{"roe": 1}')],
                               "ticker string, accession_number string, requested_at timestamp, response string")
    assert [r.roe for r in parse_ratio_responses(df).orderBy("accession_number").collect()] == [None, 1.0]


def test_second_ratio_run_adds_nothing(spark, sf001, tmp_dir):
    target = f"{tmp_dir}/ratios"
    first = ratio_jobs.run_calculate_ratios(spark, sf001, target)
    second = ratio_jobs.run_calculate_ratios(spark, sf001, target)
    assert first["processed"] > 0 and second["processed"] == 0
    assert second["skipped_all_null"] == second["pending"]


def test_readers_see_the_newest_snapshot(spark, sf001, tmp_dir):
    for _ in range(2):
        ratio_jobs.run_recompute_all_ratios(spark, sf001, f"{tmp_dir}/table")
    assert latest_snapshot(spark, f"{tmp_dir}/table").count() == ratio_jobs.recompute_all_ratios(spark, sf001).count()


def test_append_refuses_null_keys(spark, tmp_dir):
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.FINANCIAL_RATIOS.fields])
    with pytest.raises(Exception, match="null in required column"):
        append_table(spark, row, f"{tmp_dir}/t", schemas.FINANCIAL_RATIOS, schemas.RATIO_REQUIRED)


def test_sector_ratio_trends(spark):
    names = [f.name for f in schemas.FINANCIAL_RATIOS.fields]
    base = dict.fromkeys(names)
    day = dt.date(2025, 5, 9)
    rows = [base | {"ticker": "AB", "accession_number": a, "report_end_date": day, "created_at": c, "roe": v} for a, c, v in [
        ("1", WHEN, 1.0), ("1", WHEN - dt.timedelta(1), 9.0), ("2", WHEN, 2.0), ("2", WHEN, 3.0), ("3", WHEN, 4.0), ("4", WHEN, float("nan"))]]
    ratios = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schemas.nullable(schemas.FINANCIAL_RATIOS))
    meta = spark.createDataFrame([("1", day, "Tech"), ("2", day, ""), ("2", day, "Tech"), ("3", None, "Old"), ("3", day, "Tech")],
                                 "AccessionNumber string, FiledDate date, Sector string")
    got = [tuple(r) for r in sector_ratio_trends(ratios, meta).collect()]
    assert got == [("Tech", dt.date(2025, 4, 1), "roe", 3, 1.0, 2.0, 4.0)]
