"""Feature tables and checks of forecasts and model answers, on rows made up for the tests."""

import datetime as dt
import json

import pytest

from ledgerlake import schemas
from ledgerlake.plans import analysis
from tests.tables import csv_file, filing, price, write_tables

D, T = dt.date, dt.datetime
INF, NAN = float("inf"), float("nan")


def ratio(accession, created, **values):
    row = dict.fromkeys([f.name for f in schemas.FINANCIAL_RATIOS.fields]) | {
        "ticker": "AB", "accession_number": accession, "report_end_date": D(2024, 3, 31), "created_at": created} | values
    return tuple(row.values())


def filing_report(accession, written, sentiment):
    return (f"r/filing-analysis/AB_{accession}.txt", written, f"Sentiment: {sentiment}; Tone: Calm\nOutlook: Up; Catalyst: Launch\n")


def news_report(accession, written, sentiment, outlook="Price likely Upward, then stable", impacts=(), end="2024-05-01", ticker="AB"):
    events = "".join(f"    * 2024-04-0{k + 1}: News; Directional Impact: {i}\n" for k, i in enumerate(impacts))
    body = (f"  * **Headline Summary Date Range**: 2024-04-01 to {end}\n  * **Key News Events**:\n{events}"
            f"  * **Sentiment Analysis**:\n    * Sentiment: {sentiment}\n  * **90-Day Outlook**:\n    * {outlook}\n")
    return (f"r/headline-assessment/{ticker}_{accession}.txt", written, body)


@pytest.fixture()
def root(spark, tmp_path):
    early, late = T(2024, 5, 1, 12), T(2024, 6, 1, 12)
    balance = csv_file("balance", "AB", "1", ["assets", "stockholdersequity", "shares_outstanding"], ["100", "-20", "10"])
    income = csv_file("income", "AB", "1", ["grossprofit", "costofrevenue", "netincomeloss"], ["30", "12", "5"])
    return write_tables(spark, str(tmp_path / "t"), {
        "filing_metadata": [
            filing(Ticker="AB", AccessionNumber="1", FormType="10-K", FiledDate=D(2024, 5, 1), ReportEndDate=D(2024, 3, 31), Sector=None),
            filing(Ticker="AB", AccessionNumber="1", FormType="10-Q", FiledDate=D(2024, 5, 1), ReportEndDate=D(2024, 3, 31), Sector="Tech"),
            filing(Ticker="AA", AccessionNumber="1", FormType="10-A", FiledDate=D(2024, 4, 1), Sector="Old"),
            filing(Ticker="CD", AccessionNumber="2"), filing(Ticker="", AccessionNumber="3"),
        ],
        "financial_ratios": [
            ratio("1", early, roe=1.0, eps=INF), ratio("1", early, roe=0.5, eps=7.0), ratio("1", late, roe=3.0), ratio("1", late, roe=2.0, eps=NAN),
            ratio("2", T(2024, 12, 1), roe=1.0), ratio("4", T(2025, 1, 1), roe=1.0), ratio("5", T(2024, 8, 1)),
        ],
        "report_files": [
            filing_report("1", early, "Pos"), ("r/filing-analysis/ab_1.TXT", late, "Sentiment: Neg; Tone: Grim\n"),
            news_report("1", early, "Positive", impacts=["Upward", "UPWARD", "Neutral"]), ("r/headline-assessment/XY_1.txt", late, "Error: made up"),
            news_report("2", late, "Mixed", outlook="Unclear", ticker="CD"), news_report("6", late, "Flat", outlook="Downward or stable"),
            news_report("7", late, "Flat", outlook="DOWNWARD", end="2024-04-20"),
        ],
        "price_data": [price("AB", D(2024, 4, 28), 10.0), price("AB", D(2024, 7, 30), 12.0), price("AB", D(2025, 1, 1), 8.0), price("AB", D(2025, 4, 1), 4.0)],
        "statement_files": [balance, income],
        "ratio_responses": [
            ("AB", "1", early, json.dumps({"roe": 9})), ("AB", "1", late, json.dumps({"roe": -0.2501, "eps": 1, "gross_margin": 0.7})),
            ("ZZ", "8", early, json.dumps({"eps": 1})), ("ZZ", "8", late, "[]"),
        ],
    })


def test_filing_features(spark, root):
    rows = {r.accession_number: r for r in analysis.filing_features(spark, root).collect()}
    assert set(rows) == {"1", "2"}
    one, two = rows["1"], rows["2"]
    assert (one.ticker, one.form_type, one.report_end_date, one.sector, one.roe, one.eps) == ("AB", "10-K", D(2024, 3, 31), "Tech", 2.0, None)
    assert (one.sentiment, one.outlook, one.news_sentiment, one.upward_events, one.downward_events) == ("Neg", None, "Positive", 2, 0)
    assert (two.ticker, two.roe, two.sentiment, two.news_sentiment, two.upward_events) == ("CD", 1.0, None, "Mixed", 0)


def test_training_rows_know_nothing_of_later_days(spark, root):
    rows = {r.accession_number: r for r in analysis.build_training_set(spark, root).collect()}
    assert set(rows) == {"1", "4"}  # 2 reaches into the test period, 5 has no start price
    one = rows["1"]
    assert (one.known_at, one.roe, one.eps, one.sentiment, one.news_sentiment, one.split) == (T(2024, 5, 1, 12), 0.5, 7.0, "Pos", "Positive", "train")
    assert (one.start_price, round(one.return_90d, 9)) == (10.0, 0.2)
    assert (rows["4"].split, rows["4"].return_90d) == ("test", -0.5)


def test_model_answers_against_exact_ratios(spark, root):
    rows = {(r.accession_number, r.ratio): (r.answered, r.computed, r.verdict) for r in analysis.audit_ratio_responses(spark, root).collect()}
    assert rows == {
        ("1", "roe"): (-0.2501, -0.25, "agrees"), ("1", "eps"): (1.0, 0.5, "differs"), ("1", "gross_margin"): (0.7, None, "only_answered")}


def test_forecasts_against_prices(spark, root):
    rows = {r.direction: tuple(r)[1:] for r in analysis.forecast_backtest(spark, root).collect()}
    assert set(rows) == {"upward", "downward", "other"} and rows["other"] == (1, 0, 0, 0, None)
    assert rows["upward"][:4] == (1, 1, 1, 0) and round(rows["upward"][4], 9) == 0.2
    assert rows["downward"][:4] == (2, 1, 1, 0)


def test_inputs_from_identities(spark, root):
    rows = {tuple(r) for r in analysis.derive_ratio_inputs(spark, root).collect()}
    assert rows == {("1", "AB", "revenue", 42.0, "gross_profit"), ("1", "AB", "total_liabilities", 120.0, "balance_sheet")}


def test_restated_prices(spark, tmp_path):
    bar = lambda day, close, fetched=1, ticker="AB": (ticker, T(2026, 1, fetched), day, "1", "1", "1", close, "5", "0", "0")
    root = write_tables(spark, str(tmp_path / "t"), {
        "price_data": [
            price("AB", D(2025, 1, 1), 8.0, open=4.0, high=NAN, volume=7), price("AB", D(2025, 1, 2), 10.0), price("AB", D(2025, 1, 3), 12.0),
            price("AB", D(2025, 1, 4), 20.0), price("AB", D(2025, 1, 5), 6.0), price("CD", D(2025, 1, 1), 3.0)],
        "price_bars": [bar("2025-01-02", "9"), bar("2025-01-02", "5", 2), bar("2025-01-04", "5"), bar("2025-01-06", "7"), bar("2025-01-01", "0"), bar("2025-01-02", "1", ticker="EF")],
    })
    rows = lambda where: {(r.ticker, r.day.day): (r.adj_close, r.factor, r.basis) for r in analysis.restate_prices(spark, where).collect()}
    want = {
        ("AB", 1): (4.0, 0.5, "restated"), ("AB", 2): (5.0, 1.0, "landed"), ("AB", 3): (3.0, 0.25, "restated"), ("AB", 4): (5.0, 1.0, "landed"),
        ("AB", 5): (1.5, 0.25, "restated"), ("AB", 6): (7.0, 1.0, "landed"), ("CD", 1): (3.0, 1.0, "stored"), ("EF", 2): (1.0, 1.0, "landed")}
    assert rows(root) == want
    first = analysis.restate_prices(spark, root).where("ticker = 'AB' and day = '2025-01-01'").first()
    assert (first.open, first.high, first.volume) == (2.0, None, 7)
    store = str(tmp_path / "s")
    assert analysis.run_restate_prices(spark, root, store) == 8
    assert {k: v[0] for k, v in rows(store).items()} == {k: v[0] for k, v in want.items()}


def test_valuations_use_the_newest_figures_filed_before_the_day(spark, tmp_path):
    header = ["shares_outstanding", "netincomeloss", "stockholdersequity"]
    root = write_tables(spark, str(tmp_path / "t"), {
        "filing_metadata": [
            filing(Ticker="AB", AccessionNumber=a, FiledDate=f, ReportEndDate=e)
            for a, f, e in (("1", D(2025, 2, 3), D(2024, 12, 31)), ("2", D(2025, 2, 5), D(2023, 12, 31)), ("3", D(2025, 2, 6), D(2025, 1, 31)))],
        "statement_files": [csv_file("balance", "AB", a, header, v) for a, v in (("1", ["10", "5", ""]), ("2", ["99", "9", "9"]), ("3", ["-1", "5", "2"]))],
        "price_data": [price("AB", D(2025, 2, d), 2.0) for d in range(3, 8)] + [price("AB", D(2025, 2, 8), INF), price("CD", D(2025, 2, 7), 2.0)],
    })
    rows = {r.day.day: (r.accession_number, r.market_cap, r.earnings_yield, r.book_to_market) for r in analysis.daily_valuations(spark, root).collect()}
    assert rows == {**{d: ("1", 20.0, 0.25, None) for d in (4, 5, 6)}, 7: ("3", None, None, None)}


def test_unusual_moves_and_what_came_before(spark, tmp_path):
    start, closes = D(2024, 2, 20), [100.0]
    for k in range(70):
        closes.append(closes[-1] * (1.5 if k == 65 else 0.5 if k == 10 else 1.01 if k % 2 else 0.99))
    days = [start + dt.timedelta(k) for k in range(len(closes))]
    move = days[66]
    root = write_tables(spark, str(tmp_path / "t"), {
        "price_data": [price("AB", d, c) for d, c in zip(days, closes)] * 2,
        "filing_metadata": [filing(Ticker="AB", AccessionNumber=str(k), FiledDate=move - dt.timedelta(k), FormType=f"F{k}") for k in (4, 3, 2)],
        "report_files": [news_report("9", T(2025, 1, 1), "Flat", impacts=["Upward"]), (
            "r/headline-assessment/AB_8.txt", T(2025, 1, 1),
            f"  * **Headline Summary Date Range**: 2024-04-01 to 2024-05-01\n  * **Key News Events**:\n    * {move}: Strike; Directional Impact: Downward\n")],
    })
    rows = analysis.explain_price_moves(spark, root).collect()
    assert [(r.ticker, r.day, r.accession_number, r.form_type, r.events) for r in rows] == [("AB", move, "2", "F2", ["Strike"])]
    assert round(rows[0].change, 9) == 0.5 and rows[0].z > 3


def test_report_search_ranks_as_a_plain_count_does(spark, tmp_path):
    import math
    import re

    bodies = ["Growth, growth and GROWTH!", "Growth of the plant", "the plant, the plant", "Error: growth plant", "été 2024", ""]
    root = write_tables(spark, str(tmp_path / "t"), {"report_files": [(f"r/filing-analysis/AB_{k}.txt", T(2025, 1, 1), b) for k, b in enumerate(bodies)]})
    questions = ["Plant growth growth?", "ÉTÉ", "nothing"]
    texts = {f"r/filing-analysis/AB_{k}.txt": re.findall(r"\w+", b.lower()) for k, b in enumerate(bodies) if not b.startswith("Error:")}
    mean, want = sum(map(len, texts.values())) / len(texts), []
    for number, question in enumerate(questions, 1):
        scores = {}
        for path, words in texts.items():
            for w in set(re.findall(r"\w+", question.lower())) & set(words):
                n, f = sum(w in t for t in texts.values()), words.count(w)
                scores[path] = scores.get(path, 0) + math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))
        best = sorted(scores.items(), key=lambda s: (-round(s[1], 9), s[0]))[:2]
        want += [(number, rank, path, round(score, 9)) for rank, (path, score) in enumerate(best, 1)]
    got = analysis.search_reports(spark, root, questions, 2).collect()
    assert sorted((r.question, r["rank"], r.path, round(r.score, 9)) for r in got) == want


def test_figures_are_known_from_their_filing_on(spark, tmp_path):
    from ledgerlake.plans import statements

    fact = lambda value, start="2024-01-01", end="2024-03-31", **more: {"period": {"startDate": start, "endDate": end}, "value": value, **more}
    document = lambda *revenues, **other: json.dumps({"StatementsOfIncome": {"Revenues": list(revenues)}, **other})
    docs = [
        document(fact("10"), fact("99"), fact("7", segment={"dimension": "x"}), fact("8", segment=["x"]), fact("n/a"), {"value": "5"}, fact(12, end="2024-06-30", segment=None),
                 BalanceSheets={"Assets": {"period": {"instant": "2024-03-31"}, "value": "3"}}),
        document(fact("10")), document(fact("11")), document(fact("10")), document(fact("1")),
    ]
    filed = [D(2024, 5, 1), D(2024, 8, 1), D(2024, 11, 1), D(2025, 2, 1), None]
    root = write_tables(spark, str(tmp_path / "t"), {
        "xbrl_docs": [(str(k), "zz", T(2025, 1, 1), d) for k, d in enumerate(docs)],
        "filing_metadata": [filing(Ticker="AB", AccessionNumber=str(k), FiledDate=d) for k, d in enumerate(filed)],
    })
    rows = {(r.concept, r.period_start, r.period_end.month, r.known_from): (r.known_until, r.value, r.accession_number)
            for r in statements.point_in_time_fundamentals(spark, root).collect()}
    year = D(2024, 1, 1)
    assert rows == {
        ("revenues", year, 3, filed[0]): (filed[2], 10.0, "0"), ("revenues", year, 3, filed[2]): (filed[3], 11.0, "2"), ("revenues", year, 3, filed[3]): (None, 10.0, "3"),
        ("revenues", year, 6, filed[0]): (None, 12.0, "0"), ("assets", None, 3, filed[0]): (None, 3.0, "0")}
