"""Model-written reports parsed into columns: five-section filing reports and news reports.

Sections, bullets and labelled lines are pulled out with regular expressions over each
report's text, inside one projection: no explode, no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import bullets, first_line_match, label_detail, section_text, trimmed
from ledgerlake.sources.artifacts import txt_keys

# Section headings of a filing report, in report order.
FILING_SECTIONS = ["Key Metrics & Trends", "Strengths & Risks", "Performance Snapshot", "Investment Signals",
                   "Guidance & Catalysts"]
# Section headings of a news report, in report order.
NEWS_SECTIONS = ["Headline Summary Date Range", "Key News Events", "Sentiment Analysis", "90-Day Outlook",
                 "Growth Catalysts", "Potential Challenges"]
NO_NEWS_SENTENCE = "No significant news found in the specified date range."


def _part(parts, i):
    return F.when(F.size(parts) > i, trimmed(parts[i]))


def parse_filing_reports(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per filing report: metrics, strengths and risks, sentiment, signals, guidance, outlook; ``keep`` columns stay."""
    r = reports.where(F.col("path").contains("/filing-analysis/"))
    body = F.col("body")
    metric_items = bullets(section_text(body, FILING_SECTIONS[0], FILING_SECTIONS))

    def metric(s):
        has = F.instr(s, ":") > 0
        rest = F.when(has, s.substr(F.instr(s, ":") + 1, F.lit(1 << 30)))
        parts = F.split(rest, ";")
        return F.struct(
            trimmed(F.substring_index(s, ":", 1)).alias("metric"),
            _part(parts, 0).alias("value"), _part(parts, 1).alias("yoy"), _part(parts, 2).alias("acceleration"),
        )

    empty_ld = F.array().cast("array<struct<label:string,detail:string>>")
    return r.select(
        "path", *keep,
        F.coalesce(F.transform(metric_items, metric),
                   F.array().cast("array<struct<metric:string,value:string,yoy:string,acceleration:string>>")).alias("metrics"),
        F.coalesce(label_detail(bullets(section_text(body, FILING_SECTIONS[1], FILING_SECTIONS))), empty_ld).alias("strengths_risks"),
        first_line_match(body, r"(?m)Sentiment:[ \t]*([^;\n]*?)[ \t]*;[ \t]*Tone:[ \t]*(.*?)[ \t\r]*$", 1).alias("sentiment"),
        first_line_match(body, r"(?m)Sentiment:[ \t]*([^;\n]*?)[ \t]*;[ \t]*Tone:[ \t]*(.*?)[ \t\r]*$", 2).alias("tone"),
        F.coalesce(label_detail(bullets(section_text(body, FILING_SECTIONS[3], FILING_SECTIONS))), empty_ld).alias("signals"),
        first_line_match(body, r"(?m)Guidance:[ \t]*(.*?)[ \t\r]*$").alias("guidance"),
        first_line_match(body, r"(?m)Outlook:[ \t]*([^;\n]*?)[ \t]*;[ \t]*Catalyst:[ \t]*(.*?)[ \t\r]*$", 1).alias("outlook"),
        first_line_match(body, r"(?m)Outlook:[ \t]*([^;\n]*?)[ \t]*;[ \t]*Catalyst:[ \t]*(.*?)[ \t\r]*$", 2).alias("catalyst"),
    )


EVENT_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}):[ \t]*(.*?)[ \t]*;[ \t]*Directional Impact:[ \t]*(.*?)[ \t]*$"


def parse_headline_reports(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per news report: date range, up to three events, sentiment, drivers, outlook, catalysts, challenges; ``keep`` columns stay."""
    r = reports.where(F.col("path").contains("/headline-assessment/") & F.col("path").rlike(r"(?i)\.txt$"))
    body = F.col("body")
    rng = r"Headline Summary Date Range\*\*:[ \t]*([0-9]{4}-[0-9]{2}-[0-9]{2})[ \t]+to[ \t]+([0-9]{4}-[0-9]{2}-[0-9]{2})"
    parsed = body.rlike(rng)
    events_all = F.filter(bullets(section_text(body, NEWS_SECTIONS[1], NEWS_SECTIONS)), lambda s: s.rlike(EVENT_PATTERN))
    events = F.transform(F.slice(events_all, 1, 3), lambda s: F.struct(
        F.try_to_date(F.regexp_extract(s, EVENT_PATTERN, 1), "yyyy-MM-dd").alias("date"),
        F.regexp_extract(s, EVENT_PATTERN, 2).alias("event"),
        F.regexp_extract(s, EVENT_PATTERN, 3).alias("impact"),
    ))
    empty_events = F.array().cast("array<struct<date:date,event:string,impact:string>>")
    empty_s = F.array().cast("array<string>")
    drivers_text = first_line_match(body, r"(?m)Drivers:[ \t]*(.*?)[ \t\r]*$")
    drivers = F.filter(F.transform(F.split(drivers_text, ","), trimmed), lambda s: s != F.lit(""))

    def when_parsed(c, empty=None):
        return F.when(parsed, F.coalesce(c, empty) if empty is not None else c).otherwise(empty)

    def first_bullets(section, k):
        return F.slice(F.coalesce(bullets(section_text(body, section, NEWS_SECTIONS)), empty_s), 1, k)

    return r.select(
        "path", *keep, parsed.alias("parsed"),
        F.when(parsed, F.try_to_date(F.regexp_extract(body, rng, 1), "yyyy-MM-dd")).alias("start_date"),
        F.when(parsed, F.try_to_date(F.regexp_extract(body, rng, 2), "yyyy-MM-dd")).alias("end_date"),
        F.when(parsed, body.contains(NO_NEWS_SENTENCE)).alias("no_news"),
        when_parsed(events, empty_events).alias("events"),
        F.when(parsed, first_line_match(body, r"(?m)^[ \t]*(?:\* )?Sentiment:[ \t]*(.*?)[ \t\r]*$")).alias("sentiment"),
        when_parsed(drivers, empty_s).alias("drivers"),
        F.when(parsed, F.try_element_at(first_bullets(NEWS_SECTIONS[3], 1), F.lit(1))).alias("outlook"),
        when_parsed(first_bullets(NEWS_SECTIONS[4], 2), empty_s).alias("catalysts"),
        when_parsed(first_bullets(NEWS_SECTIONS[5], 2), empty_s).alias("challenges"),
    )


def news_event_timeline(parsed: DataFrame, filed: DataFrame) -> DataFrame:
    """Every parsed news event with its position, filing keys, filed date and window check."""
    t, a, _ = txt_keys(F.col("path"))
    ev = parsed.select(
        "path", t.alias("ticker"), a.alias("accession_number"), "start_date", "end_date",
        F.posexplode("events").alias("position", "e"),
    )
    j = ev.join(filed, "accession_number", "left")
    d = F.col("e.date")
    return j.select(
        "path", F.col("position").cast("int").alias("position"), "ticker", "accession_number", "filed_date",
        d.alias("event_date"), F.col("e.event").alias("event"), F.col("e.impact").alias("impact"),
        F.coalesce((d >= F.col("start_date")) & (d <= F.col("end_date")), F.lit(False)).alias("in_window"),
    )


AMOUNT = r"^(-)?\$([0-9]+(?:\.[0-9]+)?)([KMB])$"
YOY = r"^([+-]?[0-9]+(?:\.[0-9]+)?)%$"


def filing_report_metrics(parsed: DataFrame) -> DataFrame:
    """Metric lines as numbers: amount in millions, year-over-year percent, accelerating flag."""
    t, a, _ = txt_keys(F.col("path"))
    m = parsed.select("path", t.alias("ticker"), a.alias("accession_number"), F.posexplode("metrics").alias("position", "m"))
    v = trimmed(F.col("m.value"))
    num = F.regexp_extract(v, AMOUNT, 2).try_cast("double")
    unit = F.regexp_extract(v, AMOUNT, 3)
    scale = F.when(unit == "K", F.lit(0.001)).when(unit == "M", F.lit(1.0)).when(unit == "B", F.lit(1000.0))
    sign = F.when(F.regexp_extract(v, AMOUNT, 1) == "-", F.lit(-1.0)).otherwise(F.lit(1.0))
    y = trimmed(F.col("m.yoy"))
    acc = F.col("m.acceleration")
    return m.select(
        "path", F.col("position").cast("int").alias("position"), "ticker", "accession_number",
        F.col("m.metric").alias("metric"),
        F.when(v.rlike(AMOUNT), sign * num * scale).alias("amount_musd"),
        F.when(y.rlike(YOY), F.regexp_extract(y, YOY, 1).try_cast("double")).alias("yoy_pct"),
        F.when(acc.startswith("Accel"), F.lit(True)).when(acc.startswith("Decel"), F.lit(False)).alias("accelerating"),
    )


WORD = r"[\p{L}\p{Nd}]+"


def search_reports(reports: DataFrame, questions: list[str], k: int) -> DataFrame:
    """The ``k`` stored reports that match each question best, by Okapi BM25 over their words.

    Words are runs of letters and digits, whatever their case. Only the questions' own words leave a report, with their counts.
    """
    spark = reports.sparkSession
    words = lambda text: F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)
    asked = spark.createDataFrame(list(enumerate(questions, 1)), "question int, text string").select(
        "question", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    wanted = F.array(*[F.lit(r.word) for r in asked.select("word").distinct().collect()]).cast("array<string>")
    texts = reports.where(~F.col("body").startswith("Error:")).select("path", words(F.col("body")).alias("words"))
    total, mean = texts.agg(F.count("*"), F.coalesce(F.avg(F.size("words")), F.lit(0.0))).first()
    hits = texts.select("path", F.size("words").alias("len"), F.explode(F.filter("words", lambda w: F.array_contains(wanted, w))).alias("word"))
    found = hits.groupBy("path", "len", "word").agg(F.count("*").alias("f"))
    rarity = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = rarity * F.col("f") * 2.2 / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("len") / F.lit(mean)))
    spread = found.groupBy("word").agg(F.count("*").alias("n"))
    scored = found.join(spread, "word").join(F.broadcast(asked), "word").groupBy("question", "path").agg(F.sum(weight).alias("score"))
    place = F.row_number().over(Window.partitionBy("question").orderBy(F.round("score", 9).desc(), "path"))
    ticker, accession, _ = txt_keys(F.col("path"))
    return scored.where("score > 0").withColumn("rank", place).where(F.col("rank") <= k).select(
        "question", "rank", "path", ticker.alias("ticker"), accession.alias("accession_number"), "score")
