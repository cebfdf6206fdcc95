"""Mixing text sources to target weights by weighted fair queueing.

Every source is a queue whose documents stand in a fixed random order. A source is served at a
rate equal to its target, so a document's virtual finish time is the number of its source's words
up to its end, divided by that target. All queues run on one clock: sorted by finish time, the
documents form the mix, and the clock shows 1 when the whole budget is spent. A source that is
wanted more than once over starts again from its first document.

Only DataFrame operations are used. The running word count of a source is taken in bounded buckets
of its random order, so a source that holds most of the corpus never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import corpus_table, saved

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BUCKET_ROWS = 5_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Word targets of the sources, summing to all their words.

    ``sizes`` has ``source``, ``rows`` and ``source_size``. The sources, by code point and with null
    last, take the weights in turn. No target exceeds ``max_repeats`` times its source's size; what
    is cut off goes to the others by weight. Sources that reach their cap are those with the least
    cap per unit of weight, so one ordered pass finds the level at which the rest stands.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_per_weight", "place")
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ranked = (
        sizes.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", turn.cast("double"))
        .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
    )
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        ranked.withColumn("level", level)
        .withColumn("capped", F.col("cap_per_weight") <= F.col("level"))
        .withColumn("shared_level", F.max(F.when(~F.col("capped"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * F.col("shared_level")))
        .select("source", "rows", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns one row per
    row of ``docs``, in the order of the mix: ``doc_id``, ``size`` (words), ``source_size``, ``target``
    (both of its source), ``taken`` (words the mix takes, repeats counted) and ``finish_time`` of the
    document's first turn. The document that is being served when the budget ends is taken in part,
    so each source meets its target to the word. A null text has size 0, and a document without words
    takes nothing. Null ``source`` is a source of its own. Repeated rows are documents of their own.
    An empty table gives an empty result. The order is a hash of ``doc_id``, so reruns agree.
    """
    sized = saved(
        docs.select(
            "doc_id", "source",
            F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("turn"),
        )
    )
    targets = source_targets(sized.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size")), weights, max_repeats)
    targets = targets.withColumnRenamed("source", "of_source")
    unit = F.col("turn").cast("double") / F.lit(2.0**64) + 0.5
    queued = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "bucket", F.floor(unit * F.ceil(F.col("rows") / BUCKET_ROWS))
    )
    in_order = Window.partitionBy("of_source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        queued.groupBy("of_source", "bucket").agg(F.sum("size").alias("bucket_size"))
        .withColumn("before_bucket", F.coalesce(F.sum("bucket_size").over(in_order), F.lit(0)))
        .select(F.col("of_source").alias("start_source"), F.col("bucket").alias("start_bucket"), "before_bucket")
    )
    within = Window.partitionBy("of_source", "bucket").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        queued.withColumn("in_bucket", F.sum("size").over(within))
        .join(starts, F.col("of_source").eqNullSafe(F.col("start_source")) & (F.col("bucket") == F.col("start_bucket")))
        .withColumn("end", F.col("before_bucket") + F.col("in_bucket"))
    )
    words = F.floor(F.col("target") + 1e-6)
    turns = [
        F.greatest(F.lit(0), F.least(F.col("size"), words - F.col("source_size") * k - F.col("end") + F.col("size")))
        for k in range(max_repeats)
    ]
    taken = sum(turns[1:], turns[0])
    finish = F.when(F.col("target") > 0, F.col("end") / F.col("target"))
    return ends.select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), finish.alias("finish_time")
    ).orderBy(F.col("finish_time").asc_nulls_last(), "doc_id")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all stored documents, sources weighing 1, 2, 3 in turn."""
    return mix_sources(corpus_table(spark, root, "documents"))


def keep_mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes words of, with ``taken`` telling how many; rows without a word in the mix go."""
    mix = mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("mixed_id")).agg(
        F.max("taken").alias("taken"), F.min("finish_time").alias("finish_time")
    )
    own = [c for c in docs.columns if c not in ("taken", "finish_time")]
    return docs.select(*own).join(mix, F.col("doc_id").eqNullSafe(F.col("mixed_id"))).drop("mixed_id")
