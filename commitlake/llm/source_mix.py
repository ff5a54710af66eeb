"""Mix sources to target weights without sorting documents.

Every document has a fixed random draw, the hash of its identifier. For each
source, the words are summed by ranges of the draw; the range in which the
budget runs out is summed again in finer ranges, and that gives a threshold:
documents that draw less are taken. What the document at the threshold was too
long to fill goes to later documents that fit, by the same search.

A source that is to give more than it has is taken whole as often as that
goes, at most three times, and the rest is drawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.sources.tables import store_once

MAX_REPEATS = 3
RANGE_BITS = 14
PASSES = 4


def source_targets(sized: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target``: words to take from each source.

    Sources in code point order, null last, weigh 1, 2, 3, 1, and so on, and share
    all words. No target exceeds ``max_repeats`` times its source; what is left
    over goes to the others by weight. With ``level`` words for each unit of
    weight a source gets the lesser of its limit and its share, and the level at
    which all words are given out is the highest of those found by holding the
    sources that fill up first at their limits.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("weight", (F.row_number().over(in_order) - 1) % 3 + 1).withColumn("limit", F.col("source_size") * max_repeats)
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    open_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(filled), F.lit(0))
    levels = weighed.withColumn("level", open_words / open_weight)
    target = F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def with_source(df: DataFrame, plan: DataFrame, how: str = "inner") -> DataFrame:
    """Add a source's columns to its rows; the null source is one like others."""
    return df.join(plan.withColumnRenamed("source", "own_source"), F.col("source").eqNullSafe(F.col("own_source")), how).drop("own_source")


def threshold(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source, below, used``: documents that draw less than ``below`` have ``used`` words, at most the budget.

    ``budgets`` has ``source, budget``. Only the range where the budget runs
    out is looked at again.
    """
    found = budgets.select("source", "budget", F.lit(0).cast("long").alias("range"), F.lit(0).cast("long").alias("used"))
    for level in (1, 2):
        own = F.shiftright("draw", RANGE_BITS * (2 - level))
        inside = with_source(docs, found).where(F.shiftright("draw", RANGE_BITS * (3 - level)) == F.col("range")).drop("range")
        ranges = inside.groupBy("source", "budget", "used", own.alias("range")).agg(F.sum("size").alias("words"))
        running = F.col("used") + F.sum("words").over(Window.partitionBy("source").orderBy("range"))
        # the first range that the budget can't hold, or the end of the last one
        ends = ranges.withColumn("running", running).groupBy("source", "budget").agg(
            F.min(F.when(F.col("running") > F.col("budget"), F.struct("range", (F.col("running") - F.col("words")).alias("used")))).alias("out"),
            F.struct((F.max("range") + 1).alias("range"), F.max("running").alias("used")).alias("all"),
        )
        end = F.coalesce("out", "all")
        found = ends.select("source", "budget", end["range"].alias("range"), end["used"].alias("used"), F.col("out").isNull().alias("whole"))
        if level == 1:
            whole = found.where("whole").select("source", F.shiftleft("range", RANGE_BITS).alias("below"), "used")
            found = found.where("not whole").drop("whole")
    return whole.unionByName(found.select("source", F.col("range").alias("below"), "used"))


def mixed_sources(docs: DataFrame, passes: int = PASSES) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each document.

    ``size`` counts the text's words (null: 0), ``taken`` the words that the mix
    takes from the document: its size times 0 to 3. The same documents give the
    same mix. Columns other than ``doc_id``, ``source`` and ``text`` are not read.
    """
    size = F.coalesce(F.regexp_count("text", F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - 2 * RANGE_BITS)
    sized = store_once(docs.select("doc_id", "source", size.alias("size"), draw.alias("draw")), "document-sizes")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = source_targets(sized).withColumn("whole", F.least(whole, F.lit(MAX_REPEATS)))
    sources = store_once(sources.withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")), "source-targets")

    # each pass adds a rule (words at most the budget left, draw from the last threshold on and below the new one)
    rules = sources.select("source", "budget", F.lit(0).cast("long").alias("from"), F.array().cast("array<struct<size:double,from:bigint,below:bigint>>").alias("rules"))
    for _ in range(passes):
        open_docs = with_source(sized, rules).where("size > 0 and size <= budget and draw >= from").select("source", "size", "draw")
        found = threshold(open_docs, rules.select("source", "budget"))
        rule = F.struct(F.col("budget").alias("size"), F.col("from"), F.col("below"))
        rules = store_once(
            with_source(rules, found, "left").select(
                "source",
                (F.col("budget") - F.coalesce("used", F.lit(0))).alias("budget"),
                F.coalesce("below", "from").alias("from"),
                F.when(F.col("below").isNull(), F.col("rules")).otherwise(F.concat("rules", F.array(rule))).alias("rules"),
            ),
            "mix-thresholds",
        )
    plan = with_source(sources.drop("budget"), rules.select("source", "rules"))
    drawn = F.exists("rules", lambda r: (F.col("size") <= r["size"]) & (F.col("draw") >= r["from"]) & (F.col("draw") < r["below"]))
    taken = F.col("size") * (F.col("whole") + drawn.cast("long"))
    return with_source(sized, plan).select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
