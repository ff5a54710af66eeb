"""Reject low-quality documents by a cascade of rules that stops at the first failure.

A sample shows how long each rule takes and how many documents it rejects;
the rules then run in order of rejections per second, so most bad documents
never reach the costly rules. A document is kept if it passes all of them,
so the order changes the cost and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 500
WINDOW = 5
SPACE = " \t\n\x0b\f\r"


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``words``, the runs of anything but ASCII white space (null: none)."""
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    return docs.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+")))


def n_words() -> Column:
    return F.size("words").cast("long")


def word_chars() -> Column:
    return F.length(F.array_join("words", "")).cast("long")


def n_symbols() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long")


def n_dup_lines() -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return F.aggregate(F.array(lines), F.lit(0), lambda _, x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def n_repeat_words() -> Column:
    """Words inside windows of five words that stand twice or more in the text.

    Windows are compared by 64-bit hashes. Only texts with a repeated window
    sort theirs: equal neighbours give the repeated windows' places, and a walk
    over the places counts each covered word once.
    """
    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))  # binds a value that is read several times

    def joined(a: Column, b: Column, later: int) -> Column:
        """Hashes of a's values with b's values ``later`` places on."""
        return F.zip_with(F.slice(a, 1, F.greatest(F.size(b) - later, F.lit(0))), F.slice(b, later + 1, F.size(b)), lambda x, y: F.xxhash64(x, y))

    # one word, two, four, then five words in a row
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    windows = once(hashes, lambda one: once(joined(one, one, 1), lambda two: joined(joined(two, two, 2), one, WINDOW - 1)))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        pairs = once(placed, lambda s: F.zip_with(F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s) - 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))))
        places = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, p: F.struct((p + WINDOW).alias("end"), (a["n"] + WINDOW - F.greatest(a["end"] - p, F.lit(0))).alias("n")),
            lambda a: a["n"],
        )

    return once(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0))).cast("long")


def more_than(share: float, pattern: str) -> Column:
    """Whether the pattern occurs more often than ``share`` times the words."""
    return F.regexp_count("text", F.lit(pattern)) > share * F.size("words")


#: The rules that every corpus build applies: name and condition of failure.
BASE_RULES: dict[str, Callable[[], Column]] = {
    "few words": lambda: F.size("words") < 10,
    "repeated windows": lambda: 100 * n_repeat_words() > 20 * n_words(),
}
#: Further rules on whole texts.
RULES: dict[str, Callable[[], Column]] = {
    "symbols": lambda: more_than(0.3, "[#*$%&|<>]"),
    "exclamations": lambda: more_than(0.3, "!"),
    "capitals": lambda: more_than(0.5, "[A-Z]{2}"),
    "repeated lines": lambda: n_dup_lines() > 0.5 * F.size(F.split("text", "\n")),
    "stuttering": lambda: more_than(0.3, "(?<![^ \\t-\\r])([^ \\t-\\r]+) (?=\\1(?:[ \\t-\\r]|$))"),
    "word length": lambda: ~word_chars().between(2 * F.size("words"), 15 * F.size("words")),
}


def ordered_rules(docs: DataFrame, rules: dict[str, Callable[[], Column]], sample: int = SAMPLE) -> list[str]:
    """Names of the rules, most rejections per second first, as measured on ``sample`` documents."""
    spark = docs.sparkSession
    rows = docs.select("text").take(sample)
    texts = with_words(spark.createDataFrame(rows, "text string").coalesce(1)).select("text", "words")

    def run(condition: Column) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = texts.agg(F.count_if(condition)).first()[0]
        return rejected, time.perf_counter() - began

    run(F.size("words") < 0)
    idle = run(F.size("words") < 0)[1]
    measured = {name: run(rule()) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -(measured[name][0] + 0.01) / max(measured[name][1] - idle, 0.001))


def fails_any(docs: DataFrame, rules: dict[str, Callable[[], Column]], sample: int = SAMPLE) -> Column:
    """True at the first failing rule; needs the columns ``text`` and ``words``."""
    verdict = F.lit(False)
    for name in reversed(ordered_rules(docs, rules, sample)):
        verdict = F.when(rules[name](), F.lit(True)).otherwise(verdict)
    return verdict


def quality_figures(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Figures and verdict for each document; other columns than ``doc_id`` and ``text`` are not read.

    A null text has no words and fails; so does an empty one.
    """
    figures = with_words(docs.select("doc_id", "text")).select(
        "doc_id", "text", "words", n_words().alias("n_words"), word_chars().alias("word_chars"), n_symbols().alias("n_symbols"), n_dup_lines().alias("n_dup_lines"), n_repeat_words().alias("n_repeat_words")
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    kept = F.when(failed, F.lit(False)).otherwise(~fails_any(docs, RULES, sample))
    return figures.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), kept.alias("kept"))


def good_documents(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The documents that pass every rule, with their own columns.

    A one-row generator hands on the words: Spark can't push the filter below
    it, which would split the text again for each rule.
    """
    rows = with_words(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"))
    once = rows.select("row", F.inline(F.array(F.struct("text", "words"))))
    return once.where(~fails_any(docs, BASE_RULES | RULES, sample)).select("row.*")
