"""One function per corpus job, ``(spark, data_dir) -> DataFrame``.

Each reads ``documents.parquet``, ``pages.parquet``, ``benchmark.parquet`` or
``conversations.parquet`` from ``data_dir``, applies its operator to the whole
table and returns one row per document or page with the figures and digests
that make runs comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import decontaminate, licences, main_text, near_duplicates, packing, quality_cascade, repeated_passages, sanitise, source_mix, token_counts
from commitlake.sources.tables import fresh_work_dir, read_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and whether it must go."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.contamination(decontaminate.benchmark_matches(docs, read_table(spark, data_dir, "benchmark"), keep_text=False))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "longest_match", "matches")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    pages = main_text.main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "from_article")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether it is longer than a context of 512.

    Each run starts a cache of its own, so that its cost is that of counting
    the whole table; ``token_counts.count_tokens`` takes a lasting one.
    """
    docs = read_table(spark, data_dir, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(docs, tokenizer, fresh_work_dir(spark, "token-cache"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or carries."""
    return licences.licence_statements(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, or terms that disclose it."""
    found = sanitise.span_list(sanitise.personal_data(read_table(spark, data_dir, "documents")))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and symbol figures of each document, and whether it is good enough to keep."""
    return quality_cascade.quality_figures(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return source_mix.mixed_sources(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that stand elsewhere too."""
    cut = repeated_passages.without_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate(F.coalesce("spans", F.array().cast(cut.schema["spans"].dataType)), F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens; token 1 ends a document."""
    return packing.packed_sequences(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)
