"""Count tokens once for each distinct text, with a cache that later runs reuse.

Texts are known by the digest of their content. Digests join to the counts
stored for the tokenizer's own digest; only distinct texts without a count are
encoded, and their counts are appended to the cache. Changing the tokenizer
file changes its digest, so stale counts are never read.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TOKENIZER_BYTES = 64 << 20
#: How byte-level tokenizers split a text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that every version of Unicode classes alike: ASCII and Latin letters.
LATIN = re.compile("[\x20-\x7e\n\r\t\u00a1-\u024f]*")
#: ``tiktoken`` gives up on much longer runs of white space.
LONG_GAP = re.compile(r"\s{10000}")


class TextTokenizer:
    """Tokens of texts as the ``tokenizers`` library gives them.

    For texts in Latin script, a byte-level vocabulary is run by ``tiktoken``,
    which merges the same bytes in a quarter of the time. All other texts and
    tokenizers, texts that name a special token and texts with very long runs of
    white space go to ``tokenizers``.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.special = [t["content"] for t in parts.get("added_tokens") or []]
        self.fast = byte_merges(parts)

    def ids(self, text: str) -> list[int]:
        if self.fast and LATIN.fullmatch(text) and not any(s in text for s in self.special) and not LONG_GAP.search(text):
            return self.fast.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def byte_merges(parts: dict):
    """The vocabulary for ``tiktoken`` if the tokenizer is plainly byte-level, else None."""
    import tiktoken

    splitter, model = parts.get("pre_tokenizer") or {}, parts["model"]
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
    if not plain or model["type"] != "BPE" or any(parts.get(k) for k in ("normalizer", "truncation", "padding")) or any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix")):
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    # such vocabularies write a byte as its own character if that is visible, else as one from 256 on
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    special = {t["content"] for t in parts.get("added_tokens") or []}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


_tokenizers: dict[str, TextTokenizer] = {}


def tokenizer_for(definition: str, version: str) -> TextTokenizer:
    """The tokenizer of this digest, made once in each worker."""
    if version not in _tokenizers:
        _tokenizers[version] = TextTokenizer(definition)
    return _tokenizers[version]


def read_tokenizer(tokenizer_file: str) -> tuple[str, str]:
    """A tokenizer file's content, small enough to send to every executor, and its digest."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    if len(definition) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to send to every executor")
    return definition, hashlib.sha256(definition.encode()).hexdigest()


def encoder(definition, version: str):
    """A function for ``mapInArrow`` from (content, text) to (content, n_tokens)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_for(definition.value, version)
        for batch in batches:
            counts = [len(tokenizer.ids(text.as_py() or "")) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return encode


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, key: str = "doc_id") -> DataFrame:
    """``key, n_bytes, n_tokens`` for each document, begin and end tokens not counted.

    A null text counts as empty. ``cache_dir`` is a folder on shared storage; it
    is made by the first run and appended to by later ones. Repeated rows and
    repeated or null keys are allowed: the counts depend on the text alone.
    Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    definition, version = read_tokenizer(tokenizer_file)
    path = f"{cache_dir.rstrip('/')}/tokenizer={version}"
    schema = "content binary, n_tokens long"

    text = F.coalesce("text", F.lit(""))
    content = F.substring(F.unhex(F.sha2(text, 256)), 1, 16)
    texts = docs.select(F.col(key).alias("key"), text.alias("text"), content.alias("content"))
    keyed = docs.select(F.col(key).alias("key"), F.octet_length(text).cast("long").alias("n_bytes"), content.alias("content"))

    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    missing = keyed.groupBy("content").agg(F.min("key").alias("key")).join(stored, "content", "left_anti")
    chosen = texts.join(missing.hint("shuffle_hash"), (texts["content"] == missing["content"]) & texts["key"].eqNullSafe(missing["key"]), "left_semi")
    chosen.select("content", "text").mapInArrow(encoder(spark.sparkContext.broadcast(definition), version), schema).write.mode("append").parquet(path)

    counts = spark.read.schema(schema).parquet(path).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "content").select(F.col("key").alias(key), "n_bytes", "n_tokens")
