"""Remove training documents that repeat benchmark passages verbatim.

Each slice of documents is a shard with a suffix array over its words. Every
suffix of every benchmark item is looked up in it by binary search, which
finds all places where a window of the item (13 consecutive words, or the
whole of a shorter item) stands in a document. Adjacent places on one diagonal
join into the longest verbatim matches.

Only suffixes that begin with benchmark words throughout a shortest window can
match, so the array leaves the others out; the search result is the same.

The benchmark is sent to the executors in blocks of a bounded number of bytes. Each
task looks up one block, so its memory does not grow with the benchmark. Of further
blocks only the matches are kept, and brought to the documents by a digest of the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.textbytes import ALPHANUMERIC, Texts, spans_covered, text_slices, words_of

WINDOW = 13
BLOCK_BYTES = 8 << 20

MATCHES = "array<struct<start:int,end:int,item:string,item_start:int>>"


class BenchmarkIndex:
    """The suffixes of a block of benchmark items, as keys that sort like word sequences."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        data = [text.encode() for _, text in items]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in data])]).astype(np.int64)
        words = words_of(Texts(0, np.frombuffer(b"".join(data), np.uint8), offsets), ALPHANUMERIC)
        self.window = window
        self.names = [name for name, _ in items]
        self.vocabulary = np.unique(words.hash)
        n_words = np.diff(words.first)
        item = words.document()
        size = np.minimum(n_words, window)[item]
        place = np.arange(len(item)) - words.first[item]
        starts = np.flatnonzero(place + size <= n_words[item])
        self.item, self.place, self.size = item[starts], place[starts], size[starts]
        self.shortest = int(self.size.min()) if len(starts) else 0
        ranks = np.searchsorted(self.vocabulary, words.hash) + 1
        keys = suffix_keys(ranks, starts, self.size, window)
        self.low = keys.copy()
        keys[np.arange(window) >= self.size[:, None]] = 0xFFFFFFFF
        self.high = keys

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's rank in the benchmark's vocabulary from 1; 0 for other words."""
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def suffix_keys(ranks: np.ndarray, starts: np.ndarray, sizes: np.ndarray, window: int) -> np.ndarray:
    """The first ranks of each suffix, 0 beyond its size; compared as bytes they sort as sequences."""
    at = starts[:, None] + np.arange(window)
    keys = np.where(np.arange(window) < sizes[:, None], ranks[np.minimum(at, len(ranks) - 1)], 0)
    return keys.astype(">u4")


def as_bytes(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1] * 4}").ravel()


def slice_matches(index: BenchmarkIndex, words) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a word position in the slice and a benchmark window that stands there."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(words.hash) or not index.shortest:
        return none
    ranks = index.ranks(words.hash)
    document_end = np.repeat(words.first[1:], np.diff(words.first))
    run = np.minimum(document_end, next_zero(ranks)) - np.arange(len(ranks))
    suffixes = np.flatnonzero(run >= index.shortest)
    if not len(suffixes):
        return none
    keys = as_bytes(suffix_keys(ranks, suffixes, np.minimum(run[suffixes], index.window), index.window))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    low = np.searchsorted(keys, as_bytes(index.low), "left")
    high = np.searchsorted(keys, as_bytes(index.high), "right")
    counts = high - low
    found = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts) + low[found]
    return suffixes[order[at]], found


def next_zero(ranks: np.ndarray) -> np.ndarray:
    """For each position, the first one at or after it with rank 0."""
    at = np.where(ranks == 0, np.arange(len(ranks)), len(ranks))
    return np.minimum.accumulate(at[::-1])[::-1]


def longest_matches(index: BenchmarkIndex, words, at: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join windows that follow each other in a document and an item: (start, end, item, place in the item)."""
    document = np.searchsorted(words.first, at, "right")
    item, diagonal = index.item[found], at - index.place[found]
    order = np.lexsort((at, diagonal, item, document))
    at, item, diagonal, document, found = at[order], item[order], diagonal[order], document[order], found[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(item) != 0) | (np.diff(diagonal) != 0) | (np.diff(document) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    return at[first], at[last] + index.size[found[last]], item[first], index.place[found[first]]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, keep_text: bool = True, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words`` and ``matches``, the longest verbatim benchmark matches, to documents.

    A match gives the word positions it covers (end exclusive), the item and
    the position in the item. Words are runs of ASCII letters, digits and
    characters beyond ASCII; case of ASCII letters does not count. A null text
    has no words; items without words match nothing; an item with a null
    identifier matches under a null name. All columns of ``docs`` are kept,
    except that earlier ``n_words`` and ``matches`` are replaced and that ``text``
    goes unless ``keep_text``.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, math.ceil(2 * total / block_bytes)) if total > block_bytes else 1
    none = {"n_words": F.lit(0).cast("long"), "matches": F.array().cast(MATCHES)}

    def looked_up(rows: DataFrame, block: int, returned: list[str]) -> DataFrame:
        own = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(row) for row in own.collect()], window))
        rows = rows.withColumns(none)
        return rows.mapInArrow(matcher(index, returned), rows.select(*[F.col(f"`{c}`") for c in returned]).schema)

    kept = docs.drop("n_words", "matches")
    names = [c for c in kept.columns if keep_text or c != "text"] + [*none]
    if blocks == 1:
        return looked_up(kept, 0, names)
    digest = unused("text_digest", kept.columns)
    further = [
        looked_up(docs.select("text"), block, ["text", "matches"]).where(F.size("matches") > 0)
        .select(F.sha2("text", 256).alias(digest), F.lit(block).alias("block"), "matches").dropDuplicates([digest, "block"])
        for block in range(1, blocks)
    ]
    more = reduce(DataFrame.unionByName, further).groupBy(digest).agg(F.flatten(F.collect_list("matches")).alias("more"))
    found = looked_up(kept.withColumn(digest, F.sha2("text", 256)), 0, [*names, digest]).join(more.withColumnRenamed("more", f"{digest}_more"), digest, "left")
    return found.withColumn("matches", F.concat("matches", F.coalesce(f"{digest}_more", F.array().cast(MATCHES)))).select(*[F.col(f"`{c}`") for c in names])


def unused(name: str, taken: list[str]) -> str:
    """``name``, made longer until no column of ``taken`` begins with it."""
    while any(column.lower().startswith(name) for column in taken):
        name += "_"
    return name


def matcher(index, returned: list[str]):
    """A function for ``mapInArrow`` that adds the block's matches to ``matches``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        names = np.array(own.names + [None], object)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                rows = batch.slice(texts.first_row, len(texts))
                words = words_of(texts, ALPHANUMERIC)
                start, end, item, place = longest_matches(own, words, *slice_matches(own, words))
                document = np.searchsorted(words.first, start, "right") - 1
                base = words.first[document]
                earlier = rows.column("matches").to_pylist()
                for d, *match in zip(document.tolist(), (start - base).tolist(), (end - base).tolist(), names[item].tolist(), place.tolist()):
                    earlier[d] = [*earlier[d], dict(zip(("start", "end", "item", "item_start"), match))]
                columns = {name: rows.column(name) for name in rows.schema.names}
                columns["n_words"] = pa.array(np.diff(words.first), pa.int64())
                columns["matches"] = pa.array(earlier, rows.schema.field("matches").type)
                yield pa.RecordBatch.from_arrays([columns[name] for name in returned], returned)

    return scan


def contamination(matched: DataFrame, percent: int = 5) -> DataFrame:
    """Summarise ``matches``: one row per document, with its other columns kept.

    ``n_hit`` words lie inside matches, each counted once; a document is
    contaminated when they make up at least ``percent`` of its words.
    ``items_sha256`` is the digest of the matching items' names, sorted and
    joined by commas; ``longest_match`` is in words.
    """
    covered = F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(m["start"], m["end"]))),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, m: F.struct(
            F.greatest(a["end"], m["end"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(a["end"], m["start"]))).alias("n"),
        ),
        lambda a: a["n"].cast("long"),
    )
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item"]), lambda i: i.isNotNull())))
    longest = F.coalesce(F.array_max(F.transform("matches", lambda m: m["end"] - m["start"])), F.lit(0)).cast("long")
    out = matched.withColumns({"n_hit": covered, "n_items": F.size(items).cast("long"), "longest_match": longest, "items_sha256": F.sha2(F.array_join(items, ","), 256)})
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    names = docs.columns
    own = docs.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("row"), F.col("text"))
    return contamination(benchmark_matches(own, benchmark), percent).where(~F.col("contaminated")).select("row.*")
