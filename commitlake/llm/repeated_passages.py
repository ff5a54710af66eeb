"""Remove every byte that a passage of 200 bytes covers which also stands elsewhere.

Suffixes are compared by bucket pointers. A position's bucket is named by a
hash of the bytes that follow; two buckets of length n, one n bytes later,
name the bucket of length 2n, so few refinements reach 200 bytes and each
reuses the names of the last. Names are equal in all tasks, so buckets need no
global sort.

Only some positions are compared at first. Each 200-byte window is represented by
the position in it whose bucket of 64 bytes has the least name; equal windows
have equal representatives. Windows next to each other mostly share theirs and
form a run, named by all its bytes.

1. Runs that stand twice are repeated as a whole. This settles the inside of
   long copies.
2. Runs whose representative's bucket holds other runs too lie at the edges of
   copies. Their windows are compared one by one, by their full names.

Within a batch of documents equal runs and windows are settled at once and sent
on as one row, so a passage in a third of all documents burdens no single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.near_duplicates import signed, whole_partition
from commitlake.llm.textbytes import BASE, BYTE_VALUES, Texts, mixed, schema_of, text_slices
from commitlake.sources.tables import store_once

WINDOW = 200
START = 64
SLICE = 1 << 16
#: What a name is multiplied by when one so many bytes later joins it; odd and unlike each other.
FACTORS = {step: BYTE_VALUES[step] for step in (1, 2, 4, 8, 16, 32, 64, 72)}


def refined(names: np.ndarray, later: int) -> np.ndarray:
    """Names of longer buckets, from those here and ``later`` bytes on."""
    out = names[: len(names) - later] * FACTORS[later]
    out += names[later:]
    return out


def bucket_names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of all buckets of START and of WINDOW bytes."""
    names, size = BYTE_VALUES[data], 1
    start = names
    while size < WINDOW:
        step = min(size, WINDOW - size)
        names = refined(names, step)
        size += step
        if size == START:
            start = names
    return start, names


def least_positions(names: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` names, the position of the least after a scramble; the first of equals."""
    bits = np.uint64(len(names).bit_length())
    packed = names ^ (names >> np.uint64(32))
    packed *= BASE
    packed >>= bits
    packed <<= bits
    packed |= np.arange(len(names), dtype=np.uint64)  # so one minimum finds the name and its place
    size = 1
    while size < width:
        step = min(size, width - size)
        packed = np.minimum(packed[: len(packed) - step], packed[step:])
        size += step
    packed &= (np.uint64(1) << bits) - np.uint64(1)
    return packed.view(np.int64)


def window_runs(texts: Texts) -> tuple[np.ndarray, ...]:
    """Runs of windows with one representative: (document, first, last, bucket, run), places in the document."""
    data, n = texts.data, len(texts.data) - WINDOW + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    start, windows = bucket_names(data)
    least = least_positions(start, WINDOW - START + 1)
    inside = np.zeros(n + 1, np.int64)
    lengths = np.diff(texts.offsets)
    long = np.flatnonzero(lengths >= WINDOW)
    np.add.at(inside, texts.offsets[long], 1)
    np.add.at(inside, texts.offsets[long + 1] - WINDOW + 1, -1)
    inside = np.cumsum(inside)[:n] > 0
    opens = inside.copy()
    opens[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    opens[texts.offsets[long]] = True
    closes = np.append(opens[1:] | ~inside[1:], True) & inside
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    document = np.searchsorted(texts.offsets, first, "right") - 1
    anchor = least[first]
    # all bytes of a run lie in its first and last window, which meet or overlap
    run = mixed(windows[first] * BASE + mixed(windows[last]) + (last - first).astype(np.uint64))
    begin = texts.offsets[document]
    return document, first - begin, last - begin, start[anchor], run


def merged(document: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges of windows, those that meet joined; sorted by document and place."""
    order = np.lexsort((first, document))
    document, first, last = document[order], first[order], last[order]
    if not len(first):
        return document, first, last
    # ranges of a document follow those of the one before, so one running maximum serves all
    rank = np.cumsum(np.append(False, document[1:] != document[:-1]))
    reach = int(last.max()) + 2
    furthest = np.maximum.accumulate(last + rank * reach)
    new = np.append(True, first[1:] + rank[1:] * reach > furthest[:-1] + 1)
    end = np.append(np.flatnonzero(new)[1:], len(first)) - 1
    return document[new], first[new], furthest[end] - rank[end] * reach


# What a row says of its windows, in the column ``state``.
UNKNOWN, SHARED, REPEATED, OPEN = 0, 1, 2, 3


def settled_in_batch(key: str, batch: pa.RecordBatch, document: np.ndarray, first: np.ndarray, last: np.ndarray, bucket: np.ndarray, run: np.ndarray) -> pa.RecordBatch:
    """One row for each distinct run, and the ranges of windows that the batch itself repeats."""
    order = np.argsort(run, kind="stable")
    document, first, last, bucket, run = (x[order] for x in (document, first, last, bucket, run))
    new = np.append(True, run[1:] != run[:-1])[: len(run)]
    shared = np.bincount(np.cumsum(new) - 1, minlength=1)[np.cumsum(new) - 1] > 1 if len(run) else new
    ranges = merged(document[shared], first[shared], last[shared])
    none = (ranges[0] * 0x9E3779B1 + ranges[1]).astype(np.uint64)  # settled ranges go anywhere
    rows = np.concatenate([document[new], ranges[0]])
    return pa.RecordBatch.from_arrays(
        [
            signed(np.concatenate([bucket[new], none])),
            signed(np.concatenate([run[new], none])),
            batch.column(key).take(pa.array(rows)),
            pa.array(np.concatenate([first[new], ranges[1]]), pa.int32()),
            pa.array(np.concatenate([last[new], ranges[2]]), pa.int32()),
            pa.array(np.concatenate([np.where(shared[new], SHARED, UNKNOWN), np.full(len(none), REPEATED)]), pa.int8()),
        ],
        ["bucket", "run", key, "first", "last", "state"],
    )


def name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(d + t.first_row, *rest) for t in text_slices(batch.column("text"), SLICE) for d, *rest in [window_runs(t)]]
        if found:
            yield settled_in_batch("doc_id", batch, *map(np.concatenate, zip(*found)))


def name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the document's open ranges under its full name."""
    for batch in batches:
        found = []
        ranges = batch.column("ranges")
        for texts in text_slices(batch.column("text"), SLICE):
            names = bucket_names(texts.data)[1]
            own = ranges.slice(texts.first_row, len(texts))
            size = own.value_lengths().to_numpy()
            document, flat = np.repeat(np.arange(len(texts)), size), own.flatten()
            first, last = (flat.field(k).to_numpy().astype(np.int64) for k in (0, 1))
            document, first, last = merged(document, first, last)
            n = last - first + 1
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
            document = np.repeat(document, n)
            name = mixed(names[texts.offsets[document] + place])
            found.append((document + texts.first_row, place, place, name, name))
        if found:
            yield settled_in_batch("doc_id", batch, *map(np.concatenate, zip(*found))).drop_columns(["bucket"])


def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges that are repeated, and open ones: a row for each distinct run of buckets with several."""
    rows = whole_partition(batches)
    if not rows:
        return
    order = np.lexsort((rows["run"], rows["bucket"]))
    rows = {name: values[order] for name, values in rows.items()}
    state, bucket, run = rows["state"], rows["bucket"], rows["run"]
    new_bucket = np.append(True, bucket[1:] != bucket[:-1])
    new_run = new_bucket | np.append(True, run[1:] != run[:-1])
    of_run, of_bucket = np.cumsum(new_run) - 1, np.cumsum(new_bucket) - 1
    settled = state == REPEATED
    twice = (np.bincount(of_run) > 1) | (np.bincount(of_run, state == SHARED) > 0)
    repeated = settled | (twice[of_run] & (state == UNKNOWN))
    is_open = new_run & ~settled & (np.bincount(of_bucket, new_run) > 1)[of_bucket]
    both = np.concatenate([np.flatnonzero(repeated), np.flatnonzero(is_open)])
    states = np.where(np.arange(len(both)) < repeated.sum(), REPEATED, OPEN)
    yield pa.RecordBatch.from_arrays(
        [pa.array(rows["doc_id"][both]), pa.array(rows["first"][both]), pa.array(rows["last"][both]), pa.array(states, pa.int8())], ["doc_id", "first", "last", "state"]
    )


def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of windows that stand elsewhere too."""
    rows = whole_partition(batches)
    if not rows:
        return
    _, at, count = np.unique(rows["run"], return_inverse=True, return_counts=True)
    repeated = ((count[at] > 1) & (rows["state"] == UNKNOWN)) | (rows["state"] == REPEATED)
    document, first, last = merged(*(rows[k][repeated].astype(np.int64) for k in ("doc_id", "first", "last")))
    yield pa.RecordBatch.from_arrays([pa.array(document), pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["doc_id", "first", "last"])


def join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document: the removed bytes as sorted spans that do not touch."""
    rows = whole_partition(batches)
    if not rows:
        return
    # a window reaches WINDOW bytes on, so ranges up to there join into one span
    document, first, end = merged(rows["doc_id"], rows["first"].astype(np.int64), rows["last"].astype(np.int64) + WINDOW - 1)
    new = np.flatnonzero(np.append(True, document[1:] != document[:-1]))
    spans = pa.StructArray.from_arrays([pa.array(first), pa.array(end + 1)], ["start", "end"])
    offsets = pa.array(np.append(new, len(document)), pa.int32())
    yield pa.RecordBatch.from_arrays([pa.array(document[new]), pa.ListArray.from_arrays(offsets, spans)], ["doc_id", "spans"])


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text outside its spans."""
    for batch in batches:
        kept = []
        for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
            data, at, parts = text.as_py() or b"", 0, []
            for span in spans.as_py() or []:
                parts.append(data[at : span["start"]])
                at = span["end"]
            kept.append(b"".join([*parts, data[at:]]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), batch.column("spans")], ["doc_id", "kept", "spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, spans``: each text's remaining bytes, and the spans removed from it.

    A byte goes if any 200-byte string that covers it stands anywhere else in the
    corpus, the same text included; overlaps count. Strings are judged on the
    input, so of two copies none stays. Matches never span two texts. A null
    text is empty. ``doc_id`` must be an integer without nulls or repeats; columns
    other than ``doc_id`` and ``text`` are not read.
    """
    texts = docs.select("doc_id", "text")
    key = texts.schema["doc_id"].dataType.simpleString()
    runs = texts.mapInArrow(name_runs, f"bucket long, run long, doc_id {key}, first int, last int, state byte")
    compared = store_once(runs.repartition("bucket").mapInArrow(compare_runs, f"doc_id {key}, first int, last int, state byte"), "passage-runs")

    opened = compared.where(F.col("state") == OPEN).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    windows = texts.join(opened.hint("shuffle_hash"), "doc_id").mapInArrow(name_windows, f"run long, doc_id {key}, first int, last int, state byte")
    ranges = f"doc_id {key}, first int, last int"
    edges = store_once(windows.repartition("run").mapInArrow(compare_windows, ranges), "passage-edges")

    repeated = compared.where(F.col("state") == REPEATED).select("doc_id", "first", "last").unionByName(edges)
    spans = repeated.repartition("doc_id").mapInArrow(join_ranges, f"doc_id {key}, spans array<struct<start:long,end:long>>")
    return texts.join(spans.hint("shuffle_hash"), "doc_id", "left").mapInArrow(cut, f"doc_id {key}, kept binary, spans array<struct<start:long,end:long>>")
