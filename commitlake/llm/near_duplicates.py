"""Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Two such sets share tokens at the front of both, in whatever order all sets are
sorted alike. Candidates must pass this test under several orders:

1. By hash. The first quarter of each set must share enough tokens with other
   sets; most documents drop out here, and only the others go on. A set whose very
   first tokens are mostly shared goes on at once and is no longer counted.
2. Rarest first. The front now holds tokens of few sets, so its postings are
   short, and a shared token's place bounds how much two sets can share.
3. By hash range. Counts of tokens in 64 ranges bound the overlap once more.

What passes is verified on the full sets. Equal sets form one class and are
compared once. In each posting list the sets are first compared with the one
that has the fewest tokens of its own, the likely original of a group of
copies; then pairs that are still in different components are compared. So a
group of near copies costs about one comparison for each, and no link between
components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.components import components
from commitlake.llm.textbytes import NOT_SPACE, Texts, mixed, schema_of, text_slices, window_hashes, words_of
from commitlake.sources.tables import store_once

SHINGLE = 5
RANGES = 64
BROADCAST_ROWS = 1_000_000
#: Of so many first tokens, half have to be shared for a set to go on at once.
FIRST = 8


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words has its whole sequence as one."""
    words = words_of(texts, NOT_SPACE)
    shingles = window_hashes(words.hash, SHINGLE)
    sets = []
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        n = end - first
        if n >= SHINGLE:
            sets.append(np.unique(shingles[first : end - SHINGLE + 1]))
        else:
            sets.append(mixed(window_hashes(words.hash[first:end], n) + np.uint64(n)) if n else np.zeros(0, np.uint64))
    return sets


def shared_at_least(n):
    """The fewest tokens that a set of n shares with a similar one: four fifths, rounded up."""
    return (4 * n + 4) // 5


def similar(overlap, n, m):
    """Whether an overlap of sets of n and m tokens means a similarity of at least 0.8."""
    return 9 * overlap >= 4 * (n + m)


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64, copy=False).view(np.int64))


def set_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit digest and first tokens by hash of each document's set; of equal sets in a batch, one has the tokens."""
    for batch in batches:
        seen = set()
        for texts in text_slices(batch.column("text")):
            sets = shingle_sets(texts)
            digests = [[s.sum(dtype=np.uint64) for s in sets], [mixed(s).sum(dtype=np.uint64) for s in sets]]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            fronts = []
            for s, owner in zip(sets, map(int, digests[0])):
                n = 0 if owner in seen else len(s)
                fronts.append(s[: n - shared_at_least(n) + max(1, n // 16)] if n else s[:0])
                seen.add(owner)
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in fronts])]).astype(np.int32)
            fronts = pa.ListArray.from_arrays(pa.array(offsets), signed(np.concatenate(fronts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(texts.first_row, len(texts)), sizes, *(signed(np.array(d, np.uint64)) for d in digests), fronts], ["doc_id", "n_shingles", "set_a", "set_b", "front"]
            )


# What a row of the first order says of its token, in the column ``credit``; from 0 on: shared tokens to add to the owner.
ALONE, KNOWN_SHARED = -1, -2


def front_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first tokens of each set, one row for each that the batch does not settle.

    Tokens that two sets of the batch share are credited here and sent once,
    however many documents repeat them. Sets that are ``settled`` get no credit,
    but others get it for sharing a token with them.
    """
    for batch in batches:
        fronts = batch.column("front")
        token = fronts.flatten().to_numpy().view(np.uint64)
        if not len(token):
            continue
        each = np.diff(fronts.offsets.to_numpy())
        owner = np.repeat(batch.column("set_a").to_numpy().view(np.uint64), each)
        settled = np.repeat(batch.column("settled").to_numpy(zero_copy_only=False), each)
        order = np.lexsort((owner, token))
        token, owner, settled = token[order], owner[order], settled[order]
        own = np.append(True, (token[1:] != token[:-1]) | (owner[1:] != owner[:-1]))  # equal sets of two batches may meet again
        token, owner, settled = token[own], owner[own], settled[own]
        new = np.append(True, token[1:] != token[:-1])
        group = np.cumsum(new) - 1
        shared = np.bincount(group)[group] > 1
        credited, credit = np.unique(owner[shared & ~settled], return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [
                signed(np.concatenate([token[new], credited])),
                signed(np.concatenate([owner[new], credited])),
                pa.array(np.concatenate([np.where((shared | settled)[new], KNOWN_SHARED, ALONE), credit]), pa.int32()),
            ],
            ["token", "owner", "credit"],
        )


def whole_partition(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """The partition's columns as arrays."""
    table = [b for b in batches if b.num_rows]
    if not table:
        return {}
    table = pa.Table.from_batches(table)
    return {name: table.column(name).combine_chunks().to_numpy(zero_copy_only=False) for name in table.schema.names}


def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many tokens of each owner other sets have too; never too few."""
    rows = whole_partition(batches)
    if not rows:
        return
    settled = rows["credit"] >= 0
    token, owner, known = (rows[k][~settled] for k in ("token", "owner", "credit"))
    order = np.lexsort((owner, token))
    token, owner, known = token[order], owner[order], known[order] == KNOWN_SHARED
    new = np.append(True, token[1:] != token[:-1])[: len(token)]
    group = np.cumsum(new) - 1
    other = np.append(True, owner[1:] != owner[:-1])[: len(token)] | new
    shared = (np.bincount(group, other) > 1) | (np.bincount(group, known) > 0)
    found = shared[group] & ~known if len(group) else np.zeros(0, bool)
    credited = np.concatenate([owner[found], rows["owner"][settled]])
    credit = np.concatenate([np.ones(found.sum(), np.int64), rows["credit"][settled]])
    owners, at = np.unique(credited, return_inverse=True)
    yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(np.bincount(at, credit, len(owners)).astype(np.int64))], ["owner", "shared"])


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            sets = shingle_sets(texts)
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), signed(np.concatenate(sets)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first_row, len(texts)), tokens], ["owner", "tokens"])


def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The front of each owner's set, rarest tokens first, with places and counts by hash range.

    Rows come for tokens of two sets or more; an owner's other tokens stand before them.
    """
    rows = whole_partition(batches)
    if not rows:
        return
    order = np.lexsort((rows["token"], rows["count"], rows["owner"]))
    token, owner, size = (rows[k][order] for k in ("token", "owner", "size"))
    new = np.append(True, owner[1:] != owner[:-1])
    first, group = np.flatnonzero(new), np.cumsum(new) - 1
    own = np.diff(np.append(first, len(owner)))
    place = size - own[group] + np.arange(len(owner)) - first[group]
    cells = group * RANGES + (token.view(np.uint64) >> np.uint64(58)).astype(np.int64)
    ranges = np.minimum(np.bincount(cells, minlength=len(first) * RANGES), 255).astype(np.uint8).reshape(-1, RANGES)
    front = np.flatnonzero(place <= size - shared_at_least(size))
    packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(RANGES), len(front), [None, pa.py_buffer(np.ascontiguousarray(ranges[group[front]]))])
    yield pa.RecordBatch.from_arrays(
        [pa.array(token[front]), pa.array(owner[front]), pa.array(size[front]), pa.array(place[front]), packed.cast(pa.binary())], ["token", "owner", "size", "place", "ranges"]
    )


def candidate_pairs(batches: Iterator[pa.RecordBatch], across: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of owners in one posting list whose overlap may suffice.

    Either each owner with the list's first, or all that are in different components.
    """
    rows = whole_partition(batches)
    if not rows:
        return
    order = np.lexsort((rows["owner"], rows["place"], rows["token"]))
    token, owner, size, place, group = (rows[k][order] for k in ("token", "owner", "size", "place", "component"))
    ranges = np.frombuffer(b"".join(rows["ranges"]), np.uint8).reshape(-1, RANGES)[order]
    first = np.maximum.accumulate(np.where(np.append(True, token[1:] != token[:-1]), np.arange(len(token)), 0))
    found = []

    def test(a: np.ndarray, b: np.ndarray) -> None:
        # two sets' first common token heads the rest of both, which holds all else they share
        keep = similar(np.minimum(size[a] - place[a], size[b] - place[b]), size[a], size[b])
        a, b = a[keep], b[keep]
        for at in range(0, len(a), 1 << 16):
            i, j = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
            x, y = ranges[i], ranges[j]
            least = np.minimum(x, y).astype(np.int64)
            least[least == 255] = 1 << 40
            keep = similar(least.sum(axis=1), size[i], size[j])
            pairs = np.stack([np.minimum(owner[i[keep]], owner[j[keep]]), np.maximum(owner[i[keep]], owner[j[keep]])], axis=1)
            found.append(np.unique(pairs, axis=0))

    if across:
        distance, a = 1, np.arange(len(token))
        while len(a):
            a = a[a + distance < len(token)]
            a = a[token[a] == token[a + distance]]
            apart = a[group[a] != group[a + distance]]
            test(apart, apart + distance)
            distance += 1
    else:
        others = np.flatnonzero(first != np.arange(len(token)))
        test(first[others], others)
    if found:
        pairs = np.unique(np.concatenate(found), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])


def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are similar."""
    for batch in batches:
        sets = [batch.column(k) for k in ("tokens_a", "tokens_b")]
        keep = []
        for x, y in zip(*sets):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            keep.append(bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def links_of(lists: DataFrame, sets: DataFrame, across: bool) -> DataFrame:
    """Verified links among the candidates of all posting lists."""
    key = lists.schema["owner"].dataType.simpleString()
    pairs = lists.repartition("token").mapInArrow(lambda batches: candidate_pairs(batches, across), f"a {key}, b {key}").distinct()
    side = lambda name: sets.select(F.col("owner").alias(name), F.col("tokens").alias(f"tokens_{name}"))
    return store_once(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(verified, f"a {key}, b {key}"), "similar-pairs")


def shared_tokens(fronts: DataFrame) -> DataFrame:
    """``set_a, shared``: how many of its front's tokens each set that is not settled shares with others."""
    counts = fronts.mapInArrow(front_tokens, "token long, owner long, credit int").repartition("token").mapInArrow(count_shared, "owner long, shared long")
    return counts.groupBy(F.col("owner").alias("set_a")).agg(F.sum("shared").alias("shared"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document.

    Words are runs of anything but ASCII white space, ASCII letters in lower
    case. ``component_id`` is the least ``doc_id`` that links lead to. A document
    without words, or with a null text, is linked with nothing. ``doc_id`` must be
    an integer without nulls or repeats; other columns than ``doc_id`` and
    ``text`` are not read.
    """
    texts = docs.select("doc_id", "text")
    digests = store_once(texts.mapInArrow(set_digests, schema_of(texts.select("doc_id"), "n_shingles long, set_a long, set_b long, front array<long>")), "shingle-sets")
    classes = digests.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("owner"), F.first("n_shingles").alias("size"))

    # first order: which classes may have a partner at all
    fronts = digests.where(F.size("front") > 0).select("set_a", "front")
    first = fronts.select("set_a", F.slice("front", 1, FIRST).alias("front"), F.lit(False).alias("settled"))
    settled = store_once(shared_tokens(first).where(F.col("shared") >= FIRST // 2).select("set_a", F.lit(True).alias("known")), "settled-sets")
    shared = shared_tokens(fronts.join(settled, "set_a", "left").select("set_a", "front", F.coalesce("known", F.lit(False)).alias("settled")))
    needed = F.greatest(F.lit(1), F.floor(F.floor((4 * F.col("size") + 4) / 5) / 16))
    counted = classes.join(shared, "set_a").where(F.col("shared") >= needed).select(F.col("owner").alias("doc_id"))
    going_on = store_once(counted.unionByName(classes.join(settled, "set_a").select(F.col("owner").alias("doc_id"))).distinct(), "candidate-sets")
    small = going_on.count() <= BROADCAST_ROWS
    sets = store_once(texts.join(F.broadcast(going_on) if small else going_on, "doc_id").mapInArrow(full_sets, schema_of(classes.select("owner"), "tokens array<long>")), "token-sets")

    # second order: rarest tokens first
    rows = sets.select("owner", F.size("tokens").cast("long").alias("size"), F.explode("tokens").alias("token"))
    counts = rows.groupBy("token").count().where("count > 1")
    ranked = rows.join(counts, "token").repartition("owner")
    lists = store_once(ranked.mapInArrow(postings, schema_of(rows.select("token", "owner", "size"), "place long, ranges binary")), "postings")
    links = links_of(lists.withColumn("component", F.col("owner")), sets, across=False)
    merged = components(links)
    apart = lists.join(merged, lists["owner"] == merged["node"], "left").withColumn("component", F.coalesce("component", "owner")).drop("node")
    merged = components(links.unionByName(links_of(apart, sets, across=True)))

    named = classes.join(merged, F.col("owner") == F.col("node"), "left").select("set_a", "set_b", F.coalesce("component", "owner").alias("component"))
    out = digests.drop("front").join(named, ["set_a", "set_b"], "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that resemble one with a smaller ``doc_id`` in their component."""
    groups = near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
