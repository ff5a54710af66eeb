"""A Merkle manifest of a dataset: one digest that proves every row of it.

Each row is a leaf. The leaves of a source, by ``doc_id``, are hashed in runs of
three, the results again, until one digest is left; the sources' digests are hashed
likewise to the root. A row is proved by its siblings on the way up.

Trees are cut into aligned subtrees of six levels below their root, so that a task
holds a few hundred rows however large a source is. The roots of these blocks are
the leaves of the next round. A block is stored as one binary value in van Emde Boas
order: the tree is split at half its height, the upper half comes first, then each
lower subtree, all ordered the same way. A path then lies in few stretches of memory
at any size of a page or cache line, and addresses are computed, not stored.
Siblings are found from the top down, block by block.
"""

from __future__ import annotations

import functools
import hashlib
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.textbytes import schema_of
from commitlake.sources.tables import store_once

RUN = 3
#: Levels of a block below its root.
DEPTH = 6
DIGEST = 32

BESIDE = "array<struct<before:string,after:string>>"


@functools.cache
def layout(levels: int) -> list[np.ndarray]:
    """The place of each node of a complete tree in van Emde Boas order, by depth and position."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper = levels // 2
    top, below = layout(upper), layout(levels - upper)
    subtrees = sum(map(len, top)) + np.arange(RUN**upper) * sum(map(len, below))
    return top + [(subtrees[:, None] + places).ravel() for places in below]


def joined_digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def levels_of(leaves: list[str], climb: int | None) -> list[list[str]]:
    """A block's digests from the leaves up: so many levels, or until one is left."""
    levels = [leaves]
    while len(levels) <= climb if climb is not None else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([joined_digest(below[k : k + RUN]) for k in range(0, len(below), RUN)])
    return levels


def grown(rows: pa.Table, depth: int) -> pa.Table:
    """One block: its nodes in van Emde Boas order, and its root."""
    rows = rows.sort_by("place")
    first = rows.slice(0, 1)
    levels = levels_of(rows.column("node").to_pylist(), depth if first.column("leaves")[0].as_py() > RUN**depth else None)
    places = layout(len(levels))
    nodes = np.zeros((sum(map(len, places)), DIGEST), np.uint8)
    for places_of, level in zip(places, reversed(levels)):
        nodes[places_of[: len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, DIGEST)
    stored = [pa.array([nodes.tobytes()], pa.binary()), pa.array([levels[-1][0]])]
    return pa.Table.from_arrays([*first.select(["tree", "block", "leaves"]).columns, *stored], ["tree", "block", "leaves", "nodes", "root"])


def siblings(nodes: bytes, leaf: int, leaves: int) -> list[dict[str, str]]:
    """What stands before and after a leaf's ancestors in their runs, from the leaf up to the block's root.

    ``leaves`` is how many leaves the block has.
    """
    stored = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST)
    levels = next(k for k in itertools.count(1) if RUN**k > (RUN - 1) * len(stored))
    places, found, count = layout(levels), [], leaves
    for level in reversed(places[1:]):
        first = leaf - leaf % RUN
        text = stored[level[first : min(first + RUN, count)]].tobytes().hex()
        at = (leaf - first) * 2 * DIGEST
        found.append({"before": text[:at], "after": text[at + 2 * DIGEST :]})
        leaf, count = leaf // RUN, -(-count // RUN)
    return found


class Block:
    """A stored block: the siblings of its leaves all the way up to the root of all."""

    def __init__(self, blocks: pa.Table, depth: int):
        number, leaves, self.nodes, self.beside = (blocks.column(k)[0].as_py() for k in ("block", "leaves", "nodes", "beside"))
        self.first = number * RUN**depth
        self.leaves = min(RUN**depth, leaves - self.first)

    def below_root(self, place: int) -> list[dict[str, str]]:
        return siblings(self.nodes, place - self.first, self.leaves)


def descended(rows: pa.Table, blocks: pa.Table, depth: int) -> pa.Table:
    """The siblings of each of a block's leaves up to the root of all."""
    block = Block(blocks, depth)
    beside = [block.below_root(place) + block.beside for place in rows.column("place").to_pylist()]
    return rows.select(["tree", "place"]).append_column("beside", pa.array(beside, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))))


def proved(rows: pa.Table, blocks: pa.Table, depth: int) -> pa.Table:
    """Each row's proof, and the root that its present content leads to."""
    block = Block(blocks, depth)
    above = "".join(x["before"] + x["after"] for x in block.beside)
    proofs, roots = [], []
    for place, node in zip(rows.column("place").to_pylist(), rows.column("now").to_pylist()):
        own = block.below_root(place)
        proofs.append(joined_digest([*(x["before"] + x["after"] for x in own), above]))
        for x in [*own, *block.beside] if node else []:
            node = joined_digest([x["before"], node, x["after"]])
        roots.append(node)
    return rows.select(["doc_id", "tree", "leaf"]).append_column("proof_sha256", pa.array(proofs, pa.string())).append_column("folded_root", pa.array(roots, pa.string()))


def encoded(value: Column) -> Column:
    """A value that can't run into the next: its length in bytes, a colon, and itself; a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaves_of(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``doc_id, source, leaf``: the digest of each row's columns."""
    return docs.select("doc_id", "source", F.sha2(F.concat(*(encoded(F.col(c)) for c in columns)), 256).alias("leaf"))


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add ``place``, a row's number within its tree from 0 on, and ``leaves``, how many the tree has.

    Rows are dealt by ranges, so a large tree is spread over many tasks; each
    range's first number follows from the row counts of those before it.
    """
    dealt = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    dealt = store_once(dealt.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "manifest-rows")
    ranges = dealt.groupBy(F.col(tree).alias("of"), F.col("part").alias("range")).agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    over = "partition by of order by range"
    ranges = ranges.select("of", "range", F.expr(f"first - sum(rows) over ({over}) + rows as shift"), F.expr("sum(rows) over (partition by of) as leaves"))
    joined = dealt.join(ranges, dealt[tree].eqNullSafe(ranges["of"]) & (dealt["part"] == ranges["range"]))
    return joined.withColumn("place", F.col("at") - F.col("shift")).drop("of", "range", "shift", "at", "part")


class Forest:
    """The stored blocks of all trees of ``tree, place, node, leaves``, round by round."""

    def __init__(self, leaves: DataFrame, depth: int):
        self.depth, self.size, self.rounds = depth, RUN**depth, []
        row = leaves.select("tree", F.lit(0).cast("long").alias("block"), "leaves")
        while True:
            blocks = self.blocked(leaves).applyInArrow(lambda rows: grown(rows, depth), schema_of(row, "nodes binary, root string"))
            self.rounds.append(store_once(blocks, "manifest-blocks"))
            roots = self.rounds[-1].where(F.col("leaves") > self.size)
            if roots.isEmpty():
                break
            leaves = roots.select("tree", F.col("block").alias("place"), F.col("root").alias("node"), F.expr(f"(leaves + {self.size - 1}) div {self.size}").alias("leaves"))

    def blocked(self, rows: DataFrame):
        """Rows with a ``place`` in a tree, grouped by the block that holds it."""
        return rows.withColumn("block", F.expr(f"place div {self.size}")).groupBy("tree", "block")

    def roots(self) -> DataFrame:
        """``tree, root`` of every tree."""
        ends = [blocks.where(F.col("leaves") <= self.size).select("tree", "root") for blocks in self.rounds]
        return functools.reduce(DataFrame.unionByName, ends)

    def beside(self, rows: DataFrame, blocks: DataFrame) -> DataFrame:
        """``of, place, beside``: what stands beside each of the rows on the way up."""
        depth = self.depth
        paths = self.blocked(rows).cogroup(blocks.groupBy("tree", "block")).applyInArrow(lambda x, y: descended(x, y, depth), schema_of(rows.select("tree", "place"), f"beside {BESIDE}"))
        return paths.withColumnRenamed("tree", "of")

    def lowest(self, above: DataFrame) -> DataFrame:
        """The blocks of the first round, with what stands beside their roots; ``above`` has it for each tree (``of``)."""
        higher = None
        for blocks in reversed(self.rounds):
            ended = blocks.where(F.col("leaves") <= self.size)
            known = ended.join(above, ended["tree"].eqNullSafe(above["of"])).select(*blocks.columns, "beside")
            if higher is not None:
                rows = blocks.where(F.col("leaves") > self.size)
                paths = self.beside(rows.select("tree", F.col("block").alias("place")), higher)
                known = known.unionByName(rows.join(paths, rows["tree"].eqNullSafe(paths["of"]) & (rows["block"] == paths["place"])).select(*blocks.columns, "beside"))
            higher = known
        return higher


def verified(docs: DataFrame, now: DataFrame, columns: list[str], depth: int = DEPTH) -> DataFrame:
    """Prove every row of ``docs`` and check what ``now`` holds under its ``doc_id``.

    ``leaf``, ``subroot`` (of the source), ``root`` and ``proof_sha256`` belong to
    ``docs``; ``folded_root`` is what the present row leads to with the original
    siblings, and ``verified`` says whether that is the root. A row that is gone has
    no ``folded_root``. ``doc_id`` should be unique: repeated rows are leaves of
    their own, all checked against the least digest that ``now`` has for them. Null
    values, sources and identifiers are values of their own; columns that are not
    named are not read. No rows make no trees.
    """
    leaves = numbered(leaves_of(docs, columns), "source", "doc_id", "leaf").withColumnRenamed("source", "tree")
    leaves = store_once(leaves, "manifest-leaves")
    by_source = Forest(leaves.select("tree", "place", F.col("leaf").alias("node"), "leaves"), depth)
    subroots = by_source.roots().withColumnsRenamed({"tree": "source", "root": "subroot"}).withColumn("tree", F.lit(0))
    sources = store_once(numbered(subroots, "tree", "source"), "manifest-sources")
    of_all = Forest(sources.select("tree", "place", F.col("subroot").alias("node"), "leaves"), depth)

    top = of_all.lowest(sources.select(F.col("tree").alias("of"), F.array().cast(BESIDE).alias("beside")).limit(1))
    paths = of_all.beside(sources.select("tree", "place"), top)
    blocks = by_source.lowest(sources.join(paths, "place").select(F.col("source").alias("of"), "beside"))

    present = leaves_of(now, columns).groupBy(F.col("doc_id").alias("id")).agg(F.min("leaf").alias("now"))
    rows = leaves.join(present, leaves["doc_id"].eqNullSafe(present["id"]), "left").select("doc_id", "tree", "leaf", "now", "place")
    proofs = by_source.blocked(rows).cogroup(blocks.groupBy("tree", "block")).applyInArrow(lambda x, y: proved(x, y, depth), schema_of(rows.select("doc_id", "tree", "leaf"), "proof_sha256 string, folded_root string"))
    root = of_all.roots().first()
    root = F.lit(root["root"] if root else None).cast("string")
    return proofs.join(sources.select("source", "subroot"), proofs["tree"].eqNullSafe(F.col("source"))).select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified")
    )
