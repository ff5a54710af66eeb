"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Closeness is the inner product. Every vector gets one more component that brings all
to the same length, so they lie on a sphere. A cover tree over them keeps, at each
level, centres that are far from each other, and how far the rows under each
reach from it at most. The angle between an anchor and a centre, less or more this
covering angle, bounds the products with all rows below.

The first level is spread over the cluster: its centres come from a bounded sample,
every row goes to the nearest one, and cells with many rows are split at random.
Anchors are sent only to cells whose bounds reach a wanted window of products.
There each descends best first through a tree of the cell's rows, leaves out the
nodes outside of its windows, and computes exact products at the leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.llm.textbytes import schema_of
from commitlake.sources.tables import store_once

SAMPLE = 4096
CELLS = 32
CELL_ROWS = 1 << 17
BRANCHES = 16
LEAF_ROWS = 512
#: Cosines are rounded; bounds are widened by far more than that.
SLACK = 1e-6


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; a shorter one ends in zeros, a longer one is cut."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    for row, part in zip(out, np.split(values, np.cumsum(lengths)[:-1])):
        row[: len(part)] = part[:width]
    return out


def on_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """The vectors with one more component, all of length 1 after division by the radius."""
    rest = np.sqrt(np.maximum(0, radius**2 - np.einsum("ij,ij->i", vectors, vectors)))
    return np.column_stack([vectors, rest]) / radius


def far_apart(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres chosen by taking the farthest point again and again; each point's nearest centre and its cosine."""
    chosen, nearest, cosine = [0], np.zeros(len(points), np.int64), points @ points[0]
    while len(chosen) < most and cosine.min() < 1 - SLACK:
        chosen.append(int(cosine.argmin()))
        other = points @ points[chosen[-1]]
        nearest[other > cosine] = len(chosen) - 1
        cosine = np.maximum(cosine, other)
    return np.array(chosen), nearest, cosine


def angle(cosine):
    return np.arccos(np.clip(cosine, -1, 1))


@dataclass
class Centres:
    """One level: unit vectors, and the angle that the rows under each stay within."""

    points: np.ndarray
    reach: np.ndarray

    def bounds(self, query: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest product of rows below with a query (its direction; scale: its length times the radius)."""
        at = angle(self.points[:, : len(query)] @ query)
        return scale * (np.cos(np.minimum(np.pi, at + self.reach)) - SLACK), scale * (np.cos(np.maximum(0, at - self.reach)) + SLACK)


class CoverTree:
    """Rows of one part of a cell; every node is a range of ``order``."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, radius: float, leaf_rows: int):
        points = on_sphere(vectors, radius)
        order, self.children = np.arange(len(ids)), {}
        todo = [(0, len(ids))]
        while todo:
            start, end = todo.pop()
            if end - start <= leaf_rows:
                continue
            rows = order[start:end]
            chosen, nearest, cosine = far_apart(points[rows], BRANCHES)
            if len(chosen) == 1:
                continue
            ends = start + np.cumsum(np.bincount(nearest))
            parts = list(zip([start, *ends[:-1].tolist()], ends.tolist()))
            reach = angle(np.array([cosine[nearest == k].min() for k in range(len(chosen))])) + SLACK
            self.children[start, end] = parts, Centres(points[rows[chosen]], reach)
            order[start:end] = rows[np.argsort(nearest, kind="stable")]
            todo += parts
        self.ids, self.labels, self.vectors, self.radius = ids[order], labels[order], vectors[order], radius

    def search(self, own: int, label, vector: np.ndarray, same: bool, windows: list[tuple[int, int]], most: int) -> list[list[tuple[int, int]]]:
        """For each window of products, the first rows of the same or of another label: (negative product, id)."""
        length = float(np.sqrt(vector @ vector))
        direction = vector / length if length else vector
        low, high = np.array(windows, float).T
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        heap = [(-np.inf, 0, len(self.ids))]
        while heap:
            upper, start, end = heapq.heappop(heap)
            if -upper < low.min():
                break
            if (start, end) in self.children:
                parts, centres = self.children[start, end]
                least, greatest = centres.bounds(direction, length * self.radius)
                open_to = ((greatest[:, None] >= low) & (least[:, None] <= high)).any(axis=1)
                for k in np.flatnonzero(open_to):
                    heapq.heappush(heap, (-greatest[k], *parts[k]))
                continue
            products = self.vectors[start:end] @ vector
            fits = (products >= low.min()) & (products <= high.max()) & ((self.labels[start:end] == label) == same) & (self.ids[start:end] != own)
            rows = np.flatnonzero(fits)
            if len(rows):
                rows = rows[np.lexsort((self.ids[start:end][rows], -products[rows]))]
                scores, ids = products[rows], self.ids[start:end][rows]
                for k in range(len(windows)):
                    first, last = np.searchsorted(-scores, -high[k], "left"), np.searchsorted(-scores, -low[k], "right")
                    new = [(-int(s), int(i)) for s, i in zip(scores[first : min(last, first + most)], ids[first:last])]
                    if new:
                        found[k] = sorted(found[k] + new)[:most]
                        if len(found[k]) == most:
                            low[k] = max(low[k], -found[k][-1][0])
        return found


ANYTHING = 1 << 62
WINDOWS = pa.list_(pa.struct([(k, pa.int64()) for k in ("name", "low", "high")]))
ASKED = "cell int, part int, asks boolean, id long, label long, vector array<double>, windows array<struct<name:long,low:long,high:long>>"


def searcher(radius: float, leaf_rows: int, same: bool, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Answers the anchors of each part of a cell, whose rows come first in the sorted partition."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, tree, width = None, [], None, 0
        for batch in batches:
            places = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("cell", "part", "asks")], axis=1)
            starts = np.flatnonzero(np.append(True, (places[1:] != places[:-1]).any(axis=1)))[: batch.num_rows]
            answers = []
            for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
                rows, here = batch.slice(start, end - start), tuple(places[start, :2])
                if here != part:
                    part, held, tree = here, [], None
                if not places[start, 2]:
                    held.append(rows)
                    continue
                if held:
                    all_rows = pa.Table.from_batches(held)
                    vectors = all_rows.column("vector").combine_chunks()
                    width = int(np.diff(vectors.offsets.to_numpy()).max())
                    tree = CoverTree(all_rows.column("id").to_numpy(), all_rows.column("label").to_numpy(), matrix(vectors, width), radius, leaf_rows)
                    held = []
                if tree is None:
                    continue
                for own, label, vector, windows in zip(rows.column("id").to_pylist(), rows.column("label").to_pylist(), matrix(rows.column("vector"), width), rows.column("windows").to_pylist()):
                    found = tree.search(own, label, vector, same, [(w["low"], w["high"]) for w in windows], most)
                    answers += [(own, w["name"], w["high"], i, -s) for w, rows_in in zip(windows, found) for s, i in rows_in]
            if answers:
                columns = zip(*answers)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "name", "high", "id", "score"])

    return search


@dataclass
class Cells:
    """The tree's first level, and into how many parts each cell is split."""

    centres: Centres
    parts: np.ndarray
    radius: float
    leaf_rows: int


def nearest_cell(centres: np.ndarray, radius: float):
    """A function for ``mapInArrow`` that adds each row's cell and its cosine with the centre."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = on_sphere(matrix(batch.column("vector"), centres.shape[1] - 1), radius) @ centres.T
            cell = cosines.argmax(axis=1) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(cosines.max(axis=1, initial=-1))], [*batch.schema.names, "cell", "cosine"])

    return assign


def reached(cells: Cells):
    """A function for ``mapInArrow`` that sends each anchor to every part of the cells that its windows reach."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, to, parts = [], [], []
            for i, (vector, windows) in enumerate(zip(matrix(batch.column("vector"), cells.centres.points.shape[1] - 1), batch.column("windows").to_pylist())):
                length = float(np.sqrt(vector @ vector))
                least, greatest = cells.centres.bounds(vector / length if length else vector, length * cells.radius)
                wanted = np.any([(greatest >= w["low"]) & (least <= w["high"]) for w in windows], axis=0)
                for cell in np.flatnonzero(wanted):
                    rows += [i] * cells.parts[cell]
                    to += [cell] * cells.parts[cell]
                    parts += range(cells.parts[cell])
            yield pa.RecordBatch.from_arrays(
                [pa.array(to, pa.int32()), pa.array(parts, pa.int32()), pa.array([True] * len(rows), pa.bool_()), *batch.take(pa.array(rows, pa.int64())).select(["id", "label", "vector", "windows"]).columns],
                [c.split()[0] for c in ASKED.split(", ")[:7]],
            )

    return route


def above_sample(sample, most: int):
    """A function for ``mapInArrow`` that adds the window of each anchor's positives.

    It starts at the product that enough rows of the sample reach.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = sample.value
        for batch in batches:
            windows = []
            for own, label, vector in zip(batch.column("id").to_pylist(), batch.column("label").to_pylist(), matrix(batch.column("vector"), vectors.shape[1])):
                products = np.sort(vectors[(labels == label) & (ids != own)] @ vector)
                windows.append([{"name": 0, "low": int(products[-most]) if len(products) >= most else -ANYTHING, "high": ANYTHING}])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(windows, WINDOWS)], [*batch.schema.names, "windows"])

    return add


def first_in_windows(rows: DataFrame, anchors: DataFrame, cells: Cells, same: bool, most: int) -> DataFrame:
    """The first rows of each anchor's windows over all cells: ``anchor_id, name, high, id, score, rank``."""
    asked = anchors.select("id", "label", "vector", "windows").mapInArrow(reached(cells), ASKED)
    held = rows.select("cell", "part", F.lit(False).alias("asks"), "id", "label", "vector", F.lit(None).cast(asked.schema["windows"].dataType).alias("windows"))
    dealt = held.unionByName(asked).repartition("cell", "part").sortWithinPartitions("cell", "part", "asks")
    found = dealt.mapInArrow(searcher(cells.radius, cells.leaf_rows, same, most), "anchor_id long, name long, high long, id long, score long")
    order = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; each component x becomes
    floor(256 x). Anchors are the rows for which ``anchors`` holds; their positives are
    the rows of the same label with the greatest products. A negative has another label and
    at least ``least_percent`` of the positive's product, but no more than that. Ties
    go to the smaller ``vec_id``.

    Rows with a null label or vector, or with a component that is null or not finite,
    take no part. Repeated rows count once. Vectors may differ in length: missing
    components are zero. Products are exact below 2^53. A positive with a product below
    zero has no negatives. Other columns are not read.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    used = vectors.where(F.col("label").isNotNull() & finite)
    rows = store_once(used.select(F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"), anchors.alias("anchor")).distinct(), "vectors")

    radius, width = rows.select(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x).alias("square"), F.size("vector").alias("width")).agg(F.sqrt(F.max("square")), F.max("width")).first()
    radius = max(radius or 0.0, 1.0) * (1 + 1e-12)
    sample = rows.orderBy(F.xxhash64("id"), "id", "label").select("id", "label", "vector").limit(SAMPLE).toArrow()
    if not len(sample):
        return spark.createDataFrame([], FOUND)
    columns = [sample.column(k).combine_chunks() for k in ("id", "label", "vector")]
    sample = columns[0].to_numpy(), columns[1].to_numpy(), matrix(columns[2], width)
    points = on_sphere(sample[2], radius)
    centres = points[far_apart(points, CELLS)[0]]

    assigned = store_once(rows.mapInArrow(nearest_cell(centres, radius), schema_of(rows, "cell int, cosine double")), "vector-cells")
    cells = Cells(Centres(centres, np.zeros(len(centres))), np.zeros(len(centres), np.int64), radius, leaf_rows)
    for cell, count, cosine in assigned.groupBy("cell").agg(F.count("*"), F.min("cosine")).collect():  # a row for each cell
        cells.parts[cell] = -(-count // CELL_ROWS)
        cells.centres.reach[cell] = angle(cosine) + SLACK
    parts = F.element_at(F.array(*(F.lit(int(max(1, n))) for n in cells.parts)), F.col("cell") + 1)
    placed = assigned.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))

    chosen = assigned.where("anchor")
    chosen = chosen.select("id", "label", "vector")
    starts = chosen.mapInArrow(above_sample(spark.sparkContext.broadcast(sample), positives), schema_of(chosen, "windows array<struct<name:long,low:long,high:long>>"))
    closest = store_once(first_in_windows(placed, starts, cells, True, positives), "positives")
    window = F.struct(F.col("id").alias("name"), F.expr(f"(score * {least_percent} + 99) div 100").alias("low"), F.col("score").alias("high"))
    windows = closest.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(window).alias("windows"))
    found = first_in_windows(placed, chosen.join(windows, F.col("id") == F.col("anchor_id")), cells, False, negatives)
    return found.select("anchor_id", F.col("name").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
