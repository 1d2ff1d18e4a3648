"""Near-duplicate vectors from a similarity join in epsilon grid order.

Vectors of length one whose cosine reaches the threshold lie within a distance epsilon.
A grid of cells that wide is laid over the leading principal dimensions, and all
vectors are sorted by cell. The sequence is cut into blocks of bounded size, and blocks
into a tree. The join descends from the pair of roots: two intervals of the sequence
meet only if their bounding boxes are within epsilon, and are then halved or compared.
The same descent runs on the table of blocks and, inside a task, on the two blocks it holds.

Equal vectors are joined as one, with their number as its weight. Tasks return one row per
linked vector, its count of partners and one link that keeps it in its component, never
the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmart.llm.components import components
from signalmart.llm.joins import join_groups
from signalmart.llm.vectors import as_matrix, is_finite, sum_over_rows
from signalmart.session import shared_dir

SMALLEST_BLOCK = 4096
LARGEST_BLOCK_BYTES = 64 << 20
BLOCKS = 512
#: Intervals of this many vectors are compared pair by pair.
LEAF = 512
#: Each node of the tree of blocks has 2^3 children.
FAN_OUT_BITS = 3
CELL_BITS, TIE_BITS = 30, 20


def unit(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrow lists as vectors of length one, in double precision."""
    v = as_matrix(lists).astype(float)
    v /= np.abs(v).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return v / np.linalg.norm(v, axis=1, keepdims=True)


class GridOrder:
    """Positions of unit vectors on the leading principal dimensions, and their order by cells."""

    def __init__(self, second_moments: np.ndarray, epsilon: float):
        self.epsilon = epsilon
        self.cells = int(2 / epsilon) + 1
        bits = self.cells.bit_length()
        count = min(len(second_moments), max(1, CELL_BITS // bits))
        self.axes = np.linalg.eigh(second_moments)[1][:, ::-1][:, :count]
        self.steps = 1 << bits * np.arange(count - 1, -1, -1)

    def keys(self, at: np.ndarray) -> np.ndarray:
        """Cell numbers, the first dimension's leading; within a cell, the order of the first dimension."""
        scaled = np.clip((at + 1) / self.epsilon, 0, self.cells)
        within = (scaled[:, 0] % 1 * ((1 << TIE_BITS) - 1)).astype(np.int64)
        return (scaled.astype(np.int64) @ self.steps << TIE_BITS) + within


class Links:
    """Partners and components among the vectors that one task holds."""

    def __init__(self, vectors: np.ndarray, at: np.ndarray, weights: np.ndarray, least: float, epsilon: float):
        self.vectors, self.at, self.weights = vectors, at, weights
        self.least, self.reach = least, (epsilon + 1e-9) ** 2
        self.partners = np.zeros(len(vectors), np.int64)
        self.parent = np.arange(len(vectors))

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        found = self.parent[nodes]
        while (self.parent[found] != found).any():
            found = self.parent[found]
        self.parent[nodes] = found
        return found

    def _compare(self, a: slice, b: slice) -> None:
        near = self.vectors[a] @ self.vectors[b].T >= self.least
        if a == b:
            np.fill_diagonal(near, False)
        if not near.any():
            return
        self.partners[a] += near @ self.weights[b]
        if a != b:
            self.partners[b] += near.T @ self.weights[a]
        i, j = np.arange(a.start, a.stop), np.arange(b.start, b.stop)
        near &= self.roots(i)[:, None] != self.roots(j)
        x, y = np.nonzero(near)
        x, y = i[x], j[y]
        while len(x):
            one, other = self.roots(x), self.roots(y)
            np.minimum.at(self.parent, np.maximum(one, other), np.minimum(one, other))
            apart = self.roots(x) != self.roots(y)
            x, y = x[apart], y[apart]

    def join(self, a: slice, b: slice) -> None:
        """Link all vectors of interval ``a`` with those of ``b``, which is the same interval or a later one."""
        if a.start == a.stop or b.start == b.stop:
            return
        if a != b:
            own, other = self.at[a], self.at[b]
            gap = np.maximum(own.min(axis=0) - other.max(axis=0), other.min(axis=0) - own.max(axis=0))
            if (np.maximum(gap, 0) ** 2).sum() > self.reach:
                return
        if max(a.stop - a.start, b.stop - b.start) <= LEAF:
            self._compare(a, b)
            return
        halves = [(slice(s.start, m := (s.start + s.stop) // 2), slice(m, s.stop)) for s in (a, b)]
        for i, x in enumerate(halves[0]):
            for j, y in enumerate(halves[1]):
                if a != b or i <= j:
                    self.join(x, y)


def _boxes(rows: DataFrame, node: Column, sides: list[tuple[Column, Column]]) -> DataFrame:
    """The bounding box of each node from the lower and upper sides of what it holds."""
    lows, highs = ([f(s[k]) for s in sides] for k, f in ((0, F.min), (1, F.max)))
    return rows.groupBy(node.alias("node")).agg(F.array(*lows).alias("low"), F.array(*highs).alias("high"))


def near_blocks(blocks: DataFrame, count: int, dimensions: int, epsilon: float) -> DataFrame:
    """Pairs (``a``, ``b``), a <= b, of blocks whose boxes are within ``epsilon``, found from the root of their tree down."""
    sides = [(F.col("low")[i], F.col("high")[i]) for i in range(dimensions)]
    levels = [blocks]
    while count > 1 << FAN_OUT_BITS:
        levels.append(_boxes(levels[-1], F.shiftright("node", FAN_OUT_BITS), sides))
        count = -(-count >> FAN_OUT_BITS)
    pairs = blocks.sparkSession.range(1).select(F.col("id").alias("a"), F.col("id").alias("b"))

    def children(level: DataFrame, side: str) -> DataFrame:
        names = [F.col(c).alias(f"{side}_{c}") for c in ("node", "low", "high")]
        return level.select(F.shiftright("node", FAN_OUT_BITS).alias(side), *names)

    gaps = [F.greatest(F.lit(0.0), F.col("a_low")[i] - F.col("b_high")[i], F.col("b_low")[i] - F.col("a_high")[i]) for i in range(dimensions)]
    apart = reduce(lambda x, y: x + y, [g * g for g in gaps])
    for level in reversed(levels):
        met = pairs.join(children(level, "a"), "a").join(children(level, "b"), "b")
        pairs = met.where((F.col("a_node") <= F.col("b_node")) & (apart <= (epsilon + 1e-9) ** 2)).select(
            F.col("a_node").alias("a"), F.col("b_node").alias("b")
        )
    return pairs


def _links(points: DataFrame, size: int, least: float) -> DataFrame:
    """Per task and linked vector of ``points`` (id, weight, v): the id, its ``partners`` and a ``root`` it is linked to."""
    epsilon = float(np.sqrt(2 - 2 * least))

    def moments(part: np.ndarray) -> np.ndarray:
        part = part / np.linalg.norm(part, axis=1, keepdims=True)
        return np.r_[len(part), (part.T @ part).ravel()]

    total = sum_over_rows(points.select(F.transform("v", lambda c: c.cast("double")).alias("v")), moments)
    n = int(total[0])
    order = GridOrder(total[1:].reshape(size, size) / n, epsilon)
    dimensions = order.axes.shape[1]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(order.keys(unit(batch["v"]) @ order.axes))], ["key"])

    rows_per_block = max(1, min(max(SMALLEST_BLOCK, n // BLOCKS), LARGEST_BLOCK_BYTES // (8 * size)))
    count = -(-n // rows_per_block)
    cuts = [i / count for i in range(1, count)]
    bounds = np.array(
        points.select("v").mapInArrow(keys, "key long").agg(F.percentile_approx("key", cuts, max(10_000, 20 * count))).first()[0]
        if cuts else [],
        np.int64,
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = unit(batch["v"]) @ order.axes
                block = np.searchsorted(bounds, order.keys(at))
                offsets = pa.array(np.arange(len(at) + 1, dtype=np.int32) * dimensions)
                columns = [batch["id"], batch["weight"], batch["v"], pa.array(block), pa.ListArray.from_arrays(offsets, pa.array(at.ravel()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "weight", "v", "block", "at"])

    kind = dict(points.dtypes)["v"]
    placed = points.mapInArrow(place, f"id long, weight long, v {kind}, block long, at array<double>")
    blocks = _boxes(placed, F.col("block"), [(F.col("at")[i], F.col("at")[i]) for i in range(dimensions)]).checkpoint()
    pairs = near_blocks(blocks, count, dimensions, epsilon)
    visits = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))

    def link(key: tuple[pa.Scalar, ...], held: pa.Table) -> pa.Table:
        v = unit(held["v"])
        at = v @ order.axes
        later = held["block"].to_numpy() != key[0].as_py()
        sequence = np.lexsort((order.keys(at), later))
        cut = len(v) - int(later.sum())
        links = Links(v[sequence], at[sequence], held["weight"].to_numpy()[sequence], least, epsilon)
        first = slice(0, cut)
        links.join(first, slice(cut, len(v)) if key[0] != key[1] else first)
        ids, linked = held["id"].to_numpy()[sequence], np.flatnonzero(links.partners)
        return pa.table({"id": ids[linked], "partners": links.partners[linked], "root": ids[links.roots(linked)]})

    return placed.drop("at").join(visits, "block").groupBy("a", "b").applyInArrow(link, "id long, partners long, root long")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """Count every vector's links, and name its component of linked vectors.

    Two vectors are linked when their cosine, in double precision, is at least ``least``.
    Returns one row per id: the id, ``n_links`` (linked other vectors),
    ``component_id`` (the smallest id reachable by links, itself included) and ``kept``, whether
    that is its own.

    Vectors that are null, empty, zero, or hold a null or non-finite entry link with nothing,
    and neither do those of another length than most. Rows that repeat an id are one vector; if they hold
    different ones, one of these is taken, the same in every run. Rows without an id are left out.
    """
    shared_dir(vectors.sparkSession)
    usable = is_finite(vector_col) & F.exists(vector_col, lambda c: c != 0)
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.size(vector_col).alias("size"), usable.alias("usable")
    ).where("id IS NOT NULL")
    # 128 bits of hash stand for a vector, so that equal ones are found without moving them.
    rows = rows.withColumn("print", F.when(F.col("usable"), F.struct("size", F.xxhash64("v").alias("x"), F.xxhash64(F.lit(1), "v").alias("y"))))
    named = rows.groupBy("id").agg(F.min("print").alias("print")).select("id", "print.*").checkpoint()
    common = named.where("x IS NOT NULL").groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    takes_part = F.coalesce(F.col("size") == size, F.lit(False))
    alone = named.where(~takes_part).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if common:
        different = named.where(takes_part).groupBy("x", "y").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("weight"))
        different = different.checkpoint()
        at = rows.select("id", "v", "print.x", "print.y").join(different.select(F.col("first").alias("id"), "x", "y", "weight"), ["id", "x", "y"])
        points = at.dropDuplicates(["id"]).select("id", "weight", "v").checkpoint()
        linked = _links(points, size, least).checkpoint()
        partners = linked.groupBy("id").agg(F.sum("partners").alias("partners")).withColumnRenamed("id", "first")
        labels = components(linked.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnsRenamed({"node": "first"})
        groups = different.join(partners, "first", "left").join(labels, "first", "left").select(
            "x",
            "y",
            (F.col("weight") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
            F.coalesce("label", "first").alias("component_id"),
        )
        alone = alone.unionByName(join_groups(named.where(takes_part), groups, ["x", "y"]).select("id", "n_links", "component_id"))
    return alone.select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
