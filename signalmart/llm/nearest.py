"""Nearest neighbours by cosine from a forest of sorted hash strings.

Every tree gives each vector a long string of bits, the sides on which it lies of
random planes, and keeps the strings sorted. A query descends to the strings that
share its longest prefix. Then it ascends in all trees at once, one bit at a time,
until enough candidates share the prefix; these are scored exactly on the original
vectors.

Vectors are dealt into blocks of bounded size by a hash of their id, each with a
forest of its own, and blocks of queries visit all of them. No task holds more
than one block of either, however large the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 32
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192


class Forest:
    """Sorted hash strings of some vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 11):
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], BITS)).astype(np.float32)
        codes = self.codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.strings = np.take_along_axis(codes, self.order, axis=1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        narrow = vectors.astype(np.float32)
        return np.stack([np.packbits(narrow @ p > 0, axis=1).view(">u4")[:, 0].astype(np.int64) for p in self.planes])

    def candidates(self, queries: np.ndarray, wanted: int):
        """Yield for each query the positions of at least ``wanted`` tree entries with the longest prefixes in common."""
        codes = self.codes(queries)
        low, high = np.zeros_like(codes), np.zeros_like(codes)
        open_ = np.arange(len(queries))
        for shared in range(BITS, -1, -1):
            rest = (1 << (BITS - shared)) - 1
            for tree, strings in enumerate(self.strings):
                own = codes[tree, open_]
                low[tree, open_] = np.searchsorted(strings, own & ~rest)
                high[tree, open_] = np.searchsorted(strings, own | rest, "right")
            open_ = open_[(high - low)[:, open_].sum(axis=0) < wanted]
            if not len(open_):
                break
        for q in range(len(queries)):
            chosen = np.zeros(self.order.shape[1], bool)
            for tree, (a, b) in enumerate(zip(low[:, q].tolist(), high[:, q].tolist())):
                chosen[self.order[tree, a:b]] = True
            yield np.flatnonzero(chosen)


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    trees: int = 96,
    candidate_share: float = 1.0,
) -> DataFrame:
    """The ``k`` nearest other vectors found for each query, by cosine in double precision.

    A query ascends until its candidates in all trees number ``candidate_share`` of
    the block, counted once per tree. Returns ``query_id``, ``rank`` from 1,
    the neighbour's id and ``score``; equal scores go to the smaller id, and a query
    with fewer candidates returns them all. Vectors that are null, zero or hold a
    null or non-finite component take no part; vectors of another length are never
    neighbours. Rows that repeat an id are one vector's copies and not each
    other's neighbours.
    """
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
        return df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
            F.col(vector_col).isNotNull() & finite & F.exists("v", lambda x: x != 0)
        )

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if own.num_rows and asked.num_rows:
            ids, wanted = own["id"].to_numpy(), asked["id"].to_numpy()
            v, q = (t["v"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (own, asked))
            v_size, q_size = np.linalg.norm(v, axis=1), np.linalg.norm(q, axis=1)
            forest = Forest(v / v_size[:, None], trees)
            for i, at in enumerate(forest.candidates(q / q_size[:, None], int(candidate_share * len(v)) + k + 1)):
                at = at[ids[at] != wanted[i]]
                score = v[at] @ q[i] / (v_size[at] * q_size[i])
                best = np.lexsort((ids[at], -score))[:k]
                found.append((np.full(len(best), wanted[i]), ids[at][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    def dealt(df: DataFrame, own: int, other: int, own_name: str, other_name: str) -> DataFrame:
        return usable(df).select(
            "id",
            "v",
            F.size("v").alias("size"),
            F.pmod(F.xxhash64("id"), F.lit(own)).alias(own_name),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))).alias(other_name),
        )

    key = ["size", "block", "query_block"]
    found = (
        dealt(vectors, blocks, query_blocks, "block", "query_block")
        .groupBy(*key)
        .cogroup(dealt(queries, query_blocks, blocks, "query_block", "block").groupBy(*key))
        .applyInArrow(search, "query_id long, id long, score double")
        .distinct()
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (
        found.withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
