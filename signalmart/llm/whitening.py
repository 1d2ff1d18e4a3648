"""Whitened embeddings: principal components scaled to variance one.

Entries are first put on a grid, so that sums over them are exact. Mean and covariance
come from the distinct grid vectors: a passage embedded a million times counts
once and can't tilt the components towards itself. The covariance is small
(dimensions squared), so its eigenvectors are found where the job is planned, by splitting
invariant subspaces, and a matrix of dimensions times components goes out to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmart.llm.spectral import EPS, eigenvectors
from signalmart.llm.vectors import as_matrix, is_finite, sum_over_rows
from signalmart.session import shared_dir

OUTPUT = (
    "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)
#: Largest entry on the grid. Larger ones are no embeddings, and their squares would not fit the exact sums.
LARGEST = float(1 << 40)


def _upper(a: np.ndarray) -> np.ndarray:
    return a[np.triu_indices(len(a))]


def _symmetric(upper: np.ndarray, size: int) -> np.ndarray:
    a = np.zeros((size, size))
    a[np.triu_indices(size)] = upper
    return np.triu(a) + np.triu(a, 1).T


def deviations(x: np.ndarray, sums: np.ndarray, n: int) -> pa.Array:
    """Per row the exact sum of (n x - sums)^2 over its entries; null where it exceeds 64 bits."""
    largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if largest**2 * x.shape[1] < 1 << 63:
        return pa.array(((n * x - sums) ** 2).sum(axis=1))
    totals = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([int(t) if t < 1 << 63 else None for t in totals], pa.int64())


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16, grid: int = 64
) -> DataFrame:
    """Every vector's whitened leading components, one row each.

    An entry c counts as floor(``grid`` c). Returns the id; ``component`` from 1 by falling
    variance; ``n``, the number of distinct grid vectors; ``deviation``, the exact squared distance
    of n times the vector from the sum of all distinct ones; ``whitened``; ``explained``, the
    component's share of all variance; and ``identity_error``, by how much the covariance of the whitened
    distinct vectors misses the identity.

    Vectors that are null, empty, or hold a null, non-finite or enormous (2^40 on the grid) entry are
    left out, as are those of another length than most. Repeated rows each get their own. Directions without variance
    are no components, so a table of equal vectors, or an empty one, gives no rows.
    """
    shared_dir(vectors.sparkSession)
    x = F.transform(vector_col, lambda c: F.floor(c.cast("double") * grid))
    rows = (
        vectors.where(is_finite(vector_col) & F.forall(vector_col, lambda c: F.abs(c.cast("double") * grid) < LARGEST))
        .select(F.col(id_col).alias("id"), x.alias("x"))
    )
    distinct = rows.select("x").distinct().checkpoint()
    sizes = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], OUTPUT).withColumnRenamed("id", id_col)
    size, n = sizes
    fit = distinct.where(F.size("x") == size)
    sums = sum_over_rows(fit, lambda part: part.sum(axis=0), "long")
    mean = sums / n

    def spread(part: np.ndarray) -> np.ndarray:
        centred = part - mean
        return _upper(centred.T @ centred)

    covariance = _symmetric(sum_over_rows(fit, spread) / n, size)
    variance, directions = eigenvectors(covariance)
    count = min(components, int((variance > size * EPS * max(variance[0], 0)).sum()))
    scaled = directions[:, :count] / np.sqrt(variance[:count])
    explained = variance[:count] / np.trace(covariance)

    def whitened_spread(part: np.ndarray) -> np.ndarray:
        white = (part - mean) @ scaled
        return _upper(white.T @ white)

    error = float(np.abs(sum_over_rows(fit, whitened_spread) / n - _upper(np.eye(count))).max()) if count else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = as_matrix(batch["x"])
            each = pa.array(np.repeat(np.arange(len(own)), count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(own))),
                    pa.array(np.full(len(each), n)),
                    deviations(own, sums, n).take(each),
                    pa.array(((own - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(own))),
                    pa.array(np.full(len(each), error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.where(F.size("x") == size).mapInArrow(project, OUTPUT).withColumnRenamed("id", id_col)
