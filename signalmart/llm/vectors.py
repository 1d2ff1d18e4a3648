"""What the operators on embedding tables share: usable vectors, Arrow lists as matrices, and sums over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDERS = 8


def is_finite(vector_col: str) -> Column:
    """Whether a vector is there and has entries that are all numbers, none null, infinite or NaN."""
    entries = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce(entries & (F.size(vector_col) > 0), F.lit(False))


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrow lists of one length as the rows of a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def sum_over_rows(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` over all rows of the one list column in ``vectors``.

    ``measure`` turns a matrix of some rows into a flat array of fixed length. Each
    task adds up its own rows to one such array, ``ADDERS`` tasks add up those, and the driver gets one array from each.
    Without rows the result is empty.
    """

    def add(measure: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    part = measure(as_matrix(batch.column(0)))
                    total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

        return run

    schema = f"total array<{kind}>"
    totals = vectors.mapInArrow(add(measure), schema).repartition(ADDERS).mapInArrow(add(lambda part: part.sum(axis=0)), schema).toArrow()
    return as_matrix(totals["total"]).sum(axis=0) if totals.num_rows else np.zeros(0)
