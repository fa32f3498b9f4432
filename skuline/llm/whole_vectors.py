"""Vectors of floating-point numbers as whole numbers, so that sums and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuline.llm.arrow_columns import with_arrow_column

SCALE = 256
#: Beyond this size of a component, sums of squares could leave the range of 64-bit numbers.
LARGEST = 32_000.0


def _finite(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))


def with_whole_vector(vectors: DataFrame, column: str = "embedding", name: str = "whole") -> DataFrame:
    """Add ``name``: the vector's components as floor(256 * component), packed as 32-bit numbers.

    Rows go if their vector is NULL, empty, holds a NULL or a non-finite component, or has another
    length than most vectors (of equally frequent lengths the longest counts). A component
    beyond 32,000 stops the job, as exact results would no longer fit."""
    usable = vectors.where(_finite(F.col(column)) & (F.size(column) > 0))
    lengths = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    common = lengths.first()
    usable = usable.where(F.size(column) == (common["length"] if common else 0))

    def packed(batch: pa.RecordBatch) -> pa.Array:
        values = batch[column].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        if len(values) and np.abs(values).max() > LARGEST:
            raise ValueError(f"column {column} holds a component beyond {LARGEST:.0f}")
        rows = np.floor(values * SCALE).astype("<i4").reshape(batch.num_rows, -1)
        return pa.array([row.tobytes() for row in rows], pa.binary())

    return with_arrow_column(usable, name, "binary", packed)


def unpacked(column: pa.Array) -> np.ndarray:
    """A batch of packed vectors as a matrix of 64-bit whole numbers."""
    raw = b"".join(column.to_pylist())
    return np.frombuffer(raw, "<i4").reshape(len(column), -1).astype(np.int64)
