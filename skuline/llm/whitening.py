"""Vectors turned and scaled so that their components are uncorrelated and have variance one.

Covariances come from variances alone: the variance of a sum of two dimensions exceeds the sum of
their variances by twice their covariance. So every dimension and every sum of two dimensions is squared
and added up, after centring, in whole numbers and therefore exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuline.llm.arrow_columns import with_arrow_column
from skuline.llm.shared_tables import stored
from skuline.llm.whole_vectors import unpacked, with_whole_vector

_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Statistics of ``n`` distinct whole-numbered vectors.

    ``centre`` is each dimension's mean rounded to a whole number and ``rest`` what its sum has
    beyond ``n`` times that. Columns of ``directions`` are unit eigenvectors of ``covariance``, by
    falling eigenvalue (``variances``); directions without variance are left out."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    covariance: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    def explained(self) -> list[float]:
        """Share of all variance that lies along each direction."""
        return (self.variances / np.trace(self.covariance)).tolist()

    def project(self, whole: np.ndarray, components: int) -> np.ndarray:
        centred = (whole - self.centre) - self.rest / self.n
        return centred @ self.directions[:, :components] / np.sqrt(self.variances[:components])


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each different usable vector once, as packed whole numbers in the column ``whole``."""
    return stored(with_whole_vector(vectors.select("embedding")).select("whole").distinct(), "distinct-vectors")


def _sums(distinct: DataFrame) -> DataFrame:
    """Sum of every dimension, and the number of vectors as dimension -1."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                part = unpacked(batch["whole"]).sum(axis=0)
                total = total + part if n else part
                n += batch.num_rows
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total))), pa.array(np.append(n, total))], ["dimension", "total"])

    return distinct.mapInArrow(rows, "dimension long, total long").groupBy("dimension").agg(F.sum("total").alias("total"))


def _squares(distinct: DataFrame, centre: np.ndarray) -> DataFrame:
    """Sums of the squares of every centred dimension (a = b) and of every sum of two (a < b)."""
    size = len(centre)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), object)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                centred = np.ascontiguousarray((unpacked(batch["whole"].slice(start, _ROWS)) - centre).T)
                squares = np.zeros((size, size), np.int64)
                for a in range(size):
                    pair = centred[a:] + centred[a]
                    pair[0] = centred[a]
                    squares[a, a:] = np.einsum("ij,ij->i", pair, pair)
                total = total + squares
        a, b = np.triu_indices(size)
        values = pa.array([int(v) for v in total[a, b]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), values], ["a", "b", "total"])

    summed = distinct.mapInArrow(rows, "a long, b long, total decimal(38,0)").groupBy("a", "b")
    return summed.agg(F.sum("total").alias("total"))


def fit(distinct: DataFrame) -> Whitening:
    """Learn from the rows of ``distinct_vectors``: two passes, of which only sums come to the driver.

    No vector, or a single one, gives no directions."""
    sums = dict(_sums(distinct).collect())
    n = sums.pop(-1, 0)
    total = [sums[i] for i in range(len(sums))]
    centre = np.array([(2 * s + n) // (2 * n) for s in total], np.int64)
    rest = [s - n * int(c) for s, c in zip(total, centre)]
    spread = np.zeros((len(total), len(total)), object)
    for a, b, value in _squares(distinct, centre).collect() if n else []:
        spread[a, b] = n * int(value) - (rest[a] if a == b else rest[a] + rest[b]) ** 2
    covariance = np.zeros(spread.shape)
    for a in range(len(total)):
        covariance[a, a] = spread[a, a] / n**2
        for b in range(a):
            covariance[a, b] = covariance[b, a] = (spread[b, a] - spread[a, a] - spread[b, b]) / (2 * n**2)
    variances, directions = np.linalg.eigh(covariance)
    used = np.flatnonzero(variances > len(total) * np.finfo(float).eps * np.trace(covariance))[::-1]
    return Whitening(n, centre, np.array(rest, np.int64), covariance, variances[used], directions[:, used])


def with_whitened(vectors: DataFrame, model: Whitening, components: int, name: str = "whitened", deviation: str = "deviation") -> DataFrame:
    """Usable rows of ``vectors`` with ``name``, their first ``components`` whitened components, and
    ``deviation``: the sum of (n * component - sum of the dimension) squared, exact. Columns of these names are replaced."""
    n, rest = model.n, model.rest
    constant = sum(int(r) ** 2 for r in rest)

    def rows(batch: pa.RecordBatch) -> pa.Array:
        whole = unpacked(batch["__whole"])
        centred = whole - model.centre
        squares, crossed = (centred**2).sum(axis=1).tolist(), (centred * rest).sum(axis=1).tolist()
        far = pa.array([n * n * s - 2 * n * c + constant for s, c in zip(squares, crossed)], pa.decimal128(38, 0))
        values = pa.array(model.project(whole, components).tolist(), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([values, far], ["values", "deviation"])

    packed = with_whole_vector(vectors.drop(name, deviation), name="__whole")
    found = with_arrow_column(packed, "__made", "struct<values: array<double>, deviation: decimal(38,0)>", rows)
    return found.withColumns({name: F.col("__made.values"), deviation: F.col("__made.deviation")}).drop("__whole", "__made")


def identity_error(distinct: DataFrame, model: Whitening, components: int) -> float:
    """Largest difference between the covariance of the whitened vectors, measured over the vectors
    learnt from, and the identity matrix. Without directions it is zero."""
    size = min(components, len(model.variances))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                values = model.project(unpacked(batch["whole"]), size)
                total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "total"])

    if not size:
        return 0.0
    measured = np.zeros(size * size)
    for cell, total in distinct.mapInArrow(rows, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect():
        measured[cell] = total / model.n
    return float(np.abs(measured.reshape(size, size) - np.eye(size)).max())
