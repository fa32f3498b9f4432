"""Vectors compressed to one byte for each of their parts, by codebooks learnt from all vectors.

The parts of a batch at one position are sorted, so that they form a trie over their dimensions. Its
nodes carry the squared distances from their prefix to every codebook entry: a child adds one
dimension to its parent's distances, and parts that begin alike share that work. Leaves take
the nearest entry; for learning they also add up their values, weighted by how often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuline.llm.arrow_columns import with_arrow_column
from skuline.llm.whole_vectors import SCALE, unpacked, with_whole_vector

#: So many nodes of the trie are visited at once.
_NODES = 4096


@dataclass(frozen=True)
class Codebooks:
    """Whole-numbered entries: part, entry, dimension within the part."""

    entries: np.ndarray

    def text(self) -> str:
        """All components in order, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


@dataclass(frozen=True)
class _Nearest:
    """Distinct parts in sorted order with their nearest entry; ``inverse`` leads from each part to its distinct one."""

    parts: np.ndarray
    counts: np.ndarray
    inverse: np.ndarray
    entry: np.ndarray
    distance: np.ndarray


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> _Nearest:
    """The entry with the least squared distance to each part; of equally near ones the first."""
    order = np.lexsort(parts.T[::-1])
    rows = parts[order]
    depth = rows.shape[1]
    # the first dimension in which a row differs from the one before; equal rows differ in none
    changed = np.concatenate([np.ones((1, depth), bool), rows[1:] != rows[:-1]])[: len(rows)]
    differs = np.where(changed.any(axis=1), changed.argmax(axis=1), depth)
    starts = [np.flatnonzero(differs <= level) for level in range(depth)]
    leaves = starts[-1]
    entry, distance = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64)

    def visit(level: int, low: int, high: int, above: np.ndarray) -> None:
        """Nodes ``low`` to ``high`` of a level; ``above`` holds their parents' distances."""
        here = above + (rows[starts[level][low:high], level][:, None] - entries[:, level]) ** 2
        if level == depth - 1:
            entry[low:high] = here.argmin(axis=1)
            distance[low:high] = here.min(axis=1)
            return
        bounds = np.append(starts[level], len(rows))
        first, last = np.searchsorted(starts[level + 1], [bounds[low], bounds[high]])
        for a in range(first, last, _NODES):
            b = min(a + _NODES, last)
            parent = np.searchsorted(starts[level], starts[level + 1][a:b], "right") - 1
            visit(level + 1, a, b, here[parent - low])

    for a in range(0, len(starts[0]), _NODES):
        b = min(a + _NODES, len(starts[0]))
        visit(0, a, b, np.zeros((b - a, len(entries)), np.int64))
    inverse = np.empty(len(rows), np.int64)
    inverse[order] = np.cumsum(differs < depth) - 1
    return _Nearest(rows[leaves], np.diff(np.append(leaves, len(rows))), inverse, entry, distance)


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors cut into equal consecutive parts: part, vector, dimension within the part."""
    return vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def _totals(packed: DataFrame, books: Codebooks) -> DataFrame:
    """Sum of each dimension of the parts nearest to each entry; their number comes as one more dimension."""
    parts, size, depth = books.entries.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, size, depth + 1), np.int64)
        for batch in batches:
            for part, values in enumerate(_cut(unpacked(batch["whole"]), parts)):
                near = nearest_entries(values, books.entries[part])
                weighted = np.column_stack([near.parts, np.ones(len(near.parts), np.int64)]) * near.counts[:, None]
                np.add.at(totals[part], near.entry, weighted)
        cell = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(totals.ravel()[cell])], ["cell", "total"])

    return packed.select("whole").mapInArrow(rows, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))


def fit(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks:
    """Codebooks for ``vectors`` (vec_id, embedding), learnt from all of them.

    They start as the parts of the ``entries`` smallest vec_id. In each round every part goes to
    its nearest entry, which becomes the rounded-down mean of its parts; an entry without parts
    stays. Fewer vectors give fewer entries, none an empty codebook. Unusable vectors do not
    count, see ``with_whole_vector``. Only sums for each entry come to the driver."""
    if not 0 < entries <= 256:
        raise ValueError("a part's code is one byte, so there are 1 to 256 entries")
    packed = with_whole_vector(vectors.select("vec_id", "embedding"))
    first = packed.orderBy("vec_id", "whole").select("whole").limit(entries).toArrow()["whole"].combine_chunks()
    if not len(first):
        return Codebooks(np.zeros((parts, 0, 1), np.int64))
    start = unpacked(first)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {parts} equal parts")
    books = Codebooks(_cut(start, parts).copy())
    for _ in range(rounds):
        totals = np.zeros((*books.entries.shape[:2], books.entries.shape[2] + 1), np.int64)
        for cell, total in _totals(packed, books).collect():
            totals.flat[cell] = total
        count = totals[:, :, -1:]
        books = Codebooks(np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books.entries))
    return books


def with_codes(vectors: DataFrame, books: Codebooks, name: str = "code", error: str = "error") -> DataFrame:
    """Usable rows of ``vectors`` with ``name``, one byte for each part, and ``error``, the squared
    distance between the vector in 256ths and its code's entries. Columns of these names are replaced."""
    parts = len(books.entries)

    def coded(batch: pa.RecordBatch) -> pa.Array:
        codes, errors = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
        for part, values in enumerate(_cut(unpacked(batch["__whole"]), parts)):
            near = nearest_entries(values, books.entries[part])
            codes[:, part] = near.entry[near.inverse]
            errors += near.distance[near.inverse]
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)], ["code", "error"])

    packed = with_whole_vector(vectors.drop(name, error), name="__whole")
    found = with_arrow_column(packed, "__coded", "struct<code: binary, error: long>", coded)
    return found.withColumns({name: F.col("__coded.code"), error: F.col("__coded.error")}).drop("__whole", "__coded")


def with_vectors(codes: DataFrame, books: Codebooks, code: str = "code", name: str = "embedding") -> DataFrame:
    """Add the vector that a code stands for; a NULL code gives a NULL vector."""
    parts = np.arange(len(books.entries))

    def decoded(batch: pa.RecordBatch) -> pa.Array:
        rows = [None if c is None else (books.entries[parts, np.frombuffer(c, np.uint8)].ravel() / SCALE).tolist() for c in batch[code].to_pylist()]
        return pa.array(rows, pa.list_(pa.float32()))

    return with_arrow_column(codes, name, "array<float>", decoded)
