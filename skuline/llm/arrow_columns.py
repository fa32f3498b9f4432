"""Columns computed from Arrow batches in Python, a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_ROWS = 256


def with_arrow_column(df: DataFrame, name: str, kind: str, made: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """Add (or replace) a column of SQL type ``kind``; ``made`` gives its values for a batch of the others.

    Batches are cut to few rows first, because values made from texts can be larger than these."""
    df = df.drop(name)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, made(part)], [*part.schema.names, name])

    return df.mapInArrow(rows, StructType([*df.schema.fields, *StructType.fromDDL(f"`{name}` {kind}").fields]))
