"""Ranges of ids with about equally many rows, for ordered work that no single task should do alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 256
_PER_BUCKET = 1 << 40


def with_section(rows: DataFrame, id_column: str, size: int) -> DataFrame:
    """Add ``section``, a number that never falls as the id (a long, not NULL) rises, for about ``size`` rows each.

    The ids are first divided at their approximate quantiles, then each of these buckets evenly. So
    ids far from all others widen the sections of their own bucket only, one row in 256."""
    shares = [i / _BUCKETS for i in range(_BUCKETS + 1)]
    n, found = rows.agg(F.count("*"), F.percentile_approx(id_column, shares, 10_000)).first()
    bounds = sorted(set(found or [0]))
    widths = [max(1, (high - low) * size * _BUCKETS // max(1, n)) for low, high in zip(bounds, [*bounds[1:], bounds[-1] + 1])]
    buckets = F.array(*[F.struct(F.lit(i).cast("long").alias("i"), F.lit(low).cast("long").alias("low"), F.lit(width).cast("long").alias("width")) for i, (low, width) in enumerate(zip(bounds, widths))])
    below = F.filter(buckets, lambda b: (b["low"] <= F.col(id_column)) | (b["i"] == 0))
    placed = rows.withColumn("__bucket", F.element_at(below, -1))
    inside = F.floor((F.col(id_column) - F.col("__bucket.low")) / F.col("__bucket.width"))
    section = F.col("__bucket.i") * _PER_BUCKET + F.least(F.greatest(inside, F.lit(-1)), F.lit(_PER_BUCKET - 2))
    return placed.withColumn("section", section).drop("__bucket")
