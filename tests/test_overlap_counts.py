"""Counting overlaps without pairs gives the number of pairs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from skuline.operators.checks import no_overlaps, overlap_failures


@pytest.mark.parametrize("reversed_too", [False, True])
def test_overlap_failures_equal_the_number_of_pairs(spark, reversed_too):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        start, length = rng.randrange(1, 20), rng.choice([0, 0, 1, 2, 5, None, -2 if reversed_too else 3])
        begins = dt.datetime(2024, 1, start, 12)
        rows.append((rng.choice(["a", "b", "c", None]), begins, None if length is None else begins + dt.timedelta(days=length)))
    rows += rows[:30]
    df = spark.createDataFrame(rows, "product string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    last = dt.datetime(9999, 12, 31)
    bounds = [(k, a, b or last) for k, a, b in rows if k]
    want = sum(1 for k, a, b in bounds for other, c, d in bounds if k == other and a < d and b > c and (a, b) != (c, d))
    assert want and overlap_failures("overlaps", df, "product").collect() == [("overlaps", want)]
    assert no_overlaps(df, "product").count() == want
    assert overlap_failures("overlaps", df.limit(0), "product").collect() == [("overlaps", 0)]
