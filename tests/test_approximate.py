"""Approximate profiles against exact answers, within the promised error."""

from __future__ import annotations

import math

from skuline.plans import feed
from skuline.plans.staging import STAGED_PRODUCTS_SQL
from tests.compare import duck


def test_approx_distinct_profile(spark, sf001):
    con = duck(sf001)
    got = {r.column_name: r for r in feed.approx_distinct_profile(spark, sf001).collect()}
    cols = [c[0] for c in con.execute("DESCRIBE product_feed").fetchall()]
    assert set(got) == set(cols)
    total = con.execute("SELECT count(*) FROM product_feed").fetchone()[0]
    for c in cols:
        nulls, exact = con.execute(f'SELECT count(*) FILTER (WHERE "{c}" IS NULL), count(DISTINCT "{c}") FROM product_feed').fetchone()
        row = got[c]
        assert row.row_count == total and row.null_count == nulls
        if exact <= 100:
            assert row.approx_distinct == exact, c
        else:
            assert abs(row.approx_distinct - exact) <= 0.05 * exact, c


def test_approx_price_quantiles(spark, sf001):
    con = duck(sf001)
    prices = {}
    for brand, price in con.execute(
        f"WITH s AS ({STAGED_PRODUCTS_SQL}) SELECT brand, price FROM s WHERE brand IS NOT NULL AND price IS NOT NULL"
    ).fetchall():
        prices.setdefault(brand, []).append(price)
    out = {r.brand: r for r in feed.approx_price_quantiles_by_brand(spark, sf001).collect()}
    assert set(out) == set(prices)
    for brand, values in prices.items():
        values.sort()
        n = len(values)
        row = out[brand]
        assert row.n_prices == n
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            lo, hi = target - 0.01 * n, target + 0.01 * n
            # ranks held by the returned value (1-based)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and ranks[0] <= hi and ranks[-1] >= lo, (brand, q, got)
