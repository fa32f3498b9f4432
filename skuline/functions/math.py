"""NULL-safe arithmetic, equal-width buckets and great-circle distance."""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used for great-circle distances, in miles, and miles-to-kilometres factor.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_add(*cols: Column | str) -> Column:
    """Row-wise sum with NULL read as 0."""
    return functools.reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def safe_subtract(*cols: Column | str) -> Column:
    """Left-to-right difference with NULL read as 0."""
    return functools.reduce(lambda a, b: a - b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(_col(numerator), F.when(_col(denominator) != 0, _col(denominator)))


def width_bucket(expr: Column | str, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket 1..n over [min, max); 0 below, n+1 at or above max."""
    return F.width_bucket(_col(expr), F.lit(min_value), F.lit(max_value), F.lit(num_buckets))


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    inner = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(F.least(inner, F.lit(1.0))))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles
