"""Surrogate keys: MD5 hashes of business columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for NULL inside a joined surrogate key, and the separator between values.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"
# How timestamps are written before hashing (microseconds always present).
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def as_key_text(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """Column value as text for hashing; timestamps use a fixed microsecond format."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIME_TEXT_FORMAT)
    return c.cast("string")


def surrogate_key(*cols: Column, treat_null_as_empty: bool = False) -> Column:
    """Lower-case MD5 hex of the values joined by ``-``; NULL is written as a marker.

    Pass columns already converted with :func:`as_key_text` when they are not text.
    """
    marker = F.lit("" if treat_null_as_empty else NULL_MARKER)
    return F.md5(F.concat_ws(SEPARATOR, *[F.coalesce(c.cast("string"), marker) for c in cols]))


def concat_key(*cols: Column) -> Column:
    """Lower-case MD5 hex of the values concatenated with no separator, NULL as ''.

    Collides for ('ab', 'c') and ('a', 'bc'); kept for the snapshot dimension's key.
    """
    return F.md5(F.concat(*[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))
