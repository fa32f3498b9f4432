"""Cleaning rules for raw feed text, as native Column expressions.

Every function takes and returns a ``Column`` so the rules stay inside whole-stage code
generation; none of them needs Python at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text accepted as a whole number: optional sign, then digits only.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# Characters removed from a price before it is read as a decimal.
PRICE_STRIP_PATTERN = r"[^0-9.]"
# Scrape times accepted without a format list: yyyy-MM-dd, optional [ T]HH:mm:ss,
# optional fraction, optional trailing Z.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?Z?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Exactly empty text becomes NULL; blanks are not trimmed."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def whole_number(c: Column | str) -> Column:
    """Text as a BIGINT when it is an optional sign and digits, else NULL (no exceptions)."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("bigint"))


def whole_number_decimal(c: Column | str) -> Column:
    """Like :func:`whole_number` but as DECIMAL(38,0), the raw table's index type."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("decimal(38,0)"))


def parse_price(c: Column | str) -> Column:
    """Keep digits and dots, then read as DECIMAL(18,2) rounded half up; NULL on failure.

    ``$1,299.97`` gives 1299.97, ``-9.97`` gives 9.97, ``10-15`` gives 1015.00 and ``1.2.3``
    gives NULL, as the feed's staging rule prescribes.
    """
    stripped = F.regexp_replace(_col(c), PRICE_STRIP_PATTERN, "")
    return F.when(stripped != F.lit(""), stripped.try_cast(T.DecimalType(18, 2)))


def normalize_currency(c: Column | str, default: str = "USD") -> Column:
    """Upper-case; empty or NULL becomes ``default``. Surrounding blanks are kept."""
    return F.coalesce(F.upper(blank_to_null(c)), F.lit(default))


def normalize_availability(c: Column | str) -> Column:
    """Lower-case; empty becomes NULL."""
    return F.lower(blank_to_null(c))


def parse_feed_time(c: Column | str, formats: tuple[str, ...] = ()) -> Column:
    """Scrape time text as TIMESTAMP_NTZ, or NULL when it cannot be read.

    Surrounding blanks are ignored, ``T`` may separate date and time, a fraction of up to six
    digits is kept and a trailing ``Z`` is dropped. Other shapes (``MM/dd/yyyy``, epoch
    seconds) and impossible dates give NULL unless one of the optional datetime ``formats``
    (Spark patterns such as ``MM/dd/yyyy HH:mm``) reads them.
    """
    text = F.trim(_col(c))
    iso = F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " ")
    parsed = F.when(text.rlike(ISO_TIME_PATTERN), iso.try_cast(T.TimestampNTZType()))
    extra = [F.try_to_timestamp(text, F.lit(fmt)).cast(T.TimestampNTZType()) for fmt in formats]
    return F.coalesce(parsed, *extra) if extra else parsed


def natural_key(*cols: Column | str) -> Column:
    """First non-blank identifier (blank meaning NULL or exactly empty)."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def ntz_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or ``yyyy-MM-dd HH:mm:ss`` text."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast(T.TimestampNTZType())


def nullcheck_table(df: DataFrame) -> DataFrame:
    """Empty strings become NULL in every string column; other columns are untouched."""
    return df.select(
        *[
            blank_to_null(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
