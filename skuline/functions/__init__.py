"""Column expressions used across the catalog's jobs."""

from skuline.functions.cleaning import (
    blank_to_null,
    natural_key,
    normalize_availability,
    normalize_currency,
    nullcheck_table,
    ntz_literal,
    parse_feed_time,
    parse_price,
    whole_number,
    whole_number_decimal,
)
from skuline.functions.keys import as_key_text, concat_key, surrogate_key
from skuline.functions.math import haversine_distance, safe_add, safe_divide, safe_subtract, width_bucket
from skuline.functions.urls import url_host, url_parameter, url_path

__all__ = [
    "as_key_text",
    "blank_to_null",
    "concat_key",
    "haversine_distance",
    "natural_key",
    "normalize_availability",
    "normalize_currency",
    "nullcheck_table",
    "ntz_literal",
    "parse_feed_time",
    "parse_price",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "surrogate_key",
    "url_host",
    "url_parameter",
    "url_path",
    "whole_number",
    "whole_number_decimal",
    "width_bucket",
]
