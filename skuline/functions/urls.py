"""URL parts split by plain text rules (not ``parse_url``).

The rules keep a port in the host, keep a ``#fragment`` in the path, return a bare host as
its own path and match a parameter name as a substring (``source=`` finds ``utm_source=``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(c: Column | str) -> Column:
    stripped = F.replace(
        F.replace(F.replace(_col(c), F.lit("android-app://"), F.lit("")), F.lit("http://"), F.lit("")),
        F.lit("https://"),
        F.lit(""),
    )
    return F.split_part(F.split_part(stripped, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(c: Column | str) -> Column:
    """Text after the host's first ``/`` and before ``?``, with no slash added or removed."""
    stripped = F.replace(F.replace(_col(c), F.lit("http://"), F.lit("")), F.lit("https://"), F.lit(""))
    after = (
        F.when(F.instr(stripped, "/") > 0, F.regexp_replace(stripped, r"^(?s)[^/]*/", ""))
        .when(F.instr(stripped, "?") > 0, F.regexp_replace(stripped, r"^(?s)[^?]*", ""))
        .otherwise(stripped)
    )
    return F.split_part(after, F.lit("?"), F.lit(1))


def url_parameter(c: Column | str, name: str) -> Column:
    """Text after the first ``name=`` up to the next ``&``; NULL when absent or empty."""
    value = F.regexp_extract(_col(c), r"^(?s).*?" + re.escape(f"{name}=") + r"([^&]*)", 1)
    return F.when(value != F.lit(""), value)
