"""Reshaping, set and generator operators over DataFrames."""

from __future__ import annotations

import datetime as dt
import functools
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCE_COLUMN = "_dbt_source_relation"


# ---------------------------------------------------------------- column selection


def star(
    df: DataFrame,
    except_: Sequence[str] = (),
    prefix: str = "",
    suffix: str = "",
    relation_alias: str | None = None,
) -> DataFrame:
    """All columns but a case-insensitive exclusion list, renamed ``prefix + name + suffix``.

    May yield no columns at all when everything is excluded.
    """
    excluded = {c.lower() for c in except_}
    kept = [c for c in df.columns if c.lower() not in excluded]
    src = df.alias(relation_alias) if relation_alias else df
    ref = (lambda c: F.col(f"{relation_alias}.`{c}`")) if relation_alias else (lambda c: F.col(f"`{c}`"))
    return src.select(*[ref(c).alias(f"{prefix}{c}{suffix}") for c in kept])


# ---------------------------------------------------------------- pivot and unpivot


def slugify(value: str) -> str:
    """Column-name form of a value: lower case, spaces/dashes to '_', other symbols dropped,
    '_' before a leading digit."""
    s = re.sub(r"[ -]+", "_", value.lower())
    s = re.sub(r"[^a-z0-9_]+", "", s)
    return f"_{s}" if re.match(r"[0-9]", s) else s


def pivot(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    values: Sequence,
    agg: str = "sum",
    cmp: str = "=",
    prefix: str = "",
    suffix: str = "",
    then_value=1,
    else_value=0,
    quote_identifiers: bool = True,
    distinct: bool = False,
) -> DataFrame:
    """One conditional aggregate per listed value, e.g. ``sum(CASE WHEN col = v THEN 1 ELSE 0 END)``.

    An empty cell is ``else_value`` aggregated (0 for counts), unlike ``GroupedData.pivot``.
    Unquoted names are slugified.
    """
    c = F.col(column)
    ops: dict[str, Callable[[Column, Column], Column]] = {
        "=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<>": lambda a, b: a != b,
        ">": lambda a, b: a > b, "<": lambda a, b: a < b, ">=": lambda a, b: a >= b, "<=": lambda a, b: a <= b,
        "like": lambda a, b: a.like(b), "ilike": lambda a, b: a.ilike(b),
    }
    cond = ops[cmp.lower()]
    aggs = {"sum": F.sum, "count": F.count, "avg": F.avg, "min": F.min, "max": F.max}
    fn = aggs[agg.lower()]
    exprs = []
    for v in values:
        cell = F.when(cond(c, F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        if distinct and agg.lower() in ("sum", "count", "avg"):
            over = {"sum": F.sum_distinct(cell), "count": F.count_distinct(cell)}
            cell = over.get(agg.lower(), over["sum"] / over["count"])
        else:
            cell = fn(cell)
        name = f"{prefix}{v}{suffix}" if quote_identifiers else slugify(f"{prefix}{v}{suffix}")
        exprs.append(cell.alias(name))
    return df.groupBy(*group_by).agg(*exprs)


def unpivot(
    df: DataFrame,
    exclude: Sequence[str] = (),
    remove: Sequence[str] = (),
    field_name: str = "field_name",
    value_name: str = "value",
    cast_to: T.DataType | str = "string",
) -> DataFrame:
    """Columns to rows: ``exclude`` columns stay as ids, ``remove`` columns are dropped, every
    other column becomes one (name, value) row; NULL values are kept."""
    skip = {c.lower() for c in [*exclude, *remove]}
    value_cols = [c for c in df.columns if c.lower() not in skip]
    prepared = df.select(*exclude, *[F.col(f"`{c}`").cast(cast_to).alias(c) for c in value_cols])
    return prepared.unpivot(list(exclude), value_cols, field_name, value_name)


# ---------------------------------------------------------------- values and grouping


def column_values(
    df: DataFrame,
    column: str,
    order_by: Column | None = None,
    max_records: int | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Distinct values ranked by an aggregate (default: row count descending), ties by value."""
    src = df.where(where) if where is not None else df
    ranked = src.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    ranked = ranked.orderBy(order_by if order_by is not None else F.col("row_count").desc(), F.col(column).asc())
    return ranked.limit(max_records) if max_records else ranked


def group_by_position(df: DataFrame, n: int, *aggs: Column) -> DataFrame:
    """Group by the first ``n`` columns."""
    return df.groupBy(*df.columns[:n]).agg(*aggs)


def single_value(df: DataFrame, default=None) -> Column:
    """The first cell of a query as a scalar-subquery column; ``default`` only when it has no rows."""
    first = df.select(df.columns[0]).limit(1)
    if default is None:
        return first.scalar()
    has_row = first.exists()
    return F.when(has_row, first.scalar()).otherwise(F.lit(default))


# ---------------------------------------------------------------- set operations


def union_relations(
    relations: Sequence[tuple[str, DataFrame]],
    column_override: dict[str, T.DataType | str] | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    source_column_name: str | None = SOURCE_COLUMN,
    where: str | Column | None = None,
) -> DataFrame:
    """UNION ALL by name over the union of columns, NULL-filled, tagging each row's source.

    Column order and type are those where a column is first seen (or ``column_override``);
    ``where`` filters each input on its own columns first.
    """
    if include and exclude:
        raise ValueError("pass either include or exclude, not both")
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for _, df in relations:
        for f in df.schema.fields:
            if inc and f.name.lower() not in inc:
                continue
            if f.name.lower() in exc:
                continue
            if f.name not in types:
                order.append(f.name)
                types[f.name] = f.dataType
    for name, t in (column_override or {}).items():
        types[name] = T._parse_datatype_string(t) if isinstance(t, str) else t
    if not order:
        raise ValueError("no columns left to union")
    parts = []
    for name, df in relations:
        src = df.where(where) if where is not None else df
        present = set(df.columns)
        cols = [
            (F.col(f"`{c}`") if c in present else F.lit(None)).cast(types[c]).alias(c) for c in order
        ]
        if source_column_name:
            cols.insert(0, F.lit(name).alias(source_column_name))
        parts.append(src.select(*cols))
    return functools.reduce(DataFrame.unionByName, parts)


def relations_by_pattern(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str | None = None
) -> list[tuple[str, str]]:
    """(database, table) names matching case-insensitive LIKE patterns (``\\_`` escapes ``_``)."""

    def like(pattern: str) -> re.Pattern:
        out, i = "", 0
        while i < len(pattern):
            ch = pattern[i]
            if ch == "\\" and i + 1 < len(pattern):
                out += re.escape(pattern[i + 1])
                i += 2
                continue
            out += ".*" if ch == "%" else "." if ch == "_" else re.escape(ch)
            i += 1
        return re.compile(f"^{out}$", re.IGNORECASE | re.DOTALL)

    sp, tp = like(schema_pattern), like(table_pattern)
    ex = like(exclude) if exclude else None
    found = []
    for db in spark.sql("SHOW DATABASES").collect():
        name = db[0]
        if not sp.match(name):
            continue
        for row in spark.sql(f"SHOW TABLES IN `{name}`").collect():
            table, temporary = row["tableName"], row["isTemporary"]
            if temporary or not tp.match(table) or (ex and ex.match(table)):
                continue
            found.append((name, table))
    return sorted(found)


def union_by_pattern(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str | None = None, **kwargs
) -> DataFrame:
    """Read every matching table as one, tagging rows with ``database.table`` in lower case."""
    names = relations_by_pattern(spark, schema_pattern, table_pattern, exclude)
    if not names:
        raise ValueError(f"no table matches {schema_pattern}.{table_pattern}")
    rels = [(f"{db}.{t}".lower(), spark.table(f"`{db}`.`{t}`")) for db, t in names]
    return union_relations(rels, **kwargs)


def union_by_prefix(spark: SparkSession, schema: str, prefix: str, exclude: str | None = None, **kwargs) -> DataFrame:
    """Read every table of ``schema`` whose name starts with ``prefix`` (ignoring case) as one."""
    escaped = prefix.replace("\\", "\\\\").replace("_", "\\_").replace("%", "\\%")
    return union_by_pattern(spark, schema, escaped + "%", exclude, **kwargs)


def table_column_values(
    spark: SparkSession, table: str, column: str, default: Sequence | None = None, **kwargs
) -> DataFrame:
    """:func:`column_values` of a named table; a missing table gives ``default`` (an error without one)."""
    if not spark.catalog.tableExists(table):
        if default is None:
            raise ValueError(f"table {table} does not exist")
        return spark.createDataFrame([(v, None) for v in default], f"{column} string, row_count bigint")
    return column_values(spark.table(table), column, **kwargs)


# ---------------------------------------------------------------- generators and periods

_UNITS = {"day": "DAY", "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR",
          "hour": "HOUR", "minute": "MINUTE", "second": "SECOND"}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound`` inclusive."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def intervals_between(start: Column, end: Column, datepart: str) -> Column:
    """Number of ``datepart`` boundaries crossed from ``start`` to ``end`` (both truncated)."""
    unit = _UNITS[datepart.lower()]
    trunc = "week" if datepart.lower() == "week" else datepart.lower()
    return F.timestamp_diff(unit, F.date_trunc(trunc, start), F.date_trunc(trunc, end))


def date_spine(spark: SparkSession, datepart: str, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """One row per period from ``start_date`` (included) to ``end_date`` (excluded), in ``date_<datepart>``."""
    unit = _UNITS[datepart.lower()]
    start = F.lit(start_date.isoformat()).cast("timestamp_ntz")
    end = F.lit(end_date.isoformat()).cast("timestamp_ntz")
    n = spark.range(1).select(intervals_between(start, end, datepart).alias("n")).first()["n"]
    out = spark.range(max(int(n), 0)).select(F.timestamp_add(unit, F.col("id"), start).alias("p"))
    out = out.where(F.col("p") < end)
    if datepart.lower() in ("day", "week", "month", "quarter", "year"):
        return out.select(F.to_date("p").alias(f"date_{datepart.lower()}"))
    return out.select(F.col("p").alias(f"date_{datepart.lower()}"))


__all__ = [
    "column_values", "date_spine", "table_column_values", "union_by_prefix", "generate_series", "group_by_position", "intervals_between",
    "pivot", "relations_by_pattern", "single_value", "slugify", "star", "union_by_pattern", "union_relations",
    "unpivot",
]
