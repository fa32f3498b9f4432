"""Data checks declared as data: what to look at, what violates, what counts as a failure, and when to warn or stop.

All checks of a table are counted in one scan of it, and the violating rows of all its checks are written in
another. A new check is one more declaration; expressions are Spark SQL text, so declarations can come from a file.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuline.operators.checks import threshold_met


@dataclass(frozen=True)
class Check:
    """One declared check of ``table``.

    Rows for which ``where`` holds are looked at; those for which ``violates`` holds as well violate the check (a
    NULL result does not). ``repeats_of`` narrows these to rows of keys that occur on several of them. ``failures`` is

    * the number of violating rows;
    * with ``distinct``, the number of different values that this expression has on them, NULL left out;
    * with ``repeats_of``, the number of rows beyond the first of each key, NULL keys left out.

    ``warn_if`` and ``error_if`` compare it with a number, such as ``">100"``."""

    name: str
    table: str
    violates: str = "true"
    where: str = "true"
    distinct: str | None = None
    repeats_of: str | None = None
    warn_if: str = ">0"
    error_if: str = ">0"

    def __post_init__(self) -> None:
        if self.distinct and self.repeats_of:
            raise ValueError(f"check {self.name} counts either distinct values or repeats")

    def selects(self) -> Column:
        """Whether a row violates the check, repeats aside."""
        selected = F.expr(f"({self.where}) AND ({self.violates})")
        if self.repeats_of:
            selected = selected & F.expr(self.repeats_of).isNotNull()
        return F.coalesce(selected, F.lit(False))

    def counted(self) -> Column:
        """The number of failures as an aggregate over the table."""
        selected = self.selects()
        if self.distinct:
            return F.count_distinct(F.when(selected, F.expr(self.distinct)))
        if self.repeats_of:
            return F.count_if(selected) - F.count_distinct(F.when(selected, F.expr(self.repeats_of)))
        return F.count_if(selected)


def _by_table(checks: Sequence[Check]) -> dict[str, list[Check]]:
    names = [c.name for c in checks]
    if len(set(names)) < len(names):
        raise ValueError("two checks share a name")
    grouped: dict[str, list[Check]] = {}
    for check in checks:
        grouped.setdefault(check.table, []).append(check)
    return grouped


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``check_name``, ``failures``, ``should_warn`` and ``should_error``."""
    reports = []
    for table, declared in _by_table(checks).items():
        totals = tables[table].agg(*[check.counted().cast("bigint").alias(f"n{i}") for i, check in enumerate(declared)])
        rows = [
            F.struct(
                F.lit(check.name).alias("check_name"),
                F.col(f"n{i}").alias("failures"),
                threshold_met(F.col(f"n{i}"), check.warn_if).alias("should_warn"),
                threshold_met(F.col(f"n{i}"), check.error_if).alias("should_error"),
            )
            for i, check in enumerate(declared)
        ]
        reports.append(totals.select(F.inline(F.array(*rows))))
    return functools.reduce(DataFrame.unionByName, reports)


def store_violations(tables: Mapping[str, DataFrame], checks: Sequence[Check], path: str) -> None:
    """Write the violating rows of every check to ``<path>/<table>/check_name=<name>``.

    A row that violates several checks is written for each. For ``repeats_of`` all rows of a repeated key are written."""
    for table, declared in _by_table(checks).items():
        df = tables[table]
        broken = F.array(*[F.when(check.selects(), F.lit(check.name)) for check in declared if not check.repeats_of])
        found = df.withColumn("check_name", F.explode(F.array_compact(broken))) if any(not c.repeats_of for c in declared) else None
        for check in declared:
            if check.repeats_of:
                selected = df.where(check.selects()).withColumn("__key", F.expr(check.repeats_of))
                repeated = selected.groupBy("__key").count().where("count > 1").select("__key")
                rows = selected.join(repeated, "__key", "left_semi").drop("__key").withColumn("check_name", F.lit(check.name))
                found = rows if found is None else found.unionByName(rows)
        found.write.partitionBy("check_name").parquet(f"{path}/{table}")

