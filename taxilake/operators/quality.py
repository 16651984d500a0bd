"""Data-quality checks that count violations instead of failing fast.

Row-level checks on one table (not null, accepted values, sign, time order)
share a single aggregation pass. Uniqueness checks group by the checked key,
with a partial aggregate before the shuffle. Every check yields rows of
``(test, column_name, violations)``; :func:`with_status` adds pass / fail.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.operators.lookups import lookup


@dataclass(frozen=True)
class RowCheck:
    """A check decided row by row: ``violation`` is true for an offending row."""
    test: str
    column_name: str
    violation: Column


def not_null(column: str) -> RowCheck:
    return RowCheck("not_null", column, F.col(column).isNull())


def accepted_values(column: str, values: list) -> RowCheck:
    """Non-null values outside ``values``; null passes."""
    return RowCheck("accepted_values", column, F.col(column).isNotNull() & ~F.col(column).isin(values))


def non_negative(column: str) -> RowCheck:
    return RowCheck("non_negative", column, F.col(column) < 0)


def positive(column: str) -> RowCheck:
    return RowCheck("positive", column, F.col(column) <= 0)


def dropoff_before_pickup(pickup: str, dropoff: str, test: str = "valid_trip_time_order") -> RowCheck:
    """Rows whose dropoff precedes the pickup; reported, never removed."""
    return RowCheck(test, dropoff, F.col(dropoff) < F.col(pickup))


def run_row_checks(df: DataFrame, checks: list[RowCheck]) -> DataFrame:
    """All row checks of one table in one pass -> (test, column_name, violations)."""
    if not checks:
        raise ValueError("no checks given")
    counts = df.agg(*[F.count_if(c.violation).alias(f"c{i}") for i, c in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(c.test).alias("test"), F.lit(c.column_name).alias("column_name"),
                 F.col(f"c{i}").cast("bigint").alias("violations"))
        for i, c in enumerate(checks)])
    return counts.select(F.inline(rows))


def unique(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values that occur more than once."""
    dup = (df.filter(F.col(column).isNotNull()).groupBy(column).count()
           .filter(F.col("count") > 1))
    return dup.agg(F.count("*").cast("bigint").alias("violations")).select(
        F.lit("unique").alias("test"), F.lit(column).alias("column_name"), "violations")


def unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations of ``columns`` that occur more than once."""
    dup = df.groupBy(*columns).count().filter(F.col("count") > 1)
    return dup.agg(F.count("*").cast("bigint").alias("violations")).select(
        F.lit("unique_combination_of_columns").alias("test"), F.lit(",".join(columns)).alias("column_name"),
        "violations")


def relationships(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null values with no matching parent row; the parent side is broadcast when small."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    orphans = lookup(df.filter(F.col(column).isNotNull()), keys, column, "left_anti")
    return orphans.agg(F.count("*").cast("bigint").alias("violations")).select(
        F.lit("relationships").alias("test"), F.lit(column).alias("column_name"), "violations")


def duplicate_rows_by_key(df: DataFrame, key: str, test: str = "no_duplicate_trip_id") -> DataFrame:
    """Rows minus distinct keys: zero when the key is unique."""
    return df.agg((F.count("*") - F.count_distinct(key)).cast("bigint").alias("violations")).select(
        F.lit(test).alias("test"), F.lit(key).alias("column_name"), "violations")


def with_status(checks: DataFrame) -> DataFrame:
    """Add ``status``: 'pass' at zero violations, else 'fail'."""
    return checks.withColumn("status", F.when(F.col("violations") == 0, "pass").otherwise("fail"))


def schema_contract(actual: list[tuple[str, str]], expected: list[tuple[str, str]]) -> list[tuple]:
    """Compare (name, type) lists: one row per name in either, with pass / fail.

    Names compare exactly, case included; a column in only one list fails.
    """
    exp, act = dict(expected), dict(actual)
    names = [n for n, _ in expected] + [n for n, _ in actual if n not in exp]
    return [(n, exp.get(n), act.get(n), "pass" if exp.get(n) == act.get(n) and n in exp and n in act else "fail")
            for n in names]


class ContractError(RuntimeError):
    """Raised when a table's columns differ from its declared contract."""
