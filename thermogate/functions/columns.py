"""Helpers for using SQL expression strings with the DataFrame API.

Row-level logic is written as SQL strings for readability and so that each expression takes a single
JVM call. Strings supplied by a caller or read from data go through ``F.lit`` instead.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name=expression`` arguments."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str | Column) -> DataFrame:
    """Add or replace columns. An expression may reference a new column defined earlier in the same call."""
    return rows.withColumns(
        {
            name: F.expr(value) if isinstance(value, str) else value
            for name, value in expressions.items()
        }
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def text(value: str) -> str:
    """Quote and escape a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def texts(values: Iterable[str]) -> str:
    """Return comma-separated SQL string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(text, values))


def double(value: float | None) -> str:
    """Format a value as a SQL double constant without losing precision."""
    return f"double({'NULL' if value is None else text(repr(float(value)))})"


def first_matching_code(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression for the first code whose condition is true. Null conditions count as false."""
    branches = " ".join(
        f"WHEN {condition} THEN {text(code)}" for code, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else text(otherwise)} END"
    )


def all_matching_codes(conditions: Mapping[str, str]) -> str:
    """Concatenate the codes whose conditions are true, in order, separated by ';'; empty if none match."""
    codes = ", ".join(
        f"IF({condition}, {text(code)}, NULL)" for code, condition in conditions.items()
    )
    return f"concat_ws(';', {codes})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide without rounding, returning null if the denominator is zero."""
    return f"(({numerator}) / nullif({denominator}, 0))"


def named_struct(**fields: str) -> str:
    """Build a struct expression from ``name=expression`` arguments."""
    return (
        "named_struct("
        + ", ".join(f"{text(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def explode_structs(structs: Iterable[str]) -> str:
    """Explode each input row into one row per ``named_struct`` expression, so only one scan is needed."""
    return f"inline(array({', '.join(structs)}))"
