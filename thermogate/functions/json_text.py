"""Strict JSON parsing on top of Spark's permissive parser."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from thermogate.functions.columns import with_columns, text

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage')"
# Captures everything up to the next unquoted number, then the number itself if a value delimiter follows.
_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?=\s*+[,}\]])"
)


def with_json_object(
    df: DataFrame, json_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of the given top-level keys as strings; null unless ``json_col`` is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped in
    an array between two sentinels holding its hash, which the input cannot forge. Both sentinels parse
    at the expected positions only if the input is one complete value. Numbers are quoted first because
    the parser would reformat 0.0001 as 1.0E-4. For duplicate keys, the last value is used.
    """
    fields = ", ".join(f"`{key}`: string" for key in keys)
    schema = text(f"items array<struct<{fields}>>, damage string")
    sentinel = f"""'{{"{keys[0]}":"', _mark, '"}}'"""
    quoted_json = f"""regexp_replace({json_col}, {text(_NEXT_NUMBER)}, '$1"$2"')"""
    wrapped_json = f"""concat('{{"items":[', {sentinel}, ',', {quoted_json}, ',', {sentinel}, ']}}')"""
    is_valid = (
        "_frame.damage IS NULL AND size(_frame.items) = 3 "
        f"AND get(_frame.items, 0).`{keys[0]}` = _mark AND get(_frame.items, 2).`{keys[0]}` = _mark"
    )
    parsed_df = with_columns(
        df,
        _mark=f"string(xxhash64({json_col}))",
        _frame=f"from_json({wrapped_json}, {schema}, {_STRICT_JSON_OPTIONS})",
        **{output_col: f"IF({is_valid}, get(_frame.items, 1), NULL)"},
    )
    return parsed_df.drop("_mark", "_frame")


def variant_text(value: str) -> str:
    """Extract a string from a variant, or null if it is not a JSON string."""
    return (
        f"IF(schema_of_variant({value}) = 'STRING', try_cast({value} AS STRING), NULL)"
    )


def variant_number(value: str) -> str:
    """Extract a double from a variant, or null if it is not a JSON number."""
    return f"IF(schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', try_cast({value} AS DOUBLE), NULL)"


def variant_integer(value: str) -> str:
    """Extract a bigint from a variant, or null if it is not a JSON integer."""
    return (
        f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS BIGINT), NULL)"
    )
