"""Parse stored CSV and JSON Lines objects into numbered records.

Provenance requires row numbers, per-file headers and empty lines, none of which Spark's file readers
provide, so objects are split into records with SQL expressions. Each object is one row with
``object_uri`` and ``content_bytes``; any ``passthrough_columns`` are copied to its records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from thermogate.execution import is_single_wave
from thermogate.functions.columns import with_columns, text, texts
from thermogate.functions.json_text import with_json_object

_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
# Matches a non-empty CSV record. Quoting only begins at the start of a cell; a bare CR is not a terminator.
_CSV_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_CELL_PATTERN}|"|\r(?!\n))++'
_CSV_CELL_PATTERN = rf",((?:{_QUOTED_CELL_PATTERN})?+[^,]*+)"
# Matches a line and its optional terminator. A trailing terminator does not produce an extra empty line.
_LINE_PATTERN = r"(?!\z)([^\r\n]*+)(?:\r\n?+|\n)?+"

_CSV_RECORDS_EXPR = (
    f"regexp_extract_all(string(content_bytes), {text(_CSV_RECORD_PATTERN)}, 0)"
)
_LINES_EXPR = f"regexp_extract_all(string(content_bytes), {text(_LINE_PATTERN)}, 1)"
_CHUNK_RECORDS = 2000

IS_JSON_LINES = "endswith(object_key, '.jsonl')"
_RECORD_COUNT_EXPR = f"bigint(IF({IS_JSON_LINES}, size({_LINES_EXPR}), greatest(size({_CSV_RECORDS_EXPR}) - 1, 0)))"


def measure_objects(objects: DataFrame) -> DataFrame:
    """Add each object's ``size_bytes``, ``sha256`` and number of ``records``."""
    return with_columns(
        objects,
        size_bytes="bigint(length(content_bytes))",
        sha256="sha2(content_bytes, 256)",
        records=_RECORD_COUNT_EXPR,
    )


def ends_in_quotes(line_expr: str) -> str:
    """Build a SQL predicate that checks whether the first line of a CSV record ends inside a quoted cell."""
    token_pattern = rf'[^"]++|(?<![^,]){_QUOTED_CELL_PATTERN}|(?<=[^,])"'
    return f"({line_expr}) RLIKE " + text(rf'\A(?:{token_pattern})*+"')


def split_csv_record(record_expr: str) -> str:
    """Build a SQL expression that splits a CSV record into an array of unquoted cells."""
    raw_cells_expr = (
        f"regexp_extract_all(concat(',', {record_expr}), {text(_CSV_CELL_PATTERN)}, 1)"
    )
    unquote_expr = """IF(cell LIKE '"%"', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return f"""IF(contains({record_expr}, '"'), transform({raw_cells_expr}, cell -> {unquote_expr}), split({record_expr}, ','))"""


def with_csv_layout(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the field indexes (``places``) and column labels (``labels``), computed once per ``header``.

    Duplicate column names resolve to the last occurrence. Earlier occurrences, and names that already
    start with ``#``, are prefixed with ``#`` and their position so that labels are always unique.
    """
    last_index_expr = "size(header) - array_position(reverse(header), name)"
    return with_columns(
        files,
        places=f"transform(array({texts(fields)}), name -> IF(array_contains(header, name), int({last_index_expr}), -1))",
        labels=(
            f"transform(header, (name, place) -> "
            f"IF(place = {last_index_expr} AND NOT startswith(name, '#'), name, concat('#', place + 1, ' ', name)))"
        ),
    )


def parse_csv_records(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``line`` into ``fields`` (empty if missing) and a JSON ``raw_payload``, using ``places`` and ``labels``."""
    extra_labels_expr = "transform(sequence(size(labels) + 1, size(cells)), place -> concat('#', place))"
    payload_keys_expr = f"IF(size(cells) <= size(labels), slice(labels, 1, size(cells)), concat(labels, {extra_labels_expr}))"
    parsed = with_columns(
        records,
        cells=split_csv_record("line"),
        **{
            field: f"coalesce(get(cells, places[{index}]), '')"
            for index, field in enumerate(fields)
        },
        raw_payload=f"to_json(map_from_arrays({payload_keys_expr}, cells))",
    )
    return parsed.drop("line", "cells", "places", "labels")


def parse_json_lines(lines: DataFrame, json_keys: Mapping[str, str]) -> DataFrame:
    """Parse ``line`` into ``parse_ok``, ``raw_payload`` and each field in ``json_keys`` (empty if missing)."""
    parsed = with_columns(
        with_json_object(lines, "line", list(json_keys.values()), "object"),
        parse_ok="object IS NOT NULL",
        **{field: f"coalesce(object.`{key}`, '')" for field, key in json_keys.items()},
        raw_payload="line",
    )
    return parsed.drop("line", "object")


def _explode_records(
    objects: DataFrame, files: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode ``records`` into numbered rows, repartitioning by chunk when a large object could cause a straggler task."""
    offsets_expr = f"sequence(0, greatest(size(records) - 1, 0), {_CHUNK_RECORDS})"
    chunk_expr = (
        f"struct(skipped, slice(records, skipped + 1, {_CHUNK_RECORDS}) AS lines)"
    )
    chunks = files.selectExpr(
        *passthrough_columns,
        "object_uri AS source_object",
        f"inline(transform({offsets_expr}, skipped -> {chunk_expr}))",
    )
    if is_single_wave(objects):
        chunks = chunks.repartition(
            objects.sparkSession.sparkContext.defaultParallelism,
            "source_object",
            "skipped",
        )
    return chunks.selectExpr(
        *passthrough_columns,
        "source_object",
        "skipped",
        "posexplode(lines) AS (place, line)",
    ).selectExpr(
        *passthrough_columns,
        "source_object",
        "bigint(skipped) + place + 1 AS source_row",
        "line",
    )


def split_csv_files(objects: DataFrame) -> DataFrame:
    """Add each object's ``header`` cells and data ``records``, skipping empty lines."""
    return with_columns(
        objects,
        _all=_CSV_RECORDS_EXPR,
        header=split_csv_record("get(_all, 0)"),
        records="slice(_all, 2, size(_all))",
    ).drop("_all")


def csv_records(
    objects: DataFrame, fields: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per data record, numbered from 1, resolving ``fields`` by name against each object's header."""
    files = with_csv_layout(split_csv_files(objects), fields)
    return parse_csv_records(
        _explode_records(objects, files, [*passthrough_columns, "places", "labels"]),
        fields,
    )


def json_records(
    objects: DataFrame,
    json_keys: Mapping[str, str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per physical line, numbered from 1, including malformed and empty lines."""
    return parse_json_lines(
        _explode_records(
            objects, with_columns(objects, records=_LINES_EXPR), passthrough_columns
        ),
        json_keys,
    )
