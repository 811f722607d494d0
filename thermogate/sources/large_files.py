"""Read arbitrarily large CSV and JSON Lines files as numbered records.

The ``records`` module requires each object to fit in a single value. This module reads a file in
parallel input splits and computes each row number as the record's position in its split plus the
record count of the preceding splits. Per-file windows sort only one summary row per split.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from thermogate.execution import lookup
from thermogate.functions.columns import with_columns, alias_columns, union_by_name
from thermogate.sources.formats import read_lines
from thermogate.sources.records import (
    split_csv_record,
    ends_in_quotes,
    parse_csv_records,
    parse_json_lines,
    with_csv_layout,
)
from thermogate.sources.storage import PersistFn

_SPLIT_KEY = ("source_object", "split_start")
_SPLIT_WINDOW = "PARTITION BY source_object, split_start ORDER BY place"
_FILE_WINDOW = "PARTITION BY source_object ORDER BY split_start"


def _read_split_lines(
    spark: SparkSession, path: str, glob_pattern: str, line_sep: str | None = None
) -> DataFrame:
    """Read lines with a ``place`` index that is consecutive within a split. Split boundaries may vary between scans."""
    return read_lines(spark, path, line_sep, glob_pattern).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS source_object",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )


def number_lines(
    spark: SparkSession, path: str, persist: PersistFn, glob_pattern: str = "*"
) -> DataFrame:
    """Return each ``line`` with its 1-based ``source_row`` in the file. Lines are persisted once and not shuffled."""
    lines = persist(_read_split_lines(spark, path, glob_pattern))
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        *alias_columns(first="min(place)", lines="count(*)")
    )
    offsets = splits.selectExpr(
        *_SPLIT_KEY, f"sum(lines) OVER ({_FILE_WINDOW}) - lines - first + 1 AS shift"
    )
    numbered_lines = lookup(
        lines, persist(offsets), _SPLIT_KEY, "inner", spread_by=["place"]
    )
    return numbered_lines.selectExpr(
        "source_object", "place + shift AS source_row", "line"
    )


def _propagate_quote_state(segments: DataFrame, window: str) -> DataFrame:
    """Propagate the CSV quote state across consecutive segments (lines or splits).

    ``closed_to`` indicates whether a segment ends inside a quoted cell if it starts outside one, and
    ``open_to`` if it starts inside one. In the result, both are cumulative from the first segment to
    the end of the current one, and ``*_before`` holds the state at the current segment's start.
    Each segment preserves the state, toggles it, or sets it unconditionally.
    """
    with_parity = with_columns(
        segments, flipped=f"count_if(closed_to AND NOT open_to) OVER ({window}) % 2 = 1"
    )
    with_anchor = with_columns(
        with_parity,
        anchor=f"last(IF(closed_to = open_to, open_to != flipped, NULL), true) OVER ({window})",
    )
    propagated = with_columns(
        with_anchor,
        closed_to="nvl(anchor, false) != flipped",
        open_to="nvl(anchor, true) != flipped",
    )
    return with_columns(
        propagated.drop("flipped", "anchor"),
        closed_before=f"lag(closed_to, 1, false) OVER ({window})",
        open_before=f"lag(open_to, 1, true) OVER ({window})",
    )


def number_csv_records(
    spark: SparkSession, path: str, persist: PersistFn, glob_pattern: str = "*"
) -> DataFrame:
    """Return each CSV record as a single ``line`` with its ``source_row``. The header is row 0.

    A split may start inside a quoted cell, so its records are counted for both cases, and the quote
    state of the preceding splits selects the count. An unclosed quote does not open a quoted cell, so
    the ``tail`` lines after a split's last unescaped quote also depend on the following splits.
    """
    lines = with_columns(
        _read_split_lines(spark, path, glob_pattern, "\n"),
        filled=r"line NOT IN ('', '\r')",
        lone_quote="""contains(replace(line, '""'), '"')""",
        closed_to=f"lone_quote AND {ends_in_quotes('line')}",
        open_to=f"NOT lone_quote OR {ends_in_quotes('chr(34) || line')}",
    )
    last_quote_expr = (
        "max(IF(lone_quote, place, -1)) OVER (PARTITION BY source_object, split_start)"
    )
    start_conditions = {
        "if_closed": "filled AND NOT tail AND NOT closed_before",
        "if_open": "filled AND NOT tail AND NOT open_before",
        "in_tail": "filled AND tail",
    }
    lines = with_columns(
        _propagate_quote_state(lines, _SPLIT_WINDOW), tail=f"place > {last_quote_expr}"
    )
    lines = persist(
        with_columns(
            lines,
            **{
                name: f"count_if({condition}) OVER ({_SPLIT_WINDOW})"
                for name, condition in start_conditions.items()
            },
        )
    )

    last_value_aggs = {
        name: f"max_by({name}, place)"
        for name in ("closed_to", "open_to", *start_conditions)
    }
    splits = _propagate_quote_state(
        lines.groupBy(*_SPLIT_KEY).agg(
            *alias_columns(lone_quote="bool_or(lone_quote)", **last_value_aggs)
        ),
        _FILE_WINDOW,
    )
    last_quote_expr = (
        "max(IF(lone_quote, split_start, -1)) OVER (PARTITION BY source_object)"
    )
    splits = with_columns(
        splits,
        starts_open="closed_before",
        tail_quoted=f"closed_to AND split_start < {last_quote_expr}",
    )
    record_count_expr = (
        "IF(starts_open, if_open, if_closed) + IF(tail_quoted, 0, in_tail)"
    )
    offset_expr = f"sum({record_count_expr}) OVER ({_FILE_WINDOW}) - ({record_count_expr}) AS earlier"
    offsets = persist(
        splits.selectExpr(*_SPLIT_KEY, "starts_open", "tail_quoted", offset_expr)
    )

    numbered_lines = with_columns(
        lookup(lines, offsets, _SPLIT_KEY, "inner", spread_by=["place"]),
        source_row=f"earlier + {record_count_expr} - 1",
        partial="lone_quote OR IF(tail, tail_quoted, IF(starts_open, open_before, closed_before))",
    )
    reassembled = (
        numbered_lines.filter("partial")
        .groupBy("source_object", "source_row")
        .agg(
            *alias_columns(
                line=r"array_join(sort_array(collect_list(struct(split_start, place, line))).line, '\n')"
            )
        )
    )
    records = union_by_name(
        [
            numbered_lines.filter("filled AND NOT partial").select(
                *reassembled.columns
            ),
            persist(reassembled),
        ]
    )
    return with_columns(
        records, line=r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )


def parse_numbered_csv(
    records: DataFrame, fields: Sequence[str], persist: PersistFn
) -> DataFrame:
    """Parse the data records from ``number_csv_records``, resolving ``fields`` by name against each file's header."""
    headers = records.filter("source_row = 0").selectExpr(
        "source_object", f"{split_csv_record('line')} AS header"
    )
    layouts = persist(with_csv_layout(headers, fields).drop("header"))
    data_records = records.filter("source_row > 0")
    with_layout = lookup(
        data_records,
        layouts,
        ["source_object"],
        "inner",
        spread_by=["source_row"],
        salts=64,
    )
    return parse_csv_records(with_layout, fields)


def scan_csv(
    spark: SparkSession, path: str, fields: Sequence[str], persist: PersistFn
) -> DataFrame:
    """Read CSV into the same rows as ``records.csv_records``, regardless of quoting. ``persist`` stores the raw lines."""
    return parse_numbered_csv(number_csv_records(spark, path, persist), fields, persist)


def scan_json_lines(
    spark: SparkSession, path: str, json_keys: Mapping[str, str], persist: PersistFn
) -> DataFrame:
    """Read JSON Lines into the same rows as ``records.json_records``. ``persist`` stores the raw lines."""
    return parse_json_lines(number_lines(spark, path, persist), json_keys)
