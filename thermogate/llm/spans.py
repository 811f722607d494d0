"""Find and replace text spans using Spark's built-in functions.

Spans are zero-based, end-exclusive code point offsets. Processing a text with n characters and
m spans takes O(n + m log m) time, so it scales to both long texts and many matches.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of non-negative integers with a Hillis-Steele scan."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def step_indices(array: Column) -> Column:
        return F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)

    return evaluate_once(
        values, lambda array: F.aggregate(step_indices(array), array, scan_step)
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches. Matches must be non-empty."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def covered_offsets(spans: Column) -> Column:
    """Return the maximum end offset seen before each of the sorted spans, and after the last one."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with its ``replacement``. Spans contained in an earlier span are skipped."""

    def build_text(characters: Column, covered: Column, sorted_spans: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(characters, start + 1, F.greatest(end - start, F.lit(0))), ""
            )

        def build_segment(span: Column, i: Column) -> Column:
            return F.when(
                span["end"] > covered[i],
                F.concat(substring(covered[i], span["start"]), span["replacement"]),
            )

        suffix = substring(F.element_at(covered, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        inputs = F.struct(
            F.split(text, "").alias("characters"),
            covered_offsets(sorted_spans).alias("covered"),
        )
        replaced = evaluate_once(
            inputs,
            lambda fields: build_text(
                fields["characters"], fields["covered"], sorted_spans
            ),
        )
        return F.when(F.size(sorted_spans) > 0, replaced).otherwise(text)

    return evaluate_once(spans, apply_replacements)
