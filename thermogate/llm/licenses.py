"""Licence detection by canonical digest.

Each text is normalised to its legally significant content, loosely following the SPDX matching
guidelines, and joined to known licences on its SHA-256. Most documents state their licence in a
notice, so each paragraph and line is also looked up on its own. There is no fuzzy matching:
changing one word makes it a different licence.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogate.execution import lookup, mark_possible_matches
from thermogate.llm.license_texts import (
    EQUIVALENT_PHRASES,
    EQUIVALENT_SPELLINGS,
    standard_texts,
)
from thermogate.sources.storage import materialize
from thermogate.sources.tables import create_local_table

# Comment markers, bullets and indentation at the start of a line.
_LINE_PREFIX_PATTERN = r"\n[^\p{L}\p{N}\n©(]*+"
_RIGHTS_RESERVED_PATTERN = r"all rights reserved[^\p{L}\n]*+(?=\n)"
# Require a symbol, year or placeholder after "copyright" so that a wrapped "copyright holders" does not match.
_COPYRIGHT_PATTERN = rf"(?:copyright\h*+(?:\(c\)|[©\d<\[])|©|\(c\)\h*+\d{{4}})[^\n]*+(?:{_LINE_PREFIX_PATTERN}{_RIGHTS_RESERVED_PATTERN})?"
_NUMBERING_PATTERN = r"\(?(?:\d{1,2}|[a-z])[.)](?=\h++\p{L})"
_IGNORED_CHARS_PATTERN = r"[^\p{L}\p{N}\n]+"


def _replace_equivalents(text: Column, equivalents: Mapping[str, str]) -> Column:
    for variant, canonical in equivalents.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def canonical_lines(text: Column) -> Column:
    """Normalise case and spelling, and strip copyright lines, list numbers, spaces and punctuation. Keep newlines."""
    lines = F.concat(
        F.lit("\n"),
        _replace_equivalents(F.lower(text), {"\r\n": "\n", "\r": "\n"}),
        F.lit("\n"),
    )
    lines = F.regexp_replace(
        lines,
        f"{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_NUMBERING_PATTERN})",
        "\n",
    )
    return F.regexp_replace(
        _replace_equivalents(lines, EQUIVALENT_SPELLINGS | {" ": ""}),
        _IGNORED_CHARS_PATTERN,
        "",
    )


def _hash_lines(lines: Column) -> Column:
    return F.sha2(_replace_equivalents(lines, {"\n": ""} | EQUIVALENT_PHRASES), 256)


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the normalised text. Null is treated as an empty string."""
    return _hash_lines(canonical_lines(F.coalesce(text, F.lit(""))))


def standard_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in ``license`` and ``text`` pairs. Add rows, such as the SPDX texts, to recognise more."""
    rows = [
        {"license": identifier, "text": text} for identifier, text in standard_texts()
    ]
    return create_local_table(spark, rows, {"license": "string", "text": "string"})


def scan_licenses(
    documents: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return each ``doc_id`` with the canonical ``digest`` of its full text and the licences detected in it.

    ``licenses`` is sorted, and empty if nothing matches. ``is_license_text`` is true when the full
    text matches, rather than just a paragraph or line. ``known_licenses`` (license, text) defaults to
    the standard licences; a text listed under two names reports both. Null and empty texts on either
    side never match. Rows with the same id and canonical lines are deduplicated in the result.
    """
    known_licenses = (
        standard_licenses(documents.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    digests = known_licenses.select(
        "license", canonical_digest(F.col("text")).alias("part")
    )
    digests = digests.filter(
        F.col("license").isNotNull() & (F.col("part") != F.sha2(F.lit(""), 256))
    )
    digests = materialize(digests.distinct(), "license-digests")

    canonical = documents.select(
        "doc_id", canonical_lines(F.coalesce("text", F.lit(""))).alias("lines")
    )
    segments = F.array_union(F.split("lines", "\n\n+"), F.split("lines", "\n"))
    segments = F.concat(
        F.array("lines"), F.array_except(segments, F.array("lines", F.lit("")))
    )
    candidates = canonical.select(
        "doc_id",
        F.xxhash64("lines").alias("version"),
        F.posexplode(segments).alias("at", "piece"),
    )
    candidates = candidates.select(
        "doc_id",
        "version",
        (F.col("at") == 0).alias("entire"),
        _hash_lines(F.col("piece")).alias("part"),
    )
    candidates = mark_possible_matches(candidates, digests, ["part"]).filter(
        "entire OR _possible"
    )
    joined = lookup(candidates, digests, ["part"], "left", spread_by=["doc_id"])
    results = joined.groupBy("doc_id", "version").agg(
        F.expr("max(IF(entire, part, NULL)) AS digest"),
        F.expr("sort_array(collect_set(license)) AS licenses"),
        F.expr("bool_or(entire AND license IS NOT NULL) AS is_license_text"),
    )
    return results.drop("version")
