"""Reconciliation and acceptance checks for curation outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from thermogate.contract import Thresholds
from thermogate.functions.columns import (
    with_columns,
    double,
    first_matching_code,
    alias_columns,
    safe_divide,
    named_struct,
    union_by_name,
    text,
    explode_structs,
)
from thermogate.operators.curation import CurationOutputs
from thermogate.operators.digests import multiset_digest
from thermogate.schemas import CURATED, PHYSICAL_KEY

COUNT_COLUMNS = ("n_raw", "n_curated", "n_quarantine", "n_duplicates")
VIOLATION_COLUMNS = ("overlapping", "lost", "invented")

_OUTPUT_COUNT_EXPR = "n_curated + n_quarantine + n_duplicates"
# Deduplication tie-breaks in priority order, each with the condition under which the retained record ranks first.
_TIE_BREAKS = {
    "ARRIVAL": "winner_ingest_ts > ingest_ts",
    "OBJECT": "winner_ingest_ts = ingest_ts AND winner_source_object < source_object",
    "ROW": "winner_ingest_ts = ingest_ts AND winner_source_object = source_object AND winner_source_row < source_row",
    "VIOLATION": "true",
}


def _count_key_occurrences(
    envelopes: DataFrame, outputs: CurationOutputs, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per physical key in each of the four tables, using one aggregation instead of pairwise set operations."""
    key_columns = list(dict.fromkeys([*group_by, *PHYSICAL_KEY]))
    tagged = union_by_name(
        df.selectExpr(*key_columns, f"{table_index}Y AS side")
        for table_index, df in enumerate([envelopes, *outputs])
    )
    # Ledger tables represent empty strings as null.
    normalized = with_columns(tagged, source_object="coalesce(source_object, '')")
    return normalized.groupBy(*key_columns).agg(
        *alias_columns(
            **{
                name: f"count_if(side = {table_index})"
                for table_index, name in enumerate(COUNT_COLUMNS)
            }
        )
    )


def reconcile_outputs(
    envelopes: DataFrame,
    outputs: CurationOutputs,
    group_by: Sequence[str] = ("source_object",),
) -> DataFrame:
    """Reconcile outputs with the input by row count and physical key. Missing, unexpected or duplicated keys fail."""
    totals = (
        _count_key_occurrences(envelopes, outputs, group_by)
        .groupBy(*group_by)
        .agg(
            *alias_columns(
                **{name: f"sum({name})" for name in COUNT_COLUMNS},
                overlapping=f"count_if({_OUTPUT_COUNT_EXPR} > 1)",
                lost=f"count_if({_OUTPUT_COUNT_EXPR} = 0)",
                invented="count_if(n_raw = 0)",
            )
        )
    )
    return with_columns(
        totals,
        status=f"IF({' + '.join(VIOLATION_COLUMNS)} = 0 AND n_raw = {_OUTPUT_COUNT_EXPR}, 'PASS', 'FAIL')",
    )


def count_routed_once(
    envelopes: DataFrame, outputs: CurationOutputs, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count all ``envelopes`` and those that appear exactly once across the outputs (``placed_once``)."""
    aggregates = alias_columns(
        envelopes="coalesce(sum(n_raw), 0L)",
        placed_once=f"count_if(n_raw = 1 AND {_OUTPUT_COUNT_EXPR} = 1)",
    )
    return (
        _count_key_occurrences(envelopes, outputs, group_by)
        .groupBy(*group_by)
        .agg(*aggregates)
    )


def count_curated(curated: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count curated rows (``total``), distinct record ids (``ids``) and rows flagged as on time (``timely``)."""
    aggregates = alias_columns(
        total="count(*)",
        ids="count(DISTINCT record_id)",
        timely="count_if(NOT is_late)",
    )
    return curated.groupBy(*group_by).agg(*aggregates)


def count_changed_outputs(
    baseline: CurationOutputs, replay: CurationOutputs, group_by: Sequence[str]
) -> DataFrame:
    """Count how many of the three outputs differ in content between two runs, as ``changed_outputs``."""
    digests = union_by_name(
        df.groupBy(*group_by).agg(
            *alias_columns(
                output=text(name), digest=multiset_digest(sorted(df.columns))
            )
        )
        for outputs in (baseline, replay)
        for name, df in outputs._asdict().items()
    )
    comparison = digests.groupBy(*group_by, "output").agg(
        *alias_columns(same="count(*) = 2 AND min(digest) = max(digest)")
    )
    return comparison.groupBy(*group_by).agg(
        *alias_columns(changed_outputs="count_if(NOT same)")
    )


def evaluate_acceptance_checks(
    counts: DataFrame, thresholds: Thresholds, group_by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the eight acceptance checks for each row of counts. A check with a zero denominator fails."""
    n_outputs = len(CurationOutputs._fields)
    check_specs = {
        "CONSERVATION": ("envelopes", "placed_once", 1),
        "UNIQUE_KEYS": ("total", "ids", 1),
        "REPLAY": (n_outputs, f"{n_outputs} - changed_outputs", 1),
        "SCHEMA": ("all_columns", "allowed_columns", 1),
        "COUNTEREXAMPLES": ("cases", "holding_cases", 1),
        "TIMELINESS": ("total", "timely", thresholds.timeliness),
        "QA_COVERAGE": ("measured", "matched", thresholds.qa_coverage),
        "QA_AGREEMENT": ("matched", "agreeing", thresholds.qa_agreement),
    }
    results_expr = explode_structs(
        named_struct(
            check_id=text(name),
            checked=f"bigint({checked})",
            passed=f"bigint({passed})",
            threshold=double(threshold),
        )
        for name, (checked, passed, threshold) in check_specs.items()
    )
    status_expr = f"IF({safe_divide('passed', 'checked')} >= threshold, 'PASS', 'FAIL')"
    return with_columns(counts.selectExpr(*group_by, results_expr), status=status_expr)


def audit_winner_order(superseded: DataFrame) -> DataFrame:
    """Count the rows of ``curation.get_superseded_versions`` by the tie-break that superseded them."""
    counts_by_id = (
        with_columns(superseded, decided_by=first_matching_code(_TIE_BREAKS))
        .groupBy("record_id")
        .agg(
            *alias_columns(
                **{
                    f"by_{code}": f"count_if(decided_by = '{code}')"
                    for code in _TIE_BREAKS
                }
            )
        )
    )
    return counts_by_id.selectExpr(
        explode_structs(
            named_struct(
                decided_by=text(code),
                pairs=f"coalesce(sum(by_{code}), 0L)",
                record_ids=f"count_if(by_{code} > 0)",
            )
            for code in _TIE_BREAKS
        )
    )


def count_allowed_columns(df: DataFrame) -> dict[str, int]:
    """Count the column positions to check and those whose name and type match the allowlist."""
    expected_dtypes = list(CURATED.items())
    n_matching = sum(
        actual == expected for actual, expected in zip(df.dtypes, expected_dtypes)
    )
    return {
        "all_columns": max(len(expected_dtypes), len(df.dtypes)),
        "allowed_columns": n_matching,
    }


def count_cases(cases: Sequence[dict]) -> dict[str, int]:
    """Count the counterexample cases that were run and those that passed."""
    return {"cases": len(cases), "holding_cases": sum(case["holds"] for case in cases)}


def reordered(df: DataFrame, hash_columns: Sequence[str]) -> DataFrame:
    """Deterministically change the row order and partitioning without a shuffle.

    Each partition is split in two by a hash of ``hash_columns``, and each half is sorted by that hash.
    Any two rows have an even chance of swapping order, but rows that differ only in the last hash column
    share the upper bits of the hash. They stay clustered, so downstream outputs still compress well.
    """
    group_hash, row_hash = (
        f"xxhash64({', '.join([text('replay'), *names])})"
        for names in (list(hash_columns)[:-1], hash_columns)
    )
    with_sort_key = with_columns(
        df, _order=f"shiftleft({group_hash}, 32) | shiftrightunsigned({row_hash}, 32)"
    )
    splits = (
        with_sort_key.filter(f"pmod(_order, 2) = {bucket}").sortWithinPartitions(
            "_order"
        )
        for bucket in range(2)
    )
    return union_by_name(splits).drop("_order")
