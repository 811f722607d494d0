"""Compute quality metrics for release candidates from their rows. Stored flags and reported values are not trusted."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.functions.columns import (
    all_matching_codes,
    with_columns,
    alias_columns,
    safe_divide,
    named_struct,
    explode_structs,
)
from thermogate.functions.values import normalize_identifier
from thermogate.operators import metrics, qa
from thermogate.operators.curation import with_sites
from thermogate.sources.storage import PersistFn, retain


def limit_count_exprs(contract: Contract) -> dict[str, str]:
    """Return the aggregate expressions over release rows that depend on the contract's limits."""
    time_columns = ("event_time_utc", "ingest_time_utc")
    in_order = contract.in_order(*time_columns)
    late = contract.late(*time_columns)
    return {
        "plausible_rows": f"count_if({contract.in_range('temperature_c')})",
        "chronologically_valid": f"count_if({in_order})",
        "timely_rows": f"count_if({in_order} AND NOT {late})",
        "late_rows": f"count_if({in_order} AND {late})",
        "wrong_flags": f"count_if({in_order} AND NOT is_late <=> {late})",
    }


def with_limit_counts(
    candidates: DataFrame, rows: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Add ``row_count`` and the counts from ``limit_count_exprs`` to each candidate."""
    counts = rows.groupBy("candidate_id").agg(
        *alias_columns(row_count="count(*)", **limit_count_exprs(contract))
    )
    return metrics.join_counts(candidates, ["candidate_id"], counts)


def build_late_rows_report(counts: DataFrame) -> DataFrame:
    """Report the late rows remaining in each candidate, given the counts from ``limit_count_exprs``."""
    return counts.selectExpr(
        "candidate_id",
        "row_count",
        "chronologically_valid",
        "late_rows",
        f"{safe_divide('late_rows', 'chronologically_valid')} AS late_fraction",
        "wrong_flags",
    )


def compute_row_metric_counts(
    rows: DataFrame,
    sensors: DataFrame,
    limits: Mapping[str, str],
    group_by: Sequence[str] = (),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute counts for the six ``metrics.POST_CURATION`` row metrics; ``limits`` comes from ``limit_count_exprs``."""
    normalized = with_columns(
        rows,
        record_id=normalize_identifier("record_id"),
        sensor_id=normalize_identifier("sensor_id"),
    )
    required_columns = (
        "record_id",
        "sensor_id",
        "event_time_utc",
        "ingest_time_utc",
        "temperature_c",
    )
    return (
        with_sites(normalized.drop("site"), sensors, scope)
        .groupBy(*group_by)
        .agg(
            *alias_columns(
                row_count="count(*)",
                complete_rows=f"count_if({' AND '.join(f'{name} IS NOT NULL' for name in required_columns)})",
                distinct_ids="count(DISTINCT record_id)",
                registered_rows="count_if(sensor_known)",
                **limits,
            )
        )
    )


def count_candidates(
    candidates: DataFrame,
    rows: DataFrame,
    sensors: DataFrame,
    qa_reference: DataFrame,
    limits: Mapping[str, str],
    scope: Sequence[str] = (),
    keep: PersistFn = retain,
) -> DataFrame:
    """Compute all counts required by ``metrics.POST_CURATION`` per candidate. Counts are 0 for an empty candidate."""
    return metrics.join_counts(
        candidates.select("candidate_id"),
        ["candidate_id"],
        compute_row_metric_counts(rows, sensors, limits, ["candidate_id"], scope),
        qa.count_matches(candidates, rows, qa_reference, keep),
    )


def gate_on_thresholds(
    candidates: DataFrame,
    rows: DataFrame,
    sensors: DataFrame,
    qa_reference: DataFrame,
    contracts: Mapping[int, Contract],
) -> DataFrame:
    """Evaluate each candidate against each contract's eight thresholds. Rows are aggregated once for all contracts."""
    if not contracts:
        return gate_on_thresholds(
            candidates, rows, sensors, qa_reference, {0: DEFAULT_CONTRACT}
        ).filter("false")
    alias_by_expr: dict[str, str] = {}

    def resolve_count_column(count_name: str, contract: Contract) -> str:
        """Return the count's column name, registering an alias if needed. Contracts with equal limits share columns."""
        agg_expr = limit_count_exprs(contract).get(count_name)
        return (
            alias_by_expr.setdefault(agg_expr, f"count_{len(alias_by_expr)}")
            if agg_expr
            else count_name
        )

    def build_failed_rules_expr(contract: Contract) -> str:
        failure_conditions = {}
        for metric in metrics.POST_CURATION:
            resolved_metric = replace(
                metric,
                numerator=resolve_count_column(metric.numerator, contract),
                denominator=resolve_count_column(metric.denominator, contract),
            )
            failure_conditions[metric.rule.rule_id] = (
                f"NOT ({metrics.meets_threshold_expr(resolved_metric, contract.thresholds)})"
            )
        return all_matching_codes(dict(sorted(failure_conditions.items())))

    result_structs = [
        named_struct(
            contract_id=f"{contract_id}L",
            failed_rules=build_failed_rules_expr(contract),
        )
        for contract_id, contract in contracts.items()
    ]
    limits = {alias: agg_expr for agg_expr, alias in alias_by_expr.items()}
    return (
        count_candidates(candidates, rows, sensors, qa_reference, limits)
        .selectExpr("candidate_id", explode_structs(result_structs))
        .selectExpr(
            "candidate_id",
            "contract_id",
            "IF(failed_rules = '', 'PASS', 'REJECT') AS decision",
            "failed_rules",
        )
    )
