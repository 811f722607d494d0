"""Pre-curation data quality metrics: population counts, dispositions and their breakdowns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.functions.columns import (
    with_columns,
    alias_columns,
    safe_divide,
    named_struct,
    text,
    explode_structs,
)
from thermogate.operators.curation import (
    OBSERVED_VALUE_COLUMNS,
    group_versions,
    validate_keys,
    validate,
    with_reasons,
)

# Scorecard aggregation levels, mapped to the SQL expression for a winner's scope at that level.
SCORECARD_LEVELS = {
    "ALL": "''",
    "SITE": "site",
    "SENSOR": "sensor_id",
    "DAY": "string(date(ingest_ts))",
    "OBJECT": "source_object",
}


def _sum_or_zero(expression: str) -> str:
    return f"coalesce(sum({expression}), 0L)"


def aggregate_by_id(
    key_validated_rows: DataFrame,
    carry_columns: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Apply ``group_versions`` and add counts that cover both eligible and ineligible envelopes."""
    return group_versions(
        key_validated_rows,
        carry_columns,
        scope,
        envelopes="count(*)",
        parsed_envelopes="count_if(parsed)",
        misnamed_envelopes="count_if(parsed AND NOT well_formed_id)",
        incomplete_envelopes="count_if(parsed AND NOT required_complete)",
    )


def populations(contract: Contract) -> dict[str, str]:
    """Return SQL aggregates that count each population in ``aggregate_by_id`` output, from raw records to winners."""
    late_condition = f"{contract.in_order('event_ts', 'ingest_ts')} AND {contract.late('event_ts', 'ingest_ts')}"
    return {
        "raw_records": _sum_or_zero("envelopes"),
        "parse_failures": _sum_or_zero("envelopes - parsed_envelopes"),
        "parsed_intake_records": _sum_or_zero("parsed_envelopes"),
        "key_rejected_records": _sum_or_zero("parsed_envelopes - versions"),
        "key_eligible_records": _sum_or_zero("versions"),
        "winners_before_validity": "count_if(versions > 0)",
        "duplicate_excess": _sum_or_zero("greatest(versions - 1, 0)"),
        "parsed_intake_required_failures": _sum_or_zero("incomplete_envelopes"),
        "late_winners_before_curation": f"count_if({late_condition})",
    }


def count_populations(
    envelopes: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return a single row with the size of each population. Does not require the sensor registry."""
    return aggregate_by_id(validate_keys(envelopes, contract), ["event_ts"]).agg(
        *alias_columns(**populations(contract))
    )


def validate_id_groups(
    envelopes: DataFrame, sensors: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Apply ``aggregate_by_id`` and validate each winner. All flags are false for an ID without a winner."""
    return validate(
        aggregate_by_id(validate_keys(envelopes, contract), OBSERVED_VALUE_COLUMNS),
        sensors,
        contract,
    )


def count_intake(
    validated_groups: DataFrame,
    contract: Contract = DEFAULT_CONTRACT,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute all counts for ``metrics.PRE_CURATION`` in one pass over the output of ``validate_id_groups``."""
    return validated_groups.groupBy(*group_columns).agg(
        *alias_columns(
            **populations(contract),
            complete_winners="count_if(required_complete)",
            plausible_winners="count_if(value_valid)",
            registered_winners="count_if(sensor_known)",
            ordered_winners="count_if(chronology_valid)",
            timely_winners="count_if(timely)",
            valid_winners="count_if(valid)",
            invalid_winners="count_if(versions > 0 AND NOT valid)",
        )
    )


def summarize_dispositions(counts: DataFrame, raw_record_count: int) -> DataFrame:
    """Compute the retained, quarantined and superseded fractions from the output of ``count_intake``.

    ``raw_record_count`` is computed independently of curation to detect dropped or duplicated rows.
    """
    return with_columns(counts, raw_records=f"{raw_record_count}L").select(
        "raw_records",
        *alias_columns(
            curated_records="valid_winners",
            quarantined_records="parse_failures + key_rejected_records + invalid_winners",
            duplicate_versions="duplicate_excess",
            retained_fraction=safe_divide("curated_records", "raw_records"),
            rejected_fraction=safe_divide("quarantined_records", "raw_records"),
            duplicate_fraction=safe_divide("duplicate_versions", "raw_records"),
            not_in_candidate_fraction=safe_divide(
                "quarantined_records + duplicate_versions", "raw_records"
            ),
            physical_partition_count="curated_records + quarantined_records + duplicate_versions",
            partition_matches_raw="physical_partition_count = raw_records",
        ),
    )


def summarize_rejections(
    envelopes: DataFrame, sensors: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Group quarantined rows in one scan, returning each group's ``records`` count, ``reasons`` and first ``example``.

    Each invalid winner forms its own group. Ineligible envelopes are grouped by their set of reasons.
    """
    key_validated_rows = with_columns(
        validate_keys(envelopes, contract), record_id="IF(eligible, record_id, NULL)"
    )
    physical_key = "struct(source_object, source_row)"
    groups = group_versions(
        key_validated_rows,
        scope=["key_reasons"],
        envelopes="count(*)",
        first_ineligible=f"min(IF(eligible, NULL, {physical_key}))",
    )
    return (
        validate(groups, sensors, contract)
        .filter("NOT valid")
        .selectExpr(
            "key_reasons IS NULL AS eligible",
            "coalesce(key_reasons, all_reasons) AS reasons",
            "IF(eligible, 1L, envelopes) AS records",
            f"coalesce(first_ineligible, {physical_key}) AS example",
        )
    )


def count_quarantine_reasons(rejection_summary: DataFrame) -> DataFrame:
    """Sum the record counts from ``summarize_rejections`` by combination of failed rules."""
    reason_counts = rejection_summary.groupBy("reasons").agg(
        *alias_columns(records="sum(records)")
    )
    # The window input is bounded to one row per combination of the ten rules, regardless of data volume.
    return with_reasons(reason_counts, "reasons").selectExpr(
        "all_reasons",
        "primary_reason",
        "records",
        "sum(records) OVER (PARTITION BY primary_reason) AS primary_records",
        "records / sum(records) OVER () AS share",
    )


def build_scorecard(winners: DataFrame) -> DataFrame:
    """Count the winners' validation flags at every level of ``SCORECARD_LEVELS`` in one pass."""
    flags = (
        "required_complete",
        "value_valid",
        "sensor_known",
        "chronology_valid",
        "timely",
    )
    scopes_expr = explode_structs(
        named_struct(level=text(level), scope=f"coalesce({scope}, '')")
        for level, scope in SCORECARD_LEVELS.items()
    )
    counts = (
        winners.selectExpr(*flags, "valid", "versions", scopes_expr)
        .groupBy("level", "scope")
        .agg(
            *alias_columns(
                winners="count(*)",
                **{flag: f"count_if({flag})" for flag in flags},
                curated="count_if(valid)",
                superseded="sum(versions - 1)",
            )
        )
    )
    return with_columns(counts, timeliness=safe_divide("timely", "chronology_valid"))
