"""Validate candidates against reference measurements without correcting any values.

Results are defined over all pairs of a candidate row and a measurement with the same batch and id,
but counting never materializes those pairs: each row is joined to its id's pre-aggregated measurements.
An id duplicated on both sides, or a batch with many candidates, therefore costs m + n instead of m * n.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from thermogate.contract import QA_TOLERANCE, QA_TOLERANCE_HUNDREDTHS
from thermogate.execution import fits_broadcast, lookup, split_by_bloom_filter
from thermogate.functions.columns import with_columns, alias_columns, union_by_name
from thermogate.functions.values import normalize_identifier
from thermogate.operators.metrics import join_counts
from thermogate.sources.storage import PersistFn, retain, persist_for_size_stats

MATCH_KEY = {"batch_id": "bigint", "record_id": "string"}
OBSERVED = {
    **MATCH_KEY,
    "candidate_id": "bigint",
    "source_row": "bigint",
    "temperature_c": "decimal(8,2)",
}
MEASURED_SCHEMA = {**MATCH_KEY, "reference_c": "decimal(8,2)"}
VALUE_PAIRS_SCHEMA = {
    **MEASURED_SCHEMA,
    "candidate_id": "bigint",
    "temperature_c": "decimal(8,2)",
    "agrees": "boolean",
    "pairs": "bigint",
}

_CANDIDATE_RECORD_KEY = ("candidate_id", "record_id")


def filter_to_staged_batches(
    qa_reference: DataFrame, envelopes: DataFrame
) -> DataFrame:
    """Filter reference measurements to the batches present in ``envelopes``."""
    staged_batches = envelopes.select("batch_id").distinct()
    return lookup(
        qa_reference,
        staged_batches,
        ["batch_id"],
        "left_semi",
        spread_by=MEASURED_SCHEMA,
    )


def select_observed_values(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Select the ``OBSERVED`` columns from the given candidates' rows, with normalized record ids."""
    candidate_batches = candidates.select("candidate_id", "batch_id")
    readings = rows.select("candidate_id", "record_id", "source_row", "temperature_c")
    readings_with_batch = lookup(
        readings,
        candidate_batches,
        ["candidate_id"],
        "inner",
        spread_by=["record_id", "source_row"],
    )
    return with_columns(
        readings_with_batch, record_id=normalize_identifier("record_id")
    ).selectExpr(*OBSERVED)


def select_measured_values(qa_reference: DataFrame) -> DataFrame:
    """Select the ``MEASURED_SCHEMA`` columns from the reference measurements, with normalized record ids."""
    return with_columns(
        qa_reference, record_id=normalize_identifier("record_id")
    ).selectExpr(*MEASURED_SCHEMA)


def summarize_measurements(measurements: DataFrame) -> DataFrame:
    """Aggregate measurements by batch and record id into a total count, non-null count, minimum and maximum."""
    return measurements.groupBy(*MATCH_KEY).agg(
        *alias_columns(
            measurements="count(*)",
            usable="count(reference_c)",
            lowest="min(reference_c)",
            highest="max(reference_c)",
        )
    )


def compare_to_reference(
    observations: DataFrame,
    measurements: DataFrame,
    reference_stats: DataFrame,
    persist: PersistFn = retain,
) -> DataFrame:
    """Compute the pair count, agreeing pair count and maximum difference per candidate and matched record id.

    The min/max range from ``summarize_measurements`` nearly always shows that either all or none of the
    measurements agree with a row. Only inconclusive rows need a second lookup, which enumerates the few
    values within tolerance (all multiples of 0.01).
    """
    matched_rows = persist(
        with_columns(
            lookup(
                observations, reference_stats, MATCH_KEY, "inner", spread_by=OBSERVED
            ),
            widest="greatest(temperature_c - lowest, highest - temperature_c)",
            close=f"(widest <= {QA_TOLERANCE}) IS TRUE",
            unsure=f"NOT close AND greatest(lowest - temperature_c, temperature_c - highest) <= {QA_TOLERANCE}",
        )
    )
    offsets_expr = f"sequence(-{QA_TOLERANCE_HUNDREDTHS}, {QA_TOLERANCE_HUNDREDTHS})"
    tolerance_values_expr = f"explode(transform({offsets_expr}, step -> try_cast(temperature_c + step * 0.01BD AS DECIMAL(8,2))))"
    exploded_rows = matched_rows.filter("unsure").selectExpr(
        *OBSERVED, f"{tolerance_values_expr} AS reference_c"
    )
    value_counts = measurements.groupBy(*MEASURED_SCHEMA).agg(
        *alias_columns(agreeing="count(*)")
    )
    tolerance_matches = lookup(
        exploded_rows, value_counts, MEASURED_SCHEMA, "inner", spread_by=OBSERVED
    ).select(*_CANDIDATE_RECORD_KEY, "agreeing")
    return (
        union_by_name(
            [
                matched_rows.selectExpr(
                    *_CANDIDATE_RECORD_KEY,
                    "measurements",
                    "widest",
                    "IF(close, usable, 0) AS agreeing",
                ),
                tolerance_matches,
            ]
        )
        .groupBy(*_CANDIDATE_RECORD_KEY)
        .agg(
            *alias_columns(
                pairs="sum(measurements)",
                agreeing_pairs="sum(agreeing)",
                all_agree="sum(agreeing) = sum(measurements)",
                any_agree="sum(agreeing) > 0",
                max_difference="double(max(widest))",
            )
        )
    )


def build_value_pairs(observations: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return distinct observed/reference value pairs with a tolerance flag (``agrees``) and a count (``pairs``)."""
    group_columns = [*MATCH_KEY, "candidate_id", "temperature_c"]
    reading_counts = observations.groupBy(*group_columns).agg(
        *alias_columns(readings="count(*)")
    )
    reference_counts = measurements.groupBy(*MEASURED_SCHEMA).agg(
        *alias_columns(measurements="count(*)")
    )
    value_pairs = with_columns(
        lookup(
            reading_counts,
            reference_counts,
            MATCH_KEY,
            "inner",
            spread_by=group_columns,
        ),
        agrees=f"(abs(temperature_c - reference_c) <= {QA_TOLERANCE}) IS TRUE",
        pairs="readings * measurements",
    )
    return value_pairs.select(*VALUE_PAIRS_SCHEMA)


def match_references(
    candidates: DataFrame,
    rows: DataFrame,
    qa_reference: DataFrame,
    persist: PersistFn = retain,
) -> DataFrame:
    """Return the match status, all/any agreement flags and maximum difference per candidate and reference id."""
    measurements = select_measured_values(qa_reference)
    reference_stats = persist_for_size_stats(
        summarize_measurements(measurements), persist
    )
    reference_ids = reference_stats.select(*MATCH_KEY).filter("record_id IS NOT NULL")
    expected_ids = lookup(
        reference_ids,
        candidates.select("batch_id", "candidate_id"),
        ["batch_id"],
        "inner",
        spread_by=["record_id"],
    )
    comparisons = compare_to_reference(
        select_observed_values(candidates, rows), measurements, reference_stats, persist
    )
    return expected_ids.join(
        comparisons, list(_CANDIDATE_RECORD_KEY), "left"
    ).selectExpr(
        *_CANDIDATE_RECORD_KEY,
        "all_agree IS NOT NULL AS matched",
        "all_agree IS TRUE AS all_agree",
        "any_agree IS TRUE AS any_agree",
        "max_difference",
    )


def count_matches(
    candidates: DataFrame,
    rows: DataFrame,
    qa_reference: DataFrame,
    persist: PersistFn = retain,
) -> DataFrame:
    """Per candidate, count its batch's reference rows and ids, the matched ids, and the ids where any or all pairs agree."""
    measurements = select_measured_values(qa_reference)
    reference_stats = persist_for_size_stats(
        summarize_measurements(measurements), persist
    )
    batch_counts = reference_stats.groupBy("batch_id").agg(
        *alias_columns(qa_rows="sum(measurements)", qa_ids="count(record_id)")
    )
    reference_counts = lookup(
        candidates.select("candidate_id", "batch_id"),
        batch_counts,
        ["batch_id"],
        "inner",
        spread_by=["candidate_id"],
    )
    match_counts = (
        compare_to_reference(
            select_observed_values(candidates, rows),
            measurements,
            reference_stats,
            persist,
        )
        .groupBy("candidate_id")
        .agg(
            *alias_columns(
                qa_matched_ids="count(*)",
                qa_agreeing_ids="count_if(any_agree)",
                qa_confirmed_ids="count_if(all_agree)",
            )
        )
    )
    return join_counts(
        reference_counts.drop("batch_id"), ["candidate_id"], match_counts
    )


def count_exact_id_matches(
    curated: DataFrame, qa_reference: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count measurements with an id, those matching a curated id without normalization, and those within tolerance."""
    reference_counts = (
        qa_reference.filter("record_id != ''")
        .groupBy(*by, "record_id", "reference_c")
        .count()
    )
    conditions = {
        "measured": "true",
        "matched": "source_row IS NOT NULL",
        "agreeing": f"abs(reference_c - temperature_c) <= {QA_TOLERANCE}",
    }
    totals = {
        name: f"coalesce(sum(IF({condition}, count, 0)), 0L)"
        for name, condition in conditions.items()
    }
    if not fits_broadcast(curated):
        curated, _ = split_by_bloom_filter(curated, qa_reference, [*by, "record_id"])
    return (
        reference_counts.join(curated, [*by, "record_id"], "left")
        .groupBy(*by)
        .agg(*alias_columns(**totals))
    )


def explain_failures(validated_ids: DataFrame, qa_reference: DataFrame) -> DataFrame:
    """Report the cause of each uncovered or disagreeing reference id, with the source row kept by deduplication.

    ``validated_ids`` is the output of ``intake_quality.validate_id_groups``. Both sides have one row
    per id and are already partitioned by it, so the join needs no shuffle.
    """
    reference_stats = (
        with_columns(qa_reference, record_id=normalize_identifier("record_id"))
        .filter("record_id IS NOT NULL")
        .groupBy("record_id")
        .agg(
            *alias_columns(
                lowest="min(reference_c)",
                highest="max(reference_c)",
                complete="bool_and(reference_c IS NOT NULL)",
            )
        )
    )
    cause_expr = f"""
        CASE WHEN versions IS NULL THEN 'NOT_RECEIVED'
             WHEN versions = 0 THEN 'INELIGIBLE'
             WHEN NOT valid THEN 'QUARANTINED'
             WHEN NOT complete OR greatest(highest - temperature_c, temperature_c - lowest) > {QA_TOLERANCE}
             THEN 'DISAGREES' END"""
    classified_ids = with_columns(
        reference_stats.join(validated_ids, "record_id", "left"), cause=cause_expr
    )
    return classified_ids.filter("cause IS NOT NULL").selectExpr(
        "record_id",
        "cause",
        "IF(cause = 'QUARANTINED', primary_reason, NULL) AS primary_reason",
        "source_object",
        "source_row",
        "temperature_c",
    )
