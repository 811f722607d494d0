"""Summaries for analytics and monitoring. Estimates use fixed-size sketches and never gate a release."""

import math

from pyspark.sql import DataFrame

from thermogate.execution import top_n_per_group
from thermogate.functions.columns import (
    with_columns,
    alias_columns,
    named_struct,
    union_by_name,
    text,
    explode_structs,
)
from thermogate.functions.values import is_blank, normalize_identifier
from thermogate.operators.curation import cast_envelopes, with_sites
from thermogate.operators.staging import SOURCE_FORMAT_EXPR
from thermogate.schemas import SOURCE_FIELDS
from thermogate.sources.storage import PersistFn, retain

# 2^14 HyperLogLog registers give a standard error of 0.8% using at most 16 KB.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# Enough counters to keep the frequency error below 0.1% of the total count.
_MAX_TRACKED_VALUES = 4000


def _fill_missing_site(observations: DataFrame) -> DataFrame:
    return with_columns(observations, site="coalesce(site, '')")


def aggregate_daily_temperatures(observations: DataFrame) -> DataFrame:
    """Aggregate temperatures by site and event date. Late-arriving rows count toward their event date."""
    return (
        _fill_missing_site(observations)
        .groupBy("site", *alias_columns(event_date="date(event_ts)"))
        .agg(
            *alias_columns(
                observations="count(*)",
                sensors="count(DISTINCT sensor_id)",
                late_observations="count_if(is_late)",
                min_c="min(temperature_c)",
                max_c="max(temperature_c)",
                mean_c="double(sum(temperature_c)) / count(*)",
            )
        )
    )


def compute_lag_quantiles(observations: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 and the exact maximum of arrival lag per site."""
    site_stats = (
        _fill_missing_site(observations)
        .groupBy("site")
        .agg(
            *alias_columns(
                observations="count(*)",
                quantiles=f"percentile_approx(lag_seconds, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY})",
                max_lag_seconds="max(lag_seconds)",
            )
        )
    )
    percentile_exprs = (
        f"quantiles[{index}] AS p{percentile}_seconds"
        for index, percentile in enumerate((50, 95, 99))
    )
    return site_stats.selectExpr(
        "site", "observations", *percentile_exprs, "max_lag_seconds"
    )


def draw_sample(
    observations: DataFrame,
    qa_reference: DataFrame,
    per_site: int = 100,
    persist: PersistFn = retain,
) -> DataFrame:
    """Sample records that are not yet in ``qa_reference``, stratified by site.

    Selects the record IDs with the smallest SHA-256 hashes, so the sample is pseudorandom but reproducible.
    """
    measured_ids = qa_reference.select(
        *alias_columns(record_id=normalize_identifier("record_id"))
    ).distinct()
    population = _fill_missing_site(observations).join(
        measured_ids, "record_id", "left_anti"
    )
    population = persist(population.select("record_id", "site", "sensor_id"))
    sample = top_n_per_group(
        with_columns(population, ticket="unhex(sha2(record_id, 256))"),
        "site",
        ["ticket"],
        per_site,
    )
    return sample.join(
        population.groupBy("site").agg(*alias_columns(site_population="count(*)")),
        "site",
    ).selectExpr(
        "record_id", "site", "sensor_id", "place AS sample_number", "site_population"
    )


def build_daily_key_sketches(screened_envelopes: DataFrame) -> DataFrame:
    """Count eligible envelopes and build a mergeable HyperLogLog sketch of their record IDs per ingest date."""
    daily_sketches = screened_envelopes.groupBy(
        *alias_columns(day="date(ingest_ts)")
    ).agg(
        *alias_columns(
            eligible_records="count_if(eligible)",
            ids=f"hll_sketch_agg(IF(eligible, record_id, NULL), {_HLL_BITS})",
        )
    )
    return daily_sketches.filter("eligible_records > 0")


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IDs per day and overall (period ALL) from the output of ``build_daily_key_sketches``.

    Multiple sketches for the same day are merged.
    """
    agg_exprs = alias_columns(
        eligible_records="coalesce(sum(eligible_records), 0L)",
        distinct_ids="hll_sketch_estimate(hll_union_agg(ids))",
    )
    daily_estimates = sketches.groupBy(*alias_columns(period="string(day)")).agg(
        *agg_exprs
    )
    return union_by_name(
        [daily_estimates, sketches.select(*alias_columns(period="'ALL'"), *agg_exprs)]
    )


def find_frequent_invalid_values(
    envelopes: DataFrame, sensors: DataFrame, min_share: float = 0.045
) -> DataFrame:
    """Find the values estimated to account for at least ``min_share`` of each field's invalid values."""
    invalid_conditions = {
        "reading": f"value_num IS NULL AND NOT {is_blank('reading')}",
        "unit": "NOT unit_supported",
        "sensor_id": "NOT sensor_known",
        "event_time": f"event_ts IS NULL AND NOT {is_blank('event_time')}",
        "ingest_time": f"ingest_ts IS NULL AND NOT {is_blank('ingest_time')}",
    }
    field_values = with_sites(
        cast_envelopes(envelopes).filter("parsed"), sensors
    ).selectExpr(
        explode_structs(
            named_struct(
                field_name=text(field), bad_value=f"IF({condition}, {field}, NULL)"
            )
            for field, condition in invalid_conditions.items()
        )
    )
    # Upper bound on the number of values that can each reach min_share.
    top_k = math.ceil(1 / min_share)
    field_stats = (
        field_values.filter("bad_value IS NOT NULL")
        .groupBy("field_name")
        .agg(
            *alias_columns(
                field_total="count(*)",
                top=f"approx_top_k(bad_value, {top_k}, {max(top_k, _MAX_TRACKED_VALUES)})",
            )
        )
    )
    return field_stats.selectExpr(
        "field_name", "inline(top) AS (bad_value, occurrences)", "field_total"
    ).filter(f"occurrences >= {min_share} * field_total")


def profile_fields(envelopes: DataFrame) -> DataFrame:
    """Compute the blank count, maximum length and approximate distinct count of each raw field per source format.

    The output contains no raw field values.
    """
    field_values = envelopes.selectExpr(
        f"{SOURCE_FORMAT_EXPR} AS source_format",
        *(
            f"IF({is_blank(field)}, NULL, {field}) AS {field}"
            for field in SOURCE_FIELDS
        ),
    )
    profile_exprs = {
        field: named_struct(
            field_name=text(field),
            records="count(*)",
            blank_values=f"count_if({field} IS NULL)",
            max_length=f"max(length({field}))",
            distinct_values=f"hll_sketch_estimate(hll_sketch_agg({field}, {_HLL_BITS}))",
        )
        for field in SOURCE_FIELDS
    }
    return (
        field_values.groupBy("source_format")
        .agg(*alias_columns(**profile_exprs))
        .selectExpr("source_format", explode_structs(profile_exprs))
    )
