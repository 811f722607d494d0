"""Data quality metrics. Each is a ratio over a named cohort, never a composite score."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from thermogate.contract import Thresholds
from thermogate.functions.columns import (
    with_columns,
    double,
    first_matching_code,
    safe_divide,
    named_struct,
    text,
    explode_structs,
)

RESULT_COLUMNS = (
    "rule_id",
    "numerator",
    "denominator",
    "value",
    "threshold",
    "severity",
    "status",
)


@dataclass(frozen=True)
class Rule:
    """A data quality rule. ``threshold`` names a ``Thresholds`` field; rules without one are informational."""

    rule_id: str
    name: str
    threshold: str | None

    def limit(self, thresholds: Thresholds) -> float | None:
        """Return the minimum passing value, or None if the rule has no threshold."""
        return getattr(thresholds, self.threshold) if self.threshold else None


@dataclass(frozen=True)
class Metric:
    """A rule applied to one cohort. ``numerator`` and ``denominator`` name columns in a counts table."""

    rule: Rule
    cohort: str
    numerator: str
    denominator: str


COMPLETENESS = Rule(
    "Q_REQUIRED_COMPLETENESS", "Required fields present", "required_completeness"
)
UNIQUENESS = Rule(
    "Q_BUSINESS_KEY_UNIQUENESS", "Record ids unique", "business_key_uniqueness"
)
VALIDITY = Rule(
    "Q_VALUE_VALIDITY", "Temperature usable and within range", "value_validity"
)
REFERENTIAL_CONSISTENCY = Rule(
    "Q_REFERENTIAL_CONSISTENCY", "Sensor registered", "sensor_consistency"
)
TEMPORAL_CONSISTENCY = Rule(
    "Q_TEMPORAL_CONSISTENCY", "Event, arrival and cutoff in order", "chronology"
)
TIMELINESS = Rule("Q_TIMELINESS", "Arrived on time", "timeliness")
COVERAGE = Rule("Q_REFERENCE_COVERAGE", "Reference measurements covered", "qa_coverage")
AGREEMENT = Rule(
    "Q_REFERENCE_AGREEMENT", "Reference measurements confirmed", "qa_agreement"
)
INTAKE_REQUIRED_FAILURES = Rule(
    "Q_INTAKE_REQUIRED_FAILURES", "Required fields blank at intake", None
)

PRE_CURATION = (
    Metric(
        COMPLETENESS,
        "Winners, valid or not",
        "complete_winners",
        "winners_before_validity",
    ),
    Metric(
        UNIQUENESS,
        "Key-eligible envelopes",
        "winners_before_validity",
        "key_eligible_records",
    ),
    Metric(
        VALIDITY,
        "Winners, valid or not",
        "plausible_winners",
        "winners_before_validity",
    ),
    Metric(
        REFERENTIAL_CONSISTENCY,
        "Winners, valid or not",
        "registered_winners",
        "winners_before_validity",
    ),
    Metric(
        TEMPORAL_CONSISTENCY,
        "Winners, valid or not",
        "ordered_winners",
        "winners_before_validity",
    ),
    Metric(
        TIMELINESS,
        "Winners whose times are in order",
        "timely_winners",
        "ordered_winners",
    ),
    Metric(
        INTAKE_REQUIRED_FAILURES,
        "Parsed envelopes",
        "parsed_intake_required_failures",
        "parsed_intake_records",
    ),
)
POST_CURATION = (
    Metric(COMPLETENESS, "Candidate rows", "complete_rows", "row_count"),
    Metric(UNIQUENESS, "Candidate rows", "distinct_ids", "row_count"),
    Metric(VALIDITY, "Candidate rows", "plausible_rows", "row_count"),
    Metric(REFERENTIAL_CONSISTENCY, "Candidate rows", "registered_rows", "row_count"),
    Metric(
        TEMPORAL_CONSISTENCY, "Candidate rows", "chronologically_valid", "row_count"
    ),
    Metric(
        TIMELINESS,
        "Candidate rows whose times are in order",
        "timely_rows",
        "chronologically_valid",
    ),
    Metric(COVERAGE, "Ids with a reference measurement", "qa_matched_ids", "qa_ids"),
    Metric(
        AGREEMENT,
        "Measured ids found in the candidate",
        "qa_confirmed_ids",
        "qa_matched_ids",
    ),
)


def _checked_ratio(numerator: str, denominator: str) -> str:
    error_message = text(
        f"{numerator} over {denominator}: counts must satisfy 0 <= numerator <= denominator"
    )
    is_valid = f"{numerator} >= 0 AND {numerator} <= {denominator}"
    return f"IF({is_valid}, {safe_divide(numerator, denominator)}, raise_error({error_message}))"


def meets_threshold_expr(metric: Metric, thresholds: Thresholds) -> str:
    """Build a SQL predicate for whether the metric meets its threshold. An empty cohort does not pass."""
    return f"({safe_divide(metric.numerator, metric.denominator)} >= {double(metric.rule.limit(thresholds))}) IS TRUE"


def evaluate(
    counts: DataFrame,
    metrics: Sequence[Metric],
    thresholds: Thresholds,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``counts`` row and metric, with its value and status. Invalid counts raise an error."""
    metrics_expr = explode_structs(
        named_struct(
            rule_id=text(metric.rule.rule_id),
            metric_name=text(metric.rule.name),
            cohort=text(metric.cohort),
            numerator=metric.numerator,
            denominator=metric.denominator,
            value=_checked_ratio(metric.numerator, metric.denominator),
            threshold=double(metric.rule.limit(thresholds)),
            severity=text("BLOCK" if metric.rule.threshold else "INFO"),
            measure=text(metric.numerator),
        )
        for metric in metrics
    )
    status_conditions = {
        "NOT_EVALUATED": "value IS NULL",
        "OBSERVED": "threshold IS NULL",
        "PASS": "value >= threshold",
    }
    return counts.selectExpr(*by, metrics_expr).selectExpr(
        "* EXCEPT (measure)",
        f"{first_matching_code(status_conditions, 'FAIL')} AS status",
        "measure",
    )


def side_by_side(counts: DataFrame) -> DataFrame:
    """Compare the rules measured both before and after curation, given one row containing both sets of counts."""
    post_curation_by_rule = {metric.rule: metric for metric in POST_CURATION}

    def build_metric_fields(prefix: str, metric: Metric) -> dict[str, str]:
        return {
            f"{prefix}_cohort": text(metric.cohort),
            f"{prefix}_numerator": metric.numerator,
            f"{prefix}_denominator": metric.denominator,
            f"{prefix}_value": _checked_ratio(metric.numerator, metric.denominator),
        }

    comparable_metrics = [
        metric for metric in PRE_CURATION if metric.rule in post_curation_by_rule
    ]
    return counts.selectExpr(
        explode_structs(
            named_struct(
                rule_id=text(metric.rule.rule_id),
                position=str(position),
                metric_name=text(metric.rule.name),
                **build_metric_fields("before", metric),
                **build_metric_fields("after", post_curation_by_rule[metric.rule]),
            )
            for position, metric in enumerate(comparable_metrics, start=1)
        )
    )


def join_counts(keys: DataFrame, by: Sequence[str], *counts: DataFrame) -> DataFrame:
    """Left-join each counts table to ``keys``, filling missing counts with 0."""
    joined = keys
    for table in counts:
        joined = joined.join(table, list(by), "left")
    count_columns = [
        name for table in counts for name in table.columns if name not in by
    ]
    return with_columns(
        joined, **{name: f"coalesce({name}, 0L)" for name in count_columns}
    )
