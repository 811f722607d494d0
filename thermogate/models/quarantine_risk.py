"""Predict a deduplicated record's quarantine probability from its sensor, registry status and source format.

The model uses hierarchical shrinkage: the observed rate for a sensor and format is shrunk towards
the sensor's rate, the sensor's towards that of its registry status, and that towards the global
rate. Small samples therefore stay close to the prior, and unseen values still get an estimate.
"""

from pyspark.sql import DataFrame

from thermogate.execution import lookup
from thermogate.functions.columns import (
    with_columns,
    double,
    alias_columns,
    named_struct,
    text,
    explode_structs,
)
from thermogate.operators.staging import SOURCE_FORMAT_EXPR

# Weight given to the parent level's rate at each level, as a pseudo-count of rows.
_PRIOR_ROWS = {"status": 1, "sensor": 20, "format": 400}
_FORMATS = ("CSV", "JSONL")
# Scores are rounded to this many decimal places for the ROC curve, which bounds the number of rows to sort.
_ROC_DECIMAL_PLACES = 4


def _build_features(records: DataFrame) -> DataFrame:
    """Select features and label. Normalized ids are never empty, so "" is a safe sentinel for a missing sensor."""
    return records.selectExpr(
        "record_id",
        "coalesce(sensor_id, '') AS sensor_id",
        "sensor_known",
        f"{SOURCE_FORMAT_EXPR} AS source_format",
        "NOT valid AS quarantined",
    )


def _smoothed_rate_expr(
    invalid_count: str, total_count: str, prior: str, level: str
) -> str:
    weight = _PRIOR_ROWS[level]
    return f"(coalesce({invalid_count}, 0) + {weight} * {prior}) / (coalesce({total_count}, 0) + {weight})"


def fit(records: DataFrame) -> DataFrame:
    """Fit the model, returning counts per sensor and, in rows with a null ``sensor_id``, per registry status."""
    count_exprs = {"winners": "count(*)", "invalid": "count_if(quarantined)"}
    for name in _FORMATS:
        count_exprs[f"winners_{name}"] = f"count_if(source_format = '{name}')"
        count_exprs[f"invalid_{name}"] = (
            f"count_if(source_format = '{name}' AND quarantined)"
        )
    grouped = _build_features(records).groupingSets(
        [["sensor_id"], ["sensor_known"]], "sensor_id", "sensor_known"
    )
    return grouped.agg(*alias_columns(**count_exprs))


def score(records: DataFrame, model: DataFrame) -> DataFrame:
    """Return each record's predicted ``risk``, actual label and ``baseline`` (its sensor's unsmoothed rate)."""
    status_rows = model.filter("sensor_id IS NULL").collect()
    training_count = sum(row.winners for row in status_rows)
    global_rate = double(
        sum(row.invalid for row in status_rows) / training_count
        if training_count
        else 0.5
    )
    status_rates = dict.fromkeys((True, False), global_rate) | {
        row.sensor_known: _smoothed_rate_expr(
            str(row.invalid), str(row.winners), global_rate, "status"
        )
        for row in status_rows
    }

    def count_by_format_expr(prefix: str) -> str:
        return (
            "CASE source_format "
            + " ".join(f"WHEN '{name}' THEN {prefix}_{name}" for name in _FORMATS)
            + " END"
        )

    sensor_counts = model.filter("sensor_id IS NOT NULL").drop("sensor_known")
    scored = with_columns(
        lookup(
            _build_features(records),
            sensor_counts,
            ["sensor_id"],
            "left",
            spread_by=["record_id"],
            salts=32,
        ),
        status_risk=f"IF(sensor_known, {status_rates[True]}, {status_rates[False]})",
        sensor_risk=_smoothed_rate_expr("invalid", "winners", "status_risk", "sensor"),
        risk=_smoothed_rate_expr(
            count_by_format_expr("invalid"),
            count_by_format_expr("winners"),
            "sensor_risk",
            "format",
        ),
        baseline=f"coalesce(invalid / winners, {global_rate})",
    )
    return scored.select("record_id", "quarantined", "risk", "baseline")


def evaluate(scores: DataFrame) -> dict:
    """Compute ROC AUC for the model and the baseline. Each is None unless both classes are present.

    Scores that are equal after rounding are ties and get half credit. The result includes an upper
    bound on how far each AUC can differ from that of the unrounded scores.
    """
    score_cols = {"auc": "risk", "baseline_auc": "baseline"}
    score_bins = (
        scores.selectExpr(
            "quarantined",
            explode_structs(
                named_struct(
                    name=text(name), level=f"round({column}, {_ROC_DECIMAL_PLACES})"
                )
                for name, column in score_cols.items()
            ),
        )
        .groupBy("name", "level")
        .agg(
            *alias_columns(
                bad="double(count_if(quarantined))",
                good="double(count_if(NOT quarantined))",
            )
        )
    )
    pair_counts = (
        with_columns(
            score_bins,
            outranked="sum(good) OVER (PARTITION BY name ORDER BY level) - good / 2",
        )
        .groupBy("name")
        .agg(
            *alias_columns(
                pairs="sum(bad) * sum(good)",
                won="sum(bad * outranked)",
                tied="sum(bad * good)",
            )
        )
        .filter("pairs > 0")
        .collect()
    )
    approximation = {
        "score_places": _ROC_DECIMAL_PLACES,
        "max_error": {row.name: row.tied / row.pairs / 2 for row in pair_counts},
    }
    return (
        dict.fromkeys(score_cols)
        | {row.name: row.won / row.pairs for row in pair_counts}
        | {"approximation": approximation}
    )
