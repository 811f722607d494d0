"""Model expected temperature as a per-sensor intercept plus a per-site daily cycle.

Sensors at a site share a daily pattern but have different intercepts, so the cycle, a single sinusoid,
is fitted by within-sensor least squares pooled per site. This gives a full curve even to sensors with
few rows. Unseen sensors fall back to their site's intercept, and unseen sites to the global curve.
All sums use decimals, so the model is independent of partitioning.
"""

from pyspark.sql import DataFrame

from thermogate.execution import lookup
from thermogate.functions.columns import (
    with_columns,
    double,
    alias_columns,
    named_struct,
    union_by_name,
)
from thermogate.sources.storage import PersistFn, recompute

_PHASE = "(hour(event_ts) * 60 + minute(event_ts)) * pi() / 720"
# Added to the diagonal to keep sparse sites solvable; equivalent to two pseudo-observations with no cycle.
_RIDGE_PENALTY = 1
_CROSS_PRODUCT_COLUMNS = ("ss", "sc", "cc", "sy", "cy")
_PARAMETER_COLUMNS = ("level_c", "sine_c", "cosine_c", "mean_c")


def _with_coefficients(sums: DataFrame) -> DataFrame:
    return with_columns(
        sums, level_c="(y - sine_c * s - cosine_c * c) / n", mean_c="double(y) / n"
    )


def fit(observations: DataFrame, persist: PersistFn = recompute) -> DataFrame:
    """Fit the model, returning one row of parameters per sensor, per site and overall, identified by ``scope``.

    ``s`` and ``c`` are the sine and cosine of the time of day and ``y`` is the temperature. After aggregation,
    these columns hold sums, and two-letter columns hold sums of cross products centered on the sensor's means.
    """
    terms = observations.selectExpr(
        "coalesce(site, '') AS site",
        "sensor_id",
        f"CAST(sin({_PHASE}) AS DECIMAL(4,3)) AS s",
        f"CAST(cos({_PHASE}) AS DECIMAL(4,3)) AS c",
        "temperature_c AS y",
    )
    centered_products = {
        a
        + b: f"CAST(double(sum({a} * {b})) - double(sum({a})) * sum({b}) / count(*) AS DECIMAL(28,6))"
        for a, b in _CROSS_PRODUCT_COLUMNS
    }
    sensor_sums = persist(
        terms.groupBy("site", "sensor_id").agg(
            *alias_columns(
                n="count(*)",
                **{term: f"sum({term})" for term in "scy"},
                **centered_products,
            )
        )
    )
    pooled_sums = sensor_sums.rollup("site").agg(
        *alias_columns(
            **{
                term: f"double(sum({term}))"
                for term in (*"nscy", *_CROSS_PRODUCT_COLUMNS)
            }
        )
    )
    cycles = with_columns(
        pooled_sums,
        determinant=f"(ss + {_RIDGE_PENALTY}) * (cc + {_RIDGE_PENALTY}) - sc * sc",
        sine_c=f"(sy * (cc + {_RIDGE_PENALTY}) - cy * sc) / determinant",
        cosine_c=f"(cy * (ss + {_RIDGE_PENALTY}) - sy * sc) / determinant",
    )
    sensor_cycles = lookup(
        sensor_sums,
        cycles.select("site", "sine_c", "cosine_c"),
        ["site"],
        "inner",
        spread_by=["sensor_id"],
    )
    return union_by_name(
        [
            _with_coefficients(sensor_cycles).selectExpr(
                "'sensor' AS scope", "sensor_id AS name", *_PARAMETER_COLUMNS
            ),
            _with_coefficients(cycles).selectExpr(
                "IF(site IS NULL, 'all', 'site') AS scope",
                "site AS name",
                *_PARAMETER_COLUMNS,
            ),
        ]
    )


def score(
    observations: DataFrame, model: DataFrame, untrained_c: float = 0.0
) -> DataFrame:
    """Return each observation's ``expected_c``, its absolute error, and the error of a sensor-mean baseline.

    ``untrained_c`` is the default prediction if the model was fitted on empty input.
    """
    global_params = model.filter("scope = 'all'").first() or dict(
        zip(_PARAMETER_COLUMNS, (untrained_c, 0.0, 0.0, untrained_c))
    )
    fallback = named_struct(
        **{name: double(global_params[name]) for name in _PARAMETER_COLUMNS}
    )
    enriched = with_columns(observations, site="coalesce(site, '')")
    for scope, join_key in (("sensor", "sensor_id"), ("site", "site")):
        curves = model.filter(f"scope = '{scope}'").selectExpr(
            f"name AS {join_key}",
            f"struct({', '.join(_PARAMETER_COLUMNS)}) AS of_{scope}",
        )
        enriched = lookup(
            enriched, curves, [join_key], "left", spread_by=["record_id"], salts=32
        )
    return with_columns(
        enriched, curve=f"coalesce(of_sensor, of_site, {fallback})"
    ).selectExpr(
        "record_id",
        "sensor_id",
        "temperature_c",
        f"curve.level_c + curve.sine_c * sin({_PHASE}) + curve.cosine_c * cos({_PHASE}) AS expected_c",
        "abs(temperature_c - expected_c) AS anomaly_score",
        f"abs(temperature_c - coalesce(of_sensor.mean_c, {double(global_params['mean_c'])})) AS baseline_error",
    )


def evaluate(scores: DataFrame) -> dict:
    """Return the mean and approximate median absolute errors of the model and the baseline."""
    metrics = scores.agg(
        *alias_columns(
            scored_rows="count(*)",
            median_error="percentile_approx(anomaly_score, 0.5)",
            baseline_median_error="percentile_approx(baseline_error, 0.5)",
            mean_error="avg(anomaly_score)",
            baseline_mean_error="avg(baseline_error)",
        )
    )
    return metrics.first().asDict()
