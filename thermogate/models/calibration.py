"""Estimate each sensor's gain and bias against the reference measurements."""

from pyspark.sql import DataFrame

from thermogate.functions.columns import with_columns, alias_columns
from thermogate.functions.values import normalize_identifier

MIN_PAIRS = 3


def fit_calibration(observations: DataFrame, qa_reference: DataFrame) -> DataFrame:
    """Fit a least-squares regression of curated temperature on reference value for each sensor with enough pairs.

    Reference measurements are pre-aggregated by id, so the join is one-to-one even with duplicate
    ids. Sums are exact decimals in hundredths of a degree, so the result is independent of partitioning.
    """
    reference_sums = (
        with_columns(
            qa_reference,
            record_id=normalize_identifier("record_id"),
            x="CAST(reference_c * 100 AS DECIMAL(8,0))",
        )
        .filter("x IS NOT NULL")
        .groupBy("record_id")
        .agg(*alias_columns(n="count(*)", x="sum(x)", xx="sum(x * x)"))
    )
    pairs = with_columns(
        observations, y="CAST(temperature_c * 100 AS DECIMAL(8,0))"
    ).join(reference_sums, "record_id")
    sensor_sums = pairs.groupBy("sensor_id").agg(
        *alias_columns(
            pairs="sum(n)", x="sum(x)", xx="sum(xx)", y="sum(n * y)", xy="sum(x * y)"
        )
    )
    return sensor_sums.filter(
        f"pairs >= {MIN_PAIRS} AND pairs * xx > x * x"
    ).selectExpr(
        "sensor_id",
        "pairs",
        "double(pairs * xy - x * y) / double(pairs * xx - x * x) AS gain",
        "double(x) / pairs / 100 AS mean_reference_c",
        "double(y - x) / pairs / 100 AS bias_c",
    )
