"""Cluster sensors with similar fault patterns, which may share a root cause."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogate.functions.columns import (
    with_columns,
    double,
    alias_columns,
    named_struct,
    text,
)
from thermogate.sources.storage import PersistFn

# Maps each fault type to the SQL predicate that detects it in a deduplicated record.
FAULT_CONDITIONS = {
    "blank_fields": "NOT required_complete",
    "bad_reading": "NOT finite_numeric",
    "bad_unit": "NOT unit_supported",
    "out_of_range": "finite_numeric AND unit_supported AND NOT value_valid",
    "bad_clock": "NOT chronology_valid",
    "unregistered": "NOT sensor_known",
    "late": "is_late",
    "redelivered": "versions > 1",
}
# Pseudo-count that smooths each sensor towards the fleet average, so one bad row out of three isn't treated as a pattern.
_PRIOR_ROWS = 20
# A cluster is labeled with a fault only if its rate exceeds the fleet rate by at least this much.
_EXCESS_RATE_THRESHOLD = 0.01
_SENSORS_PER_TASK = 100_000
_SEED = 7


def count_sensor_faults(records: DataFrame) -> DataFrame:
    """Count deduplicated records per sensor, registered or not, in total and for each of the ``FAULT_CONDITIONS``."""
    count_exprs = {
        fault: f"count_if({condition})" for fault, condition in FAULT_CONDITIONS.items()
    }
    return (
        records.filter("sensor_id IS NOT NULL")
        .groupBy("sensor_id", "site")
        .agg(*alias_columns(winners="count(*)", **count_exprs))
    )


def cluster_sensors(
    records: DataFrame, persist: PersistFn, clusters: int = 5
) -> DataFrame:
    """Return each sensor's fault rates along with its cluster's id, size and main fault.

    K-means runs on the square roots of the smoothed rates, which stabilizes the variance across rare
    and common faults. Clusters are numbered from 1 in descending order of total fault rate.
    """
    counts = persist(count_sensor_faults(records))
    totals = counts.agg(
        *alias_columns(
            sensors="count(*)",
            **{fault: f"sum({fault}) / sum(winners)" for fault in FAULT_CONDITIONS},
        )
    ).first()
    fleet_rates = {fault: double(totals[fault]) for fault in FAULT_CONDITIONS}
    feature_exprs = [
        f"sqrt(({fault} + {_PRIOR_ROWS} * {fleet_rates[fault]}) / (winners + {_PRIOR_ROWS}))"
        for fault in FAULT_CONDITIONS
    ]
    profiles = with_columns(
        counts, features=array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )
    if min(clusters, totals.sensors) < 2:
        assignments = with_columns(profiles, prediction="0")
    else:
        # Seeded initialization depends on partitioning and row order, so partition and sort by id for reproducibility.
        num_partitions = math.ceil(totals.sensors / _SENSORS_PER_TASK)
        training_df = profiles.repartition(
            num_partitions, "sensor_id"
        ).sortWithinPartitions("sensor_id")
        assignments = (
            KMeans(k=min(clusters, totals.sensors), seed=_SEED, tol=1e-3)
            .fit(training_df)
            .transform(profiles)
        )

    excess_structs = ", ".join(
        named_struct(
            excess=f"sum({fault}) / sum(winners) - {fleet_rates[fault]}",
            fault=text(fault),
        )
        for fault in FAULT_CONDITIONS
    )
    cluster_stats = assignments.groupBy("prediction").agg(
        *alias_columns(
            cluster_sensors="count(*)",
            trouble=f"sum({' + '.join(FAULT_CONDITIONS)}) / sum(winners)",
            mark=f"greatest({excess_structs})",
        )
    )
    # One row per cluster, so both the window and the broadcast are bounded by ``clusters``.
    cluster_labels = cluster_stats.selectExpr(
        "prediction",
        "row_number() OVER (ORDER BY trouble DESC, prediction) AS cluster_id",
        "cluster_sensors",
        f"IF(mark.excess >= {_EXCESS_RATE_THRESHOLD}, mark.fault, 'none') AS main_fault",
    )
    return assignments.join(F.broadcast(cluster_labels), "prediction").selectExpr(
        "sensor_id",
        "site",
        "cluster_id",
        "cluster_sensors",
        "main_fault",
        "winners",
        *(f"{fault} / winners AS {fault}_rate" for fault in FAULT_CONDITIONS),
    )
