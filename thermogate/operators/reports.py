"""Write the reports of a metrics run, along with a run record that links them to its inputs."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogate.contract import Contract
from thermogate.execution import concurrently
from thermogate.functions.columns import with_columns
from thermogate.functions.times import iso_utc, utc_now
from thermogate.operators.digests import code_sha256, part_files, summarize_files
from thermogate.sources.formats import write_csv, write_json
from thermogate.sources.storage import write_document


def label(
    metrics: DataFrame, dataset_id: str, contract: Contract, run_id: str
) -> DataFrame:
    """Add dataset ID, dataset version and run ID columns to the metrics."""
    return with_columns(
        metrics,
        dataset_id=F.lit(dataset_id),
        dataset_version=F.lit(contract.schema_version),
        run_id=F.lit(run_id),
    )


def write_reports(
    output_dir: str,
    reports: Mapping[str, DataFrame],
    run_id: str,
    started_at: datetime,
    contract: Contract,
    inputs: dict,
) -> dict[str, DataFrame]:
    """Write each report as CSV or JSON by file extension, then write their digests to ``run_record.json``.

    Returns the written reports, keyed by file name.
    """
    spark = next(iter(reports.values())).sparkSession
    paths = {name: f"{output_dir}/{name}" for name in reports}
    write_tasks = (
        partial(write_csv if name.endswith(".csv") else write_json, df, paths[name])
        for name, df in reports.items()
    )
    written_reports = dict(zip(reports, concurrently(spark, *write_tasks)))
    file_stats = summarize_files(
        with_columns(
            part_files(spark, *paths.values()), name="split_part(path, '/', -2)"
        ),
        ["name"],
    )
    run_record = {
        "run_id": run_id,
        "started_at": iso_utc(started_at),
        "completed_at": iso_utc(utc_now()),
        "contract_sha256": contract.sha256,
        "code_sha256": code_sha256(),
        "inputs": inputs,
        "outputs": {
            row.name: {"bytes": row.bytes, "sha256": row.sha256}
            for row in file_stats.collect()
        },
    }
    write_document(spark, f"{output_dir}/run_record.json", run_record)
    return written_reports
