from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.deliveries import write_delivery
from thermogate import DEFAULT_CONTRACT
from thermogate.cli import find_jobs, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert "read_submissions" not in stdout and all(
        name in stdout for name in find_jobs()
    )


@pytest.mark.usefixtures("spark")
def test_job_uses_custom_contract(tiny_dir, tmp_path):
    contract_path = tmp_path / "contract.json"
    contract_path.write_text(
        replace(DEFAULT_CONTRACT, record_id_pattern="nothing").to_json()
    )
    main(
        [
            "intake_population_counts",
            "--data",
            tiny_dir,
            "--contract",
            str(contract_path),
            "--result",
            f"{tmp_path}/result",
        ]
    )
    (counts,) = pq.read_table(tmp_path / "result").to_pylist()
    assert counts["raw_records"] > 0 == counts["key_eligible_records"]


@pytest.mark.usefixtures("spark")
def test_restricted_columns_are_not_printed(tiny_dir, capsys):
    main(["read_csv_source", "--data", tiny_dir])
    stdout = capsys.readouterr().out
    assert "sensor_id" in stdout and "operator_email" not in stdout


@pytest.mark.usefixtures("spark")
def test_downstream_job_reads_files_staged_across_runs(tmp_path):
    for batch in ("batch-1", "batch-2"):
        write_delivery(tmp_path / "in" / batch)
        main(
            [
                "stage_inputs",
                "--files",
                f"{tmp_path}/in",
                "--out",
                f"{tmp_path}/staged",
                "--store-id",
                "test",
            ]
        )
    main(
        [
            "disposition_summary",
            "--data",
            f"{tmp_path}/staged",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    (summary,) = pq.read_table(tmp_path / "result").to_pylist()
    assert list(summary.values())[:4] == [4, 1, 2, 1]
