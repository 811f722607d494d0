"""Command-line interface: ``python -m thermogate JOB (--data FOLDER | --files FOLDER) [--out FOLDER] ...``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from thermogate import plans, streaming
from thermogate.operators.contracts import load_contract
from thermogate.schemas import RESTRICTED_COLUMNS
from thermogate.session import get_session
from thermogate.sources.commits import resolve_data_dir
from thermogate.sources.deliveries import import_deliveries
from thermogate.sources.formats import write_table
from thermogate.sources.storage import new_scratch_path

Job = Callable[..., DataFrame]

# CLI argument converters for additional job parameters, keyed by type annotation.
_CONVERTERS = {str: str, str | None: str, int: int, datetime: datetime.fromisoformat}


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def find_jobs() -> dict[str, Job]:
    """Find public functions in ``plans`` and ``streaming`` that take ``spark, data_dir`` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module_jobs = inspect.getmembers(
                importlib.import_module(module_info.name), _is_job
            )
            jobs.update(
                (name, job)
                for name, job in module_jobs
                if job.__module__ == module_info.name
            )
    return dict(sorted(jobs.items()))


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--data",
        metavar="FOLDER",
        help="the input tables, or the --out folder of stage_inputs",
    )
    source.add_argument(
        "--files", metavar="FOLDER", help="delivered files, in one subfolder per batch"
    )
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="write the returned rows as Parquet instead of showing some",
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name == "out_dir":
            parser.add_argument(
                "--out",
                dest=name,
                required=True,
                metavar="FOLDER",
                help="where the job writes",
            )
        elif name == "store_id":
            parser.add_argument(
                "--store-id",
                required=True,
                metavar="NAME",
                help="the store, for the inventory",
            )
        elif name == "contract":
            parser.add_argument(
                "--contract",
                metavar="FILE",
                help="a data contract in place of the standard one",
            )
            parser.add_argument(
                "--contract-sha256",
                metavar="HEX",
                help="the checksum that this file must have",
            )
        elif parameter.annotation in _CONVERTERS:
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, type=_CONVERTERS[parameter.annotation], default=parameter.default
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="thermogate", description="Curate, measure and release telemetry."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job, data_path, files_path, result_path, contract_path, checksum = (
        options.pop(name, None)
        for name in ("job", "data", "files", "result", "contract", "contract_sha256")
    )
    spark = get_session()
    if contract_path:
        options["contract"] = load_contract(spark, contract_path, checksum)
    if files_path and "from_files" in inspect.signature(job).parameters:
        data_dir, options["from_files"] = files_path, True
    elif files_path:
        data_dir = import_deliveries(
            spark, files_path, new_scratch_path(spark, "deliveries")
        )
    else:
        data_dir = resolve_data_dir(spark, data_path)
    result = job(spark, data_dir, **options)
    if result_path:
        write_table(result, result_path)
    else:
        result.drop(*RESTRICTED_COLUMNS).show(truncate=60)
