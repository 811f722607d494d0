"""The command line: ``python -m thermogate.llm JOB --data FOLDER --result PATH``."""

import argparse
from collections.abc import Sequence

from thermogate.llm import jobs
from thermogate.session import get_session
from thermogate.sources.formats import write_table

_JOBS = (
    jobs.license_scan,
    jobs.quality_scores,
    jobs.piece_encoding,
    jobs.likelihood_scores,
    jobs.personal_data_spans,
    jobs.embedding_duplicates,
    jobs.benchmark_contamination,
    jobs.warc_round_trip,
    jobs.language_predictions,
    jobs.near_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="thermogate.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the input tables"
        )
        subparser.add_argument(
            "--result",
            required=True,
            metavar="PATH",
            help="a new folder for the result",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    write_table(args.job(get_session(), args.data), args.result)


if __name__ == "__main__":
    main()
