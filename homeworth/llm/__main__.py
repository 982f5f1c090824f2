"""Command-line entry point: ``python -m homeworth.llm JOB TABLES OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from homeworth.llm import jobs
from homeworth.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="homeworth.llm", description="Run a job on a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and job is not jobs.read_documents:
            subparser = subparsers.add_parser(name, help=job.__doc__)
            subparser.add_argument("tables", help="folder of Parquet input tables")
            subparser.add_argument(
                "output", help="new folder for the result, as Parquet"
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
