"""Command-line entry point: ``python -m homeworth JOB INPUT [OUTPUT]``."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from homeworth import plans, streaming
from homeworth.session import build_session

_ARGUMENT_HELP = {
    "data_dir": "folder of Parquet input tables",
    "csv_dir": "folder of CSV files",
    "model_dir": "output folder of a job that trained one classifier",
    "output_dir": "folder for the results; use it again to resume a stopped run",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take only ``spark`` and directory paths, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                first_param, *dir_params = inspect.signature(job).parameters or [None]
                if (
                    first_param == "spark"
                    and dir_params
                    and set(dir_params) <= set(_ARGUMENT_HELP)
                    and name[0] != "_"
                ):
                    jobs[name] = job
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="homeworth", description="Run a job and show its result."
    )
    parser.add_argument(
        "--show", type=int, default=40, metavar="N", help="result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.set_defaults(job=job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            nargs = "?" if param.default is None else None
            subparser.add_argument(
                param.name, nargs=nargs, help=_ARGUMENT_HELP[param.name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job, n_rows = args.pop("job"), args.pop("show")
    job(build_session(), **args).show(n_rows)


if __name__ == "__main__":
    main()
