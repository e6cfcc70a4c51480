"""Run a predefined job with `python -m quaybook.queries JOB DATA_DIR`. Use `--help` for job descriptions."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from typing import Any

from quaybook.cli import add_common_options, write_or_show, instant, minutes
from quaybook.queries import events, files, ledger, monitoring, runs, streams, writes
from quaybook.session import build_session


def get_all_jobs() -> dict[str, Callable]:
    """Return all predefined jobs, keyed by name."""
    return {
        name: job
        for module in (runs, ledger, writes, files, events, monitoring, streams)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    run_job("quaybook.queries", get_all_jobs(), argv)


def run_job(
    program: str,
    available_jobs: Mapping[str, Callable],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the job specified on the command line and show its result or write it as Parquet."""
    parser = ArgumentParser(
        prog=program, description="Ready-made jobs over a folder of input tables."
    )
    add_common_options(parser)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in available_jobs.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        job_parser.add_argument(
            "data_dir", help="a folder with one NAME.parquet for each input table"
        )
        for parameter, default in _get_optional_parameters(job).items():
            flag = f"--{parameter.replace('_', '-')}"
            job_parser.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_infer_argument_options(default),
            )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    job_kwargs = {
        parameter: getattr(options, parameter)
        for parameter in _get_optional_parameters(options.job)
    }
    write_or_show(
        options.job(build_session(options.master), options.data_dir, **job_kwargs),
        options,
    )


def _get_optional_parameters(job: Callable) -> dict[str, Any]:
    """Return the job's optional parameter names mapped to their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _infer_argument_options(default: Any) -> dict[str, Any]:
    """Infer `add_argument` keyword arguments from the type of a default value."""
    match default:
        case datetime():
            return {"type": instant, "metavar": "ISO_TIME"}
        case timedelta():
            return {"type": minutes, "metavar": "MINUTES"}
        case tuple():
            return {"nargs": "+"}
    return {}


if __name__ == "__main__":
    main()
