"""Command-line interface: ``python -m settlebook <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from settlebook.queries import (
    duplicates,
    failures,
    findings,
    loading,
    operations,
    predictions,
    quality,
    reconciliation,
    streams,
    users,
)
from settlebook.session import build_session

_QUERY_MODULES = (
    loading,
    quality,
    reconciliation,
    duplicates,
    failures,
    users,
    findings,
    operations,
    streams,
    predictions,
)

_TIME = {"type": datetime.fromisoformat, "metavar": "TIME"}
_OPTIONS = {
    "output_dir": {"help": "where the job keeps its tables"},
    "as_of": {**_TIME, "help": "the moment at which ages are measured"},
    "train_before": {**_TIME, "help": "the end of the training period"},
    "start": {**_TIME, "help": "the first hour to forecast"},
    "end": {**_TIME, "help": "the end of the last hour to forecast"},
    "cutoffs": {**_TIME, "nargs": "+", "help": "the cutoff of each run"},
    "day": {"type": date.fromisoformat, "help": "the only day to replace"},
    "delivery": {
        "type": int,
        "help": "the feed's number; by default the next for a new feed",
    },
    "users": {"nargs": "*", "help": "the users to look up"},
    "known_at": {
        **_TIME,
        "help": "give the classes as the stored history knew them then",
    },
}


def discover_jobs(
    areas: Sequence[ModuleType] = _QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in areas
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(areas: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="settlebook", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(areas).items():
        summary = inspect.getdoc(job).splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="else print N rows"
        )
        for option in list(inspect.signature(job).parameters)[2:]:
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag, default=argparse.SUPPRESS, **_OPTIONS.get(option, {})
            )
    return parser


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = _QUERY_MODULES
) -> None:
    options = vars(build_parser(areas).parse_args(argv))
    job, save_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    result = job(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=False)
