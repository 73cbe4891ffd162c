"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from lapsewise.jobs import Job, all_jobs
from lapsewise.periods import DateRange, Month
from lapsewise.session import build_session
from lapsewise.sources.outputs import write_table

_PARSERS = {
    date: (date.fromisoformat, "YYYY-MM-DD"),
    Month: (Month.parse, "YYYY-MM"),
    DateRange: (DateRange.parse, "YYYY-MM|FIRST_DAY..LAST_DAY"),
}

# Help text for shared options. Job-specific options are documented in the job's docstring.
_SHARED_OPTIONS = {
    "data_dir": "the folder of input tables, or catalog:<namespace>",
    "output_dir": "the folder to write to; by default a new one under spark.checkpoint.dir",
    "csv_dir": "a folder of delivered CSV files, read in place of the upload_lines table",
    "model_dir": "the folder in which a training job saved its model",
    "target_month": "the month in which the plans expire",
    "grace_month": "the month that a renewal has to reach; by default the one after the target",
    "first_log_cutoff": "the day by which a user must have listened",
    "feature_cutoff": "the last day that features may see; by default they see everything",
    "as_of": "the day up to which tenure is counted",
    "start": "the first day of the range",
    "end": "the last day of the range",
    "c": "the inverse strength of the penalty on weights",
    "tol": "the tolerance at which a fit stops",
    "hidden": "the width of each hidden layer",
    "iterations": "how long a network is trained; by default until its held-out loss settles",
    "seed": "the same seed gives the same random draws",
}


def _value_parser(value_type: type) -> tuple[Callable[[str], Any], str]:
    """Return the parsing function and argparse metavar for a type."""
    if value_type in _PARSERS:
        return _PARSERS[value_type]
    if is_dataclass(value_type):
        return (
            lambda path: value_type(**json.loads(Path(path).read_text())),
            "JSON_FILE",
        )
    return value_type, value_type.__name__.upper()


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type = parameter.annotation
    if isinstance(value_type, UnionType):
        value_type = get_args(value_type)[0]
    kwargs: dict[str, Any] = {"default": argparse.SUPPRESS}
    if get_origin(value_type) is Sequence:
        value_type, kwargs["nargs"] = get_args(value_type)[0], "+"
    if value_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"], kwargs["metavar"] = _value_parser(value_type)

    default = parameter.default
    help_text = _SHARED_OPTIONS.get(parameter.name, "")
    if default is parameter.empty:
        kwargs["required"] = True
    elif default is not None:
        display_default = " ".join(map(str, default)) if "nargs" in kwargs else default
        help_text += f" (default: {display_default})"
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"), help=help_text, **kwargs
    )


def _add_job(subparsers, name: str, job: Job) -> None:
    description = inspect.getdoc(job).replace("``", "")
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    _spark, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        _add_option(parser, parameter)
    parser.add_argument_group("session").add_argument(
        "--conf",
        metavar="KEY=VALUE",
        action="append",
        default=[],
        help="a Spark setting",
    )
    group = parser.add_argument_group("result")
    group.add_argument(
        "--save", metavar="PATH", help="store the result as a new Parquet table"
    )
    group.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for the given jobs, defaulting to all churn jobs."""
    parser = argparse.ArgumentParser(
        "lapsewise", description="Data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        _add_job(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job, then optionally save and display its result."""
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapsewise").setLevel(logging.INFO)

    settings = dict(setting.partition("=")[::2] for setting in options.pop("conf"))
    result = jobs[job_name](
        build_session(f"lapsewise {job_name}", settings=settings), **options
    )
    if save_path:
        result = write_table(result, save_path)
    if show_rows:
        result.show(show_rows)
