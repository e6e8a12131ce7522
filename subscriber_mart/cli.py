"""Command-line interface: ``python -m subscriber_mart <job> --lake-dir ...``.

A job's options are derived from its function signature. Dates and the warehouse directory are
always required, so a scheduled run can never fall back to a default date or a temporary directory.
"""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from subscriber_mart.catalog import JOBS
from subscriber_mart.session import build_session

_CONVERTERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="subscriber_mart", description="Run a job or a report."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_kwargs(parameter)
            )
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    result_df = JOBS[job_name](build_session(job_name), **options)
    if output_path is None:
        result_df.show()
    else:
        result_df.write.parquet(output_path)


def _argparse_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        [param_type] = set(get_args(param_type)) - {NoneType}
    kwargs = (
        {"nargs": "+"}
        if get_origin(param_type) is Sequence
        else {"type": _CONVERTERS[param_type]}
    )

    has_default = parameter.default is not parameter.empty
    if (
        not has_default
        or param_type in (date, datetime)
        or parameter.name == "warehouse_dir"
    ):
        return kwargs | {"required": True}
    return kwargs | {"default": parameter.default, "help": "default: %(default)s"}
