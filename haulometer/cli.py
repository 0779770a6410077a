"""Command-line interface: ``python -m haulometer JOB DATA_DIR [options]``, also available through ``spark-submit``.

Each report and job is exposed as a subcommand whose options are derived from its function signature.
"""

import argparse
import calendar
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache
from types import ModuleType
from typing import NamedTuple, get_args, get_origin

from pyspark.sql import DataFrame

from haulometer.customers import reports as customers
from haulometer.digest import reports as digest
from haulometer.freight import reports as freight
from haulometer.functions.times import GRAINS
from haulometer.heavy import reports as heavy
from haulometer.moving import reports as moving
from haulometer.operators.periods import Calendar, DateRange
from haulometer.plans import (
    freight_catalog,
    freight_digest,
    freight_review,
    freight_weekly,
    heavy_pack,
    imports,
    metric_requests,
    monthly_review,
    move_mart,
    moving_digest,
    review_history,
    table_layout,
)
from haulometer.quality import reports as quality
from haulometer.session import build_session
from haulometer.sessions import reports as app
from haulometer.streaming import chains, demand, sessions

_REPORTS = (moving, digest, freight, heavy, customers, app, quality)
_JOBS = (
    table_layout,
    move_mart,
    monthly_review,
    review_history,
    metric_requests,
    moving_digest,
    freight_digest,
    freight_catalog,
    freight_review,
    freight_weekly,
    heavy_pack,
    imports,
    demand,
    chains,
    sessions,
)
_MODULES = (*_REPORTS, *_JOBS)
_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


class Call(NamedTuple):
    """A job function with its arguments and output options."""

    job: Callable[..., DataFrame]
    folder: str
    options: dict[str, object]
    save_to: str | None
    show: int


def discover_commands(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def parse_command(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> Call:
    """Parse command-line arguments into a ``Call``."""
    options = vars(_build_parser(*modules).parse_args(argv))
    job, folder, save_to, show = (
        options.pop(name) for name in ("job", "folder", "save_to", "show")
    )
    if "first_day" in options:
        date_range = DateRange(options.pop("first_day"), options.pop("last_day"))
        if "grain" in options:
            options["cut"] = Calendar(
                options.pop("grain"), date_range, options.pop("week_start")
            )
        else:
            options["span"] = date_range
    return Call(job, folder, options, save_to, show)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run one command and show or save its result."""
    invocation = parse_command(argv, modules)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("haulometer").setLevel(logging.INFO)
    result = invocation.job(build_session(), invocation.folder, **invocation.options)
    if invocation.save_to:
        result.write.parquet(invocation.save_to)
    else:
        result.orderBy(*result.columns).show(invocation.show, truncate=False)


@cache
def _build_parser(*modules: ModuleType) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haulometer", description="Operations metrics for a logistics marketplace."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, function in discover_commands(modules).items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=function)
        _spark, folder_param, *parameters = inspect.signature(
            function
        ).parameters.values()
        subparser.add_argument("folder", metavar=folder_param.name.upper())
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to",
            metavar="PATH",
            help="write the result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print otherwise",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name in ("cut", "span"):
        parser.add_argument("--first-day", type=day_or_month, metavar="DAY")
        parser.add_argument("--last-day", type=date.fromisoformat, metavar="DAY")
        if parameter.name == "cut":
            parser.add_argument(
                "--grain", choices=GRAINS, default=parameter.default.grain
            )
            parser.add_argument(
                "--week-start", type=weekday, default=calendar.MONDAY, metavar="WEEKDAY"
            )
        return

    flag = "--" + parameter.name.replace("_", "-")
    param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    converter = {
        date: day_or_month,
        int: weekday if parameter.name == "week_start" else int,
    }.get(param_type, str)
    required = parameter.default is inspect.Parameter.empty
    parser.add_argument(
        flag,
        type=converter,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        required=required,
        default=None if required else parameter.default,
        help=None if required or parameter.default is None else "default: %(default)s",
    )


def day_or_month(text: str) -> date:
    """Parse yyyy-MM-dd as a date, or yyyy-MM as the first day of that month."""
    return date.fromisoformat(f"{text}-01" if text.count("-") == 1 else text)


def weekday(text: str) -> int:
    """Parse an English weekday name into its index, where Monday is 0."""
    return _WEEKDAYS.index(text.lower())
