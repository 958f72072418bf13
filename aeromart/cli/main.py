"""Load, validate and query a flight on-time performance warehouse. Exit with 1 if a check fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from aeromart.cli.commands import COMMANDS
from aeromart.plans.flights import BY_FLIGHT_DAY
from aeromart.plans.lake.gold import GOLD_FACT
from aeromart.plans.lake.silver import LIVE_SILVER
from aeromart.plans.star.fact import FACT_FLIGHT
from aeromart.session import build_session
from aeromart.sources.scratch import temporary_scratch
from aeromart.sources.warehouse import Warehouse

DAILY_LAYOUTS = {
    spec.name: BY_FLIGHT_DAY for spec in (FACT_FLIGHT, GOLD_FACT, LIVE_SILVER)
}

# Command parameters exposed as options. Others become positional arguments with fixed choices.
OPTIONS = {
    "warehouse": {"help": "folder of the tables to maintain"},
    "data": {"help": "folder of the input tables"},
    "landing": {"help": "folder of delivered CSV files"},
    "arrivals": {"help": "folder in which Parquet files arrive"},
    "source": {"help": "catalog table or Parquet path of the staged flights"},
    "output": {"help": "folder to create for the result"},
    "encoding": {"help": "encoding of the CSV files (default: %(default)s)"},
    "interval": {"help": "keep running at this interval, such as '5 minutes'"},
    "windows": {"help": "number of steps in which to read the feed", "type": int},
    "start": {"help": "first day to load", "type": date.fromisoformat},
    "end": {"help": "last day to load", "type": date.fromisoformat},
    "month": {
        "help": "any day of the one month to work on",
        "type": date.fromisoformat,
    },
    "partitions": {
        "help": "state partitions of a new stream (default: all cores)",
        "type": int,
    },
}


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    for name, parameter in inspect.signature(command).parameters.items():
        if name in OPTIONS:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name}",
                required=required,
                default=parameter.default,
                **OPTIONS[name],
            )
        elif name != "spark":
            choices = get_args(parameter.annotation)
            parser.add_argument(
                name, choices=choices, metavar=name, help=", ".join(choices)
            )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="aeromart", description=__doc__)
    parser.add_argument(
        "--monthly-partitions",
        action="store_true",
        help="a small warehouse may keep its facts in a folder per month, not per day",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        _add_parameters(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aeromart").setLevel(logging.INFO)
    command = arguments.pop("command")
    spark = build_session()
    layouts = {} if arguments.pop("monthly_partitions") else DAILY_LAYOUTS
    if "warehouse" in arguments:
        arguments["warehouse"] = Warehouse(spark, arguments["warehouse"], layouts)
    else:
        arguments["spark"] = spark
    with temporary_scratch(spark):
        return 1 if command(**arguments) is False else 0
