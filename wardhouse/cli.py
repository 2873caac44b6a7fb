"""The command line: parse the arguments, start a session and run one of the ``commands``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from typing import Literal, get_args, get_origin

from wardhouse.commands import COMMANDS
from wardhouse.operators.checks import ChecksFailed
from wardhouse.session import build_session


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kind = parameter.annotation
    if kind is bool:
        details = {"action": "store_true"}
    elif get_origin(kind) is Literal:
        details = {"choices": get_args(kind), "help": "one of: %(choices)s"}
    elif get_origin(kind) is list:
        details = {"nargs": "+"}
    else:
        details = {"type": int if kind is int else str}

    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, metavar=parameter.name.upper(), **details)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **details
        )


def build_parser() -> argparse.ArgumentParser:
    """One subcommand for each command function."""
    parser = argparse.ArgumentParser(
        prog="wardhouse", description="Build, check and query a discharge data lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if a quality gate failed, else 0."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardhouse").setLevel(logging.INFO)
    try:
        command(build_session(f"wardhouse {command.__name__}"), **arguments)
    except ChecksFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0
