"""Run a job from the command line.

A SOURCE is a folder of <table>.parquet inputs, or anything that can be a TARGET.
A TARGET is a folder, a database as JDBC_URL#SCHEMA, or a catalog namespace as FOLDER#NAMESPACE.
Arguments that end in _dir are always folders.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyloom.commands import COMMANDS
from tallyloom.session import create_session
from tallyloom.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its intermediate tables afterwards."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session()
    with scratch_scope(spark):
        args.pop("command")(spark, **args)


def _build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per command function from its signature, skipping ``spark``."""
    parser = argparse.ArgumentParser(
        "tallyloom",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.default is False:
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(
                    flag, type=type(parameter.default), default=parameter.default
                )
    return parser
