"""Load, validate and analyse basketball league statistics on Spark.

Commands exit with 0 on success and 1 if the job or its quality gate fails, so they can be run from
any scheduler.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from hoopmill.cli import jobs, reports
from hoopmill.cli.command import JobFailed, key_and_value
from hoopmill.plans.dimensions import InvalidDimensionError
from hoopmill.plans.gate import QualityGateError
from hoopmill.sources.warehouse import MigrationRequiredError

log = logging.getLogger("hoopmill")

# These errors have self-explanatory messages, so they are logged without a traceback.
_USER_FACING_ERRORS = (
    JobFailed,
    QualityGateError,
    InvalidDimensionError,
    MigrationRequiredError,
    FileNotFoundError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except _USER_FACING_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each command function's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="hoopmill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        type=key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*jobs.COMMANDS, *reports.COMMANDS):
        description = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            command.name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=command.run)
        for add_option in command.options:
            add_option(subparser)
    return parser
