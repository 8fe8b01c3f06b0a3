"""CLI command definition, helpers and shared options."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hoopmill.session import build_session

OptionAdder = Callable[[ArgumentParser], object]


class JobFailed(Exception):
    """Raised when a job does not complete successfully; the message gives the reason."""


@dataclass(frozen=True)
class Command:
    """A CLI subcommand: a handler that takes the parsed arguments, and its options."""

    run: Callable[[Namespace], None]
    options: Sequence[OptionAdder]

    @property
    def name(self) -> str:
        """The subcommand name: the handler's name with underscores replaced by hyphens."""
        return self.run.__name__.replace("_", "-")


def option(*flags: str, **kwargs: object) -> OptionAdder:
    """Return a callable that passes these arguments to ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def key_and_value(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a ``(key, value)`` tuple."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def create_session(args: Namespace) -> SparkSession:
    """Create a SparkSession from the global ``--master`` and ``--conf`` options."""
    return build_session(args.master, dict(args.conf))


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write the DataFrame to ``--output`` if set; otherwise print the first ``--rows`` rows."""
    if args.output is None:
        df.show(args.rows, truncate=False)
    else:
        df.write.save(args.output, format=args.output_format, header=True, escape='"')


WAREHOUSE_OPTION = option(
    "--warehouse", required=True, metavar="FOLDER", help="the warehouse's root"
)

OUTPUT_OPTIONS = (
    option(
        "--rows",
        type=int,
        default=20,
        help="how many rows to print (default: %(default)s)",
    ),
    option(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    ),
    option("--output-format", choices=("parquet", "csv", "json"), default="parquet"),
)
