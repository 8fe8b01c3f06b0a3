"""Read-only CLI commands."""

import inspect
import json
from argparse import Namespace

from hoopmill.cli.command import (
    OUTPUT_OPTIONS,
    WAREHOUSE_OPTION,
    Command,
    write_or_show,
    key_and_value,
    option,
    create_session,
)
from hoopmill.queries.catalog import all_queries
from hoopmill.sources.warehouse import Warehouse


def query(args: Namespace) -> None:
    """Run a read-only query against a warehouse or a directory of input tables.

    Use the 'queries' command to list the available queries and their parameters.
    """
    parameters = {name: _parse_value(text) for name, text in args.param}
    df = all_queries()[args.name](create_session(args), args.data, **parameters)
    write_or_show(df.filter(args.where).select(*args.columns), args)


def queries(_args: Namespace) -> None:
    """List the available queries with their descriptions and parameters."""
    for name, query_fn in all_queries().items():
        parameters = list(inspect.signature(query_fn).parameters.values())[2:]
        defaults = "".join(
            f" {parameter.name}={parameter.default}" for parameter in parameters
        )
        print(f"{name}{defaults}\n    {inspect.getdoc(query_fn).splitlines()[0]}")


def show(args: Namespace) -> None:
    """Read a stored table from a warehouse or snapshot."""
    warehouse = Warehouse(create_session(args), args.warehouse)
    df = warehouse.read(warehouse.describe(args.table))
    write_or_show(df.filter(args.where).select(*args.columns), args)


def obsolete(args: Namespace) -> None:
    """List the directories that a table's latest versions no longer use. Nothing is deleted."""
    warehouse = Warehouse(create_session(args), args.warehouse)
    for folder in warehouse.obsolete_folders(warehouse.describe(args.table), args.keep):
        print(folder)


def _parse_value(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


_SELECTION_OPTIONS = (
    option(
        "--where",
        default="true",
        metavar="CONDITION",
        help="a SQL condition on the rows",
    ),
    option(
        "--columns", nargs="+", default=["*"], metavar="COLUMN", help="default: all"
    ),
    *OUTPUT_OPTIONS,
)
_QUERY_OPTIONS = (
    option("name", choices=all_queries(), metavar="NAME"),
    option(
        "--data", required=True, metavar="FOLDER", help="a warehouse or input folder"
    ),
    option(
        "--param",
        type=key_and_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query, as JSON or plain text; may be repeated",
    ),
)
_KEEP_OPTION = option(
    "--keep", type=int, default=2, help="versions to keep (default: %(default)s)"
)

COMMANDS = [
    Command(query, (*_QUERY_OPTIONS, *_SELECTION_OPTIONS)),
    Command(queries, ()),
    Command(show, (option("table"), WAREHOUSE_OPTION, *_SELECTION_OPTIONS)),
    Command(obsolete, (option("table"), WAREHOUSE_OPTION, _KEEP_OPTION)),
]
