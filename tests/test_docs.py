"""Check that the documentation stays in sync with the code."""

import inspect
import re
import shlex
from pathlib import Path

from hoopmill.cli import build_parser, jobs
from hoopmill.queries.catalog import all_queries
from hoopmill.sources import tables

ROOT = Path(__file__).parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")


def test_every_query_job_and_table_is_documented():
    query_docs = (ROOT / "docs/queries.md").read_text(encoding="utf-8")
    for name, query_fn in all_queries().items():
        assert (
            f"| `{name}` | {inspect.getdoc(query_fn).splitlines()[0]} |" in query_docs
        )
    for command in jobs.COMMANDS:
        assert f"`{command.name}`" in README
    table_docs = (ROOT / "docs/tables.md").read_text(encoding="utf-8")
    for table in tables.all_tables():
        assert f"`{table.name}`" in table_docs


def test_readme_commands_parse():
    commands = re.findall(r"^hoopmill (.+)$", README, re.MULTILINE)
    assert commands
    for command in commands:
        build_parser().parse_args(shlex.split(command, comments=True))


def test_readme_python_example_runs(warehouse, small_dir):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example, {"data_dir": small_dir, "warehouse_dir": warehouse.root})
    assert warehouse.holds(tables.SHOOTING_ZONES)
