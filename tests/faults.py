"""Fault injection helpers that simulate an application crash at a given commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from hoopmill.sources.filesystem import Folder
from hoopmill.sources.tables import Table

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def failing_commits(table: Table, after_commit: bool = False) -> Iterator[None]:
    """Raise ``OSError`` before each commit to ``table``, or just after it if ``after_commit``."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        is_target_table = f"/{table.name}/" in folder.path
        if after_commit or not is_target_table:
            original_create_text(folder, name, text)
        if is_target_table:
            raise OSError(INJECTED_FAILURE_MESSAGE)

    with patch.object(Folder, "create_text", create_text_or_fail):
        yield


@contextmanager
def stopped_at(table: Table, after_commit: bool = False) -> Iterator[None]:
    """Apply :func:`failing_commits` and assert that the block raises the injected failure."""
    with failing_commits(table, after_commit), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
