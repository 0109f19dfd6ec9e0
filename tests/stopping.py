"""Fault injection that simulates a job crash at a specific table write."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from depositcast.sources.versioned import VersionedTable


@contextmanager
def stopped_at(
    path_suffix: str, tag_suffix: str = "", after_writing: bool = False
) -> Iterator[None]:
    """Inject a failure before (or, with `after_writing`, after) the first write whose table path
    ends in `path_suffix` and whose tag ends in `tag_suffix`, and assert that the block raises it.
    """
    original_write = VersionedTable._write

    def failing_write(table, df, mode, tag, *args):
        if not (table.path.endswith(path_suffix) and tag.endswith(tag_suffix)):
            return original_write(table, df, mode, tag, *args)
        if after_writing:
            original_write(table, df, mode, tag, *args)
        raise RuntimeError("stopped by the test")

    with (
        mock.patch.object(VersionedTable, "_write", failing_write),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
