"""Fault injection for simulating a node failure at a specific point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from alicerce.sources.warehouse import Warehouse


@contextmanager
def stopping_before(warehouse: Warehouse, table: str) -> Iterator[None]:
    """Inject a failure between writing and committing ``table``, and expect the block to raise."""
    original_commit = warehouse._commit

    def commit_or_fail(table_name, version):
        if table_name == table:
            raise RuntimeError("simulated stop")
        original_commit(table_name, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(warehouse, "_commit", commit_or_fail)
        yield
