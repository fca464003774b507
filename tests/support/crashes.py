"""Simulate a job crash after its files are written but before they are committed."""

from contextlib import contextmanager

import pytest

from sparekeep.sources.table import Table


@contextmanager
def crashing_at(table_name):
    """Inject a failure when the block writes the named table, and assert that it is raised."""
    original_save = Table._save

    def save_and_crash(table, *args):
        original_save(table, *args)
        if table.location.uri.endswith(f"/{table_name}"):
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Table, "_save", save_and_crash)
        yield
