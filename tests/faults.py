"""Fault injection helpers that simulate a crash at a chosen step of a job."""

from __future__ import annotations

from contextlib import contextmanager
from unittest.mock import patch

import pytest


class InjectedFailure(Exception):
    def __str__(self) -> str:
        return "interrupted by the test"


def _raise_injected_failure(*args, **kwargs):
    raise InjectedFailure


@contextmanager
def interrupted(owner, step: str, instead=_raise_injected_failure):
    """Patch the ``step`` attribute of ``owner`` to fail, and assert that the block raises the injected failure."""
    with patch.object(owner, step, instead), pytest.raises(
        Exception, match="interrupted by the test"
    ):
        yield


def inject_table_failure(owner, step: str, table_name: str):
    """Apply ``interrupted`` to a table method, failing only when it is called on ``table_name``."""
    original = getattr(owner, step)

    def fail_on_table(table, *args, **kwargs):
        if table.path.endswith(f"/{table_name}.parquet"):
            raise InjectedFailure
        return original(table, *args, **kwargs)

    return interrupted(owner, step, fail_on_table)
