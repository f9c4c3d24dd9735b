"""Fault injection: fail a job after a write completes but before it is published."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from scorelake.sources.tables import Table

_CRASH_MESSAGE = "crash staged by the test"


class CrashInjector:
    def __init__(self) -> None:
        self.tables: set[str] = set()

    def run_until_it_passes(self, job: Callable[[], object]) -> object:
        while True:
            try:
                return job()
            except Exception as error:
                if _CRASH_MESSAGE not in str(error):
                    raise


@contextmanager
def crashing_once_per_table() -> Iterator[CrashInjector]:
    """Patch ``Table.publish`` so that the first attempt to publish to each table fails."""
    injector = CrashInjector()
    original_publish = Table.publish

    def flaky_publish(table: Table, *args: object) -> None:
        if table.layout.name not in injector.tables:
            injector.tables.add(table.layout.name)
            raise OSError(_CRASH_MESSAGE)
        original_publish(table, *args)

    with patch.object(Table, "publish", flaky_publish):
        yield injector
