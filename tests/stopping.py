"""Fault injection helpers that crash a job at critical points in a table write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from searchlens.sources.files import HadoopFileSystem
from searchlens.sources.swaps import RETIRED_DIR
from searchlens.sources.tables import Table, TableSpec


class SimulatedCrash(Exception):
    """Raised to simulate failure of the machine running a job."""


@contextmanager
def stop_before_changing(spec: TableSpec) -> Iterator[None]:
    """Crash before table files are added or removed. In a swap, old files are already moved out."""
    original_append = Table.append

    def append_or_crash(table, df):
        if table.spec == spec:
            raise SimulatedCrash(spec.name)
        original_append(table, df)

    with _inject_crash(spec, moves=False), patch.object(
        Table, "append", append_or_crash
    ):
        yield


@contextmanager
def stop_after_changing(spec: TableSpec) -> Iterator[None]:
    """Crash after the first table partition receives its new files, before the others do."""
    with _inject_crash(spec, moves=True):
        yield


def _inject_crash(spec: TableSpec, moves: bool):
    original_move = HadoopFileSystem.move

    def move_or_crash(fs, source, target):
        changed_path = source if RETIRED_DIR in target else target
        should_crash = (
            f"/{spec.name}/" in f"{changed_path}/" and "/_" not in changed_path
        )
        if moves or not should_crash:
            original_move(fs, source, target)
        if should_crash:
            raise SimulatedCrash(spec.name)

    return patch.object(HadoopFileSystem, "move", move_or_crash)
