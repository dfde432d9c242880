"""Crash-safe, non-destructive replacement of store directories using renames.

Spark's overwrite mode deletes the old directory first. A swap instead backs it up to ``_swapping``,
renames the new directory into place, and then moves the backup to ``_retired``, where it stays
until an operator removes it. An interrupted swap is recovered before the directory is next used.
"""

from __future__ import annotations

import threading
import uuid
from contextlib import AbstractContextManager

from searchlens.sources.files import HadoopFileSystem

RETIRED_DIR = "_retired"

_STAGING_DIR = "_drafts"
_SWAP_DIR = "_swapping"
# Prevents recovery from treating another thread's in-progress swap as interrupted.
_SWAP_LOCK = threading.Lock()


class SwapManager:
    """Stages, swaps and recovers directories. Each ``rel_path`` is relative to the store root."""

    def __init__(self, fs: HadoopFileSystem, root: str) -> None:
        self._files = fs
        self._root = root

    def draft(self) -> AbstractContextManager[str]:
        """Return a context manager for a temporary staging path that is hidden from readers."""
        return self._files.scratch(f"{self._root}/{_STAGING_DIR}")

    def put(self, staging_path: str, rel_path: str) -> None:
        """Move staged output to ``rel_path``, archiving any existing data in ``_retired``."""
        target = f"{self._root}/{rel_path}"
        backup = self._aside(rel_path)
        with _SWAP_LOCK:
            if target_exists := self._files.exists(target):
                self._files.move(target, backup)
            self._files.move(staging_path, target)
            if target_exists:
                self._files.move(backup, self._resting_place(rel_path))

    def retire(self, rel_path: str) -> None:
        self._files.move(f"{self._root}/{rel_path}", self._resting_place(rel_path))

    def recover(self, rel_path: str) -> None:
        """Recover interrupted swaps at or below ``rel_path``.

        Each backup is restored if its target is missing, and archived otherwise.
        """
        with _SWAP_LOCK:
            for backup_name in self._files.names_in(f"{self._root}/{_SWAP_DIR}"):
                original_path = backup_name.replace("+", "/")
                if f"{original_path}/".startswith(f"{rel_path}/"):
                    target = f"{self._root}/{original_path}"
                    if self._files.exists(target):
                        target = self._resting_place(original_path)
                    self._files.move(self._aside(original_path), target)

    def _aside(self, rel_path: str) -> str:
        return f"{self._root}/{_SWAP_DIR}/{rel_path.replace('/', '+')}"

    def _resting_place(self, rel_path: str) -> str:
        return f"{self._root}/{RETIRED_DIR}/{rel_path}.{uuid.uuid4().hex}"
