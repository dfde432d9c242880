"""File operations not covered by the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class HadoopFileSystem:
    """Hadoop FileSystem wrapper for directory listing, renames and small text file I/O."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """Return a directory's sorted non-hidden entry names, or ``[]`` if it does not exist."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory; fail if the target already exists."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file; fail if the path already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    @contextmanager
    def scratch(self, parent_dir: str) -> Iterator[str]:
        """Yield a unique temporary path and delete it recursively on exit."""
        path = f"{parent_dir}/{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)
