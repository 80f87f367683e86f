"""Small-file I/O and directory listings on any file system that Spark supports."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the file system of `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def is_local(self) -> bool:
        """Return whether this is the local file system, which includes shared mounts."""
        return self._system.getUri().getScheme() == "file"

    def takes_unicode_names(self) -> bool:
        """Check for Unicode file name support; the JVM locale may limit local names to ASCII."""
        return (
            not self.is_local()
            or self._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
        )

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or authority."""
        return self._system.makeQualified(self._path(path)).toUri().getPath()

    def mounted_at(self, path: str) -> str | None:
        """Resolve an existing path through any mount table to a local path, or None if remote."""
        target = self._system.resolvePath(self._path(path)).toUri()
        return target.getPath() if target.getScheme() == "file" else None

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matches_any(self, pattern: str) -> bool:
        """Return whether a path or glob pattern matches any file or folder."""
        return bool(self._system.globStatus(self._path(pattern)))

    def children(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or below a path."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        """Rename a file unless the target exists, and return whether the rename succeeded."""
        return not self.exists(target) and self._system.rename(
            self._path(source), self._path(target)
        )

    def stamp_in_order(self, folder: str) -> None:
        """Set the modification times of a folder's files 1 ms apart, in file name order."""
        for mtime_ms, name in enumerate(self.children(folder), time.time_ns() // 10**6):
            self._system.setTimes(self._path(f"{folder}/{name}"), mtime_ms, -1)

    def create_folder(self, folder: str) -> str:
        """Create a new folder and return its fully qualified path, including the scheme."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._system.mkdirs(self._path(folder))
        return self._system.makeQualified(self._path(folder)).toString()

    def create_transient_folder(self, folder: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        self._system.deleteOnExit(self._path(self.create_folder(folder)))

    @contextmanager
    def own_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique temporary folder and delete it on context exit unless it was renamed."""
        folder = f"{parent}/{prefix}-{uuid4().hex}"
        self.create_folder(folder)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)
