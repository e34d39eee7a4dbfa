"""File operations built on the Hadoop FileSystem API, so they work on any Spark storage backend."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


def literally(path: str) -> str:
    """Escape glob metacharacters so that the path matches only itself."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


class FileEntry(NamedTuple):
    """A file or directory, identified by its fully qualified path."""

    path: str
    is_folder: bool
    size: int


def _to_file_entries(statuses: Iterable) -> list[FileEntry]:
    return sorted(
        FileEntry(s.getPath().toString(), s.isDirectory(), s.getLen()) for s in statuses
    )


class FileSystem:
    """A wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: list[str] = []

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory."""
        return self._fs.isDirectory(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, as it appears in listings."""
        return self._fs.makeQualified(self._path(path)).toString().rstrip("/")

    def parent(self, path: str) -> str:
        """Return the parent directory of the path."""
        return self._fs.makeQualified(self._path(path)).getParent().toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def children(self, folder: str) -> list[FileEntry]:
        """List the directory's immediate children, sorted by path."""
        return _to_file_entries(self._fs.listStatus(self._path(folder)))

    def walk(self, entries: Iterable[FileEntry], also: str = "") -> Iterator[FileEntry]:
        """Yield entries recursively, skipping names hidden from Spark except for ``also``."""
        for entry in entries:
            name = posixpath.basename(entry.path)
            if name == also or not _is_hidden(name):
                yield entry
                if entry.is_folder:
                    yield from self.walk(self.children(entry.path), also)

    def find(self, pattern: str) -> list[FileEntry]:
        """Recursively list a path or glob. Raise ``FileNotFoundError`` if nothing matches.

        Hidden names must appear literally in the pattern, so wildcards never match staged output.
        """
        pattern_segments = self.qualified(pattern).split("/")
        entries = []
        for match in _to_file_entries(self._fs.globStatus(self._path(pattern)) or []):
            if all(
                name in pattern_segments
                for name in match.path.split("/")
                if _is_hidden(name)
            ):
                entries += [
                    match,
                    *self.walk(self.children(match.path) if match.is_folder else []),
                ]
        if not entries:
            raise FileNotFoundError(f"input not found: {pattern}")
        return entries

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file and its parent directories. Fail if the file exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")
        finally:
            stream.close()

    def leave_note(self, path: str) -> Callable[[], object]:
        """Ensure a marker file exists. Return a callback that deletes it only if created here."""
        if self.exists(path):
            return lambda: None
        self.write_text(path, "")
        return lambda: self._fs.delete(self._path(path), False)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        if not self.exists(path):
            self._fs.mkdirs(self._path(path))

    def require_absent(self, path: str) -> None:
        """Raise ``FileExistsError`` if the path already exists."""
        if self.exists(path):
            raise FileExistsError(f"output already exists: {path}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        self.require_absent(target)
        destination = self._path(target)
        self.make_folder(self.parent(target))
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def session_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary directory that is deleted when the Spark application exits."""
        folder = self._new_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def removable_folder(self, parent: str) -> tuple[str, Callable[[], object]]:
        """Create a directory hidden from Spark readers. Return its path and a cleanup callback."""
        folder = self._new_folder(parent, "_staging")
        return folder, lambda: self._fs.delete(self._path(folder), True)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a directory created by :meth:`removable_folder` and delete it on exit."""
        folder, cleanup = self.removable_folder(parent)
        self._own_folders.append(prefix := f"{self.qualified(folder)}/")
        try:
            yield folder
        finally:
            self._own_folders.remove(prefix)
            cleanup()

    def remove_staged(self, path: str) -> None:
        """Delete a file, if it exists, from a staging directory created by this instance."""
        if not self.qualified(path).startswith(tuple(self._own_folders)):
            raise ValueError(f"{path} is in no staging folder")
        self._fs.delete(self._path(path), False)

    def fill_new_folder(
        self, folder: str, write: Callable[[str], None]
    ) -> Callable[[], None]:
        """Create a directory via ``write`` and return a callback that deletes what it wrote."""
        self.require_absent(folder)
        write(folder)
        written_paths = [
            status.getPath() for status in self._fs.listStatus(self._path(folder))
        ]

        def cleanup() -> None:
            for path in written_paths:
                self._fs.delete(path, True)

        return cleanup

    def _new_folder(self, parent: str, prefix: str) -> str:
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(folder))
        return folder
