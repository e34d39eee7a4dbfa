"""A manifest-based commit protocol that lets readers detect incomplete output on any file system.

Object stores rename directories file by file, so an interrupted job can leave partial output.
Jobs therefore write to a staging directory and publish the result in three steps:

1. Create a marker file next to the target to record that a move is in progress.
2. Move the staged output, excluding Spark's own ``_SUCCESS`` marker.
3. Write the *manifest* to the target: the name and size of every part file, plus content metadata.

The manifest replaces the ``_SUCCESS`` marker, so other tools wait for it too. A directory with
neither a move marker nor a manifest is treated as external data and read without validation.
"""

import json
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple, Self
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from pairstats.sources.filesystem import FileSystem

MANIFEST_FILE = "_SUCCESS"

# Side tables published with an output go in this subdirectory, which the output's readers ignore.
SIDE_FOLDER = "_side"

FINISHED = "finished"
UNFINISHED = "unfinished"
DAMAGED = "damaged"

_MANIFEST_HEADER = "pairstats manifest 1\n"
_MOVE_MARKER_PREFIX = "_moving-"
_MAX_ERRORS_SHOWN = 3


class IncompleteOutputError(OSError):
    """Raised when an output was only partially published or no longer matches its manifest."""


def _move_marker_path(folder: str) -> str:
    parent, name = posixpath.split(folder)
    return posixpath.join(parent, f"{_MOVE_MARKER_PREFIX}{name}")


def _list_part_sizes(fs: FileSystem, folder: str) -> dict[str, int]:
    entries = fs.walk(fs.children(folder), also=SIDE_FOLDER)
    return {
        e.path.removeprefix(f"{folder}/"): e.size for e in entries if not e.is_folder
    }


@dataclass(frozen=True)
class PublishedOutput:
    """A published directory's state, with the ``parts`` and ``facts`` of its manifest, if any."""

    folder: str
    state: str
    faults: tuple[str, ...] = ()
    parts: Mapping[str, int] = field(default_factory=dict)
    facts: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def at(cls, fs: FileSystem, folder: str) -> Self | None:
        """Check a directory against its manifest. Return None if not published by this library."""
        if not urlsplit(folder).path.strip("/"):
            return None
        folder = fs.qualified(folder)
        if not fs.exists(f"{folder}/{MANIFEST_FILE}"):
            error = f"its move, noted in {_move_marker_path(folder)}, did not end"
            return (
                cls(folder, UNFINISHED, (error,))
                if fs.exists(_move_marker_path(folder))
                else None
            )
        text = fs.read_text(f"{folder}/{MANIFEST_FILE}")
        if not text.startswith(_MANIFEST_HEADER):
            return None
        try:
            manifest = json.loads(text.removeprefix(_MANIFEST_HEADER))
        except json.JSONDecodeError:
            return cls(folder, DAMAGED, ("its manifest is cut short",))
        expected = manifest["parts"]
        actual = _list_part_sizes(fs, folder)
        errors = [f"{name} is missing" for name in expected.keys() - actual.keys()]
        errors += [
            f"{name} is not in the manifest" for name in actual.keys() - expected.keys()
        ]
        errors += [
            f"{name} has {actual[name]} bytes instead of {size}"
            for name, size in expected.items()
            if actual.get(name, size) != size
        ]
        return cls(
            folder, DAMAGED if errors else FINISHED, tuple(sorted(errors)), **manifest
        )

    def require_whole(self, content_type: str | None = None) -> None:
        """Raise if validation failed, or if the requested and recorded content types conflict."""
        if self.faults:
            summary = "; ".join(self.faults[:_MAX_ERRORS_SHOWN])
            suffix = "; and more" * (len(self.faults) > _MAX_ERRORS_SHOWN)
            raise IncompleteOutputError(
                f"{self.folder} is {self.state}: {summary}{suffix}"
            )
        if content_type and self.facts.get("content", content_type) != content_type:
            raise ValueError(
                f"{self.folder} holds {self.facts['content']}, not {content_type}"
            )

    def files(self, subfolder: str = "") -> list[str]:
        """Return the part file paths in ``subfolder``, or by default all except side tables."""
        if subfolder:
            names = [name for name in self.parts if name.startswith(f"{subfolder}/")]
        else:
            names = [
                name for name in self.parts if not name.startswith(f"{SIDE_FOLDER}/")
            ]
        return sorted(f"{self.folder}/{name}" for name in names)


def whole(spark: SparkSession, path: str) -> str:
    """Return the path, first verifying its integrity if it is a published output."""
    fs = FileSystem(spark, path)
    if fs.is_folder(path) and (output := PublishedOutput.at(fs, path)):
        output.require_whole()
    return path


def publish(
    fs: FileSystem, staged_path: str, target: str, facts: Mapping[str, object]
) -> None:
    """Publish output staged by ``fs`` to ``target``. A missing ``staged_path`` counts as empty."""
    staged_path = fs.qualified(staged_path)
    target = fs.qualified(target)
    fs.require_absent(target)
    fs.make_folder(staged_path)
    fs.remove_staged(f"{staged_path}/{MANIFEST_FILE}")
    manifest = json.dumps(
        {"facts": facts, "parts": _list_part_sizes(fs, staged_path)}, indent=1
    )
    remove_marker = fs.leave_note(_move_marker_path(target))
    try:
        fs.move(staged_path, target)
        fs.write_text(f"{target}/{MANIFEST_FILE}", _MANIFEST_HEADER + manifest)
    finally:
        if fs.exists(f"{target}/{MANIFEST_FILE}") or not fs.exists(target):
            remove_marker()


@contextmanager
def publishing(spark: SparkSession, target: str, **facts: object) -> Iterator[str]:
    """Yield a staging path that is published to ``target`` only if the block succeeds.

    Existing output is never overwritten. ``facts`` are stored as metadata in the manifest.
    """
    fs = FileSystem(spark, target)
    fs.require_absent(target)
    with fs.staging_folder(fs.parent(target)) as staging_folder:
        staged_path = f"{staging_folder}/output"
        yield staged_path
        publish(fs, staged_path, target, facts)


def find_incomplete_moves(fs: FileSystem, parent: str) -> set[str]:
    """Return the immediate subdirectories of ``parent`` with a move marker but no manifest."""
    markers = map(posixpath.split, fs.glob(f"{parent}/{_MOVE_MARKER_PREFIX}*"))
    targets = (
        posixpath.join(base, name.removeprefix(_MOVE_MARKER_PREFIX))
        for base, name in markers
    )
    return {folder for folder in targets if not fs.exists(f"{folder}/{MANIFEST_FILE}")}


def set_aside(fs: FileSystem, folder: str) -> None:
    """Move a previous attempt's output and marker to a unique backup path to allow a retry."""
    folder = fs.qualified(folder)
    parent, name = posixpath.split(folder)
    backup_folder = posixpath.join(parent, f"_unfinished-{name}-{uuid.uuid4().hex}")
    for path in filter(fs.exists, (folder, _move_marker_path(folder))):
        fs.move(path, f"{backup_folder}/{posixpath.basename(path)}")


class InputFiles(NamedTuple):
    """Input files and the published ``output`` they belong to (None for external data)."""

    output: PublishedOutput | None
    files: list[str]

    def side_table(self, name: str) -> list[str]:
        """Return a side table's files if these inputs cover the full output, else an empty list."""
        is_full_output = self.output and self.files == self.output.files()
        return self.output.files(name) if is_full_output else []

    def roots(self) -> set[str]:
        """Return the base paths of the files, above any partition directories."""
        if self.output:
            return {self.output.folder}
        return {
            [*_candidate_output_folders(posixpath.dirname(path))][-1]
            for path in self.files
        }


def _candidate_output_folders(folder: str) -> Iterator[str]:
    """Yield the directory and each ancestor that it could be a partition of."""
    yield folder
    while "=" in posixpath.basename(folder):
        yield (folder := posixpath.dirname(folder))


def find_inputs(spark: SparkSession, pattern: str) -> list[InputFiles]:
    """Recursively list the files for a path or glob, grouped by published output.

    Outputs are detected among the matched paths, their ancestors and their descendants.
    """
    fs = FileSystem(spark, pattern)
    entries = fs.find(pattern)
    folders = {e.path if e.is_folder else posixpath.dirname(e.path) for e in entries}
    candidates = sorted(
        {root for folder in folders for root in _candidate_output_folders(folder)}
    )
    outputs = {
        root: output for root in candidates if (output := PublishedOutput.at(fs, root))
    }
    paths_by_output = defaultdict(list, {folder: [] for folder in outputs})
    for path in sorted({entry.path for entry in entries if not entry.is_folder}):
        output_folders = filter(
            outputs.get, _candidate_output_folders(posixpath.dirname(path))
        )
        paths_by_output[next(output_folders, None)].append(path)
    return [
        InputFiles(outputs.get(folder), paths)
        for folder, paths in paths_by_output.items()
    ]


def find_verified_inputs(
    spark: SparkSession, pattern: str, content_type: str | None = None
) -> list[InputFiles]:
    """Return non-empty :func:`find_inputs` groups after verifying integrity and content type."""
    inputs = find_inputs(spark, pattern)
    for output, _ in inputs:
        if output:
            output.require_whole(content_type)
    return [group for group in inputs if group.files]
