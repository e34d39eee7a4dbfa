"""Parquet tables with exactly-once batch writes.

Each batch commits one new directory, which is visible only once fully written and is never appended
to. The directory names serve as the commit log, so the data and the log cannot diverge: an
interrupted write leaves the previous state readable, and a replayed batch is skipped. A table has a
single writer at a time, which deletes its own commits' files once two snapshots supersede them.

Before each commit, the writer adds a marker file to the latest directory. A reader can therefore
validate its cached listing by checking only that directory, regardless of the number of commits.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from pairstats.operators.screening import split_by_membership_filter
from pairstats.sources.filesystem import FileSystem
from pairstats.sources.manifests import MANIFEST_FILE, set_aside, find_incomplete_moves
from pairstats.sources.tables import create_literal_df, write_table

_FOLLOWED = "_followed"


class Commit(NamedTuple):
    """A committed batch. ``is_complete`` marks a full snapshot that supersedes earlier commits."""

    batch: int
    is_complete: bool
    folder: str


def _snapshot_start_index(commits: list[Commit]) -> int:
    return max(
        (index for index, commit in enumerate(commits) if commit.is_complete), default=0
    )


def _active_folders(commits: list[Commit]) -> list[str]:
    return [commit.folder for commit in commits[_snapshot_start_index(commits) :]]


class BatchTable:
    """A table that each batch either appends to or overwrites."""

    partition_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._files = FileSystem(spark, path)
        self._own_commits: dict[int, Callable[[], None]] = {}
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return the committed batches, oldest first."""
        if not self._known or not self._is_latest(self._known[-1].folder):
            self._known = self._listed()
        return list(self._known)

    def _is_latest(self, folder: str) -> bool:
        """Check for the latest commit. Cleanup may delete the marker, but also the manifest."""
        exists = self._files.exists
        return not exists(f"{folder}/{_FOLLOWED}") and exists(
            f"{folder}/{MANIFEST_FILE}"
        )

    def _listed(self) -> list[Commit]:
        paths = self._files.glob(f"{self.path}/[0-9]*-batch*")
        folders = sorted(set(paths) - find_incomplete_moves(self._files, self.path))
        matches = (
            re.search(r"-batch(-?\d+)(-complete)?$", folder) for folder in folders
        )
        return [
            Commit(int(match[1]), bool(match[2]), match.string)
            for match in matches
            if match
        ]

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(commit.batch == batch_id for commit in self.commits())

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append the rows, unless the batch is already committed."""
        self._commit(self.commits(), batch_id, df, is_complete=False)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table, unless the batch is already committed."""
        self._commit(self.commits(), batch_id, df, is_complete=True)

    def read(self) -> DataFrame:
        """Read the current table. The result stays valid until two more snapshots are committed."""
        return self._read(_active_folders(self.commits()))

    def _commit(
        self, commits: list[Commit], batch_id: int, df: DataFrame, is_complete: bool
    ) -> None:
        if any(commit.batch == batch_id for commit in commits):
            return
        folder = (
            f"{self.path}/{len(commits):09d}-batch{batch_id}{'-complete' * is_complete}"
        )
        if commits:
            self._files.leave_note(f"{commits[-1].folder}/{_FOLLOWED}")
        set_aside(self._files, folder)
        write = partial(
            write_table, df.selectExpr(*self.columns), partition_by=self.partition_by
        )
        self._own_commits[len(commits)] = self._files.fill_new_folder(folder, write)
        self._known = [
            *commits,
            Commit(batch_id, is_complete, self._files.qualified(folder)),
        ]
        if is_complete:
            for index in [
                index
                for index in self._own_commits
                if index < _snapshot_start_index(commits)
            ]:
                self._own_commits.pop(index)()

    def _read(self, folders: list[str], **options: str) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        if self.partition_by and not options:
            dfs = (self._read([folder], basePath=folder) for folder in folders)
            return reduce(DataFrame.union, dfs)
        reader = self.spark.read.schema(self.schema).options(**options)
        return reader.parquet(*folders).selectExpr(*self.columns)


class CountTable(BatchTable):
    """A merge-on-read table with one row per key.

    ``combine`` maps each value column to the SQL aggregate that merges it; the other columns form
    the key. Rewriting the table for every batch would cost as much as all previous batches
    combined. Instead, batches are stored as deltas and merged on read. They are compacted into a
    new snapshot once their total size reaches the base table's, or there are too many of them.
    """

    MAX_WAITING = 30

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.combine = combine
        self.partition_by = partition_by
        self.keys = [name for name in self.columns if name not in combine]

    def merge(self, batch_id: int, df: DataFrame) -> None:
        """Upsert the rows, aggregating on existing keys, unless the batch is already committed."""
        commits = self.commits()
        folders = _active_folders(commits)
        base_size, *delta_sizes = list(map(self._files.size, folders)) or [0]
        should_compact = bool(delta_sizes) and (
            sum(delta_sizes) >= base_size or len(delta_sizes) >= self.MAX_WAITING
        )
        if should_compact:
            df = self._read(folders).union(df.selectExpr(*self.columns))
        self._commit(commits, batch_id, self._combined(df), should_compact)

    def read(
        self, where: Column | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, with one row per key.

        ``where`` is a predicate on key columns; on partition columns, it enables partition pruning.
        If ``near`` is given, most rows with no matching key in it are dropped before any shuffle.
        """
        folders = _active_folders(self.commits())
        df = self._read(folders)
        if where is not None:
            df = df.filter(where)
        if near:
            _, df = split_by_membership_filter(df, near, self.keys)
        return self._combined(df) if len(folders) > 1 else df

    def _combined(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            expr(f"{func}({name}) AS {name}") for name, func in self.combine.items()
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs).selectExpr(*self.columns)


class DecadeTable(BatchTable):
    """A table partitioned by language and decade, with dynamic partition overwrite semantics.

    A batch replaces only the partitions it contains and leaves all others untouched.
    """

    partition_by = ("lang", "decade")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch was committed."""
        latest_folders: dict[str, str] = {}
        for commit in self.commits():
            if commit.batch == before:
                break
            for partition in self._files.glob(f"{commit.folder}/lang=*/decade=*"):
                latest_folders[partition.removeprefix(commit.folder)] = commit.folder
        dfs = [
            self._read(
                [
                    base + name
                    for name in latest_folders
                    if latest_folders[name] == base
                ],
                basePath=base,
            )
            for base in sorted(set(latest_folders.values()))
        ]
        return reduce(DataFrame.union, dfs) if dfs else self._read([])

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the partitions written by the given batch."""
        return self._read(
            [commit.folder for commit in self.commits() if commit.batch == batch_id]
        )
