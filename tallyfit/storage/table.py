"""Versioned Parquet tables that support overwrite, append and upsert without deleting files.

Each write goes to a new versioned subdirectory and is committed once Spark writes its ``_SUCCESS`` marker.
Readers never see partial writes, and rewriting a committed version is a no-op, which makes retries idempotent.
"""

import uuid
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from tallyfit.session import run_concurrently
from tallyfit.storage.filesystem import glob_paths, size_in_bytes
from tallyfit.storage.workspace import checkpoint, shared_folder

MAX_UNMERGED_UPSERTS = 16


class _Commit(NamedTuple):
    """A committed write, which supersedes all earlier commits from version ``since`` onwards."""

    version: int
    since: int
    folder: str


class Table:
    """A versioned table stored in a directory. With a ``key``, reads return the latest row for each key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self._schema = None

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return [commit.version for commit in self._writes()]

    def exists(self, as_of: int | None = None) -> bool:
        """Return whether the table has any commits, up to version ``as_of`` if given."""
        return bool(self._live(as_of))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot at version ``as_of``."""
        active_commits = self._live(as_of)
        if not active_commits:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._merged(active_commits)

    def written_in(self, version: int) -> DataFrame:
        """Read only the rows written in the given version."""
        return self._scan(
            [commit for commit in self._writes() if commit.version == version]
        )

    def superseded_folders(self) -> list[str]:
        """List subdirectories unused by the latest snapshot. They are safe to delete once all jobs have completed."""
        active_commits = self._live()
        return [
            commit.folder for commit in self._writes() if commit not in active_commits
        ]

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them read back from storage."""
        return self._write(rows, version, since=0)

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``rows`` and return them read back from storage."""
        return self._write(rows, version, since=None)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert by key, writing only ``rows``.

        Small commits are compacted once too many accumulate. Compaction skips the oldest commits as long as each is
        larger than all newer ones combined.
        """
        if not self.key:
            raise ValueError(
                f"The table at {self.path} needs a key to be upserted into"
            )
        active_commits = self._live()
        if len(active_commits) <= MAX_UNMERGED_UPSERTS:
            self.append(rows, version)
            return
        sizes = [size_in_bytes(self.spark, commit.folder) for commit in active_commits]
        compact_from = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(active_commits) - 1,
        )
        self._write(
            self._overlay(
                self._merged(active_commits[compact_from:]), checkpoint(rows)
            ),
            version,
            active_commits[compact_from].since,
        )

    def _write(
        self, rows: DataFrame, version: int | None, since: int | None
    ) -> DataFrame:
        committed_versions = self.versions()
        if version in committed_versions:
            return self.written_in(version)
        version = (
            max(committed_versions, default=-1) + 1 if version is None else version
        )
        since = version if since is None else since
        folder = f"{self.path}/{version:010d}-since-{since}-{uuid.uuid4().hex[:12]}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        self._schema = rows.schema
        return self._scan([_Commit(version, since, folder)])

    def _writes(self) -> list[_Commit]:
        commits = {}
        for marker in glob_paths(self.spark, f"{self.path}/[0-9]*-since-*/_SUCCESS"):
            folder = marker.rpartition("/")[0]
            version, _, since, _ = folder.rpartition("/")[2].split("-")
            commits.setdefault(version, _Commit(int(version), int(since), folder))
        return list(commits.values())

    def _live(self, as_of: int | None = None) -> list[_Commit]:
        active_commits = []
        for commit in reversed(self._writes()):
            if as_of is None or commit.version <= as_of:
                active_commits.append(commit)
                as_of = commit.since - 1
        return active_commits[::-1]

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(commit.folder for commit in commits))

    def _merged(self, commits: Sequence[_Commit]) -> DataFrame:
        """Return the latest row for each key.

        The oldest commit is usually by far the largest, so it is anti-joined rather than aggregated.
        """
        if not self.key or len(commits) == 1:
            return self._scan(commits)
        updates = self._scan(commits[1:])
        if len(commits) > 2:
            latest_row = max_by(struct(*updates.columns), col("_metadata.file_path"))
            updates = (
                updates.groupBy(*self.key).agg(latest_row.alias("row")).select("row.*")
            )
        return self._overlay(self._scan(commits[:1]), updates)

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        return updates.unionByName(base.join(updates, self.key, "left_anti"))


class OutputFolder:
    """The output directory for a job's tables. Defaults to a new subdirectory of the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            path or f"{shared_folder(spark)}/output-{uuid.uuid4().hex[:12]}"
        ).rstrip("/")

    def subfolder(self, name: str) -> str:
        """Return the path for a table or streaming checkpoint."""
        return f"{self.path}/{name}"

    def table(self, name: str, key: Sequence[str] = ()) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.subfolder(name), key)

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite the named tables concurrently and return them read back from storage."""
        write_actions = (
            partial(self.table(name).replace, df) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *write_actions)))
