"""Versioned Parquet tables with atomic commits.

Overwriting a directory in place destroys the old table before the new one is complete. Instead,
each write is a regular Spark write to a new numbered directory under the table path, such as
`00000003-full`, and is committed once Spark creates its `_SUCCESS` marker. A table consists of its
latest full write plus all subsequent appends and upserts.

Nothing is ever deleted; `Table.superseded` lists the directories a retention job may expire. Each
table supports only one writer at a time.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchlake.functions.expressions import column_list, exprs
from pitchlake.operators.joins import anti_join
from pitchlake.operators.rows import union_all
from pitchlake.sources import files

# Tombstone flag: upserting a row with this column set to true deletes its key from the table.
DELETED_COLUMN = "_deleted"

# Row-level lineage recorded by jobs. Excluded from reads unless requested.
LINEAGE_COLUMN = "_lineage"

# Each pending upsert adds read overhead, so they are merged into one commit at this count. The
# whole table is compacted only once they reach this fraction of its size in bytes.
MAX_PENDING_UPSERTS, MAX_PENDING_SHARE = 16, 0.1

_FULL = "full"
_APPEND = "append"
_PARTITIONS = "partitions"
_UPSERTS = _UPSERT, _GATHERED = "upsert", "gathered"
_FOLDER_NAME_PATTERN = re.compile(r"(\d{8})-([a-z]+)(?:-([\w.-]+))?")


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str


class Table:
    """A Parquet table that supports replace, append and upsert operations.

    Appends and upserts accept a label, such as a batch ID. Each label is applied only once, making
    retries after a failure idempotent. `on_write` is called after every write.
    """

    def __init__(
        self, spark: SparkSession, path: str, on_write: Callable = lambda: None
    ):
        self.spark = spark
        self.path = path
        self._on_write = on_write
        self._written_schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_writes())

    def was_replaced(self) -> bool:
        """Return whether the table is based on a full write rather than an append or upsert."""
        return any(commit.kind == _FULL for commit in self._live_writes())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(
            commit.label == label and self._is_complete(commit)
            for commit in self._writes()
        )

    def folders(self) -> list[str]:
        """List the directories in the current snapshot, oldest first."""
        return [commit.folder for commit in self._live_writes()]

    def superseded(self) -> list[str]:
        """List the directories that only readers of older snapshots may still need."""
        live_commits = self._live_writes()
        latest_version = live_commits[-1].number if live_commits else 0
        folders = [
            c.folder
            for c in self._writes()
            if c.number < latest_version and c not in live_commits
        ]
        if any(commit.kind == _PARTITIONS for commit in live_commits):
            for name, versions in self._partition_versions().items():
                folders += [f"{folder}/{name}" for folder in versions[:-1]]
        return folders

    def read(self, lineage: bool = False) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        dfs: list[DataFrame] = []
        for kind, commits in groupby(
            self._published_writes(), key=lambda commit: commit.kind
        ):
            if kind in _UPSERTS:
                changes, key = self._newest_changes(list(commits))
                dfs = [anti_join(df, changes, key) for df in dfs]
                dfs.append(changes.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN))
            else:
                dfs.append(self._load([commit.folder for commit in commits]))
        return union_all(dfs) if lineage else union_all(dfs).drop(LINEAGE_COLUMN)

    def replace(
        self, rows: DataFrame, label: str = "", rows_per_file: int | None = None
    ) -> int:
        """Replace the table contents and return the number of rows written."""
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        return self._write(rows, self._next_folder(_FULL, label), **options)

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows to the table."""
        if not (label and self.has(label)):
            self._write(rows, self._next_folder(_APPEND, label))

    def upsert(self, rows: DataFrame, key: Sequence[str], label: str = "") -> None:
        """Upsert rows, replacing all existing rows with the same key using null-safe equality.

        Only the changed rows are written, so the cost does not depend on the size of the table.
        """
        if label and self.has(label):
            return
        changes = (
            rows
            if DELETED_COLUMN in rows.columns
            else rows.withColumn(DELETED_COLUMN, F.lit(False))
        )
        changes_with_metadata = changes.withMetadata(DELETED_COLUMN, {"key": list(key)})
        self._write(changes_with_metadata, self._next_folder(_UPSERT, label))
        self._limit_pending_upserts()

    def compact(self) -> str:
        """Compact the table into one directory that any Parquet reader can open; return its path."""
        latest_commit = self._published_writes()[-1]
        if latest_commit.kind != _FULL:
            self.replace(self.read(lineage=True), latest_commit.label)
        return self.folders()[0]

    def _limit_pending_upserts(self) -> None:
        live_commits = self._live_writes()
        pending = [commit for commit in live_commits if commit.kind in _UPSERTS]
        if len(pending) < MAX_PENDING_UPSERTS:
            return
        sizes = {
            commit: files.size(self.spark, commit.folder) for commit in live_commits
        }
        is_below_threshold = sum(map(sizes.get, pending)) < MAX_PENDING_SHARE * sum(
            sizes.values()
        )
        # Merging across an append would let earlier upserts mask the appended rows.
        if is_below_threshold and pending == live_commits[-len(pending) :]:
            changes, _ = self._newest_changes(pending)
            self._write(changes, self._next_folder(_GATHERED, pending[-1].label))
        else:
            self.compact()

    def _newest_changes(self, commits: list[_Commit]) -> tuple[DataFrame, list[str]]:
        """Return the rows from the latest upsert for each key, along with the key columns."""
        batches = [
            self._load([c.folder]).withColumn("_write", F.lit(c.number))
            for c in commits
        ]
        metadata = batches[0].schema[DELETED_COLUMN].metadata
        changes = union_all(batches)
        if len(batches) > 1:
            rank_sql = f"rank() OVER (PARTITION BY {column_list(metadata['key'])} ORDER BY _write DESC)"
            changes = changes.withColumn("_write", F.expr(rank_sql)).filter(
                "_write = 1"
            )
        return (
            changes.drop("_write").withMetadata(DELETED_COLUMN, metadata),
            metadata["key"],
        )

    def _writes(self) -> list[_Commit]:
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return [
            _Commit(int(m[1]), m[2], m[3] or "", f"{self.path}/{m[0]}")
            for m in matches
            if m
        ]

    def _is_complete(self, commit: _Commit) -> bool:
        return files.exists(self.spark, f"{commit.folder}/_SUCCESS")

    def _live_writes(self) -> list[_Commit]:
        live_commits, seen_merged_upsert = [], False
        for commit in reversed(self._writes()):
            if (
                seen_merged_upsert
                and commit.kind in _UPSERTS
                or not self._is_complete(commit)
            ):
                continue
            live_commits.append(commit)
            seen_merged_upsert |= commit.kind == _GATHERED
            if commit.kind == _FULL:
                break
        return live_commits[::-1]

    def _published_writes(self) -> list[_Commit]:
        if live_commits := self._live_writes():
            return live_commits
        raise FileNotFoundError(f"no table has been published at {self.path}")

    def _partition_versions(self) -> dict[str, list[str]]:
        """Map each partition, such as `season=2011`, to its commit directories, oldest first."""
        versions = defaultdict(list)
        for commit in self._published_writes():
            for name in files.list_names(self.spark, commit.folder):
                if "=" in name:
                    versions[name].append(commit.folder)
        return versions

    def _next_folder(self, kind: str, label: str) -> str:
        version = 1 + max((commit.number for commit in self._writes()), default=0)
        name = f"{version:08d}-{kind}" + (f"-{label}" if label else "")
        if not _FOLDER_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        return f"{self.path}/{name}"

    def _write(self, rows: DataFrame, folder: str, **options: int) -> int:
        observation = Observation()
        writer = rows.observe(observation, *exprs(rows="count(*)")).write.options(
            **options
        )
        self._save(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True),
            folder,
        )
        self._written_schemas[folder] = rows.schema
        self._on_write()
        return observation.get["rows"]

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.parquet(folder)

    def _load(self, folders: list[str]) -> DataFrame:
        return self.spark.read.load(
            folders, "parquet", self._written_schemas.get(folders[-1])
        )


class PartitionedTable(Table):
    """A table partitioned by an integer column, with support for replacing individual partitions."""

    _NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

    def __init__(self, spark: SparkSession, path: str, schema: str, column: str):
        super().__init__(spark, path)
        self.schema = schema
        self.column = column

    def replace_partitions(
        self, rows: DataFrame, partition_values: Iterable[int | None]
    ) -> None:
        """Atomically replace the listed partitions, truncating any that receive no rows."""
        folder = self._next_folder(_PARTITIONS, "")
        for value in partition_values:
            name = self._NULL_PARTITION if value is None else value
            files.make_folder(self.spark, f"{folder}/{self.column}={name}")
        self._write(rows, folder)

    def read(self, lineage: bool = False) -> DataFrame:
        """Read the latest version of each partition."""
        latest_folders = {
            name: versions[-1] for name, versions in self._partition_versions().items()
        }

        def read_live_partitions(folder: str) -> DataFrame:
            paths = [
                f"{folder}/{name}"
                for name in latest_folders
                if latest_folders[name] == folder
            ]
            return self.spark.read.load(paths, "parquet", self.schema, basePath=folder)

        df = union_all(
            map(
                read_live_partitions,
                sorted(set(latest_folders.values())) or self.folders(),
            )
        )
        return df if lineage else df.drop(LINEAGE_COLUMN)

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.mode("append").partitionBy(self.column).parquet(folder)
