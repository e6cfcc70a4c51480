"""A Parquet table with atomic append, upsert and overwrite.

Plain Parquet has neither MERGE nor an atomic overwrite, so Spark writes every change to a new folder, and
a commit then lists the active folders: *parts*, which hold the base rows, and *patches*, whose rows override
those with the same key. A failed write is never committed, and a committed folder is never modified or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.types import StructType

from quaybook.functions.values import quoted
from quaybook.operators.columns import select_by_name
from quaybook.operators.keyed import upsert_rows
from quaybook.runtime.filesystem import FileSystem
from quaybook.runtime.scratch import MaterializedResult, create_empty_df, save
from quaybook.schemas import LONG, build_struct
from quaybook.storage.commits import CommitLog

# Up to this size, an upsert rewrites the table (copy-on-write). Above it, only the changed rows are written.
REWRITE_BYTES = 64 * 2**20
# Folders are compacted when a table has this many parts below this size, or this many patches.
MAX_SMALL_PARTS = 32
SMALL_PARTITION_BYTES = 8 * 2**30
MAX_PATCHES = 16
# Approximate file size of compacted parts.
TARGET_FILE_BYTES = 128 * 2**20
# Patches that reach this fraction of the parts' size are merged into the parts rather than with each other.
MAX_PATCH_SHARE = 0.25
MAX_COMMIT_ATTEMPTS = 100
# The version of a newly created table.
FIRST_VERSION = 1

# Rows to write, or a function that derives them from the table's current rows. On a commit conflict,
# the function is called again on the latest snapshot.
Change = DataFrame | Callable[[DataFrame], DataFrame]
# Maps each folder to its size in bytes.
FolderSizes = Mapping[str, int]


class CommitConflict(RuntimeError):
    """Raised when every commit attempt conflicts with a concurrent writer."""


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: its folders and its commit metadata (`notes`)."""

    version: int = 0
    parts: FolderSizes = field(default_factory=dict)
    patches: FolderSizes = field(default_factory=dict)
    notes: Mapping[str, str] = field(default_factory=dict)

    @property
    def size(self) -> int:
        return sum(self.parts.values()) + sum(self.patches.values())

    def added_since(self, older: Snapshot) -> Snapshot:
        """Return a snapshot of only the folders added since `older`. They contain every row written in between."""
        parts = {
            name: size for name, size in self.parts.items() if name not in older.parts
        }
        patches = {
            name: size
            for name, size in self.patches.items()
            if name not in older.patches
        }
        return replace(self, parts=parts, patches=patches)


class Table:
    """The table at `path`, created if it does not exist.

    `seed` is existing Parquet data that initializes a new table. It is read in place, never copied or modified,
    and its missing columns are read as null. An existing table with a different definition raises ValueError.

    Compaction sorts the rows by the `cluster_by` columns, so filters on those columns can skip whole files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        seed: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.cluster_by = list(cluster_by)
        layout = {
            "key": self.key,
            "partition_by": self.partition_by,
            "cluster_by": self.cluster_by,
        }
        self._definition = {"schema": self.schema.jsonValue(), **layout}
        self._fs = FileSystem(spark, path)
        self._log = CommitLog(self._fs, f"{path}/_commits")
        if self._log.latest()[1] is None:
            self._commit(
                Snapshot(parts=_get_seed_folder_sizes(spark, seed) if seed else {})
            )
        if self._log.latest()[1]["definition"] != self._definition:
            raise ValueError(
                f"the table at {path} exists with other columns, key or layout"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table | None:
        """Open the table at `path` using its stored definition, or return None if it does not exist."""
        manifest = CommitLog(FileSystem(spark, path), f"{path}/_commits").latest()[1]
        if manifest is None:
            return None
        definition = manifest["definition"]
        return cls(
            spark,
            path,
            **{**definition, "schema": StructType.fromJson(definition["schema"])},
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, by default the latest."""
        version, manifest = (
            self._log.latest()
            if version is None
            else (version, self._log.manifest(version))
        )
        return Snapshot(
            version, manifest["parts"], manifest["patches"], manifest["notes"]
        )

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a snapshot, by default the latest. Later commits do not affect the returned DataFrame."""
        snapshot = snapshot or self.snapshot()
        folders = [*snapshot.parts, *snapshot.patches]
        if not snapshot.patches or len(folders) == 1:
            return self._scan(folders, self.schema)
        # An anti-join allows predicate pushdown to the scan, and its right side only reads keys and versions.
        versioned_schema = build_struct(self.schema, _version=LONG)
        older_df = self._scan(folders[:-1], versioned_schema)
        patches_df = self._scan(snapshot.patches, versioned_schema)
        key_conditions = [
            older_df[quoted(name)] == patches_df[quoted(name)] for name in self.key
        ]
        override_conditions = [
            *key_conditions,
            zeroifnull(older_df["_version"]) < patches_df["_version"],
        ]
        return (
            older_df.join(patches_df, override_conditions, "left_anti")
            .drop("_version")
            .union(self._scan(folders[-1:], self.schema))
        )

    def read_unmerged(self) -> DataFrame:
        """Read the current rows, possibly along with superseded ones. Cheaper than `read` for immutable columns."""
        snapshot = self.snapshot()
        return self._scan([*snapshot.parts, *snapshot.patches], self.schema)

    def append(self, change: Change, **metrics: Column) -> MaterializedResult:
        """Append rows. In a keyed table, their keys must not already exist."""
        self._merge_small_parts()
        return self._transact(
            change,
            lambda old, new_folders: replace(old, parts={**old.parts, **new_folders}),
            metrics=metrics,
        )

    def replace(self, change: Change) -> MaterializedResult:
        """Overwrite the table with the given rows."""
        return self._transact(
            change, lambda old, new_folders: replace(old, parts=new_folders, patches={})
        )

    def upsert(self, change: Change) -> None:
        """Insert rows, or overwrite those with the same key. Input keys must be unique."""
        if self.snapshot().size > REWRITE_BYTES:
            self.patch(change)
        else:
            self.replace(
                lambda rows: upsert_rows(
                    rows, self._conform(_resolve_change(change, rows)), self.key
                )
            )

    def patch(
        self, change: Change, notes: Mapping[str, str | None] | None = None
    ) -> MaterializedResult:
        """Upsert by writing only the given rows (merge-on-read). Return them as written, including extra columns.

        `notes` are updated in the same commit. A value of None removes the entry.
        """

        def add_patch(old: Snapshot, new_folders: FolderSizes) -> Snapshot:
            merged_notes = {
                name: value
                for name, value in {**old.notes, **(notes or {})}.items()
                if value is not None
            }
            return (
                replace(old, patches={**old.patches, **new_folders}, notes=merged_notes)
                if new_folders
                else old
            )

        self._merge_patches()
        return self._transact(change, add_patch, as_patch=True)

    def ends_with(self, patch: MaterializedResult) -> bool:
        """Return whether `patch` is the latest patch, meaning its rows are still current."""
        return [self._locate(name) for name in self.snapshot().patches][-1:] == [
            patch.folder
        ]

    def compact(self) -> None:
        """Rewrite the table as one folder of evenly sized files, which any Parquet reader can use."""
        self.replace(self._evened)

    def unused_folders(self) -> list[str]:
        """List the folders that the current snapshot does not reference, for a retention policy to expire by age."""
        snapshot = self.snapshot()
        unused = set(self._fs.subfolders(f"{self.path}/data")) - {
            *snapshot.parts,
            *snapshot.patches,
        }
        return [self._locate(name) for name in sorted(unused)]

    def _transact(
        self,
        change: Change,
        build_snapshot: Callable[[Snapshot, FolderSizes], Snapshot],
        as_patch: bool = False,
        metrics: Mapping[str, Column] | None = None,
    ) -> MaterializedResult:
        """Write the change to a new folder and commit the result of `build_snapshot`, retrying on conflict."""
        result = None
        for _ in range(MAX_COMMIT_ATTEMPTS):
            old = self.snapshot()
            if result is None or as_patch or callable(change):
                rows = change(self.read(old)) if callable(change) else change
                result, new_folders = self._write(
                    self._as_patch(rows, old) if as_patch else self._conform(rows),
                    metrics,
                )
            new = build_snapshot(old, new_folders)
            if new == old or self._commit(new):
                return result
        raise CommitConflict(
            f"gave up on {self.path} after {MAX_COMMIT_ATTEMPTS} lost commits"
        )

    def _merge_small_parts(self) -> None:
        """Compact the small parts left by frequent appends. On a commit conflict, the next append tries again."""
        old = self.snapshot()
        if (
            sum(size < SMALL_PARTITION_BYTES for size in old.parts.values())
            >= MAX_SMALL_PARTS
        ):
            smallest_parts = sorted(old.parts, key=old.parts.get)[
                : MAX_SMALL_PARTS // 2
            ]
            rows = self._scan(smallest_parts, self.schema)
            file_count = (
                sum(map(old.parts.get, smallest_parts)) // TARGET_FILE_BYTES + 1
            )
            # Avoiding a shuffle keeps rows from the same write together, preserving data skipping for time filters.
            _, merged_parts = self._write(
                self._evened(rows) if self.partition_by else rows.coalesce(file_count)
            )
            remaining_parts = {
                name: size
                for name, size in old.parts.items()
                if name not in smallest_parts
            }
            self._commit(replace(old, parts={**remaining_parts, **merged_parts}))

    def _merge_patches(self) -> None:
        old = self.snapshot()
        if len(old.patches) < MAX_PATCHES:
            return
        if sum(old.patches.values()) >= MAX_PATCH_SHARE * sum(old.parts.values()):
            self.compact()
        else:
            _, merged_patches = self._write(
                self._as_patch(self._evened(self.read(replace(old, parts={}))), old)
            )
            self._commit(replace(old, patches=merged_patches))

    def _write(
        self, rows: DataFrame, metrics: Mapping[str, Column] | None = None
    ) -> tuple[MaterializedResult, FolderSizes]:
        """Write a new folder. Return the result and its manifest entry, which is empty if there were no rows."""
        # A Hive-style partition name lets several partitioned folders be read in one scan.
        name = f"write={uuid4().hex}"
        result = save(rows, self._locate(name), self.partition_by, **(metrics or {}))
        return result, {name: self._fs.size(result.folder)} if result.count else {}

    def _commit(self, snapshot: Snapshot) -> bool:
        manifest = {
            "parts": snapshot.parts,
            "patches": snapshot.patches,
            "notes": snapshot.notes,
        }
        return self._log.try_commit(
            snapshot.version + 1, {"definition": self._definition, **manifest}
        )

    def _check_columns(self, rows: DataFrame) -> None:
        actual_types = {
            column.name: column.dataType for column in rows.schema.toNullable()
        }
        mismatched_columns = [
            column.name
            for column in self.schema
            if actual_types.get(column.name) != column.dataType
        ]
        if mismatched_columns:
            raise ValueError(
                f"rows for {self.path} lack these columns or have them with other types: {mismatched_columns}"
            )

    def _conform(self, rows: DataFrame) -> DataFrame:
        self._check_columns(rows)
        return select_by_name(rows, self.schema.names)

    def _as_patch(self, rows: DataFrame, old: Snapshot) -> DataFrame:
        self._check_columns(rows)
        return rows.withColumn("_version", lit(old.version + 1).cast("long"))

    def _evened(self, rows: DataFrame) -> DataFrame:
        if not self.cluster_by:
            return rows.hint("rebalance", *self.partition_by)
        # Including the key keeps the range partitions balanced even when the other columns are heavily skewed.
        sort_columns = [
            quoted(name) for name in (*self.partition_by, *self.cluster_by, *self.key)
        ]
        return rows.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [self._locate(name) for name in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if not self.partition_by:
            return reader.parquet(*paths)
        return select_by_name(
            reader.option("basePath", f"{self.path}/data").parquet(*paths), schema.names
        )

    def _locate(self, name: str) -> str:
        """Resolve a manifest entry to a path.

        Table folders are listed by name so that the table can be moved. A seed is listed by its absolute path.
        """
        return name if "/" in name else f"{self.path}/data/{name}"


def _resolve_change(change: Change, current_df: DataFrame) -> DataFrame:
    return change(current_df) if callable(change) else change


def _get_seed_folder_sizes(spark: SparkSession, seed: str) -> FolderSizes:
    fs = FileSystem(spark, seed)
    return {fs.absolute(seed): fs.size(seed)}
