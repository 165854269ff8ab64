"""Parquet tables that jobs update across runs with atomic commits.

Each commit writes to a new directory, then creates the next commit marker, which lists the active
segments of each table::

    <path>/0000000007-3fa9c1d2/totals.changes/part-*.parquet
    <path>/0000000007-3fa9c1d2/files.appended/part-*.parquet
    <path>/_commits/0000000007

Readers use only the latest marker, so a run that fails at any point leaves committed tables intact.
If two writers race, one creates the marker and the other fails. No data is overwritten or deleted.
"""

import json
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallymill.operators.ranking import latest_per_key
from tallymill.plans.parallel import run_together
from tallymill.plans.sizing import get_broadcast_threshold, prevent_oversized_broadcast
from tallymill.sinks.buckets import read_bucketed, write_bucketed
from tallymill.sources import files
from tallymill.sources.tables import literal_table

# Optional boolean column on upserted rows; true deletes the row's key from the table.
TOMBSTONE_COLUMN = "_removed"

# Keyed tables are merge-on-read: a snapshot plus later change sets. Compaction rewrites the whole
# table, so it runs only when change sets are a large enough fraction of it or too numerous to list.
COMPACTION_CHANGE_SETS = 8
_COMPACTION_RATIO = 0.2
_MOST_FOLDERS = 256
_TARGET_FILE_BYTES = 2**27

_APPENDED = "appended"
_GATHERED = "gathered"
_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_BUCKETED = "bucketed"


@dataclass(frozen=True)
class Table:
    """A table definition. Tables with ``keys`` (never null) take upserts; others take appends.

    Lookups use all key columns, or only the first ``lookup_depth`` if it is set.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    lookup_depth: int | None = None

    @property
    def lookup_keys(self) -> list[str]:
        """The bucketing columns for large snapshots."""
        return list(self.keys[: self.lookup_depth])


class _TableSegment(NamedTuple):
    """One data directory of a table. ``folder`` is relative to the store's root path."""

    folder: str
    kind: str
    size: int
    buckets: int = 0


def _size(segments: Sequence[_TableSegment]) -> int:
    return sum(seg.size for seg in segments)


class TableStore:
    """A set of versioned tables under one root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._commits, self._version = 0, -1
        self._parts: dict[str, list[_TableSegment]] = {}

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "TableStore":
        """Open an existing store, such as a saved model's, and raise if it has no commits."""
        store = cls(spark, path)
        if store.is_new():
            raise FileNotFoundError(f"nothing has been saved under {path}")
        return store

    def version(self) -> int:
        """Return the latest committed version (zero-based), or -1 if there are no commits."""
        self._refresh()
        return self._version

    def is_new(self) -> bool:
        """Return whether the store has no commits yet."""
        return self.version() < 0

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit. A table that was never written is empty."""
        return self._assemble(table, self._live(table))

    def matching(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Return the stored rows whose lookup keys appear in the materialized ``lookup_df``.

        Large snapshots are bucketed, so only the lookup keys are shuffled.
        """
        keys_df = lookup_df.select(
            *(_cast_to_schema(table)[name] for name in table.lookup_keys)
        )
        keys_df = prevent_oversized_broadcast(keys_df)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df.join(keys_df, table.lookup_keys, "semi").select(*df.columns)

        return self._assemble(table, self._live(table), filter_by_keys)

    def commit(
        self,
        *,
        replace: Mapping[Table, DataFrame] | None = None,
        append: Mapping[Table, DataFrame] | None = None,
        upsert: Mapping[Table, DataFrame] | None = None,
        version: int | None = None,
    ) -> None:
        """Commit changes to multiple tables atomically.

        Args:
            replace: new contents for tables to overwrite in full.
            append: rows to append.
            upsert: rows to insert or update, at most one per key. Only these rows are written,
                so the cost scales with the size of the change rather than the table.
            version: the version to commit. Defaults to the next one.
        """
        latest = self.version()
        version = latest + 1 if version is None else version
        if version <= latest:
            raise ValueError(
                f"{self.path} is at version {latest} and cannot take version {version}"
            )
        marker_path = self._marker(self._commits)
        segments = self._parts
        commit_dir = f"{self._commits:010d}-{uuid.uuid4().hex[:8]}"
        write_fns = (self._replace, self._append, partial(self._upsert, version))
        write_tasks = {
            table.name: partial(
                write_fn, table, df, segments.get(table.name, []), commit_dir
            )
            for write_fn, tables in zip(write_fns, (replace, append, upsert))
            for table, df in (tables or {}).items()
        }
        updated_segments = dict(
            zip(write_tasks, run_together(self.spark, *write_tasks.values()))
        )
        manifest = json.dumps(
            {"version": version, "tables": segments | updated_segments}
        )
        try:
            files.create_marker(self.spark, marker_path, manifest)
        except FileExistsError:
            raise RuntimeError(
                f"another writer has changed {self.path} in the meantime"
            ) from None

    def superseded_folders(self, table: Table) -> list[str]:
        """List compacted, replaced or orphaned directories that a retention policy may expire."""
        active_dirs = {seg.folder for seg in self._live(table)}
        names = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{commit_dir}/{name}"
            for commit_dir in names
            if commit_dir[0].isdigit() and commit_dir < f"{self._commits:010d}"
            for name in files.list_names(self.spark, f"{self.path}/{commit_dir}")
            if name.startswith(f"{table.name}.")
            and f"{commit_dir}/{name}" not in active_dirs
        ]

    def _marker(self, commit_index: int) -> str:
        return f"{self.path}/_commits/{commit_index:010d}"

    def _refresh(self) -> None:
        """Load the latest commit marker, using exponential search to avoid listing all markers."""
        commits, step = self._commits, 1
        while step:
            found = files.exists(self.spark, self._marker(commits + step - 1))
            commits, step = (
                (commits + step, 2 * step) if found else (commits, step // 2)
            )
        if not commits:
            self._require_no_markers()
        if commits > self._commits:
            manifest = json.loads(
                files.read_marker(self.spark, self._marker(commits - 1))
            )
            tables = manifest["tables"].items()
            self._parts = {
                name: [_TableSegment(*seg) for seg in segments]
                for name, segments in tables
            }
            self._commits, self._version = commits, manifest["version"]

    def _require_no_markers(self) -> None:
        """Raise on legacy commit markers so an old store is not mistaken for an empty one."""
        names = files.list_names(self.spark, f"{self.path}/_commits")
        if any("-" in name for name in names):
            raise RuntimeError(
                f"{self.path} has the layout of version 0.1; rebuild it elsewhere"
            )

    def _live(self, table: Table) -> list[_TableSegment]:
        self._refresh()
        return self._parts.get(table.name, [])

    def _scan(
        self, table: Table, segments: Sequence[_TableSegment], extra_columns: str = ""
    ) -> DataFrame:
        schema = table.schema + extra_columns
        paths = [f"{self.path}/{seg.folder}" for seg in segments]
        if not segments:
            return literal_table(self.spark, [], schema)
        if segments[0].buckets:
            return read_bucketed(
                self.spark, *paths, schema, table.lookup_keys, segments[0].buckets
            )
        return self.spark.read.schema(schema).parquet(*paths)

    def _assemble(
        self,
        table: Table,
        segments: Sequence[_TableSegment],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        change_sets = [seg for seg in segments if seg.kind == _CHANGES]
        base_df = filter_fn(
            self._scan(table, [seg for seg in segments if seg.kind != _CHANGES])
        )
        if not change_sets:
            return base_df
        all_changes_df = self._scan(
            table, change_sets, f", {TOMBSTONE_COLUMN} boolean, _version bigint"
        )
        changes_df = filter_fn(all_changes_df)
        changed_keys_df = prevent_oversized_broadcast(
            changes_df.select(*table.keys), all_changes_df
        )
        unchanged_df = base_df.join(changed_keys_df, list(table.keys), "anti")
        if len(change_sets) > 1:
            changes_df = latest_per_key(changes_df, table.keys, "_version")
        upserts_df = changes_df.where(~col(TOMBSTONE_COLUMN))
        return unchanged_df.select(*base_df.columns).union(
            upserts_df.select(*base_df.columns)
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        commit_dir: str,
        kind: str,
        num_buckets: int = 0,
    ) -> _TableSegment:
        """Cast the rows to the table's schema and write them as a new segment."""
        segment_dir = f"{commit_dir}/{table.name}.{kind}"
        path = f"{self.path}/{segment_dir}"
        extra_columns = (TOMBSTONE_COLUMN, "_version") if kind == _CHANGES else ()
        typed_df = df.select(*_cast_to_schema(table).values(), *extra_columns)
        if num_buckets:
            write_bucketed(typed_df, path, table.lookup_keys, num_buckets)
        else:
            typed_df.write.parquet(path)
        return _TableSegment(
            segment_dir, kind, files.total_bytes(self.spark, path), num_buckets
        )

    def _replace(
        self, table: Table, df: DataFrame, _: list[_TableSegment], commit_dir: str
    ) -> list[_TableSegment]:
        segments = [self._write(table, df, commit_dir, _SNAPSHOT)]
        return (
            self._folded_if_due(table, segments, commit_dir) if table.keys else segments
        )

    def _append(
        self,
        table: Table,
        df: DataFrame,
        active_segments: list[_TableSegment],
        commit_dir: str,
    ) -> list[_TableSegment]:
        """Append a segment. When too many small ones accumulate, compact them, each only once."""
        segments = [*active_segments, self._write(table, df, commit_dir, _APPENDED)]
        small_segments = [
            seg
            for seg in segments
            if seg.kind == _APPENDED and seg.size < _TARGET_FILE_BYTES
        ]
        if len(small_segments) <= _MOST_FOLDERS:
            return segments
        compacted = self._write(
            table, self._scan(table, small_segments), commit_dir, _GATHERED
        )
        return [*(seg for seg in segments if seg not in small_segments), compacted]

    def _upsert(
        self,
        version: int,
        table: Table,
        df: DataFrame,
        active_segments: list[_TableSegment],
        commit_dir: str,
    ) -> list[_TableSegment]:
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        if not active_segments:
            return self._replace(
                table, df.where(~col(TOMBSTONE_COLUMN)), active_segments, commit_dir
            )
        versioned_df = df.withColumn("_version", lit(version).cast("bigint"))
        change_set = self._write(table, versioned_df, commit_dir, _CHANGES)
        return self._folded_if_due(table, [*active_segments, change_set], commit_dir)

    def _folded_if_due(
        self, table: Table, segments: list[_TableSegment], commit_dir: str
    ) -> list[_TableSegment]:
        """Compact the table if needed, into roughly file-sized buckets if too large to broadcast."""
        total_bytes = _size(segments)
        broadcast_threshold = get_broadcast_threshold(self.spark)
        change_sets = segments[1:]
        too_many_changes = (
            len(change_sets) >= COMPACTION_CHANGE_SETS
            and _size(change_sets) >= _COMPACTION_RATIO * total_bytes
        )
        unbucketed_bytes = _size([seg for seg in segments if not seg.buckets])
        if not (
            too_many_changes
            or unbucketed_bytes
            > max(broadcast_threshold, _COMPACTION_RATIO * total_bytes)
            or len(segments) > _MOST_FOLDERS
        ):
            return segments
        merged_df = self._assemble(table, segments)
        if total_bytes <= broadcast_threshold:
            return [self._write(table, merged_df, commit_dir, _SNAPSHOT)]
        num_buckets = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(total_bytes / _TARGET_FILE_BYTES),
        )
        return [self._write(table, merged_df, commit_dir, _BUCKETED, num_buckets)]


def _cast_to_schema(table: Table) -> dict[str, Column]:
    """Map each column name to an expression that casts it to its declared type."""
    fields = StructType.fromDDL(table.schema)
    return {field.name: col(field.name).cast(field.dataType) for field in fields}
