"""Merge-on-read Parquet upserts whose cost scales with the change rather than the table size.

An upsert only adds a versioned folder under `<table>/_changes`, committed by a marker file, so an
interrupted upsert leaves the table intact and is safe to retry. Reads merge the latest changes for
each key into the base rows. Periodic compaction rewrites the affected calendar months in full, as a
snapshot that supersedes them; other months are never rewritten.

Spark's Parquet reader does no data skipping for `timestamp_ntz` filters, even though the plan lists
them as pushed down. Data is therefore partitioned by month, so reads can prune partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, takewhile

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from barloom.functions.text import column_named
from barloom.plans.joins import LookupTable
from barloom.plans.months import in_months, month_number, count_rows_by_month
from barloom.schema import Keys
from barloom.sources.folders import Folder, TemporaryFolder
from barloom.sources.parquet import TABLE_COMPRESSION, save_parquet

# Number of changes after which the affected months are compacted into a snapshot.
COMPACT_AFTER = 32
# Maximum number of changed keys to broadcast. Only months that do not fit are shuffled.
BROADCAST_KEYS = 500_000

_VERSION_COLUMN = "change_no"
_KEYS_PREFIX = "_keys-"
_SNAPSHOT_COLUMN = "snapshot_no"
_MONTH_COLUMN = "month_no"
_FINISHED = "_FINISHED"
_TAILS = "_TAILS"

# Folders created by this process, keyed by table path. It never deletes any others.
_own_folders: dict[str, set[str]] = {}


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer Parquet table that supports upserts by key.

    Keys must not be null. A date or timestamp key determines each row's month partition; without
    one, the table is treated as a single partition.
    """

    spark: SparkSession
    path: str
    keys: Keys

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open a table for reading, using the key columns stored in its metadata."""
        key_markers = cls(spark, path, ())._changes.children(_KEYS_PREFIX)
        return cls(spark, path, key_markers[0].split("-")[1:] if key_markers else ())

    def create(self, rows: DataFrame) -> None:
        """Create a table partitioned by month. The path must not already exist."""
        if Folder(self.spark, self.path).exists():
            raise FileExistsError(
                f"not creating a table at {self.path}: the path exists"
            )
        save_parquet(
            self._by_month(rows), self.path, "error", _MONTH_COLUMN, TABLE_COMPRESSION
        )
        if not self._saved_months([]):
            # Empty input produces no partitions, so write an empty file to preserve the schema.
            save_parquet(rows.limit(0), self.path, "append")
        self._record_keys()

    def start_with(self, rows: DataFrame) -> None:
        """Initialize a job's table with a month-partitioned snapshot, unless one is committed."""
        if not self._live_versions()[0]:
            self._save(self._by_month(rows), self._snapshot(-1), _MONTH_COLUMN)

    def read(
        self, schema: StructType | str | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were `before` a recent version.

        If `schema` is given, a keyed table that has never been written reads as empty.
        """
        return (
            self._rows(schema, before)
            if self.keys
            else self._reader(schema).parquet(self.path)
        )

    def read_months(
        self, months: Collection[int], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the current rows for `months`. Files not partitioned by month are fully scanned."""
        rows = self._rows(schema, only=months)
        return rows.filter(self._in_months(rows, months))

    def upsert(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Replace all rows for each key in `rows`, and return `rows` read back from storage.

        Streaming jobs pass the batch ID as `version`, which makes batch replays idempotent.
        """
        snapshots, changes = self._live_versions()
        next_version = max([-1, *snapshots, *changes]) + 1
        version = next_version if version is None else version
        target = self._change(version)
        if next_version == 0:
            self._record_keys()
        if version >= next_version:
            self._save(rows, target)
            if len(changes) + 1 >= COMPACT_AFTER:
                self._compact([version, *changes])
        return self._reader(rows.schema).parquet(target.path)

    def upsert_tails(self, rows: DataFrame) -> DataFrame:
        """Upsert `rows`, which must contain every row of each series from some timestamp onward.

        Readers can then filter out replaced rows with one cutoff per series, avoiding a shuffle.
        """
        snapshots, changes = self._live_versions()
        version = max([-1, *snapshots, *changes]) + 1
        saved_df = self.upsert(rows, version)
        self._change(version).mark(_TAILS)
        return saved_df

    def has_version(self, version: int) -> bool:
        """Return whether the upsert with this version has been committed."""
        return (self._change(version) / _FINISHED).exists()

    def superseded(self) -> list[str]:
        """List the folders that were already obsolete before the latest snapshot.

        A long-running writer deletes the ones it created. Folders from earlier runs are left for
        the storage owner to clean up.
        """
        latest = max(self._live_versions()[0], default=0)
        snapshots = self._live_versions(before=latest)[0]
        referenced_paths = {
            folder.path for folder in self._saved_months(snapshots).values()
        }
        changes = self._finished(_VERSION_COLUMN, before=max(snapshots, default=-1) + 1)
        folders = [*map(self._snapshot, snapshots[1:]), *map(self._change, changes)]
        return [
            folder.path for folder in folders if folder.path not in referenced_paths
        ]

    @property
    def _changes(self) -> Folder:
        return Folder(self.spark, self.path) / "_changes"

    def _change(self, version: int) -> Folder:
        return self._changes / f"{_VERSION_COLUMN}={version}"

    def _snapshot(self, version: int) -> Folder:
        return self._changes / f"{_SNAPSHOT_COLUMN}={version}"

    def _record_keys(self) -> None:
        self._changes.mark(_KEYS_PREFIX + "-".join(self.keys))

    def _rows(
        self,
        schema: StructType | str | None,
        before: int | None = None,
        only: Collection[int] | None = None,
    ) -> DataFrame:
        snapshots, changes = self._live_versions(before)
        months = self._saved_months(snapshots)
        base_dfs = []
        if self._has_plain_files() or (schema is None and not (months or changes)):
            unpartitioned_df = self._reader(schema).parquet(self.path)
            schema = unpartitioned_df.schema
            base_dfs.append(
                unpartitioned_df.filter(~self._in_months(unpartitioned_df, months))
            )
        if months:
            selected = [month for month in months if only is None or month in only]
            # If no partition is selected, read an arbitrary one to get the schema.
            paths = [
                (months[m] / f"{_MONTH_COLUMN}={m}").path
                for m in selected or [max(months)]
            ]
            base_dfs.append(
                self._reader(schema).parquet(*paths).filter(lit(bool(selected)))
            )
        if (
            changes
            and base_dfs
            and all((self._change(v) / _TAILS).exists() for v in changes)
        ):
            return self._overlay_tails(reduce(DataFrame.unionByName, base_dfs), changes)
        if changes:
            updates_df = self._newest_rows(changes, schema)
            return (
                self._overlay(reduce(DataFrame.unionByName, base_dfs), updates_df)
                if base_dfs
                else updates_df
            )
        if not base_dfs:
            return self.spark.createDataFrame([], schema).limit(0)
        return reduce(DataFrame.unionByName, base_dfs)

    def _has_plain_files(self) -> bool:
        folder = Folder(self.spark, self.path)
        return (
            folder.exists()
            and not folder.has_child(f"{_MONTH_COLUMN}=")
            and any(folder.data_files())
        )

    def _live_versions(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return committed snapshot versions and uncompacted change versions, both newest first."""
        snapshots = list(self._finished(_SNAPSHOT_COLUMN, before))
        latest = max(snapshots, default=-1)
        return snapshots, list(
            takewhile(lambda v: v > latest, self._finished(_VERSION_COLUMN, before))
        )

    def _finished(self, kind: str, before: int | None) -> Iterator[int]:
        """Yield the committed versions of one folder kind (snapshot or change), newest first."""
        versions = (
            int(name.split("=")[1]) for name in self._changes.children(f"{kind}=")
        )
        for version in sorted(versions, reverse=True):
            is_earlier = before is None or version < before
            if (
                is_earlier
                and (self._changes / f"{kind}={version}" / _FINISHED).exists()
            ):
                yield version

    def _saved_months(self, snapshots: list[int]) -> dict[int, Folder]:
        """Map each month partition to the latest snapshot containing it, or to the table root."""
        return {
            int(name.split("=")[1]): folder
            for folder in (
                Folder(self.spark, self.path),
                *map(self._snapshot, reversed(snapshots)),
            )
            for name in folder.children(f"{_MONTH_COLUMN}=")
        }

    def _time_key(self, rows: DataFrame) -> str | None:
        time_cols = (
            name
            for name, dtype in rows.dtypes
            if dtype.startswith(("date", "timestamp"))
        )
        return next((name for name in time_cols if name in self.keys), None)

    def _in_months(self, rows: DataFrame, months: Collection[int]) -> Column:
        time_col = self._time_key(rows)
        return in_months(rows, months, time_col) if time_col else lit(bool(months))

    def _reader(self, schema: StructType | str | None) -> DataFrameReader:
        return self.spark.read if schema is None else self.spark.read.schema(schema)

    def _changed_rows(
        self, versions: list[int], schema: StructType | str | None
    ) -> DataFrame:
        paths = [self._change(version).path for version in versions]
        return (
            self._reader(schema).option("basePath", self._changes.path).parquet(*paths)
        )

    def _newest_rows(
        self, versions: list[int], schema: StructType | str | None
    ) -> DataFrame:
        if len(versions) == 1:
            return self._reader(schema).parquet(self._change(versions[0]).path)
        rows = self._changed_rows(versions, schema)
        rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(desc(_VERSION_COLUMN))
        )
        return (
            rows.withColumn("_age", rank)
            .filter("_age = 1")
            .drop("_age", _VERSION_COLUMN)
        )

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        join_keys = list(self.keys)
        time_col = self._time_key(base_df)
        keys_df = updates_df.select(*join_keys)
        if time_col is None:
            unchanged_df = base_df.join(keys_df, join_keys, "anti")
        else:
            counts = count_rows_by_month(keys_df, time_col)
            months_by_size = sorted(counts, key=counts.get)
            totals = accumulate(map(counts.get, months_by_size))
            large_months = [
                month
                for month, total in zip(months_by_size, totals)
                if total > BROADCAST_KEYS
            ]
            is_large = in_months(base_df, large_months, time_col)
            small_df = base_df.filter(~is_large).join(
                broadcast(keys_df.filter(~is_large)), join_keys, "anti"
            )
            unchanged_df = small_df.union(
                base_df.filter(is_large).join(
                    keys_df.filter(is_large), join_keys, "anti"
                )
            )
        return unchanged_df.unionByName(updates_df).select(
            *map(column_named, base_df.columns)
        )

    def _overlay_tails(self, base_df: DataFrame, versions: list[int]) -> DataFrame:
        """Keep rows that precede their series' earliest timestamp in any later version."""
        time_col = self._time_key(base_df)
        all_versions = [-1, *versions]
        series_keys = [name for name in self.keys if name != time_col]
        updates_df = self._changed_rows(versions, base_df.schema)
        cutoff_exprs = (
            F.min(when(col(_VERSION_COLUMN) > v, col(time_col))) for v in all_versions
        )
        cutoff_map = map_from_arrays(lit(all_versions), array(*cutoff_exprs))
        cutoffs = LookupTable(
            updates_df.groupBy(*series_keys).agg(cutoff_map.alias("_ends")), series_keys
        )
        rows = cutoffs.join(
            base_df.withColumn(_VERSION_COLUMN, lit(-1)).unionByName(updates_df),
            "left",
            time_col,
        )
        is_current = coalesce(
            col(time_col) < try_element_at("_ends", _VERSION_COLUMN), lit(True)
        )
        return rows.filter(is_current).select(*map(column_named, base_df.columns))

    def _by_month(self, rows: DataFrame) -> DataFrame:
        """Add the month column, rebalance so file counts scale with month size, and sort by key."""
        time_col = self._time_key(rows)
        month = coalesce(month_number(time_col), lit(0)) if time_col else lit(0)
        rebalanced_df = rows.withColumn(_MONTH_COLUMN, month).hint(
            "rebalance", _MONTH_COLUMN
        )
        return rebalanced_df.sortWithinPartitions(_MONTH_COLUMN, *self.keys)

    def _compact(self, changes: list[int]) -> None:
        updates_df = self._newest_rows(changes, None)
        time_col = self._time_key(updates_df)
        rows = (
            self.read_months(count_rows_by_month(updates_df, time_col))
            if time_col
            else self.read()
        )
        self._save(self._by_month(rows), self._snapshot(changes[0]), _MONTH_COLUMN)
        owned_paths = _own_folders.get(self.path, set())
        for path in owned_paths.intersection(self.superseded()):
            TemporaryFolder(self.spark, path).remove()
            owned_paths.remove(path)

    def _save(
        self, rows: DataFrame, folder: Folder, partition_by: str | None = None
    ) -> None:
        if not folder.exists():
            _own_folders.setdefault(self.path, set()).add(folder.path)
        save_parquet(rows, folder.path, "overwrite", partition_by, TABLE_COMPRESSION)
        folder.mark(_FINISHED)
