"""Parquet tables with atomic, versioned commits.

Plain Parquet has no transactions, and overwriting a folder that a job also reads destroys it. Each
write therefore goes to a new folder and, once finished, is committed by a small version file that
lists the folders now making up the table::

    <root>/<table>/write=<id>/[season=<label>/[bucket=<number>/]]part-*.parquet
    <root>/<table>/_versions/00000007.json

An interrupted job leaves the last version intact, and a DataFrame is a snapshot of the version it
was read from. Only appends can run concurrently; any other writer fails on a commit conflict.
Partial updates preserve stored columns that the caller does not declare. This module never deletes
files: ``obsolete_folders`` lists the folders that a cleanup job can remove.
"""

import hashlib
import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from hoopmill.concurrency import run_concurrently
from hoopmill.sources.filesystem import Folder
from hoopmill.sources.increments import (
    Increment,
    LastWriteWins,
    Merge,
    Partition,
    get_bucket_count,
    bucket_column,
    filter_seasons,
    is_in_seasons,
    merge_into_source_copy,
    list_seasons,
)
from hoopmill.sources.inputs import find_input, read_files
from hoopmill.sources.scratch import new_scratch_path, concurrent_output_writers
from hoopmill.sources.scratch import stage as stage_rows
from hoopmill.sources.tables import Table

log = logging.getLogger(__name__)

# Spark's folder name for an empty partition value, which it reads back as null.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_APPEND_ATTEMPTS = 50

# Shuffle by bucket before writing if there are more buckets or fewer bytes than these thresholds.
MAX_DIRECT_BUCKETS = 16
MIN_DIRECT_BYTES = 10 << 20


class MigrationRequiredError(Exception):
    """Raised when a stored table is missing columns from its declared schema."""


@dataclass(frozen=True)
class _Version:
    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    mark: str | None = None
    buckets: int = 1

    @property
    def is_partitioned(self) -> bool:
        return any("/season=" in folder for folder in self.folders)

    def folders_where(self, predicate: Callable[[Partition], bool]) -> list[str]:
        return [
            folder for folder in self.folders if predicate(_parse_partition(folder))
        ]

    def followed_by(self, folders: list[str], columns: Mapping[str, str]) -> "_Version":
        return replace(
            self, number=self.number + 1, columns=dict(columns), folders=folders
        )


class Warehouse:
    """Reads and writes the versioned tables under a root folder.

    A table with no committed version falls back to the read-only ``source_dir``, or is empty if it
    is not there either. The first write to such a table stores a full copy.
    """

    def __init__(self, spark: SparkSession, root: str, source_dir: str | None = None):
        if source_dir is not None and not Folder(spark, source_dir).exists():
            raise FileNotFoundError(source_dir)
        self.spark = spark
        self.root = root
        self.source_dir = source_dir

    @classmethod
    def scratch(cls, spark: SparkSession, source_dir: str | None = None) -> "Warehouse":
        """Create a warehouse in shared scratch space, to run a job without changing real tables."""
        return cls(spark, new_scratch_path(spark, "warehouse"), source_dir)

    def holds(self, table: Table) -> bool:
        """Return whether the table has a committed version in this warehouse."""
        return self._version(table).number > 0

    def borrows(self, table: Table) -> bool:
        """Return whether reads of the table still fall back to ``source_dir``."""
        return not self.holds(table) and self._in_source(table)

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this warehouse or in ``source_dir``."""
        return self.holds(table) or self._in_source(table)

    def describe(self, name: str) -> Table:
        """Return a partial table definition with the latest version's schema and partitioning."""
        version = self._version(Table(name, {}))
        if version.number == 0:
            raise FileNotFoundError(f"{self.root} has no table {name}")
        return Table(name, version.columns, by_season=version.is_partitioned)

    def version_number(self, table: Table) -> int:
        """Return the number of commits to the table in this warehouse."""
        return self._version(table).number

    def last_mark(self, table: Table) -> str | None:
        """Return the last committed ``mark``, a token that lets a writer detect its own commit."""
        return self._version(table).mark

    def season_stamps(self, table: Table) -> dict[str, str] | None:
        """Return a hash of each season's folder names, which changes on any write to that season.

        Returns None unless the table is stored in this warehouse and partitioned by season.
        """
        version = self._version(table)
        if version.number == 0 or (version.folders and not version.is_partitioned):
            return None
        digests = defaultdict(hashlib.sha256)
        for folder in sorted(version.folders):
            digests[_parse_partition(folder)[0]].update(folder.encode())
        return {season: digest.hexdigest() for season, digest in digests.items()}

    def read(self, table: Table, seasons: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally filtered to ``seasons``."""
        return self._read(table, self._version(table), seasons)

    def read_matching(
        self,
        table: Table,
        rows: DataFrame,
        join_keys: Sequence[str],
        project: Callable[[DataFrame], DataFrame] = lambda stored: stored,
    ) -> DataFrame:
        """Return the stored rows that match ``rows`` on ``join_keys`` (a left semi join).

        ``rows`` must include the table's partition columns, which are used for partition pruning.
        ``project`` can drop or shrink non-key columns before the shuffle.
        """
        version = self._version(table)
        if not version.is_partitioned:
            return project(self._read(table, version)).join(
                rows, list(join_keys), "left_semi"
            )
        _require_columns(table, version)
        lookup = Increment(rows, join_keys, table, version.buckets)
        return lookup.matches(
            project(self._scan(table, version.folders_where(lookup.may_match)))
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        seasons: Collection[str] | None = None,
        mark: str | None = None,
    ) -> DataFrame:
        """Overwrite the whole table or the given seasons, and return the committed table."""
        staged = self._stage(table, self._version(table), rows, seasons)
        self._commit(table, staged, mark)
        return self._read(table, staged)

    def replace_all(
        self,
        table_dfs: Mapping[Table, DataFrame],
        seasons: Collection[str] | Mapping[Table, Collection[str] | None] | None = None,
        marks: Mapping[Table, str] | None = None,
    ) -> None:
        """Overwrite related tables, committing only after all writes have finished.

        ``seasons`` limits the overwrite, as one collection for all tables or a per-table mapping.
        """

        def stage(table: Table, rows: DataFrame) -> _Version:
            table_seasons = seasons[table] if isinstance(seasons, Mapping) else seasons
            return self._stage(table, self._version(table), rows, table_seasons)

        self._commit_together(table_dfs, stage, marks or {})

    def replace_groups(
        self,
        table_dfs: Mapping[Table, DataFrame],
        group_keys: DataFrame,
        marks: Mapping[Table, str] | None = None,
    ) -> None:
        """In each table, replace the rows that match ``group_keys`` on all of its columns.

        A group with no new rows is deleted. ``group_keys`` must include the tables' partition
        columns and is evaluated several times. Nothing is committed until all writes have
        finished. A mark is committed even if ``group_keys`` is empty.
        """
        marks = marks or {}

        def stage(table: Table, rows: DataFrame) -> _Version | None:
            def replace_rows(stored: DataFrame, _group_keys: DataFrame) -> DataFrame:
                unmatched = stored.join(group_keys, group_keys.columns, "left_anti")
                return unmatched.unionByName(rows.select(stored.columns))

            version = self._version(table)
            staged, _ = self._stage_merge(
                table, version, group_keys, group_keys.columns, replace_rows
            )
            if staged is None and table in marks:
                return version.followed_by(version.folders, version.columns)
            return staged

        self._commit_together(table_dfs, stage, marks)

    def rewrite(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        seasons: Collection[str] | None = None,
        mark: str | None = None,
    ) -> None:
        """Apply ``transform`` to the whole table or the given seasons, and commit the result."""
        version = self._version(table)
        full_table = _with_stored_columns(table, version)
        transformed = transform(self._read(full_table, version, seasons))
        self._commit(
            table, self._stage(full_table, version, transformed, seasons), mark
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows without rewriting existing data, and return the new rows as stored.

        The commit builds on whichever version is current once the rows are written, so concurrent
        jobs can append to the same log table.
        """
        version = self._version(table)
        _require_columns(table, version)
        if version.folders:
            table = replace(table, by_season=version.is_partitioned)
        copied_folders = (
            self._write(table, self.read(table), 1) if self.borrows(table) else []
        )
        new_folders = self._write(table, rows, version.buckets)
        for attempts_left in reversed(range(_MAX_APPEND_ATTEMPTS)):
            version = self._version(table)
            folders = (
                version.folders if version.number > 0 else copied_folders
            ) + new_folders
            try:
                self._commit(
                    table, version.followed_by(folders, version.columns | table.columns)
                )
                break
            except FileExistsError:
                if not attempts_left:
                    raise
        return self._scan(table, new_folders)

    def update(
        self,
        table: Table,
        incoming: DataFrame,
        merge: Merge,
        mark: str | None = None,
        is_staged: bool = False,
        complete: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        rule: LastWriteWins | None = None,
    ) -> list[str] | None:
        """Upsert rows using ``merge(stored, incoming)``, which combines rows with the same key.

        Only partitions containing an incoming key are rewritten, and stored rows with other keys
        may bypass ``merge``. Returns the rewritten seasons, or None if the whole table was written.

        Args:
            is_staged: Whether ``incoming`` is already backed by files, so staging can be skipped.
            complete: Transform applied to all rows on the table's first commit to this warehouse.
            rule: Last-write-wins rule that ``merge`` follows. Keys it resolves may also bypass
                ``merge``.
        """
        version = self._version(table)
        is_copy = table.by_season and self.borrows(table)
        if (version.is_partitioned or is_copy) and not is_staged:
            incoming = stage_rows(incoming, "incoming")

        def merge_initial_load(source: DataFrame, rows: DataFrame) -> DataFrame:
            merged = (
                merge_into_source_copy(source, rows, table, merge)
                if is_copy
                else merge(source, rows)
            )
            return complete(merged)

        merge_fn = merge if version.number > 0 else merge_initial_load
        staged, seasons = self._stage_merge(
            table, version, incoming, table.key, merge_fn, rule
        )
        if staged is not None:
            self._commit(table, staged, mark)
        return seasons

    def delete(
        self, table: Table, condition: Column, mark: str | None = None
    ) -> DataFrame:
        """Delete the rows where ``condition`` is true, and return the resulting table."""
        version = self._version(table)
        full_table = _with_stored_columns(table, version)
        stored = self._read(full_table, version)
        seasons = list_seasons(stored.filter(condition)) if table.by_season else None
        if seasons != []:
            remaining = filter_seasons(stored, seasons).filter(
                ~condition.eqNullSafe(True)
            )
            self._commit(
                table, self._stage(full_table, version, remaining, seasons), mark
            )
        return self.read(table)

    def add_missing_columns(self, table: Table) -> list[str]:
        """Add missing declared columns to the stored schema, and return their names.

        No data is rewritten: existing rows read as null in the new columns.
        """
        version = self._version(table)
        missing = _missing_columns(table, version)
        if missing:
            columns = version.columns | table.columns
            self._commit(table, version.followed_by(version.folders, columns))
        return missing

    def obsolete_folders(self, table: Table, kept_versions: int = 2) -> list[str]:
        """List the folders not referenced by the table's last ``kept_versions`` versions.

        This includes the folders of in-progress writes, so only call it when no job is running.
        """
        if kept_versions < 1:
            raise ValueError("the current version has to be kept")
        versions = self._versions(table)
        retained = [
            _load_version(versions, name)
            for name in versions.names("*.json")[-kept_versions:]
        ]
        in_use = {folder for version in retained for folder in version.folders}
        candidates = []
        for write_dir in Folder(self.spark, self._path(table)).names("write=*"):
            depth = max(
                (folder.count("/") for folder in in_use if write_dir in folder),
                default=0,
            )
            candidates += self._leaf_folders(table, write_dir, depth)
        return [
            f"{self._path(table)}/{folder}"
            for folder in candidates
            if folder not in in_use
        ]

    def _path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _versions(self, table: Table) -> Folder:
        return Folder(self.spark, f"{self._path(table)}/_versions")

    def _version(self, table: Table) -> _Version:
        versions = self._versions(table)
        name = versions.last_name("*.json")
        return _Version() if name is None else _load_version(versions, name)

    def _in_source(self, table: Table) -> bool:
        return self.source_dir is not None and (
            find_input(self.spark, self.source_dir, table) is not None
            or Warehouse(self.spark, self.source_dir).holds(table)
        )

    def _read(
        self, table: Table, version: _Version, seasons: Collection[str] | None = None
    ) -> DataFrame:
        if version.number == 0 and self._in_source(table):
            return filter_seasons(
                read_table(self.spark, self.source_dir, table), seasons
            )
        _require_columns(table, version)
        folders = version.folders
        if seasons is not None and version.is_partitioned:
            folders = version.folders_where(lambda partition: partition[0] in seasons)
        return filter_seasons(self._scan(table, folders), seasons)

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(table.schema)
        paths = [f"{self._path(table)}/{folder}" for folder in folders]
        if not _Version(folders=folders).is_partitioned:
            return reader.parquet(*paths)
        df = reader.option("basePath", self._path(table)).parquet(*paths)
        season_expr = "coalesce(season, '') AS season"
        return df.selectExpr(
            *[season_expr if name == "season" else name for name in table.columns]
        )

    def _write(self, table: Table, rows: DataFrame, buckets: int) -> list[str]:
        """Write rows to a new, uncommitted folder and return its leaf folders."""
        write_dir = f"write={uuid.uuid4()}"
        typed = rows.selectExpr(
            *[
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in table.columns.items()
            ]
        )
        partition_cols = ["season"] if table.by_season else []
        if buckets > 1:
            partition_cols.append("bucket")
            typed = typed.select("*", bucket_column(table, buckets))
            if (
                buckets > MAX_DIRECT_BUCKETS
                or _estimate_size_bytes(typed) < MIN_DIRECT_BYTES
            ):
                # Rebalance so that each task does not write a small file to every bucket.
                typed = typed.hint("rebalance", *partition_cols)
        with concurrent_output_writers(typed.sparkSession):
            writer = typed.write.partitionBy(*partition_cols)
            writer.parquet(f"{self._path(table)}/{write_dir}", compression="zstd")
        return self._leaf_folders(table, write_dir, len(partition_cols))

    def _leaf_folders(self, table: Table, write_dir: str, depth: int) -> list[str]:
        folders = [write_dir]
        for pattern in ("season=*", "bucket=*")[:depth]:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in Folder(self.spark, f"{self._path(table)}/{folder}").names(
                    pattern
                )
            ]
        return folders

    def _stage(
        self,
        table: Table,
        version: _Version,
        rows: DataFrame,
        seasons: Collection[str] | None,
    ) -> _Version:
        """Stage an overwrite of the table or the given seasons and return the version to commit."""
        if seasons is not None:
            _require_columns(table, version)
            is_replaced = is_in_seasons(seasons)
            if version.is_partitioned:
                retained_folders = version.folders_where(lambda p: p[0] not in seasons)
                return self._stage_beside(retained_folders, table, version, rows)
            rows = rows.select(*table.columns)
            table = _with_stored_columns(table, version)
            unchanged = self._read(table, version).filter(~is_replaced)
            rows = unchanged.unionByName(rows, allowMissingColumns=True)
        version = replace(version, buckets=get_bucket_count(self.spark, table))
        return version.followed_by(
            self._write(table, rows, version.buckets), table.columns
        )

    def _stage_beside(
        self, kept: list[str], table: Table, version: _Version, rows: DataFrame
    ) -> _Version:
        new_folders = self._write(table, rows, version.buckets)
        return version.followed_by(kept + new_folders, version.columns | table.columns)

    def _stage_merge(
        self,
        table: Table,
        version: _Version,
        incoming: DataFrame,
        join_keys: Sequence[str],
        merge: Merge,
        rule: LastWriteWins | None = None,
    ) -> tuple[_Version | None, list[str] | None]:
        """Stage a merge and return the version to commit and the rewritten seasons.

        The version is None if no partition is affected. The seasons are None for a full rewrite.
        """
        full_table = _with_stored_columns(table, version)
        if not version.is_partitioned:
            stored = self._read(full_table, version)
            merged = merge(stored.select(*table.columns), incoming)
            return (
                self._stage(
                    full_table, version, _restore_columns(merged, stored, table), None
                ),
                None,
            )

        _require_columns(table, version)
        increment = Increment(incoming, join_keys, table, version.buckets)
        affected = set(increment.partitions)
        if not affected:
            return None, []
        if candidates := version.folders_where(
            lambda p: increment.may_match(p) and p not in affected
        ):
            affected |= increment.matched_partitions(self._scan(table, candidates))
        stored = self._scan(full_table, version.folders_where(affected.__contains__))
        merged = increment.merge_into(stored.select(*table.columns), merge, rule)
        retained_folders = version.folders_where(
            lambda partition: partition not in affected
        )
        staged = self._stage_beside(
            retained_folders,
            full_table,
            version,
            _restore_columns(merged, stored, table),
        )
        return staged, sorted({season for season, _ in affected})

    def _commit_together(
        self,
        table_dfs: Mapping[Table, DataFrame],
        stage: Callable[[Table, DataFrame], _Version | None],
        marks: Mapping[Table, str],
    ) -> None:
        writes = [partial(stage, table, df) for table, df in table_dfs.items()]
        for table, staged in zip(
            table_dfs, run_concurrently(self.spark, *writes), strict=True
        ):
            if staged is not None:
                self._commit(table, staged, marks.get(table))

    def _commit(self, table: Table, version: _Version, mark: str | None = None) -> None:
        version = replace(version, mark=mark or version.mark)
        self._versions(table).create_text(
            f"{version.number:08d}.json", json.dumps(asdict(version))
        )
        log.info("%s is now at version %d", self._path(table), version.number)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``table`` from a folder of input tables or from the root of a warehouse."""
    if source := find_input(spark, data_dir, table):
        path, file_format = source
        return read_files(spark, path, table, file_format)
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.holds(table):
        raise FileNotFoundError(f"{data_dir} has no table {table.name}")
    return warehouse.read(table)


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _load_version(versions: Folder, name: str) -> _Version:
    return _Version(**json.loads(versions.read_text(name)))


def _parse_partition(folder: str) -> Partition:
    season, _, bucket = folder.partition("/season=")[2].partition("/bucket=")
    return "" if season == _HIVE_DEFAULT_PARTITION else unquote(season), int(
        bucket or 0
    )


def _with_stored_columns(table: Table, version: _Version) -> Table:
    return replace(table, columns=version.columns | table.columns)


def _restore_columns(merged: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Join the stored columns that ``table`` does not declare back onto the merged rows."""
    if len(stored.columns) == len(table.columns):
        return merged
    return merged.select(*table.columns).join(
        stored.drop(*table.values), list(table.key), "left"
    )


def _missing_columns(table: Table, version: _Version) -> list[str]:
    for name, stored_type in version.columns.items():
        if table.columns.get(name, stored_type) != stored_type:
            raise TypeError(
                f"{table.name}.{name} is stored as {stored_type}; rebuild the table"
            )
    stored_or_optional = {*version.columns, *table.optional}
    return [
        name
        for name in table.columns
        if version.number > 0 and name not in stored_or_optional
    ]


def _require_columns(table: Table, version: _Version) -> None:
    if missing := _missing_columns(table, version):
        raise MigrationRequiredError(
            f"{table.name} is stored without {', '.join(missing)}"
        )
