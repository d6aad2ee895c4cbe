"""Versioned Parquet tables with atomic multi-table commits.

Spark's own ``append`` and ``overwrite`` expose partial writes when a job fails. Here every write goes
to a new folder, and a small manifest per version lists the committed folders::

    <location>/_versions/00000002.json
    <location>/prices/write=<id>/price_date=2024-10-04/part-*.parquet

Readers therefore see all of a transaction or none of it. Nothing is overwritten or deleted. A warehouse
supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from rentloom.sources.files import Files
from rentloom.sources.folder import TableFolder
from rentloom.tables import Table

WriteListener = Callable[[Table], None]

_VERSION_FILES = "_versions/*.json"

# An empty placeholder write that no manifest lists. It gives a table a schema before its first real write.
_EMPTY_WRITE = "write=empty"


@dataclass
class _Manifest:
    """The data folders, external links and progress counters of one version."""

    folders: dict[str, list[str]] = field(default_factory=dict)
    links: dict[str, str] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


class Warehouse:
    """A snapshot of a set of tables at ``version``, which defaults to the latest when opened.

    ``on_written`` is called with each table after its files are written and before they are committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        version: int | None = None,
        on_written: WriteListener | None = None,
    ):
        self.spark = spark
        self._files = Files(spark, location)
        self.location = self._files.root
        if version is None:
            version = int(
                (self._files.last_name(_VERSION_FILES) or "0").removesuffix(".json")
            )
        self.version = version
        self._on_written = on_written
        self._scans: dict[Table, tuple[list[str], DataFrame]] = {}
        self._contents = _Manifest()
        if self.version:
            self._contents = _Manifest(
                **json.loads(self._files.read_text(_version_file(self.version)))
            )

    @property
    def marks(self) -> dict[str, int]:
        """Progress counters, such as a stream's last batch ID, that are committed with the tables."""
        return self._contents.marks

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists, even if it is empty."""
        return (
            table.name in self._contents.folders or table.name in self._contents.links
        )

    def require(self, *tables: Table) -> Warehouse:
        """Check that ``tables`` exist and return ``self``, so a mistyped location isn't treated as empty."""
        if missing := [table.name for table in tables if not self.has(table)]:
            raise FileNotFoundError(
                f"{self.location} has no table {', '.join(missing)}"
            )
        return self

    def folders(self, table: Table) -> list[str]:
        """Return the data folders of ``table``, relative to its base path."""
        return self._contents.folders.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        """Read ``table``, returning an empty DataFrame if it doesn't exist."""
        df = self._scan(table, self.folders(table)).select(*table.columns)
        if link := self._contents.links.get(table.name):
            df = df.unionByName(self.spark.read.schema(table.schema).parquet(link))
        return df

    def read_changes(self, table: Table, other: Warehouse) -> DataFrame:
        """Read the folders of ``table`` that are in this version of the warehouse but not in ``other``."""
        return self._scan(
            table, set(self.folders(table)) - set(other.folders(table))
        ).select(*table.columns)

    def live_query(self, table: Table) -> str:
        """Return Spark SQL that reads ``table``, resolving the latest version at query time."""
        base_path = f"{self.location}/{table.name}"
        date_col = table.date_column
        columns = ", ".join(table.columns)
        if not self.folders(table):
            empty_df = table.empty(self.spark)
            folder = _EMPTY_WRITE
            if table.partitioned:
                empty_df = empty_df.drop(date_col)
                folder = f"{folder}/{date_col}=1970-01-01"
            empty_df.write.mode("ignore").parquet(f"{base_path}/{folder}")

        manifest_sql = f"""SELECT from_json(max_by(value, _metadata.file_name), 'folders map<string, array<string>>')
            FROM text.`{self.location}/{_VERSION_FILES}`"""
        folder_expr = " || '/' || ".join(
            f"'{name}=' || {name}" for name in _partition_columns(table)
        )
        query = f"""SELECT {columns} FROM parquet.`{base_path}`
            WHERE array_contains(({manifest_sql}).folders['{table.name}'], {folder_expr})"""
        link = self._contents.links.get(table.name)
        return (
            f"{query} UNION ALL SELECT {columns} FROM parquet.`{link}`"
            if link
            else query
        )

    def stream_versions(self) -> DataFrame:
        """Return a stream with one row per committed version."""
        return self.spark.readStream.text(f"{self.location}/{_VERSION_FILES}")

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made inside the block as the next version, or roll them back if it fails."""
        previous_manifest = copy.deepcopy(self._contents)
        try:
            yield
            self._files.create_text(
                _version_file(self.version + 1), json.dumps(asdict(self._contents))
            )
        except BaseException:
            self._contents = previous_manifest
            raise
        self.version += 1

    def draft(self, versions_ahead: int) -> Warehouse:
        """Return an isolated copy for staging appends while earlier transactions are still in progress."""
        draft = copy.copy(self)
        draft.version, draft._contents = self.version + versions_ahead, copy.deepcopy(
            self._contents
        )
        return draft

    def adopt(self, draft: Warehouse) -> None:
        """Merge the appends staged in a :meth:`draft`. Requires that nothing was rewritten since its creation."""
        for name, folders in draft._contents.folders.items():
            self._contents.folders[name] = list(
                dict.fromkeys(self._contents.folders.get(name, []) + folders)
            )

    def link(self, table: Table, path: str) -> None:
        """Register existing Parquet files as the initial data of ``table``; they are never copied or modified."""
        self._contents.links[table.name] = Files(self.spark, path).root

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to ``table`` and return the written rows."""
        new_folders = self._write(table, df)
        self._contents.folders[table.name] = self.folders(table) + new_folders
        return self._scan(table, new_folders).select(*table.columns)

    def append_absent(
        self, table: Table, df: DataFrame, within: Column | None = None
    ) -> DataFrame:
        """Append the rows of ``df`` whose key is not yet in ``table``, and return the written rows.

        ``df`` must have one row per key. ``within`` is a predicate that all of its rows satisfy; it avoids
        a full table scan.
        """
        existing_df = (
            self.read(table) if within is None else self.read(table).where(within)
        )
        return self.append(
            table, df.join(existing_df.select(*table.key), list(table.key), "left_anti")
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace all rows of ``table`` with ``df``."""
        self._contents.folders[table.name] = self._write(table, df)
        self._contents.links.pop(table.name, None)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        replacing: DataFrame | None = None,
        within: Column | None = None,
    ) -> None:
        """Upsert ``df`` by key, rewriting only folders that contain matching rows. Linked files are unaffected.

        If ``replacing`` is given, the existing rows that match it are removed instead. Otherwise,
        ``df`` is evaluated several times and should be checkpointed. ``within`` is a predicate that all
        rows to be replaced satisfy.
        """
        keys_df = df.select(*table.key) if replacing is None else replacing
        stale_folders = set()
        if self.folders(table) and not keys_df.isEmpty():
            existing_df = self._scan(table, self.folders(table)).where(
                lit(True) if within is None else within
            )
            partitions = (
                existing_df.join(keys_df, keys_df.columns, "left_semi")
                .select(*_partition_columns(table))
                .distinct()
            )
            stale_folders = {
                "/".join(f"{k}={v}" for k, v in row.asDict().items())
                for row in partitions.collect()
            }
        unchanged_df = self._scan(table, stale_folders).join(
            keys_df, keys_df.columns, "left_anti"
        )
        self._rewrite(
            table, stale_folders, table.conform(unchanged_df).union(table.conform(df))
        )

    def compact(self, table: Table, max_folders: int) -> None:
        """Compact the small folders, except the oldest, of a table or date partition that exceeds ``max_folders``.

        Small means at most twice the median size, so a row is rewritten only as often as its folder can double in size.
        """
        folders_by_date = defaultdict(list)
        small_folders = set()
        for folder in self.folders(table):
            folders_by_date[folder.partition("/")[2]].append(folder)
        for _, *newer_folders in (
            group for group in folders_by_date.values() if len(group) > max_folders
        ):
            sizes = {
                folder: self._files.size(f"{table.name}/{folder}")
                for folder in newer_folders
            }
            small_folders |= {
                folder
                for folder in newer_folders
                if sizes[folder] <= 2 * median(sizes.values())
            }
        if small_folders:
            self._rewrite(table, small_folders, self._scan(table, small_folders))

    def unused_folders(self) -> list[str]:
        """List the write folders this version doesn't reference, left by earlier versions and interrupted jobs.

        They are safe to delete when no job is running and no reader is using an earlier version.
        """
        referenced = {
            f"{name}/{folder.split('/')[0]}"
            for name, folders in self._contents.folders.items()
            for folder in folders
        }
        existing = {
            f"{name}/{write}"
            for name in self._files.names("*")
            for write in self._files.names(f"{name}/write=*")
        }
        return [
            f"{self.location}/{path}"
            for path in sorted(existing - referenced)
            if not path.endswith(_EMPTY_WRITE)
        ]

    def _rewrite(self, table: Table, folders: set[str], df: DataFrame) -> None:
        unchanged_folders = [
            folder for folder in self.folders(table) if folder not in folders
        ]
        self._contents.folders[table.name] = unchanged_folders + self._write(table, df)

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        folder = f"write={uuid.uuid4().hex}"
        date_col = table.date_column
        df = table.conform(df)
        if not table.partitioned:
            writer = df.write
        elif table.summary:
            writer = df.repartition(
                self.spark.sparkContext.defaultParallelism, date_col
            ).write.partitionBy(date_col)
        else:
            # Rebalancing writes a small date partition as one file and splits a large one across many tasks.
            writer = df.hint("rebalance", date_col).write.partitionBy(date_col)
        writer.parquet(f"{self.location}/{table.name}/{folder}")
        if self._on_written:
            self._on_written(table)
        if not table.partitioned:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in self._files.names(f"{table.name}/{folder}/{date_col}=*")
        ]

    def _scan(self, table: Table, folders: Iterable[str]) -> DataFrame:
        """Read ``folders``, including the ``write`` partition column. Each table's last file listing is cached."""
        folders = sorted(folders)
        if not folders:
            return table.empty(self.spark)
        cached_folders, df = self._scans.get(table, (None, None))
        if cached_folders != folders:
            base_path = f"{self.location}/{table.name}"
            reader = self.spark.read.schema(f"{table.schema}, write string").option(
                "basePath", base_path
            )
            df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
            self._scans[table] = folders, df
        return df


class TableCatalog:
    """Resolves tables at a location from its warehouse, falling back to plain Parquet files."""

    def __init__(self, spark: SparkSession, location: str):
        self.warehouse = Warehouse(spark, location)
        self._folder = TableFolder(spark, location)

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` from the warehouse if present, otherwise from plain files."""
        return (
            self.warehouse.read(table)
            if self.warehouse.has(table)
            else self._folder.read(table)
        )

    def live_query(self, table: Table) -> str:
        """Return Spark SQL that reads the current rows of ``table`` at query time."""
        if self.warehouse.has(table):
            return self.warehouse.live_query(table)
        return f"SELECT {', '.join(table.columns)} FROM parquet.`{self._folder.path(table)}`"


def _version_file(version: int) -> str:
    return f"_versions/{version:08d}.json"


def _partition_columns(table: Table) -> list[str]:
    return ["write", table.date_column] if table.partitioned else ["write"]
