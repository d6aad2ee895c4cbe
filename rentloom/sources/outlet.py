"""Publish tables at stable paths for consumers that aren't version-aware, such as dashboards."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentloom.session import run_concurrently
from rentloom.sources.files import Files
from rentloom.tables import Table

# Standard CSV that preserves quotes, line breaks and surrounding whitespace, and distinguishes empty strings from nulls.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "nullValue": "\0", "mode": "FAILFAST"},
}


@dataclass(frozen=True)
class FileSink:
    """A folder with one subfolder of plain ``parquet`` or ``csv`` files per table.

    New data is staged and validated in ``_drafts`` and then renamed into place. The previous data is archived
    in ``_replaced``; nothing is deleted.
    """

    spark: SparkSession
    location: str
    file_format: str = "parquet"

    def name(self, table: Table) -> str:
        """Return the subfolder name for ``table``."""
        return f"{table.name}.{self.file_format}"

    def path(self, table: Table) -> str:
        """Return the path at which ``table`` is published."""
        return f"{self.location.rstrip('/')}/{self.name(table)}"

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` with its declared schema."""
        return self.spark.read.load(
            self.path(table),
            self.file_format,
            table.schema,
            **_READ_OPTIONS[self.file_format],
        )

    def publish(
        self,
        table_dfs: Mapping[Table, DataFrame],
        check: Callable[[FileSink], None] | None = None,
    ) -> None:
        """Overwrite the given tables. If a write, a rename or the ``check`` of staged data fails, no table changes."""
        publish_id = uuid.uuid4().hex
        files = Files(self.spark, self.location)
        staging = replace(self, location=f"{files.root}/_drafts/{publish_id}")
        run_concurrently(
            self.spark,
            *(partial(staging._write, table, df) for table, df in table_dfs.items()),
        )
        if check:
            check(staging)
        with ExitStack() as rollback:
            for name in map(self.name, table_dfs):
                archive_moves = (
                    [(name, f"_replaced/{publish_id}/{name}")]
                    if files.names(name)
                    else []
                )
                for source, target in (
                    *archive_moves,
                    (f"_drafts/{publish_id}/{name}", name),
                ):
                    files.move(source, target)
                    rollback.callback(files.move, target, source)
            rollback.pop_all()

    def _write(self, table: Table, df: DataFrame) -> None:
        table.conform(df).write.save(
            self.path(table), self.file_format, **_WRITE_OPTIONS[self.file_format]
        )
