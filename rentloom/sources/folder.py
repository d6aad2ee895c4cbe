"""A plain folder of Parquet tables, such as the landing area or an export of the store."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from rentloom.sources.files import Files
from rentloom.tables import Table


class TableSource(Protocol):
    """Interface for reading declared tables."""

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` with exactly its declared columns."""


@dataclass(frozen=True)
class TableFolder:
    """A folder in which each table is a file or a subfolder called ``<name>.parquet``.

    If ``since`` is set, tables with a ``run_date`` column are filtered to runs on or after that date, so a job's
    input doesn't keep growing with a landing area that is never purged.
    """

    spark: SparkSession
    location: str
    since: date | None = None

    def path(self, table: Table) -> str:
        """Return the path of ``table``."""
        return f"{self.location.rstrip('/')}/{table.file_name or table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists."""
        return Files(self.spark, self.path(table)).exists()

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` with its declared schema."""
        df = self.spark.read.schema(table.schema).parquet(self.path(table))
        return (
            df.where(df["run_date"] >= self.since)
            if self.since and "run_date" in table.columns
            else df
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read ``table`` as a file stream. It must exist, so a mistyped location isn't treated as empty."""
        if not self.has(table):
            raise FileNotFoundError(f"{self.location} has no table {table.name}")
        reader = self.spark.readStream.schema(table.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream treats a plain path as a folder, whereas a glob pattern can also match a single file.
        folder, name = self.path(table).rsplit("/", 1)
        return reader.parquet(f"{folder}/{{{name}}}")
