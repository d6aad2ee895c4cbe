"""Merge-on-read upserts whose cost scales with the batch size rather than the table size.

A micro-batch updates keys spread across a table of listings or addresses, so rewriting the affected folders
would rewrite nearly everything. Changed rows are appended instead, tagged with the version that wrote them.
Readers take the latest row per key, and the log is periodically compacted into one folder.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rentloom.operators.ranking import keep_first_per_key
from rentloom.sources.warehouse import Warehouse
from rentloom.tables import Table


class ChangeLog:
    """A table with one row per key, stored as a log of upserts and compacted when it exceeds ``max_writes``."""

    def __init__(self, table: Table, max_writes: int = 64):
        self.table = table
        self.max_writes = max_writes
        self._log = replace(table, columns={**table.columns, "version": "bigint"})

    def upsert(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Upsert ``df`` by key. Call at most once per transaction."""
        version = lit(warehouse.version + 1)
        warehouse.append(self._log, df.withColumn("version", version))
        if len(warehouse.folders(self._log)) > self.max_writes:
            warehouse.replace(
                self._log, self.read(warehouse).withColumn("version", version)
            )

    def read(self, warehouse: Warehouse, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by a semi join on all columns of ``keys_df``."""
        df = warehouse.read(self._log)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        if len(warehouse.folders(self._log)) > 1:
            df = keep_first_per_key(
                df.withColumn("age", -col("version")), self.table.key, ["age"]
            )
        return df.select(*self.table.columns)
