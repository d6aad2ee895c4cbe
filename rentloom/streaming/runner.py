"""Exactly-once writes of streaming micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rentloom.session import checkpoint
from rentloom.sources.warehouse import Warehouse
from rentloom.tables import Table

# Each batch adds a folder per table or date partition; above this threshold, small folders are compacted.
MAX_FOLDERS = 32


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger of ``interval`` (e.g. ``1 minute``), or ``availableNow`` if none is given."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_transactional_sink(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame], None],
    interval: str | None,
    stateful: bool = True,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch's new or updated rows, inside a ``warehouse`` transaction.

    The batch ID is committed with the tables. If the job stops after that commit but before Spark records the
    batch as complete, the replayed batch is detected and skipped. The streaming checkpoint is also stored in
    the warehouse, under ``name``, so it always stays with the data.

    If ``stream_df`` is ``stateful``, evaluating a batch updates the state store, so each batch is materialized
    exactly once, even on replay. Otherwise ``process_batch`` reads the source files directly.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        df = checkpoint(batch_df) if stateful else batch_df
        if batch_id > warehouse.marks.get(name, -1):
            with warehouse.transaction():
                process_batch(df)
                warehouse.marks[name] = batch_id

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    return (
        with_trigger(writer, interval)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
        .start()
    )


def merge(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame,
    partition_filter: Column | None,
    replacing: DataFrame | None = None,
) -> None:
    """Upsert a batch's checkpointed ``updates``, then compact the table if needed."""
    warehouse.upsert(table, updates, replacing, partition_filter)
    warehouse.compact(table, MAX_FOLDERS)


def merge_difference(
    warehouse: Warehouse,
    table: Table,
    old_df: DataFrame,
    new_df: DataFrame,
    partition_filter: Column,
) -> None:
    """Replace the stored rows in ``old_df`` with ``new_df``, merging only the rows that differ."""
    signed_rows = (
        table.conform(old_df)
        .withColumn("sign", lit(-1))
        .union(table.conform(new_df).withColumn("sign", lit(1)))
    )
    changes = checkpoint(
        signed_rows.groupBy(*table.columns)
        .agg(F.sum("sign").alias("sign"))
        .where("sign != 0")
    )
    merge(
        warehouse,
        table,
        changes.where("sign > 0"),
        partition_filter,
        changes.where("sign < 0").select(*table.key),
    )
