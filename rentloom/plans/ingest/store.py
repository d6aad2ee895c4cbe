"""Store initialization and writable shallow clones."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, countDistinct, lit

from rentloom.operators.constraints import count_violations, raise_on_violations
from rentloom.session import run_concurrently, new_scratch_folder
from rentloom.sources.folder import TableFolder, TableSource
from rentloom.sources.warehouse import Warehouse
from rentloom.tables import AREA_CODES, STORE_TABLES, Table

logger = logging.getLogger(__name__)

# South-west London postal areas and their districts, used to seed a store that has no history.
DEFAULT_AREAS = (
    ("SW2", "Brixton"),
    ("SW4", "Clapham"),
    ("SW8", "South Lambeth"),
    ("SW9", "Stockwell"),
    ("SW11", "Battersea"),
    ("SW12", "Balham"),
    ("SW13", "Barnes"),
    ("SW14", "Mortlake"),
    ("SW15", "Putney"),
    ("SW16", "Streatham"),
    ("SW17", "Tooting"),
    ("SW18", "Wandsworth"),
    ("SW19", "Wimbledon"),
    ("SW20", "West Wimbledon"),
)

HISTORY_CHECKS = Table(
    "history_checks",
    {
        "table_name": "string",
        "rule": "string",
        "subject": "string",
        "violations": "bigint",
    },
    key=("table_name", "rule", "subject"),
)


def initialize_store(
    store: Warehouse, history: TableSource | None = None, strict: bool = False
) -> None:
    """Create the store's five tables in one transaction, importing ``history`` unchanged.

    Without a history the tables start empty, except for the default area codes. Existing rows are
    preserved, so initialization is idempotent.

    The history is validated first and the results are written to ``history_checks``. Duplicate keys and
    missing required values would corrupt later loads, so they always raise ``ConstraintError``. Length
    violations and orphaned prices raise only if ``strict`` is set.
    """
    spark = store.spark

    def get_initial_rows(table: Table) -> DataFrame:
        if history:
            return history.read(table)
        return (
            table.literal(spark, DEFAULT_AREAS)
            if table is AREA_CODES
            else table.empty(spark)
        )

    with store.transaction():
        store.replace(HISTORY_CHECKS, count_violations(STORE_TABLES, get_initial_rows))
        checks = store.read(HISTORY_CHECKS)
        raise_on_violations(
            checks if strict else checks.where(col("rule").isin("unique", "required"))
        )
        for failed_check in checks.where(col("violations") > 0).collect():
            logger.warning(
                "In the history of %s, %s(%s) is broken by %d rows", *failed_check
            )
        run_concurrently(
            spark,
            *(
                partial(store.append_absent, table, get_initial_rows(table))
                for table in STORE_TABLES
            ),
        )


def shallow_clone_store(source: TableFolder) -> Warehouse:
    """Create a writable shallow clone of the store tables in ``source``, in a scratch folder.

    Stored rows are immutable, so the clone references the source files and writes only appended rows.
    """
    store = Warehouse(source.spark, new_scratch_folder(source.spark, "store"))
    with store.transaction():
        for table in STORE_TABLES:
            store.link(table, source.path(table))
    return store


def describe_store(store: TableSource) -> DataFrame:
    """Return the row count, distinct key count, null count and date range of each store table."""

    def describe_table(table: Table) -> DataFrame:
        date_col = (
            col(table.date_column) if table.date_column else lit(None).cast("date")
        )
        nulls_per_row = sum(col(name).isNull().cast("int") for name in table.columns)
        return store.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            countDistinct(*table.key).alias("key_count"),
            coalesce(F.sum(nulls_per_row), lit(0)).alias("null_values"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, STORE_TABLES))


def create_store(spark: SparkSession, location: str) -> DataFrame:
    """Initialize a new store from the history at ``location`` and return statistics for the written tables."""
    store = Warehouse(spark, new_scratch_folder(spark, "store"))
    initialize_store(store, TableFolder(spark, location))
    return describe_store(store)
