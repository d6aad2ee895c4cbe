"""The twice-weekly pipeline: ingest from the landing zone, then refresh the mart. Any scheduler can call it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from rentloom.operators.joins import as_of_join
from rentloom.plans.extract.geocodes import ALTERNATE, PRIMARY, Geocoder
from rentloom.plans.ingest.loads import LOAD_LOG, ingest
from rentloom.plans.ingest.pages import PAGE_LOG, ingest_from_pages
from rentloom.plans.ingest.store import shallow_clone_store
from rentloom.plans.mart.publish import publish
from rentloom.plans.mart.refresh import describe_mart, refresh
from rentloom.session import run_concurrently, new_scratch_folder
from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import Warehouse
from rentloom.tables import CLOSES, PROPERTY_FACT, RATES

logger = logging.getLogger(__name__)

DEFAULT_RETRY_DELAY = timedelta(hours=2)


@dataclass(frozen=True)
class TaskReport:
    """The outcome of a task: ``succeeded``, ``failed``, or ``skipped`` because an upstream task failed.

    ``rows_loaded`` maps table names to row counts; after an ingest from pages it also includes ``pages_scanned``.
    """

    task: str
    outcome: str
    attempts: int
    rows_loaded: dict[str, int]
    error: Exception | None = None


class RunFailed(RuntimeError):
    """Raised when a task fails on both attempts. ``reports`` holds the outcome of every task in the run."""

    def __init__(self, reports: list[TaskReport]):
        super().__init__(
            ", ".join(f"{report.task} {report.outcome}" for report in reports)
        )
        self.reports = reports


def run(
    spark: SparkSession,
    landing_location: str,
    store_location: str,
    mart_location: str,
    retry_delay: timedelta = DEFAULT_RETRY_DELAY,
    since: date | None = None,
    geocoders: Sequence[Geocoder] = (PRIMARY,),
    from_pages: bool = False,
) -> list[TaskReport]:
    """Ingest and, on success, refresh and publish the mart. Return both task reports or raise ``RunFailed``.

    A failed task is retried once after ``retry_delay``, which is safe because both tasks are idempotent.
    If ``since`` is set, earlier runs in the landing zone are skipped. If ``from_pages`` is set, listings are read
    from the raw result pages instead of the scraped cards.
    """
    start_version = Warehouse(spark, store_location).version

    def run_ingest() -> dict[str, int]:
        (ingest_from_pages if from_pages else ingest)(
            spark, landing_location, store_location, geocoders, since
        )
        # Count from the load log to include any rows committed by a failed first attempt.
        store = Warehouse(spark, store_location)
        load_log = store.read(LOAD_LOG).where(f"version > {start_version}")
        counts = dict(load_log.groupBy("table_name").sum("rows_loaded").collect())
        if from_pages:
            counts["pages_scanned"] = (
                store.read(PAGE_LOG).agg(max_by("pages_scanned", "version")).first()[0]
            )
        return counts

    def run_refresh() -> dict[str, int]:
        mart = refresh(spark, store_location, mart_location)
        publish(mart)
        return {row.table_name: row.row_count for row in describe_mart(mart).collect()}

    reports, error = [], None
    for name, task in (("ingest", run_ingest), ("refresh", run_refresh)):
        report = (
            TaskReport(name, "skipped", 0, {})
            if error
            else _run_with_retry(name, task, retry_delay)
        )
        logger.info(
            "Task %s %s; rows loaded: %s", name, report.outcome, report.rows_loaded
        )
        reports.append(report)
        error = error or report.error
    if error:
        raise RunFailed(reports) from error
    return reports


def _run_with_retry(
    name: str, task: Callable[[], dict[str, int]], delay: timedelta
) -> TaskReport:
    try:
        return TaskReport(name, "succeeded", 1, task())
    except Exception:
        logger.exception("Task %s failed and is tried again in %s", name, delay)
    sleep(delay.total_seconds())
    try:
        return TaskReport(name, "succeeded", 2, task())
    except Exception as error:
        return TaskReport(name, "failed", 2, {}, error)


def scheduled_run(spark: SparkSession, location: str) -> DataFrame:
    """Run the full pipeline on a clone of the store, with no retry delay, and return the rent facts."""
    store = shallow_clone_store(TableFolder(spark, location))
    mart_location = new_scratch_folder(spark, "mart")
    run(spark, location, store.location, mart_location, retry_delay=timedelta(0))
    return Warehouse(spark, mart_location).read(PROPERTY_FACT)


def pages_to_mart(spark: SparkSession, location: str) -> DataFrame:
    """Run the full pipeline from raw pages once per geocoder, each on its own clone of the store.

    Returns the rent facts with the rate and closing price as of each price date.
    """

    def run_with_geocoder(geocoder: Geocoder) -> DataFrame:
        store_location = shallow_clone_store(TableFolder(spark, location)).location
        mart_location = new_scratch_folder(spark, "mart")
        run(
            spark,
            location,
            store_location,
            mart_location,
            timedelta(0),
            geocoders=[geocoder],
            from_pages=True,
        )
        store = Warehouse(spark, store_location)
        facts = Warehouse(spark, mart_location).read(PROPERTY_FACT)
        for series in (RATES, CLOSES):
            date_column = series.date_column
            facts = as_of_join(
                facts, col("price_date"), store.read(series).dropna(), date_column
            ).drop(date_column)
        return facts.select(lit(geocoder.name).alias("geocoder"), "*")

    primary, alternate = run_concurrently(
        spark,
        partial(run_with_geocoder, PRIMARY),
        partial(run_with_geocoder, ALTERNATE),
    )
    return primary.union(alternate)
