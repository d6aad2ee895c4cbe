"""Export the denormalised CSV extract that the dashboard imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentloom.operators.constraints import ConstraintError
from rentloom.plans.history import History
from rentloom.plans.mart import views
from rentloom.session import checkpoint, new_scratch_folder
from rentloom.sources.outlet import FileSink
from rentloom.tables import AREA_DIM, DATE_DIM, PROPERTY_FACT, Table

RENT_EXTRACT = Table(
    "rent_extract",
    {**DATE_DIM.columns, **AREA_DIM.columns, **PROPERTY_FACT.columns},
    key=PROPERTY_FACT.key,
)


def export_star(
    facts: DataFrame, date_dim: DataFrame, area_dim: DataFrame, target_location: str
) -> FileSink:
    """Write the facts with their dimensions to ``rent_extract.csv`` at the target, in place of the last extract.

    The extract is published only if it reads back with exactly one row per fact.
    """

    def validate_keys(staging: FileSink) -> None:
        written, expected = (
            df.select(*PROPERTY_FACT.key) for df in (staging.read(RENT_EXTRACT), facts)
        )
        if not written.exceptAll(expected).union(expected.exceptAll(written)).isEmpty():
            raise ConstraintError(
                "The date and area dimensions lose or double some facts"
            )

    sink = FileSink(facts.sparkSession, target_location, "csv")
    sink.publish(
        {RENT_EXTRACT: facts.join(date_dim, "price_date").join(area_dim, "area_code")},
        validate_keys,
    )
    return sink


def export_dashboard_star(spark: SparkSession, location: str) -> DataFrame:
    """Export the rent facts with month, year and district to CSV, and return the rows read back from the export."""
    history = History.open(spark, location)
    star_tables = (
        checkpoint(views.rent_facts(history)),
        views.build_date_dim(history),
        views.build_area_dim(history),
    )
    return export_star(*star_tables, new_scratch_folder(spark, "export")).read(
        RENT_EXTRACT
    )
