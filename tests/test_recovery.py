"""Test the control totals used to validate a restarted ingest."""

from pyspark.sql.functions import col, lit

from rentloom.plans.ingest.recovery import PRICES_PER_TASK, compute_price_totals
from tests.support import get_physical_plan, collect_sorted_rows


def test_price_totals_count_duplicate_null_and_new_listings(spark):
    rows = [(1, 1, 10), (1, 1, 10), (2, 1, None), (None, 1, 5), (2, 2, None)]
    prices_df = spark.createDataFrame(rows, "prop_id bigint, price_date int, price int")
    totals_df = compute_price_totals(prices_df, spark.range(2).toDF("prop_id"))
    assert collect_sorted_rows(totals_df) == [(1, 4, 2, 2, 25), (2, 1, 1, 1, None)]


def test_price_totals_scale_shuffle_partitions_with_row_count(spark):
    columns = {"price_date": col("prop_id") % 7, "price": lit(1)}
    prices_df = spark.range(20 * PRICES_PER_TASK).toDF("prop_id").withColumns(columns)
    plan = get_physical_plan(
        compute_price_totals(prices_df, spark.range(2).toDF("prop_id"))
    )
    listing_shuffles = [
        line
        for line in plan.splitlines()
        if "hashpartitioning(" in line and "prop_id" in line
    ]
    assert len(listing_shuffles) == 2 and all(
        ", 21)" in line for line in listing_shuffles
    )
