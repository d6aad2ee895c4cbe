"""Predict the probability that a listing is delisted soon.

Homes priced below the local market are let first. A logistic regression is trained on all earlier
observations with a known outcome. The features are bucketed so that observations can be aggregated into counts
per combination, and training iterates over a table of bounded size rather than the full history.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    rint,
    struct,
    trim,
    trunc,
    unix_date,
    upper,
    when,
)

from rentloom.functions.geo import grid_cell_columns, postal_area
from rentloom.operators import quantiles
from rentloom.operators.joins import lookup_join
from rentloom.plans.history import History, get_run_dates
from rentloom.session import checkpoint

# A listing counts as delisted if it is absent throughout this look-ahead window, so short gaps are ignored.
GONE_FROM_DAYS, GONE_TO_DAYS = 15, 28

_FEATURES = ("area_premium", "neighbourhood_premium", "age", "age_squared")
_MAX_PREMIUM = 0.4


def predict_delisting_probabilities(history: History, as_of: date) -> DataFrame:
    """Predict ``gone_probability`` for each listing active on ``as_of``, using no data after that date."""
    features = _build_features(history.where(col("price_date") <= as_of))
    has_outcome = date_add("price_date", GONE_TO_DAYS) <= lit(as_of)
    is_active = col("price_date") == as_of
    # Aggregate training and scoring data in one pass. Only active listings keep their id, and so their own row.
    active_id = when(is_active, col("prop_id")).alias("prop_id")
    counts = checkpoint(
        features.where(has_outcome | is_active)
        .groupBy(active_id, *_FEATURES, "is_gone")
        .count()
    )
    probability = _fit_logistic_model(counts.where("prop_id IS NULL"))
    return counts.where("prop_id IS NOT NULL").select(
        "prop_id", F.round(probability, 6).alias("gone_probability")
    )


def backtest(history: History) -> DataFrame:
    """Return predictions and actuals for the latest run with known outcomes, or no rows if there is none."""
    run_dates = get_run_dates(history.prices)
    test_date = max(
        (run for run in run_dates if run <= run_dates[-1] - timedelta(GONE_TO_DAYS)),
        default=None,
    )
    start_date, end_date = (
        date_add(lit(test_date), days) for days in (GONE_FROM_DAYS, GONE_TO_DAYS)
    )
    still_listed = (
        history.prices.where(col("price_date").between(start_date, end_date))
        .groupBy("prop_id")
        .count()
    )
    return (
        predict_delisting_probabilities(history, test_date)
        .join(still_listed, "prop_id", "left")
        .select(
            "prop_id",
            lit(test_date).cast("date").alias("test_date"),
            col("count").isNull().alias("is_gone"),
            "gone_probability",
        )
    )


def predict_delisting(spark: SparkSession, location: str) -> DataFrame:
    """Predict which listings are delisted within two weeks, backtested on a run from four weeks earlier."""
    return backtest(History.open(spark, location))


def _build_features(history: History) -> DataFrame:
    """Add features and the ``is_gone`` label to each observation. Labels are provisional for recent rows."""
    geo_keys = {
        "area": postal_area(upper(trim("postcode"))),
        "neighbourhood": struct(*grid_cell_columns(100)),
    }
    df = history.listings.withColumns(
        {**geo_keys, "month": trunc("price_date", "month")}
    )
    histogram = checkpoint(
        quantiles.histogram(df.where(col("price") > 0), [*geo_keys, "month"], "price")
    )
    listing_window = Window.partitionBy("prop_id").orderBy(unix_date("price_date"))
    df = df.withColumns(
        {
            "opening_rent": first(
                when(col("price") > 0, col("price")), ignorenulls=True
            ).over(listing_window),
            "age": floor(
                log2(
                    1 + datediff("price_date", F.min("price_date").over(listing_window))
                )
            ),
            "is_gone": count("*").over(
                listing_window.rangeBetween(GONE_FROM_DAYS, GONE_TO_DAYS)
            )
            == 0,
        }
    )
    for geo_key in geo_keys:
        median_rents = histogram.groupBy(geo_key, "month").agg(
            quantiles.median("price").alias(f"{geo_key}_rent")
        )
        df = lookup_join(df, checkpoint(median_rents), [geo_key, "month"], ["prop_id"])
    return df.withColumns(
        {
            "area_premium": _log_rent_premium(
                coalesce("area_rent", "neighbourhood_rent")
            ),
            "neighbourhood_premium": _log_rent_premium(col("neighbourhood_rent")),
            "age_squared": col("age") * col("age"),
        }
    )


def _log_rent_premium(median_rent: Column) -> Column:
    """Return the log ratio of opening rent to ``median_rent``, clipped and rounded to 2% steps; zero if unknown."""
    premium = coalesce(log(col("opening_rent") / median_rent), lit(0.0))
    return (
        rint(50 * greatest(least(premium, lit(_MAX_PREMIUM)), lit(-_MAX_PREMIUM))) / 50
    )


def _fit_logistic_model(outcomes: DataFrame) -> Column:
    class_counts = dict(outcomes.groupBy("is_gone").sum("count").collect())
    if len(class_counts) < 2:
        # A classifier needs both classes, so fall back to Laplace's rule of succession.
        return lit((class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2))
    training = outcomes.select(
        array_to_vector(array(*_FEATURES)).alias("features"),
        col("is_gone").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-8).fit(
        training
    )
    logit = model.intercept + sum(
        float(weight) * col(name) for weight, name in zip(model.coefficients, _FEATURES)
    )
    return 1 / (1 + exp(-logit))
