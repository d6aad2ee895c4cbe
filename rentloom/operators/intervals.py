"""Gap-based sessionization of time intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit


def number_episodes(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    episode_col: str,
) -> DataFrame:
    """Add an episode number in ``episode_col``, starting at 1 for each key.

    A row begins a new episode if it starts more than ``max_gap`` after all earlier rows for its key have
    ended. All rows for a key are sorted in one task, so their count should be bounded by a time granularity,
    such as one row per day or per half hour.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_prev_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = coalesce(col(start_col) - max_prev_end > lit(max_gap), lit(True))
    episode_number = count_if("_begins").over(window).cast("int")
    return (
        df.withColumn("_begins", is_new_episode)
        .withColumn(episode_col, episode_number)
        .drop("_begins")
    )
