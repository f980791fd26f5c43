"""Hourly and daily distinct-user queries over the archive.

Missing platforms are grouped as ``null``, and null user IDs count as one user. Periods are in UTC,
with start times in epoch milliseconds.
"""

from pyspark.sql import DataFrame, SparkSession

from saltsieve.operators import audience
from saltsieve.sinks.tables import overwrite_table
from saltsieve.sources.tables import read_table
from saltsieve.storage.scratch import make_scratch_path


def new_and_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning users per platform and hour using the deduplication history."""
    views, seen_views = (
        read_table(spark, data_dir, name) for name in ("page_views", "seen_views")
    )
    return audience.count_new_and_returning_users(views, seen_views)


def cumulative_platform_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new users and cumulative users and views per platform and hour."""
    return audience.compute_cumulative_reach(read_table(spark, data_dir, "page_views"))


def approx_user_rollup(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write hourly user sketches per platform, then derive hourly, daily and overall estimates."""
    summaries = audience.summarize_hours(read_table(spark, data_dir, "page_views"))
    stored = overwrite_table(
        summaries, output or make_scratch_path(spark, "user-sketches")
    )
    return audience.roll_up_summaries(stored)
