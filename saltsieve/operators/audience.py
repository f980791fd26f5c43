"""Distinct users over longer periods: reach, first-time users and mergeable summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    rank,
    struct,
)

from saltsieve.functions.keys import platform_key
from saltsieve.functions.periods import DAY_MS, HOUR_MS, floor_to, period_start
from saltsieve.functions.user_sets import hll_sketch

_HOUR_KEY = ["hour_start", "platform"]


def to_hourly_views(views: DataFrame) -> DataFrame:
    """Project each view to its ``hour_start``, ``platform`` grouping key and ``user_id``."""
    hour_start = period_start("arrived_at", HOUR_MS).alias("hour_start")
    return views.select(hour_start, platform_key(), "user_id")


def count_new_and_returning_users(views: DataFrame, seen: DataFrame) -> DataFrame:
    """Count total, new and returning users per hour and platform.

    A user is new if never seen before that hour. Users in ``seen`` are unioned with the visits
    with a null hour, which sorts first. Visits are deduplicated to one row per user, hour and
    platform before ranking.
    """
    visits = (
        to_hourly_views(views)
        .unionByName(seen.select("user_id"), allowMissingColumns=True)
        .distinct()
    )
    is_new = rank().over(Window.partitionBy("user_id").orderBy("hour_start")) == 1
    return (
        visits.withColumn("is_new", is_new)
        .dropna(subset="hour_start")
        .groupBy(*_HOUR_KEY)
        .agg(
            count("*").alias("user_count"),
            count_if("is_new").alias("new_users"),
            count_if(~col("is_new")).alias("returning_users"),
        )
    )


def compute_cumulative_reach(views: DataFrame) -> DataFrame:
    """Count users new to each platform per hour, with running totals of users and views."""
    hourly_views = to_hourly_views(views)
    new_user_counts = (
        hourly_views.groupBy("platform", "user_id")
        .agg(F.min("hour_start").alias("hour_start"))
        .groupBy(*_HOUR_KEY)
        .agg(count("*").alias("new_users"))
    )
    cumulative_window = Window.partitionBy("platform").orderBy("hour_start")
    return (
        hourly_views.groupBy(*_HOUR_KEY)
        .count()
        .join(new_user_counts, _HOUR_KEY, "left")
        .fillna(0, "new_users")
        .select(
            *_HOUR_KEY,
            "new_users",
            F.sum("new_users").over(cumulative_window).alias("users_so_far"),
            F.sum("count").over(cumulative_window).alias("views_so_far"),
        )
    )


def summarize_hours(views: DataFrame) -> DataFrame:
    """Compute ``view_count`` and a bounded-size HLL ``user_sketch`` per hour and platform."""
    return (
        to_hourly_views(views)
        .groupBy(*_HOUR_KEY)
        .agg(count("*").alias("view_count"), hll_sketch("user_id").alias("user_sketch"))
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up ``summarize_hours`` output to hourly, daily and overall views and estimated users."""
    hour = col("hour_start")
    start_by_grain = {"hour": hour, "day": floor_to(hour, DAY_MS), "all": lit(0)}
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in start_by_grain.items()
    ]
    return (
        summaries.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "platform")
        .agg(
            F.sum("view_count").alias("view_count"),
            hll_sketch_estimate(hll_union_agg("user_sketch")).alias("user_estimate"),
        )
    )
