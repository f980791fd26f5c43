"""Exact deduplication of DataFrames, and reports on the duplicates.

Keys are compared byte for byte with null-safe equality. The first row per key is selected with an
aggregate rather than a ranking window, so partial aggregation reduces hot keys before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from saltsieve.functions.keys import sort_prefix
from saltsieve.functions.periods import MINUTE_MS, period_start
from saltsieve.operators.ordering import with_preceding_aggregates
from saltsieve.schemas import RECORD_KEY, USER_KEY, VIEW_ORDER

# Lower bounds of the gap histogram buckets, in seconds.
GAP_BUCKETS = (0, 1, 10, 60, 600, 3_600, 86_400)


def first_row_agg(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build the aggregate ``first``: a struct of the first row's non-key columns, by ``order``."""
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    return F.min(struct(*order, *value_columns)).alias("first")


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, optionally adding the key's row count as column ``count_as``."""
    count_cols = [count_as] if count_as else []
    return (
        rows.groupBy(sort_prefix(*keys), *keys)
        .agg(
            first_row_agg(rows, keys, order),
            *(count("*").alias(name) for name in count_cols),
        )
        .select(*keys, "first.*", *count_cols)
        .select(*rows.columns, *count_cols)
    )


def count_duplicates(views: DataFrame) -> DataFrame:
    """Return the view count and the first and last arrival times per (platform, user) pair."""
    return views.groupBy(*RECORD_KEY).agg(
        count("*").alias("copy_count"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def dedup_against_seen(
    rows: DataFrame,
    seen: DataFrame,
    keys: Sequence[str] = RECORD_KEY,
    order: Sequence[str] = VIEW_ORDER,
) -> DataFrame:
    """Return the first row for each key that does not occur in ``seen``.

    The seen keys are unioned with the rows with null ``order`` columns, which sort first. A single
    aggregation thus replaces deduplicating each side and anti-joining them.
    """
    with_seen = rows.unionByName(seen.select(*keys), allowMissingColumns=True)
    return keep_first(with_seen, keys, order).dropna(subset=order[0])


def flag_duplicates(views: DataFrame, keys: Sequence[str] = USER_KEY) -> DataFrame:
    """Keep every view, adding its ``occurrence``, ``first_view_id`` and ``is_repeat`` by key."""
    annotated = with_preceding_aggregates(
        views,
        keys,
        time="arrived_at",
        row_id="view_id",
        earlier=(F.sum, lit(1)),
        first=(F.min, struct(*VIEW_ORDER)),
    )
    return annotated.select(
        *views.columns,
        (coalesce("earlier", lit(0)) + 1).alias("occurrence"),
        coalesce("first.view_id", "view_id").alias("first_view_id"),
        isnotnull("earlier").alias("is_repeat"),
    )


def dedup_within_partitions(views: DataFrame) -> DataFrame:
    """Keep each user's first view per log partition, simulating workers with no shared state.

    All but the earliest of a user's rows are flagged as ``leaked``. By then a user has at most one
    row per partition, which bounds the size of the ranking window.
    """
    first_per_partition = keep_first(views, ["partition_id", "user_id"], ["msg_offset"])
    arrival_window = Window.partitionBy("user_id").orderBy("arrived_at", "partition_id")
    return first_per_partition.withColumn(
        "leaked", row_number().over(arrival_window) > 1
    )


def compute_duplicate_rates(views: DataFrame) -> DataFrame:
    """Compute the view count and duplicate rate per minute.

    Also counts new (platform, user) pairs and new users, with running totals of both.
    """
    views = views.withColumn("minute", period_start("arrived_at", MINUTE_MS))
    # One pass finds the first minute of each pair and of each user, and the view count per minute.
    groups = views.groupingSets(
        [RECORD_KEY, USER_KEY, ["minute"]], *RECORD_KEY, "minute"
    ).agg(
        (grouping("minute") == 0).alias("is_minute"),
        (grouping("platform") == 0).alias("is_record"),
        period_start(F.min("arrived_at"), MINUTE_MS).alias("minute_start"),
        count("*").alias("views"),
    )
    is_minute = col("is_minute")
    is_record = col("is_record")
    minute_counts = groups.groupBy("minute_start").agg(
        F.sum(when(is_minute, col("views"))).alias("view_count"),
        count_if(is_record).alias("new_records"),
        count_if(~is_record & ~is_minute).alias("new_users"),
    )
    # An unpartitioned window is safe here: there is one row per minute regardless of traffic.
    cumulative_window = Window.orderBy("minute_start")
    return minute_counts.withColumns(
        {
            "records_so_far": F.sum("new_records").over(cumulative_window),
            "users_so_far": F.sum("new_users").over(cumulative_window),
            "repeat_share": (col("view_count") - col("new_records"))
            / col("view_count"),
        }
    )


def compute_duplicate_gap_histogram(
    views: DataFrame, buckets: Sequence[int] = GAP_BUCKETS
) -> DataFrame:
    """Compute a histogram of the time between consecutive views of each (platform, user) pair.

    ``buckets`` are ascending lower bounds in whole seconds, starting at 0.
    """
    arrival_micros = unix_micros("arrived_at")
    gap = arrival_micros - col("previous")
    bucket = coalesce(
        *(when(gap >= start * 1_000_000, start) for start in reversed(buckets))
    )
    annotated = with_preceding_aggregates(
        views,
        RECORD_KEY,
        time="arrived_at",
        row_id="view_id",
        previous=(F.max, arrival_micros),
    )
    histogram = (
        annotated.dropna(subset="previous")
        .groupBy(bucket.cast("bigint").alias("from_seconds"))
        .agg(count("*").alias("repeat_count"))
    )
    # An unpartitioned window is safe here: there is only one row per bucket.
    cumulative_window = Window.orderBy("from_seconds")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    repeats = F.sum("repeat_count")
    return histogram.withColumn(
        "cumulative_share", repeats.over(cumulative_window) / repeats.over(full_window)
    )
