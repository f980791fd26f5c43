"""Skew-resistant counts of views and distinct users per key and tumbling window.

Aggregation runs in two stages. ``compute_salted_partials`` spreads each key over several salts, so
no worker or state row holds an entire hot key; ``merge_user_salted`` then merges each key's
partials into one row. Spark applies map-side aggregation before each shuffle, so a hot *user*
costs one set element per task, regardless of their view count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, size

from saltsieve.functions.keys import (
    NUM_SALTS,
    SORT_PREFIX_COLUMN,
    hash_salt,
    fill_null_text,
    salted_key,
    sort_prefix,
    salted_key_prefix,
)
from saltsieve.functions.periods import (
    WINDOW_MS,
    period_start,
    tumbling_window,
    window_bounds,
)
from saltsieve.functions.user_sets import (
    collect_users,
    sort_users,
    hll_sketch,
    union_disjoint_sets,
)

# Number of workers an unsalted aggregation would be distributed across.
NUM_WORKERS = 10

_BASE_TOTALS_SCHEMA = (
    "window_start bigint, window_end bigint, platform string, view_count bigint"
)
USER_LIST_TOTALS_SCHEMA = f"{_BASE_TOTALS_SCHEMA}, user_ids array<string>"
USER_COUNT_TOTALS_SCHEMA = f"{_BASE_TOTALS_SCHEMA}, user_count bigint"


def count_in_windows(
    views: DataFrame,
    *aggregates: Column,
    key: str = "platform",
    time: str = "arrived_at",
    window_ms: int = WINDOW_MS,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``view_count`` and extra ``aggregates`` per key and window, with the window bounds.

    Missing keys are grouped as ``null``, and rows with a null time are dropped. On a stream with
    a watermark on ``time``, each window is emitted once, when it closes, and its state is evicted.
    """
    group_cols = [tumbling_window(time, window_ms), key, *split_by]
    if aggregates:
        group_cols.insert(0, sort_prefix(period_start(time, window_ms), key, *split_by))
    return (
        views.withColumn(key, fill_null_text(key))
        .groupBy(*group_cols)
        .agg(count("*").alias("view_count"), *aggregates)
        .select(*window_bounds(), "*")
        .drop("window", SORT_PREFIX_COLUMN)
    )


def compute_salted_partials(
    views: DataFrame,
    salt: Column,
    *,
    key: str = "platform",
    user: str = "user_id",
    time: str = "arrived_at",
    window_ms: int = WINDOW_MS,
    in_order: bool = True,
    **count_cols: str,
) -> DataFrame:
    """Compute first-stage partials: ``view_count`` and ``user_ids`` per window, key and ``salt``.

    User IDs are sorted if ``in_order`` is true. ``count_cols`` maps extra output names to the
    columns whose non-null values they count.
    """
    user_ids = sort_users(collect_users(user)) if in_order else collect_users(user)
    return count_in_windows(
        views.withColumn("salt", salt),
        user_ids.alias("user_ids"),
        *(count(column).alias(name) for name, column in count_cols.items()),
        key=key,
        time=time,
        window_ms=window_ms,
        split_by=["salt"],
    )


def with_salted_keys(partials: DataFrame) -> DataFrame:
    """Convert partials to the exchange format: a ``salted_key`` and the platform parsed from it."""
    key = salted_key("platform", col("salt"))
    return partials.select(
        "window_start",
        "window_end",
        key.alias("salted_key"),
        salted_key_prefix(key).alias("platform"),
        "view_count",
        "user_ids",
    )


def merge_user_salted(
    partials: DataFrame,
    *count_cols: str,
    key: str = "platform",
    list_users: bool = True,
) -> DataFrame:
    """Merge partials salted by user into one row per key and window (the second stage).

    The user sets are disjoint, so their sizes can be summed. A merged ``user_ids`` list must fit
    in one row. With ``list_users=False``, only set sizes are shuffled, which scales to any number
    of users.
    """
    aggregates = [
        *(F.sum(name).alias(name) for name in ("view_count", *count_cols)),
        F.sum(size("user_ids")).alias("user_count"),
    ]
    if list_users:
        aggregates.append(union_disjoint_sets("user_ids").alias("user_ids"))
    return partials.groupBy("window_start", "window_end", key).agg(*aggregates)


def compute_window_totals(
    views: DataFrame,
    *,
    key: str = "platform",
    user: str = "user_id",
    time: str = "arrived_at",
    window_ms: int = WINDOW_MS,
    salts: int = NUM_SALTS,
    **count_cols: str,
) -> DataFrame:
    """Run both stages to get one row per key and window. ``salts`` never affects the result."""
    salt = hash_salt(user, salts)
    partials = compute_salted_partials(
        views,
        salt,
        key=key,
        user=user,
        time=time,
        window_ms=window_ms,
        in_order=False,
        **count_cols,
    )
    return merge_user_salted(partials, *count_cols, key=key)


def count_users(
    views: DataFrame,
    keys: Sequence[str],
    **aggregates: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Compute ``view_count`` and exact ``user_count`` per key of a table without building sets.

    The first stage groups by user, so the user ID acts as the salt. Each entry in ``aggregates``
    pairs ``min`` or ``max`` with its input column.
    """
    per_user = views.groupBy(*keys, "user_id").agg(
        count("*").alias("view_count"),
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items()),
    )
    return per_user.groupBy(*keys).agg(
        F.sum("view_count").alias("view_count"),
        count("*").alias("user_count"),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()),
    )


def estimate_window_totals(
    views: DataFrame, *, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute exact view counts and a HyperLogLog ``user_estimate`` per platform and window.

    Each task emits at most one fixed-size sketch per platform and window, so no salt is needed.
    """
    estimate = hll_sketch_estimate(hll_sketch("user_id")).alias("user_estimate")
    return count_in_windows(views, estimate, window_ms=window_ms)


def find_hot_platforms(
    counts: DataFrame, *, num_workers: int = NUM_WORKERS, min_views: int = NUM_SALTS
) -> DataFrame:
    """Return ``count_in_windows`` rows with more than 1/``num_workers`` of their window's views."""
    views = col("view_count")
    window_views = F.sum(views).over(Window.partitionBy("window_start"))
    return counts.withColumn("window_views", window_views).filter(
        (views >= min_views) & (views * num_workers > col("window_views"))
    )
