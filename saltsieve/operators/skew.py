"""Hot-key detection and salting strategies.

Every report pre-aggregates views into counts, so none is affected by the skew it measures.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from saltsieve.functions.keys import (
    NUM_SALTS,
    hash_salt,
    platform_key,
    portable_salt,
    salted_key,
)
from saltsieve.functions.periods import WINDOW_MS, period_start
from saltsieve.operators.audience import to_hourly_views

MAX_DOUBLINGS = 10


def salt_views(views: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Add ``salt`` and ``salted_key`` columns to each view.

    The salt is a hash of the view ID. It is as uniform as a random salt, even for a hot user, and
    is deterministic across task retries.
    """
    return views.withColumn("salt", hash_salt("view_id", salts)).withColumn(
        "salted_key", salted_key("platform", col("salt"))
    )


def compute_platform_load(views: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Compute each platform's view count, user count, traffic share and peak window."""
    window_start = period_start("arrived_at", window_ms).alias("window_start")
    keyed = views.select(platform_key(), "user_id", window_start)
    # Count each platform's views by user and by window in a single pass.
    grouping_sets = [["platform", "user_id"], ["platform", "window_start"]]
    counts = keyed.groupingSets(grouping_sets, *keyed.columns).agg(
        count("*").alias("views")
    )
    window_views = when(isnotnull("window_start"), col("views"))
    busiest_first = when(
        isnotnull("window_start"), struct(-col("views"), "window_start")
    )
    # Only one row per platform remains, so an unpartitioned window is safe.
    total_views = F.sum(F.sum(window_views)).over(Window.partitionBy())
    return counts.groupBy("platform").agg(
        F.sum(window_views).alias("view_count"),
        count_if(isnull("window_start")).alias("user_count"),
        (F.sum(window_views) / total_views).alias("view_share"),
        F.max(window_views).alias("peak_views"),
        F.min(busiest_first)["window_start"].alias("peak_window_start"),
    )


def find_heavy_users(views: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Find users with at least ``salts`` views on a platform and over 1/``salts`` of its total."""
    per_platform = views.groupBy(platform_key()).agg(count("*").alias("platform_views"))
    user_views = col("view_count")
    platform_views = col("platform_views")
    return (
        _count_views_per_user(views)
        .filter(user_views >= salts)
        .join(per_platform, "platform")
        .filter(user_views * salts > platform_views)
        .select(
            "platform",
            "user_id",
            user_views,
            (user_views / platform_views).alias("platform_share"),
        )
    )


def compare_salting(views: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Compare the largest key's size and skew ratio with and without salting by user or view."""
    salted_counts = views.groupBy(
        platform_key(),
        portable_salt("user_id", salts).alias("user"),
        portable_salt(col("view_id").cast("string"), salts).alias("view"),
    ).count()
    strategies = [
        struct(
            lit(salt_by).alias("salt_by"),
            lit(num_salts).alias("salts"),
            (col(salt_by) % num_salts).alias("salt"),
        )
        for salt_by in ("user", "view")
        for num_salts in sorted({1, salts})
    ]
    return (
        salted_counts.select("platform", "count", inline(array(*strategies)))
        .groupBy("salt_by", "salts", "platform", "salt")
        .agg(F.sum("count").alias("views"))
        .groupBy("salt_by", "salts")
        .agg(
            count("*").alias("key_count"),
            F.max("views").alias("max_views"),
            (F.max("views") / avg("views")).alias("skew_ratio"),
        )
    )


def search_salt_counts(
    views: DataFrame, *, shares: int = NUM_SALTS, max_doublings: int = MAX_DOUBLINGS
) -> DataFrame:
    """Find the smallest power-of-two number of user salts that balances each platform.

    A salt count ``fits`` if no salt holds more than 1/``shares`` of all views. If none fits, the
    largest count tried is reported. Power-of-two salt buckets nest, so one pass over the views at
    the largest count is enough to evaluate all smaller counts.
    """
    candidates = [1 << exponent for exponent in range(max_doublings + 1)]
    by_salt = views.groupBy(
        platform_key(), portable_salt("user_id", candidates[-1]).alias("salt")
    )
    candidate_loads = (
        by_salt.count()
        .withColumn("salts", explode(lit(candidates)))
        .groupBy("platform", "salts", col("salt") % col("salts"))
        .agg(F.sum("count").alias("views"))
        .groupBy("platform", "salts")
        .agg(F.max("views").alias("max_views"))
        .withColumn("fits", col("max_views") * shares <= _row_count(views))
    )
    return (
        candidate_loads.filter(col("fits") | (col("salts") == candidates[-1]))
        .groupBy("platform")
        .agg(F.min(struct("salts", "max_views", "fits")).alias("final"))
        .select("platform", "final.*")
    )


def plan_salts(views: DataFrame, max_salts: int = NUM_SALTS) -> DataFrame:
    """Plan ``salts`` per hour and platform as ``max_salts`` times its view share, rounded up."""
    counts = to_hourly_views(views).groupBy("hour_start", "platform").count()
    hour_views = F.sum("count").over(Window.partitionBy("hour_start"))
    # Use integer ceiling division so floating-point error cannot round up an exact quotient.
    salts = expr(f"({max_salts} * count + hour_views - 1) div hour_views")
    return counts.withColumn("hour_views", hour_views).select(
        "hour_start", "platform", salts.cast("int").alias("salts")
    )


def count_with_salt_plan(views: DataFrame, salt_plan: DataFrame) -> DataFrame:
    """Count views and distinct users per hour and platform using the planned salt counts.

    Each user maps to one salt, so per-salt distinct counts can be summed without building a set.
    """
    keys = ["hour_start", "platform"]
    return (
        to_hourly_views(views)
        .groupBy(*keys, "user_id")
        .count()
        .join(salt_plan, keys)
        .groupBy(*keys, "salts", pmod(xxhash64("user_id"), "salts").alias("salt"))
        .agg(F.sum("count").alias("views"), count("*").alias("users"))
        .groupBy(*keys, "salts")
        .agg(F.sum("views").alias("view_count"), F.sum("users").alias("user_count"))
    )


def _count_views_per_user(views: DataFrame) -> DataFrame:
    return views.groupBy(platform_key(), "user_id").agg(count("*").alias("view_count"))


def _row_count(views: DataFrame) -> Column:
    return views.select(count("*")).scalar()
