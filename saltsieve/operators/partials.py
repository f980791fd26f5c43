"""Second-stage aggregation of partials from remote collectors: validate, regroup, merge, roll up.

Unlike partials salted by user, these have overlapping user lists and may be delivered twice. They
are merged by exploding them into *fact rows*: one for the count and one per user. A regular
distinct deduplicates the facts across all workers, so the user lists of a hot platform are never
concatenated in a single task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    try_subtract,
    when,
)

from saltsieve.functions.keys import (
    NUM_SALTS,
    has_valid_salt,
    hash_salt,
    salted_key_prefix,
)
from saltsieve.functions.periods import DAY_MS, HOUR_MS, MINUTE_MS, WINDOW_MS, floor_to
from saltsieve.functions.user_sets import to_sorted_set, sort_users
from saltsieve.operators.windows import NUM_WORKERS

TOTAL_KEY = ("window_start", "window_end", "platform")

GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}

_COUNT_FACT_COLUMNS = ("partial_id", "view_count", "arrived_at")


def regroup_by_window_end(
    partials: DataFrame, num_groups: int = NUM_WORKERS
) -> DataFrame:
    """Strip the salt and assign the same ``group_no`` to all partials that share a window end."""
    return partials.select(
        "partial_id",
        "window_end",
        salted_key_prefix("salted_key").alias("platform"),
        col("view_count").cast("bigint"),
        to_sorted_set("user_ids").alias("user_ids"),
        hash_salt("window_end", num_groups).alias("group_no"),
    )


def get_keyed_partials(partials: DataFrame) -> DataFrame:
    """Drop unused partials (null or empty key) and extract ``platform`` from the salted key."""
    return partials.filter(col("salted_key") != "").withColumn(
        "platform", salted_key_prefix("salted_key")
    )


def merge_accumulators(partials: DataFrame) -> DataFrame:
    """Merge partials per platform and window by summing counts and unioning user sets."""
    user_ids = collect_list(when(_is_member(), struct("user_id")))["user_id"]
    return _group_facts(explode_partials(partials), TOTAL_KEY).agg(
        count("partial_id").alias("partial_count"),
        _view_count(),
        sort_users(user_ids).alias("user_ids"),
    )


def aggregate_across_platforms(partials: DataFrame) -> DataFrame:
    """Compute total views, distinct users and the top platform for each window end."""
    # Null out the platform on user facts so they aggregate into one extra row per window.
    facts = explode_partials(partials).withColumn(
        "platform", when(~_is_member(), col("platform"))
    )
    per_platform = _group_facts(facts, ["window_end", "platform"]).agg(
        _view_count(), _user_count()
    )
    sort_key = when(isnotnull("platform"), struct(-col("view_count"), "platform"))
    return per_platform.groupBy("window_end").agg(
        F.sum("view_count").alias("view_count"),
        F.sum("user_count").alias("user_count"),
        count("platform").alias("platform_count"),
        F.min(sort_key)["platform"].alias("top_platform"),
    )


def roll_up(partials: DataFrame, grains: Mapping[str, int] = GRAINS) -> DataFrame:
    """Compute exact totals per platform at each grain, assigning partials by window start.

    Each grain is built from the previous grain's deduplicated facts and must be a multiple of it.
    """
    if any(coarser % finer for finer, coarser in pairwise(grains.values())):
        raise ValueError(
            f"each grain must be a multiple of the one before it, got {grains}"
        )
    keys, rollups = ["period_start", "platform"], []
    facts = explode_partials(partials).withColumnRenamed("window_start", "period_start")
    for grain, length_ms in grains.items():
        bucketed = facts.withColumn(
            "period_start", floor_to(col("period_start"), length_ms)
        )
        facts = _distinct_facts(bucketed, keys)
        totals = facts.groupBy(keys).agg(_view_count(), _user_count())
        rollups.append(totals.select(lit(grain).alias("grain"), "*"))
    return reduce(DataFrame.unionByName, rollups)


def find_invalid_partials(
    partials: DataFrame, *, salts: int = NUM_SALTS, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Return distinct partials that violate first-stage invariants, with their ``broken_rules``."""
    start = col("window_start")
    view_count = col("view_count")
    num_users = array_size("user_ids")
    num_distinct = array_size(array_distinct("user_ids"))
    has_valid_length = try_subtract("window_end", start).eqNullSafe(window_ms)
    rules = {
        "bad_key": ~has_valid_salt("salted_key", salts),
        "bad_window": (start % window_ms != 0) | ~has_valid_length,
        "bad_count": view_count.isNull() | (view_count < 1),
        "bad_users": num_users.isNull() | (num_users == 0) | (num_distinct < num_users),
        "count_below_users": view_count < num_distinct,
    }
    violations = array_compact(
        array(*(when(failed, name) for name, failed in rules.items()))
    )
    return (
        partials.withColumn("broken_rules", violations)
        .filter(size("broken_rules") > 0)
        .distinct()
    )


def explode_partials(partials: DataFrame) -> DataFrame:
    """Explode each partial into one count fact and one fact per user.

    The count fact has the ``partial_id``, ``view_count`` and ``arrived_at``. A user fact has only
    a ``user_id``, so it is identical regardless of which partial lists that user.
    """
    # Prepend a null placeholder to the user IDs to produce the count row.
    padded_ids = concat(array(lit(None)), coalesce("user_ids", array()))
    count_cols = (
        when(col("slot") == 0, col(name)).alias(name) for name in _COUNT_FACT_COLUMNS
    )
    return (
        get_keyed_partials(partials)
        .select("*", posexplode(padded_ids).alias("slot", "user_id"))
        .select(*TOTAL_KEY, "user_id", *count_cols)
    )


def _distinct_facts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return facts.select(*keys, "user_id", "partial_id", "view_count").distinct()


def _group_facts(facts: DataFrame, keys: Sequence[str]) -> GroupedData:
    return _distinct_facts(facts, keys).groupBy(*keys)


def _view_count() -> Column:
    return coalesce(F.sum("view_count"), lit(0)).alias("view_count")


def _user_count() -> Column:
    return count_if(_is_member()).alias("user_count")


def _is_member() -> Column:
    return isnull("partial_id")
