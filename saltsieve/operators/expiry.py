"""Deduplication with a TTL: keep a view only if none with its key was kept within the TTL.

Each decision depends on the previously kept view, so a key's views must be scanned in order. To
avoid sending all rows of a hot key to one task, hot keys are detected by sampling and their views
are pruned first, in parallel and without changing the result.

Time is split into a fixed number of *buckets* per TTL period. Buckets at the same offset in their
periods form a *lane*. A kept view expires in the next bucket of its own lane, so the next view to
keep is either the first at or after the expiry in that bucket, or the first in some later bucket.
Each lane can find these candidates independently, leaving only a few per bucket regardless of
traffic volume. Pruning again with wider buckets leaves a few per minute for the final scan.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_and,
    col,
    collect_list,
    element_at,
    inline,
    isnotnull,
    pmod,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from saltsieve.functions.keys import key_hash
from saltsieve.functions.periods import HOUR_MS, floor_to
from saltsieve.operators.heavy_keys import find_hot_key_hashes
from saltsieve.schemas import RECORD_KEY
from saltsieve.storage.scratch import temporary_lookup

# Buckets per TTL period in each pruning pass: seconds, then minutes, for a one-hour TTL.
LANES = (3_600, 60)

# Approximate view count at which a key is pruned before the sequential scan.
HOT_KEY_MIN_VIEWS = 4_096


@contextmanager
def dedup_until_expiry(
    views: DataFrame,
    *,
    keys: Sequence[str] = RECORD_KEY,
    expiry_ms: int = HOUR_MS,
    lanes: Sequence[int] = LANES,
    hot_views: int = HOT_KEY_MIN_VIEWS,
) -> Iterator[DataFrame]:
    """Yield the ``view_id``, key columns and ``arrived_at`` of the deduplicated views.

    Views are ordered by arrival time, then by ID. A key expires exactly ``expiry_ms`` after its
    last kept view, and dropped views do not extend the TTL. A row with a null ``view_id``
    represents a previously kept view; it wins ties and is returned with its ID still null.
    """
    if expiry_ms < 1:
        raise ValueError(f"the expiry must be positive, got {expiry_ms} ms")
    ttl_us = expiry_ms * 1_000
    keyed = views.select(
        key_hash(*keys).alias("_key"),
        *keys,
        unix_micros("arrived_at").alias("at"),
        "view_id",
    )
    with temporary_lookup(
        find_hot_key_hashes(views, keys, hot_views).toDF("_key")
    ) as hot_keys:
        pruned = _prune_to_candidates(
            keyed.join(hot_keys, "_key", "left_semi"), ["_key", *keys], ttl_us, lanes
        )
        yield (
            keyed.join(hot_keys, "_key", "left_anti")
            .unionByName(pruned)
            .groupBy("_key", *keys)
            .agg(_collect_sorted_views())
            .select(*keys, inline(_dedup_with_ttl(col("views"), ttl_us)))
            .select("view_id", *keys, timestamp_micros("at").alias("arrived_at"))
        )


def _prune_to_candidates(
    views: DataFrame, keys: Sequence[str], ttl_us: int, lanes: Sequence[int]
) -> DataFrame:
    """Prune to a few candidates per key and bucket, retaining every view deduplication keeps."""
    first_id = when(bool_and(isnotnull("view_id")), F.min("view_id"))
    candidates = views.groupBy(*keys, "at").agg(first_id.alias("view_id"))
    for lane_count in lanes:
        lane = floor_to(pmod("at", ttl_us), math.ceil(ttl_us / lane_count)).alias(
            "lane"
        )
        by_lane = candidates.groupBy(lane, *keys).agg(_collect_sorted_views())
        candidates = by_lane.select(*keys, inline(_candidates(col("views"), ttl_us)))
    return candidates


def _collect_sorted_views() -> Column:
    return sort_array(collect_list(struct("at", "view_id"))).alias("views")


def _candidates(lane_views: Column, ttl_us: int) -> Column:
    """From a sorted lane, select the first view per bucket and at or after each candidate expiry."""

    def make_state(kept: Column, expiries: Column) -> Column:
        return struct(kept.alias("kept"), expiries.alias("expiries"))

    def step(acc: Column, view: Column) -> Column:
        kept = acc["kept"]
        expiries = acc["expiries"]
        ts = view["at"]
        is_new_bucket = element_at(kept, -1)["at"] < floor_to(ts, ttl_us)
        pending = array_append(
            F.filter(expiries, lambda expiry: expiry > ts), ts + ttl_us
        )
        return when(
            is_new_bucket | (expiries[0] <= ts),
            make_state(array_append(kept, view), pending),
        ).otherwise(acc)

    initial_state = make_state(
        F.slice(lane_views, 1, 1), array(lane_views[0]["at"] + ttl_us)
    )
    return aggregate(_drop_first(lane_views), initial_state, step)["kept"]


def _dedup_with_ttl(views: Column, ttl_us: int) -> Column:
    """Scan a key's sorted views, keeping those at least ``ttl_us`` after the last kept view."""

    def step(acc: Column, view: Column) -> Column:
        is_expired = view["at"] >= element_at(acc, -1)["at"] + ttl_us
        return when(is_expired, array_append(acc, view)).otherwise(acc)

    return aggregate(_drop_first(views), F.slice(views, 1, 1), step)


def _drop_first(views: Column) -> Column:
    return F.slice(views, 2, size(views) - 1)
