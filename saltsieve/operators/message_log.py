"""Operators for a partitioned message log: retries, keys, partition load and consumer offsets.

A log has few partitions and a hot key skews one of them, so messages are never shuffled by
partition alone. They are pre-aggregated by finer keys or joined to a small table of offsets.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from saltsieve.functions.keys import isin_integers, key_hash, sort_prefix
from saltsieve.functions.payloads import TOMBSTONE
from saltsieve.operators.codec import decode_views, rejected_messages
from saltsieve.operators.dedup import keep_first
from saltsieve.operators.heavy_keys import find_hot_key_hashes
from saltsieve.schemas import MESSAGE_ID, MESSAGE_ORDER, RECORD_KEY
from saltsieve.storage.scratch import prepare_lookup

LOG_PARTITION_KEY = ("topic", "partition_id")

# A producer retry repeats these columns at a new offset.
_SEND_KEY = ("msg_key", "payload", "record_ts")

# Approximate row count at which a send key is hot and its rows are spread across tasks.
HOT_KEY_MIN_ROWS = 4_096

# Above this many hot send keys, treat every key as hot instead of listing them.
_MAX_HOT_SENDS = 10_000


def drop_retries(messages: DataFrame, *, hot_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Keep the first full message per send key, with a ``copy_count`` of its distinct messages.

    One shuffle by send key co-locates redeliveries and retries. Only hot keys need two: their
    messages are first spread across all tasks and reduced there. Hot keys are detected by
    sampling; the result is the same on either path.
    """
    dedup_sends = partial(
        keep_first, keys=_SEND_KEY, order=MESSAGE_ORDER, count_as="copy_count"
    )
    hot_hashes = find_hot_key_hashes(messages, _SEND_KEY, hot_rows).take(
        _MAX_HOT_SENDS + 1
    )
    if len(hot_hashes) > _MAX_HOT_SENDS:
        return dedup_sends(messages.distinct())
    hashed = messages.withColumn("_send", key_hash(*_SEND_KEY))
    is_hot = isin_integers("_send", (send_hash for (send_hash,) in hot_hashes))
    hot_df = hashed.filter(is_hot).drop("_send")
    cold_df = hashed.filter(~is_hot).drop("_send")
    return dedup_sends(_distinct_by_send(cold_df)).unionByName(
        dedup_sends(hot_df.distinct())
    )


def _distinct_by_send(messages: DataFrame) -> DataFrame:
    """Return distinct rows, partitioned and sorted for ``keep_first`` to group by send key."""
    key_cols = [sort_prefix(*_SEND_KEY), *_SEND_KEY]
    other_cols = [name for name in messages.columns if name not in _SEND_KEY]
    row = struct(*other_cols)
    send_window = Window.partitionBy(*key_cols).orderBy(*other_cols)
    return (
        messages.repartition(*_SEND_KEY)
        .sortWithinPartitions(*key_cols, *other_cols)
        .withColumn("_is_copy", row.eqNullSafe(lag(row).over(send_window)))
        .filter("NOT _is_copy")
        .drop("_is_copy")
    )


def find_mispartitioned_users(messages: DataFrame) -> DataFrame:
    """Find users whose views span multiple partitions or are not keyed by their user ID."""
    has_wrong_key = ~col("msg_key").eqNullSafe(col("user_id").cast("binary"))
    return (
        decode_views(messages)
        .select(*MESSAGE_ID, "user_id", has_wrong_key.alias("wrong_key"))
        .distinct()
        .groupBy("user_id")
        .agg(
            count("*").alias("view_count"),
            count_distinct("partition_id").alias("partition_count"),
            count_if("wrong_key").alias("wrong_key_count"),
        )
        .filter("partition_count > 1 OR wrong_key_count > 0")
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute each partition's message count, ratio to the mean count and most frequent key."""
    most_frequent_first = struct((-col("count")).alias("negated"), "msg_key")
    per_partition = (
        messages.groupBy("partition_id", "msg_key")
        .count()
        .groupBy("partition_id")
        .agg(
            F.sum("count").alias("message_count"),
            F.min(when(isnotnull("msg_key"), most_frequent_first)).alias("top"),
        )
    )
    # Only one row per partition remains, so an unpartitioned window is safe.
    mean_count = avg("message_count").over(Window.partitionBy())
    return per_partition.select(
        "partition_id",
        "message_count",
        (col("message_count") / mean_count).alias("load_ratio"),
        col("top.msg_key").alias("top_key"),
        coalesce(-col("top.negated"), lit(0)).alias("top_key_count"),
    )


def find_first_invalid_messages(messages: DataFrame) -> DataFrame:
    """Find each partition's first invalid message or tombstone, and count the views before it."""
    offset = col("msg_offset")
    reason = when(min_by("reason", offset) == TOMBSTONE, TOMBSTONE).otherwise("invalid")
    first_invalid = prepare_lookup(
        rejected_messages(messages, with_tombstones=True)
        .select(*MESSAGE_ID, "reason")
        .distinct()
        .groupBy("partition_id")
        .agg(
            F.min(offset).alias("stop_offset"),
            reason.alias("reason"),
            count("*").alias("bad_count"),
        )
    )
    # Every message before stop_offset is a valid view, so this pass does not read payloads.
    valid_offset = when(isnull("stop_offset") | (offset < col("stop_offset")), offset)
    return (
        messages.join(first_invalid, "partition_id", "left")
        .groupBy(*first_invalid.columns)
        .agg(count_distinct(valid_offset).alias("views_before"))
        .select("partition_id", "stop_offset", "reason", "views_before", "bad_count")
        .fillna(0, "bad_count")
    )


def apply_repairs(quarantined: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return the earliest valid repair, decoded as a view, for each quarantined message with one."""
    order_cols = ["repaired_at", "repair_id"]
    valid_repairs = decode_views(repairs).select(*MESSAGE_ID, *order_cols, *RECORD_KEY)
    messages = quarantined.select(*MESSAGE_ID, "arrived_at").distinct()
    return messages.join(
        keep_first(valid_repairs, MESSAGE_ID, order_cols), list(MESSAGE_ID)
    ).drop(*order_cols)


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewinds the offset."""
    keys = ["reader_group", *LOG_PARTITION_KEY]
    latest = F.max(struct("committed_at", "commit_id", "next_offset")).alias("latest")
    return commits.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def get_end_offsets(
    messages: DataFrame, keys: Sequence[str] = LOG_PARTITION_KEY
) -> DataFrame:
    """Return each partition's end offset (its last offset plus one) as ``next_offset``."""
    return messages.groupBy(*keys).agg((F.max("msg_offset") + 1).alias("next_offset"))


def get_unread_messages(
    messages: DataFrame, offsets: DataFrame, keys: Sequence[str] = LOG_PARTITION_KEY
) -> DataFrame:
    """Return each partition's messages at or after its ``next_offset``, or all if it has none."""
    return (
        messages.join(offsets, list(keys), "left")
        .filter("next_offset IS NULL OR msg_offset >= next_offset")
        .select(*messages.columns)
    )


def compute_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the count and oldest arrival of pending messages per consumer group and partition."""
    keys = ["reader_group", *LOG_PARTITION_KEY]
    offsets = prepare_lookup(get_latest_commits(commits).select(*keys, "next_offset"))
    pending = (
        messages.join(offsets, list(LOG_PARTITION_KEY))
        .filter("msg_offset >= next_offset")
        .select(*offsets.columns, "msg_offset", "arrived_at")
    )
    # Union with the committed offsets so that consumers with no lag still get a row.
    return (
        pending.unionByName(offsets, allowMissingColumns=True)
        .groupBy(*offsets.columns)
        .agg(
            count_distinct("msg_offset").alias("pending_count"),
            F.min("arrived_at").alias("oldest_pending_at"),
        )
    )
