"""Exact deduplication of stored views, and duplicate reports.

Strings are compared byte for byte, using null-safe equality. The *first* view in a group is the
one with the earliest arrival time, with ties broken by lowest ID.
"""

from pyspark.sql import DataFrame, SparkSession

from saltsieve.operators import dedup
from saltsieve.operators.codec import decode_views
from saltsieve.schemas import MESSAGE_ORDER, RECORD_KEY, USER_KEY, VIEW_ORDER
from saltsieve.sinks.tables import overwrite_table
from saltsieve.sources.tables import read_table
from saltsieve.storage.scratch import make_scratch_path


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived (platform, user) pair with its count and first and last arrival."""
    return dedup.count_duplicates(read_table(spark, data_dir, "page_views"))


def first_view_per_user(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite the output table with each user's first archived view and return the rows."""
    first_views = dedup.keep_first(
        read_table(spark, data_dir, "page_views"), USER_KEY, VIEW_ORDER
    )
    stored = overwrite_table(
        first_views, output or make_scratch_path(spark, "first-views")
    )
    return stored.select("user_id", "view_id", "platform", "viewed_at", "arrived_at")


def unseen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first view of each (platform, user) pair that is not in the dedup history."""
    views = read_table(spark, data_dir, "page_views").select(
        *RECORD_KEY, "view_id", "arrived_at"
    )
    return dedup.dedup_against_seen(views, read_table(spark, data_dir, "seen_views"))


def flag_repeat_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate archived views per user, adding the occurrence number and first view ID."""
    views = read_table(spark, data_dir, "page_views").select(
        "view_id", "user_id", "arrived_at"
    )
    return dedup.flag_duplicates(views).drop("arrived_at")


def partition_local_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each dedup log partition independently and flag cross-partition duplicates."""
    deduped = dedup.dedup_within_partitions(_read_dedup_log_views(spark, data_dir))
    return deduped.select("partition_id", "user_id", "msg_offset", "platform", "leaked")


def duplicate_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate rate and cumulative state size for each minute of the dedup log."""
    return dedup.compute_duplicate_rates(_read_dedup_log_views(spark, data_dir))


def repeat_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of inter-arrival times of archived views with the same platform and user."""
    return dedup.compute_duplicate_gap_histogram(
        read_table(spark, data_dir, "page_views")
    )


def _read_dedup_log_views(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(spark, data_dir, "dedup_messages")
    return decode_views(messages).select(*RECORD_KEY, *MESSAGE_ORDER)
