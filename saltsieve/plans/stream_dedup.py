"""Exact stream deduplication. Strings are compared byte for byte with null-safe equality.

Messages are ordered by arrival time, partition and offset; archived views by arrival time and ID.
"""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from saltsieve.functions.lines import format_view_line
from saltsieve.functions.periods import HOUR_MS
from saltsieve.jobs import exact_dedup
from saltsieve.jobs.chained import start_dedup_then_count
from saltsieve.jobs.upserts import seen_pairs_table, start_seen_pairs_upsert
from saltsieve.operators.windows import USER_LIST_TOTALS_SCHEMA
from saltsieve.plans.runs import split_into_batches, run_job
from saltsieve.sources.tables import get_input_table, read_output

# When the restart scenario stops its job.
MIDNIGHT_STOP_TIME = datetime(2025, 3, 9, tzinfo=timezone.utc)


def record_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dedup log and emit one text line per distinct (platform, user) pair."""
    log = get_input_table(data_dir, "dedup_messages")
    run = run_job(spark, exact_dedup.start_record_dedup, log, with_lines=True)
    return read_output(spark, run.output, exact_dedup.PASSED_RECORDS).select(
        "*", format_view_line()
    )


def user_dedup_restart_job(
    spark: SparkSession, data_dir: str, *, stop_at: datetime = MIDNIGHT_STOP_TIME
) -> DataFrame:
    """Return each user's first view across a job restart, with the ``run_no`` that emitted it."""
    log = get_input_table(data_dir, "dedup_messages")
    run = run_job(
        spark, exact_dedup.start_user_dedup, log, restarts=[stop_at], skip_invalid=True
    )
    return read_output(spark, run.output, f"{exact_dedup.PASSED_MESSAGES}, run_no int")


def warm_start_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first view in the dedup log for each user absent from the exported history."""
    start_job = partial(
        exact_dedup.start_user_dedup, history=get_input_table(data_dir, "seen_views")
    )
    run = run_job(spark, start_job, get_input_table(data_dir, "dedup_messages"))
    return read_output(spark, run.output, exact_dedup.PASSED_MESSAGES)


def daily_user_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and emit each user's first view of each UTC day."""
    views = get_input_table(data_dir, "page_views")
    run = run_job(spark, exact_dedup.start_daily_user_dedup, views)
    return read_output(spark, run.output, exact_dedup.DAILY_VIEWS)


def dedup_with_expiry(
    spark: SparkSession, data_dir: str, *, expiry_ms: int = HOUR_MS
) -> DataFrame:
    """Stream the archive and emit each (platform, user) pair at most once per ``expiry_ms``."""
    start_job = partial(exact_dedup.start_expiring_dedup, expiry_ms=expiry_ms)
    run = run_job(spark, start_job, get_input_table(data_dir, "page_views"))
    return read_output(spark, run.output, exact_dedup.PASSED_VIEWS)


def dedup_then_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window totals over the dedup log, counting each (platform, user) pair only once."""
    log = get_input_table(data_dir, "dedup_messages")
    run = run_job(spark, start_dedup_then_count, log)
    return read_output(spark, run.output, USER_LIST_TOTALS_SCHEMA)


def seen_views_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dedup log into a table seeded from the exported history and return the result."""
    start_job = partial(
        start_seen_pairs_upsert, history=get_input_table(data_dir, "seen_views")
    )
    log = get_input_table(data_dir, "dedup_messages")
    run = run_job(spark, start_job, split_into_batches(spark, log))
    return seen_pairs_table(run.output).read(spark)
