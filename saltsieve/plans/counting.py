"""View counts and distinct users per platform and window.

A missing platform is grouped under ``null``, and a null user ID counts as one user. Window bounds
are epoch milliseconds, end exclusive. Streaming jobs emit a window once a view arrives at or after
its end, so the last window stays open; batch queries return every window. The two main jobs
quarantine invalid messages, so the other jobs reading the same log skip them.
"""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from saltsieve.functions.keys import NUM_SALTS, portable_salt, strip_salt
from saltsieve.functions.periods import HOUR_MS, WINDOW_MS
from saltsieve.jobs import counting
from saltsieve.jobs.archive import backfill_window_totals
from saltsieve.operators.windows import (
    USER_COUNT_TOTALS_SCHEMA,
    USER_LIST_TOTALS_SCHEMA,
    compute_salted_partials,
    compute_window_totals,
)
from saltsieve.plans.runs import StartJob, as_source, one_off_run, run_job
from saltsieve.session import core_count
from saltsieve.sources.tables import get_input_table, read_output, read_table
from saltsieve.storage.scratch import make_scratch_path
from saltsieve.streaming.clocks import WALL, wait_for_last_window

# Mid-window timestamp at which ``window_totals_restart_job`` stops its first run.
MID_WINDOW_STOP_TIME = datetime(2025, 3, 9, 0, 0, 5, tzinfo=timezone.utc)


def window_partials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the view log into partial aggregates per window and randomly salted platform key."""
    log = get_input_table(data_dir, "view_messages")
    run = run_job(spark, counting.start_window_partials, log)
    return read_output(spark, run.output, counting.PARTIALS)


def window_totals_job(
    spark: SparkSession, data_dir: str, *, salts: int = NUM_SALTS
) -> DataFrame:
    """Stream the view log into a view count and user list per window and platform."""
    start_job = partial(counting.start_window_totals, salts=salts)
    run = run_job(spark, start_job, get_input_table(data_dir, "view_messages"))
    return read_output(spark, run.output, USER_LIST_TOTALS_SCHEMA)


def window_totals_restart_job(
    spark: SparkSession, data_dir: str, *, stop_at: datetime = MID_WINDOW_STOP_TIME
) -> DataFrame:
    """Compute window totals across a job restart; ``run_no`` is the run that emitted each row."""
    log = get_input_table(data_dir, "view_messages")
    start_job = start_user_count_job(spark)
    run = run_job(spark, start_job, log, restarts=[stop_at], skip_invalid=True)
    return read_output(
        spark, run.output, f"{USER_COUNT_TOTALS_SCHEMA}, run_no int"
    ).drop("window_end")


def approx_window_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the view log into exact view and approximate user counts per window and platform."""
    log = get_input_table(data_dir, "view_messages")
    run = run_job(spark, counting.start_estimated_totals, log, skip_invalid=True)
    return read_output(spark, run.output, counting.ESTIMATES)


def hot_platforms_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the view log and return the platforms with more than 10% of a window's views."""
    log = get_input_table(data_dir, "view_messages")
    run = run_job(spark, counting.start_hot_platform_watch, log, skip_invalid=True)
    return read_output(spark, run.output, counting.HOT_PLATFORMS)


def wall_clock_window_job(
    spark: SparkSession, data_dir: str, *, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Count archived views in processing-time windows, then aggregate per platform.

    Window assignment varies between runs, but each view belongs to exactly one window, so the
    totals match the archive. Blocks until the last window has ended in wall-clock time.
    """
    archive = get_input_table(data_dir, "page_views")
    with (
        one_off_run(spark, archive, once=False) as run,
        counting.start_wall_clock_totals(
            spark,
            archive,
            run,
            window_ms=window_ms,
            salts=_get_cluster_salt_count(spark),
        ) as job,
    ):
        wait_for_last_window(job.queries[counting.WINDOWS_QUERY], window_ms)

    user_counts = (
        read_output(spark, run.side_table(counting.USERS_TABLE), counting.USER_SETS)
        .select("platform", explode("user_ids"))
        .distinct()
        .groupBy("platform")
        .agg(count("*").alias("user_count"))
    )
    return (
        read_output(spark, run.output, USER_COUNT_TOTALS_SCHEMA)
        .groupBy("platform")
        .agg(F.sum("view_count").alias("view_count"), count("*").alias("window_count"))
        .join(user_counts, "platform")
        .select("platform", "view_count", "user_count", "window_count")
    )


def wall_clock_topic_job(
    spark: SparkSession, data_dir: str, *, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Run the partials and totals jobs on processing time and summarize each output per platform.

    The view log's timestamp columns are ignored, so no view can be late. Blocks until the last
    window has ended in wall-clock time.
    """
    log = get_input_table(data_dir, "view_messages")
    topic = as_source(log)
    options = {"window_ms": window_ms, "clock": WALL}
    with (
        one_off_run(spark, log, once=False) as partials_run,
        one_off_run(spark, log, once=False) as totals_run,
        counting.start_window_partials(
            spark, topic, partials_run, **options
        ) as partials_job,
        counting.start_window_totals(spark, topic, totals_run, **options) as totals_job,
    ):
        for job in (partials_job, totals_job):
            wait_for_last_window(job.queries[counting.WINDOWS_QUERY], window_ms)
            job.queries["quarantine"].processAllAvailable()

    partials = read_output(spark, partials_run.output, counting.PARTIALS).withColumns(
        {"output": lit("partials"), "platform": strip_salt("salted_key")}
    )
    totals = read_output(spark, totals_run.output, USER_LIST_TOTALS_SCHEMA).withColumn(
        "output", lit("totals")
    )
    combined = totals.unionByName(partials.drop("salted_key"))
    group_cols = ["output", "platform"]
    distinct_users = combined.select(*group_cols, explode("user_ids")).distinct()
    metrics = combined.groupBy(group_cols).agg(
        F.sum("view_count").alias("view_count"),
        count("*").alias("row_count"),
        count_distinct("window_end").alias("window_count"),
        F.max("window_end").alias("last_window_end"),
    )
    return metrics.join(
        distinct_users.groupBy(group_cols).agg(count("*").alias("user_count")),
        group_cols,
    ).select(
        *group_cols,
        "view_count",
        "user_count",
        "row_count",
        "window_count",
        "last_window_end",
    )


def window_totals_backfill(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill window totals from the archive, overwriting affected days, and return the table."""
    output = output or make_scratch_path(spark, "window-totals")
    backfill_window_totals(spark, get_input_table(data_dir, "page_views"), output)
    return read_output(spark, output, USER_LIST_TOTALS_SCHEMA)


def user_salted_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salt the archive by user ID to compute deterministic partials with disjoint user lists."""
    views = read_table(spark, data_dir, "page_views")
    return compute_salted_partials(views, portable_salt("user_id")).drop("window_end")


def event_type_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the skew-resistant aggregation to the ``events`` table, by event type and hour."""
    events = read_table(spark, data_dir, "events")
    normalized_events = events.withColumn("user_id", col("user_id").cast("string"))
    totals = compute_window_totals(
        normalized_events, key="event_type", time="ts", window_ms=HOUR_MS
    )
    return totals.drop("user_count")


def start_user_count_job(spark: SparkSession) -> StartJob:
    """Return a launcher for a totals job that counts users without merging them into one list."""
    return partial(
        counting.start_window_totals,
        salts=_get_cluster_salt_count(spark),
        list_users=False,
    )


def _get_cluster_salt_count(spark: SparkSession) -> int:
    """Return a salt count that can spread the users of one platform and window across all cores."""
    return max(NUM_SALTS, core_count(spark))
