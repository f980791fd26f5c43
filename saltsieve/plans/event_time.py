"""Aggregation by event time (the client timestamp), and reports on out-of-order data.

Windows are ten seconds long, with bounds in epoch milliseconds. View counts group a missing
platform under ``null``.
"""

from pyspark.sql import DataFrame, SparkSession

from saltsieve.jobs.event_time import start_event_time_totals
from saltsieve.jobs.upserts import corrected_totals_table, start_late_correction
from saltsieve.operators import event_time
from saltsieve.operators.windows import USER_COUNT_TOTALS_SCHEMA
from saltsieve.plans.runs import split_into_batches, run_job
from saltsieve.schemas import RECORD_KEY
from saltsieve.sinks.tables import overwrite_table
from saltsieve.sources.tables import get_input_table, read_output, read_table
from saltsieve.storage.scratch import make_scratch_path


def event_time_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into event-time window totals, dropping late views."""
    run = run_job(
        spark, start_event_time_totals, get_input_table(data_dir, "page_views")
    )
    return read_output(spark, run.output, USER_COUNT_TOTALS_SCHEMA)


def late_views(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write views that arrive after the watermark has closed their window to a side table."""
    late_records = event_time.find_late_views(read_table(spark, data_dir, "page_views"))
    stored = overwrite_table(
        late_records, output or make_scratch_path(spark, "late-views")
    )
    return stored.select("view_id", *RECORD_KEY, "window_end", "late_by_ms")


def watermark_allowance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late views per platform for several allowed-lateness thresholds."""
    return event_time.count_late_views_by_allowed_lateness(
        read_table(spark, data_dir, "page_views")
    )


def late_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into event-time totals, upserting late data, and return the final table."""
    views = get_input_table(data_dir, "page_views")
    run = run_job(spark, start_late_correction, split_into_batches(spark, views))
    return corrected_totals_table(run.output).read(spark)


def watermark_with_idle_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view log's watermark at ten-second intervals, ignoring idle partitions."""
    return event_time.compute_partitioned_watermark(
        read_table(spark, data_dir, "view_messages")
    )


def window_clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per platform and window by arrival time, by event time, and by both."""
    return event_time.compare_arrival_and_event_time(
        read_table(spark, data_dir, "page_views")
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 arrival delay per platform."""
    return event_time.compute_delay_quantiles(read_table(spark, data_dir, "page_views"))
