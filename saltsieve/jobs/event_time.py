"""Event-time window totals based on client timestamps, with a zero-delay watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from saltsieve.functions.keys import platform_key
from saltsieve.functions.periods import WINDOW_MS, period_end, period_start
from saltsieve.operators.event_time import get_window_close_times, get_window_open_times
from saltsieve.operators.windows import count_users
from saltsieve.schemas import RECORD_KEY
from saltsieve.sources.tables import Table
from saltsieve.storage.scratch import persisted, temporary_lookup
from saltsieve.streaming.job import Run, StreamJob
from saltsieve.streaming.open_windows import WindowBuffer
from saltsieve.streaming.spans import LATE, OrderedIngestion

LATENESS_TABLE = "lateness"
LATENESS_SCHEMA = "view_count bigint, late_count bigint, undated_count bigint"

_PENDING_VIEWS_SCHEMA = "platform string, user_id string, viewed_at timestamp"


def start_event_time_totals(
    spark: SparkSession, views: Table, run: Run, *, window_ms: int = WINDOW_MS
) -> StreamJob:
    """Emit view and user counts per platform and event-time window, excluding late views.

    Spark's built-in watermark advances only between batches, which would make totals depend on
    batch boundaries. Instead, each view is checked against the watermark as of its arrival. Late
    and undated views are quarantined, with per-batch counts written to ``<output>_lateness``.
    """
    job = StreamJob(spark, run, "event-time-totals", window_ms=window_ms)
    open_windows = WindowBuffer(
        job.carry("open-windows", _PENDING_VIEWS_SCHEMA), "viewed_at", window_ms
    )
    lateness_table = job.table(run.side_table(LATENESS_TABLE))
    columns = ["view_id", *RECORD_KEY, "viewed_at", "arrived_at"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        watermark_ms = open_windows.clock_before(batch.sparkSession, batch_id)
        with (
            persisted(get_window_open_times(batch, window_ms)) as open_times,
            temporary_lookup(get_window_close_times(open_times)) as close_times,
            persisted(
                _with_drop_reason(batch, close_times, watermark_ms, window_ms)
            ) as tagged_views,
        ):
            if not run.skip_invalid:
                job.set_aside(tagged_views.dropna(subset="reason"), batch_id)
            lateness_table.append(_compute_lateness_metrics(tagged_views), batch_id)
            last_start_ms = open_times.select(F.max("window_end") - window_ms).first()[
                0
            ]
            finalized_views = open_windows.advance(
                tagged_views.filter("reason IS NULL"), last_start_ms, batch_id
            )
            job.emit(_compute_window_totals(finalized_views, window_ms), batch_id)

    job.add("windows", OrderedIngestion(job, views, columns).stream(), process_batch)
    return job.start()


def _with_drop_reason(
    views: DataFrame, close_times: DataFrame, watermark_ms: int | None, window_ms: int
) -> DataFrame:
    """Add a ``reason`` column that flags late or undated views and is null otherwise."""
    is_late = (col("arrived_at") > col("closed_at")) | (
        col("window_end") <= watermark_ms
    )
    reason = when(isnull("viewed_at"), "undated").when(is_late, LATE)
    return (
        views.withColumn("window_end", period_end("viewed_at", window_ms))
        .join(close_times, "window_end", "left")
        .select(*views.columns, reason.alias("reason"))
    )


def _compute_lateness_metrics(tagged_views: DataFrame) -> DataFrame:
    return tagged_views.select(
        count("*").alias("view_count"),
        count_if(col("reason") == LATE).alias("late_count"),
        count_if(isnull("viewed_at")).alias("undated_count"),
    )


def _compute_window_totals(views: DataFrame, window_ms: int) -> DataFrame:
    window_start = period_start("viewed_at", window_ms).alias("window_start")
    keyed_views = views.select(window_start, platform_key(), "user_id")
    totals = count_users(keyed_views, ["window_start", "platform"])
    return totals.withColumn("window_end", col("window_start") + window_ms)
