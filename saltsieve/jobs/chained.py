"""Deduplication and windowed counting in a single streaming query.

Every view advances the watermark, even if it is dropped as a duplicate, so windows keep closing
when only duplicates arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltsieve.functions.keys import NUM_SALTS
from saltsieve.functions.lines import format_count_line
from saltsieve.functions.periods import WINDOW_MS
from saltsieve.operators.bloom import DEFAULT_CAPACITY, ERROR_RATE, FilterShape
from saltsieve.operators.windows import count_in_windows, compute_window_totals
from saltsieve.schemas import RECORD_KEY, USER_KEY, VIEW_ORDER
from saltsieve.sources.tables import Table
from saltsieve.sources.topics import Topic
from saltsieve.storage.scratch import persisted
from saltsieve.streaming.filters import FixedFilter
from saltsieve.streaming.first_arrivals import track_keys
from saltsieve.streaming.intake import read_ordered_view_stream
from saltsieve.streaming.job import Run, StreamJob
from saltsieve.streaming.open_windows import WindowBuffer, get_max_time_ms
from saltsieve.streaming.spans import OrderedIngestion

NEW_USERS_SCHEMA = "window_start bigint, platform string, new_users bigint"


def start_dedup_then_count(
    spark: SparkSession,
    topic: Topic,
    run: Run,
    *,
    window_ms: int = WINDOW_MS,
    salts: int = NUM_SALTS,
) -> StreamJob:
    """Emit window totals, counting only the first occurrence of each (platform, user) pair."""
    job = StreamJob(spark, run, "dedup-then-count", window_ms=window_ms)
    window_state = job.carry(
        "open-windows", "platform string, user_id string, arrived_at timestamp"
    )
    open_windows = WindowBuffer(window_state, "arrived_at", window_ms)
    columns = [*RECORD_KEY, "arrived_at"]
    key_updates = track_keys(
        read_ordered_view_stream(
            job, topic, columns, reject_tombstones=True, period_ms=window_ms
        ),
        RECORD_KEY,
        F.min("arrived_at").alias("arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch):
            max_arrival_ms = get_max_time_ms(batch, "last_arrived_at")
            finalized_views = open_windows.advance(
                batch.filter("is_new"), max_arrival_ms, batch_id
            )
            totals = compute_window_totals(
                finalized_views, window_ms=window_ms, salts=salts
            )
            job.emit(totals, batch_id, line=format_count_line())

    job.add("windows", key_updates, process_batch, "update")
    return job.start()


def start_filter_then_count(
    spark: SparkSession,
    views: Table,
    run: Run,
    *,
    capacity: int = DEFAULT_CAPACITY,
    error_rate: float = ERROR_RATE,
    window_ms: int = WINDOW_MS,
) -> StreamJob:
    """Emit new-user counts per platform and window, using a fixed-size Bloom filter."""
    filter_shape = FilterShape(capacity, error_rate)
    settings = {"capacity": capacity, "error_rate": error_rate, "window_ms": window_ms}
    job = StreamJob(spark, run, "filter-then-count", **settings)
    seen_users = FixedFilter(job, USER_KEY, VIEW_ORDER, filter_shape)
    window_state = job.carry("open-windows", "platform string, arrived_at timestamp")
    open_windows = WindowBuffer(window_state, "arrived_at", window_ms)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with seen_users.admit(batch, batch_id) as deduped_views:
            finalized_views = open_windows.advance(
                deduped_views, get_max_time_ms(batch, "arrived_at"), batch_id
            )
            counts = count_in_windows(finalized_views, window_ms=window_ms)
            job.emit(counts.withColumnRenamed("view_count", "new_users"), batch_id)

    ingestion = OrderedIngestion(
        job, views, [*RECORD_KEY, *VIEW_ORDER], period_ms=window_ms
    )
    job.add("windows", ingestion.stream(), process_batch)
    return job.start()
