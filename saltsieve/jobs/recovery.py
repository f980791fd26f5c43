"""Repair the counting job's totals after rejected messages or state loss.

Use ``TotalsTable`` to read the repaired table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    lit,
    timestamp_millis,
    unix_micros,
    when,
)

from saltsieve.functions.keys import NUM_SALTS
from saltsieve.functions.periods import WINDOW_MS, period_end, period_start
from saltsieve.jobs.counting import WINDOW_TOTALS, WINDOWS_QUERY
from saltsieve.operators.message_log import LOG_PARTITION_KEY, apply_repairs
from saltsieve.operators.windows import compute_window_totals
from saltsieve.schemas import MESSAGE_ID, RECORD_KEY
from saltsieve.sinks.totals import TotalsTable
from saltsieve.sources.tables import Table, read_output
from saltsieve.sources.topics import FolderTopic
from saltsieve.storage.scratch import temporary_table
from saltsieve.streaming.clocks import WALL
from saltsieve.streaming.intake import read_folder_view_stream
from saltsieve.streaming.job import Run, StreamJob
from saltsieve.streaming.moves import get_settings_history
from saltsieve.streaming.open_windows import WindowBuffer, get_max_time_ms
from saltsieve.streaming.positions import ConsumerGroupOffsets
from saltsieve.streaming.spans import LATE, get_arrival_high_watermark

_PENDING_VIEWS_SCHEMA = (
    "topic string, partition_id bigint, unread_offset bigint, "
    "platform string, user_id string, arrived_at timestamp"
)


def replay_repairs(
    spark: SparkSession, *, repairs: Table, quarantine: str, output: str, progress: str
) -> int:
    """Add repaired messages to a ``window-totals`` job's totals and return how many were added.

    ``quarantine``, ``output`` and ``progress`` are that job's directories. Each message is counted
    once, at its original arrival time, using its first repair that is a valid view. Messages with
    no valid repair or a still-open window remain eligible for later replays. The log is not reread.
    """
    settings = get_settings_history(spark, progress, WINDOW_TOTALS)[-1]
    window_ms = settings["window_ms"]
    totals_table = TotalsTable(output)
    wall_clock_us = unix_micros(current_timestamp())
    watermark_us = (
        wall_clock_us
        if settings["clock"] == WALL
        else lit(get_arrival_high_watermark(spark, progress))
    )

    replay_id = totals_table.next_replay(spark)
    schema = (
        "partition_id bigint, msg_offset bigint, arrived_at timestamp, reason string"
    )
    pending_messages = (
        read_output(spark, quarantine, schema)
        .filter(
            (col("reason") != LATE)
            & (period_end("arrived_at", window_ms) * 1_000 <= watermark_us)
        )
        .join(totals_table.repaired_messages(spark), list(MESSAGE_ID), "left_anti")
    )
    with temporary_table(apply_repairs(pending_messages, repairs.read(spark))) as views:
        repaired_count = views.count()
        if repaired_count:
            repair_totals = compute_window_totals(
                views, window_ms=window_ms, salts=settings["salts"]
            )
            totals_table.add_repairs(
                replay_id, repair_totals, views.select(*MESSAGE_ID)
            )
    return repaired_count


def start_backlog_catch_up(
    spark: SparkSession,
    topic: FolderTopic,
    run: Run,
    *,
    commits: Table,
    reader_group: str,
    window_ms: int = WINDOW_MS,
    salts: int = NUM_SALTS,
) -> StreamJob:
    """Recompute every total that is missing views left unread by a stopped consumer group.

    The output is the group's totals table; its other rows are unchanged. The log is read from the
    start of the oldest unread message's window, so previously consumed views are recounted and each
    total is complete. New offsets are written to ``<output>_commits`` and never advance past the
    first unread view whose window is still open.
    """
    job = StreamJob(
        spark, run, "backlog-catch-up", reader_group=reader_group, window_ms=window_ms
    )
    offsets = ConsumerGroupOffsets(job, topic, commits, reader_group)
    restored_table = job.table(TotalsTable(run.output).restored_path)
    buffer_state = job.carry("open-windows", _PENDING_VIEWS_SCHEMA)
    window_buffer = WindowBuffer(buffer_state, "arrived_at", window_ms)

    # If nothing is unread yet, start at the log's last window: the earliest that can get new views.
    log_df = offsets.with_unread_offsets(topic.table.read(spark))
    oldest_unread = F.min(when(isnotnull("unread_offset"), col("arrived_at")))
    first_window_start = period_start(
        coalesce(oldest_unread, F.max("arrived_at")), window_ms
    )
    backfill_start = timestamp_millis(
        lit(log_df.select(first_window_start).first()[0]).cast("bigint")
    )

    def filter_backfill_messages(messages: DataFrame) -> DataFrame:
        is_recent = coalesce(col("arrived_at") >= backfill_start, lit(True))
        with_offsets = offsets.with_unread_offsets(messages)
        return with_offsets.filter(is_recent | isnotnull("unread_offset"))

    def restore_totals(views: DataFrame, batch_id: int) -> None:
        closed_window_views = window_buffer.advance(
            views, get_max_time_ms(views, "arrived_at"), batch_id
        )
        totals = compute_window_totals(
            closed_window_views,
            window_ms=window_ms,
            salts=salts,
            unread_count="unread_offset",
        )
        affected_totals = totals.filter("unread_count > 0")
        restored_table.append(
            affected_totals.withColumn("restored_at", current_timestamp()), batch_id
        )

    def commit_offsets(load_df: DataFrame, load_id: int) -> None:
        min_buffered_offset = F.min("unread_offset").alias("limit")
        offset_limits = (
            buffer_state.latest(spark)
            .groupBy(*LOG_PARTITION_KEY)
            .agg(min_buffered_offset)
        )
        offsets.advance(load_df, load_id, offset_limits)

    columns = [*LOG_PARTITION_KEY, "unread_offset", *RECORD_KEY, "arrived_at"]
    views = read_folder_view_stream(
        job,
        topic,
        columns,
        choose=filter_backfill_messages,
        period_ms=window_ms,
        after_load=commit_offsets,
    )
    job.add(WINDOWS_QUERY, views, restore_totals)
    return job.start()
