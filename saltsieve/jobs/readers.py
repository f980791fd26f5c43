"""Simple message log consumers: copy a log, or resume from a stopped consumer group's offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from saltsieve.functions.lines import format_view_line
from saltsieve.schemas import MESSAGE_ID, RECORD_KEY
from saltsieve.sources.tables import Table
from saltsieve.sources.topics import FolderTopic, Topic
from saltsieve.streaming.intake import read_folder_view_stream
from saltsieve.streaming.job import Run, StreamJob
from saltsieve.streaming.positions import ConsumerGroupOffsets
from saltsieve.streaming.spans import OVERLAPS

RESUMED_VIEWS_SCHEMA = (
    "partition_id bigint, msg_offset bigint, platform string, user_id string"
)


def start_log_copy(spark: SparkSession, topic: Topic, run: Run) -> StreamJob:
    """Append every raw delivery to a table, beginning at the topic's starting offsets."""
    job = StreamJob(spark, run, "log-copy")
    job.add("messages", topic.stream(spark, run.progress), job.emit)
    return job.start()


def start_takeover(
    spark: SparkSession,
    topic: FolderTopic,
    run: Run,
    *,
    commits: Table,
    reader_group: str
) -> StreamJob:
    """Decode exactly the messages left unread as of a consumer group's latest committed offsets.

    A partition with no commit starts at its end offset. Once the views from all files discovered so
    far are written, the new offsets are appended to ``<output>_commits``. Files may be out of
    order: a message is skipped only if the group consumed it or it is already in the output.
    """
    job = StreamJob(spark, run, "takeover", reader_group=reader_group)
    offsets = ConsumerGroupOffsets(job, topic, commits, reader_group)
    output_table = job.table(run.output)
    # A previous job may have written views and failed before committing their offsets.
    may_be_stored = col(OVERLAPS) | lit(output_table.has_other_writers(spark))

    def filter_unread(messages: DataFrame) -> DataFrame:
        return offsets.with_unread_offsets(messages).dropna(subset="unread_offset")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        views = batch_df.drop(OVERLAPS).distinct()
        overlap_start_us = (
            batch_df.filter(may_be_stored)
            .select(unix_micros(F.min("arrived_at")))
            .first()[0]
        )
        if overlap_start_us is not None:
            existing = output_table.read(
                spark, views.schema.toDDL(), but_batch=batch_id
            )
            recent = existing.filter(
                col("arrived_at") >= timestamp_micros(lit(overlap_start_us))
            )
            views = views.join(recent, list(MESSAGE_ID), "left_anti")
        job.emit(views, batch_id, line=format_view_line())

    columns = [*MESSAGE_ID, *RECORD_KEY, "arrived_at", OVERLAPS]
    views = read_folder_view_stream(
        job, topic, columns, choose=filter_unread, after_load=offsets.advance
    )
    job.add("messages", views, write_batch)
    return job.start()
