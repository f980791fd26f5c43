"""Ingestion for message jobs: decode a topic into page views and quarantine invalid messages.

Invalid payloads are quarantined, or fail the job in strict mode. Null payloads (tombstones) are
treated as invalid if ``reject_tombstones`` is set and silently dropped otherwise.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from saltsieve.functions.payloads import fault
from saltsieve.operators.codec import decode_views, rejected_messages, try_decode
from saltsieve.schemas import MESSAGE_ORDER, RECORD_KEY
from saltsieve.sources.topics import FolderTopic, Topic
from saltsieve.streaming.job import BatchHandler, StreamJob
from saltsieve.streaming.spans import OrderedIngestion


def read_view_stream(
    job: StreamJob, topic: Topic, *, reject_tombstones: bool
) -> DataFrame:
    """Stream a topic's page views with no ordering guarantee."""
    messages = topic.stream(job.spark, job.run.progress)
    if job.run.strict:
        return decode_views(
            messages, fail_on_invalid=True, fail_on_tombstone=reject_tombstones
        )
    quarantine_source = topic.for_side_reader("quarantine").stream(
        job.spark, job.run.progress
    )
    job.add_quarantine(
        rejected_messages(quarantine_source, with_tombstones=reject_tombstones)
    )
    return decode_views(messages)


def read_ordered_view_stream(
    job: StreamJob,
    topic: Topic,
    columns: Sequence[str] = (*RECORD_KEY, *MESSAGE_ORDER),
    *,
    reject_tombstones: bool,
    period_ms: int | None = None,
) -> DataFrame:
    """Stream a topic's page views with batches ordered by arrival time.

    Kafka messages use ingestion time as arrival time, so only file-backed topics need ordering.
    """
    if isinstance(topic, FolderTopic):
        return read_folder_view_stream(
            job,
            topic,
            columns,
            reject_tombstones=reject_tombstones,
            period_ms=period_ms,
        )
    return read_view_stream(job, topic, reject_tombstones=reject_tombstones).select(
        *columns
    )


def read_folder_view_stream(
    job: StreamJob,
    topic: FolderTopic,
    columns: Sequence[str],
    *,
    reject_tombstones: bool = False,
    choose: Callable[[DataFrame], DataFrame] = lambda messages: messages,
    period_ms: int | None = None,
    after_load: BatchHandler | None = None,
) -> DataFrame:
    """Stream page views selected by ``choose`` in arrival order, decoding each message only once."""
    filter_from_start = topic.from_start(job.spark, job.run.progress)

    def decode_messages(messages: DataFrame) -> DataFrame:
        candidates_df = (
            messages if reject_tombstones else messages.dropna(subset="payload")
        )
        return try_decode(choose(filter_from_start(candidates_df)))

    reject_reason = fault(col("payload"))
    return OrderedIngestion(
        job, topic.table, columns, decode_messages, reject_reason, period_ms, after_load
    ).stream()
