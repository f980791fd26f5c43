"""Page-view message topics, backed by a directory of Parquet files or a Kafka broker.

Both sources stream the same columns, so every job runs unchanged on either.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from saltsieve import schemas
from saltsieve.operators.message_log import get_end_offsets, get_unread_messages
from saltsieve.sources.tables import Table
from saltsieve.storage.scratch import get_or_create_lookup

# Start positions for a consumer without a checkpoint.
EARLIEST = "earliest"
LATEST = "latest"

# Topics and consumer groups for the counting and dedup jobs.
VIEW_TOPIC = "page.view"
COUNTING_GROUP = "window-counter"
DEDUP_TOPIC = "dedupe"
DEDUP_GROUP = "deduper"

NUM_PARTITIONS = 12

# Spreads a Kafka backlog across many batches, and therefore many processing-time windows.
MESSAGES_PER_BATCH = 10_000_000

START_OFFSETS_SCHEMA = "partition_id bigint, next_offset bigint"


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed message log whose ``arrived_at`` serves as the consumer's processing time.

    Files may be in any order. ``bytes_per_batch`` limits the micro-batch size.
    """

    path: str
    start: str = EARLIEST
    name: str = VIEW_TOPIC
    partitions: int = NUM_PARTITIONS
    bytes_per_batch: int | None = None

    def __post_init__(self) -> None:
        _validate_start_position(self.start)

    @property
    def table(self) -> Table:
        """The message log as a table."""
        return Table(
            self.path,
            schemas.MESSAGES_SCHEMA,
            nested=True,
            bytes_per_batch=self.bytes_per_batch,
        )

    def for_side_reader(self, role: str) -> "FolderTopic":
        """Return this topic unchanged for a secondary query, since file readers are independent."""
        return self

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Stream messages from the start position, in file order."""
        return self.from_start(spark, checkpoint_dir)(self.table.stream(spark))

    def from_start(
        self, spark: SparkSession, checkpoint_dir: str
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a filter that keeps messages at or after the start position.

        End offsets are resolved once and saved under ``checkpoint_dir``, so a restart does not
        skip messages that arrived while the consumer was down.
        """
        if self.start == EARLIEST:
            return lambda messages: messages
        keys = ["partition_id"]
        end_offsets = get_or_create_lookup(
            get_end_offsets(self.table.read(spark), keys),
            get_start_offsets_path(checkpoint_dir),
        )
        return lambda messages: get_unread_messages(messages, end_offsets, keys)


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic; requires Spark's Kafka connector. ``arrived_at`` is the ingestion time."""

    address: str
    start: str = LATEST
    name: str = VIEW_TOPIC
    reader_group: str | None = None
    messages_per_batch: int = MESSAGES_PER_BATCH
    connector: str = "kafka"

    def __post_init__(self) -> None:
        _validate_start_position(self.start)

    def for_side_reader(self, role: str) -> "BrokerTopic":
        """Return a copy for a secondary query, which must not share the main consumer group."""
        return replace(
            self, reader_group=self.reader_group and f"{self.reader_group}-{role}"
        )

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka source options."""
        options = {
            "kafka.bootstrap.servers": self.address,
            "subscribe": self.name,
            "startingOffsets": self.start,
            "kafka.group.id": self.reader_group,
            "maxOffsetsPerTrigger": self.messages_per_batch,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options. All in-sync replicas must acknowledge each write."""
        return {
            "kafka.bootstrap.servers": self.address,
            "topic": self.name,
            "kafka.acks": "all",
        }

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Stream messages from the start position, which the connector checkpoints itself."""
        records = (
            spark.readStream.format(self.connector)
            .options(**self.reader_options())
            .load()
        )
        return records.select(
            col("offset").alias("msg_offset"),
            col("partition").cast("bigint").alias("partition_id"),
            "topic",
            col("key").alias("msg_key"),
            col("value").alias("payload"),
            col("timestamp").alias("record_ts"),
            col("timestampType").alias("ts_type"),
            current_timestamp().alias("arrived_at"),
        )


Topic = FolderTopic | BrokerTopic


def get_start_offsets_path(checkpoint_dir: str) -> str:
    """Return the path that stores a consumer's initial ``next_offset`` for each partition."""
    return f"{checkpoint_dir}/start"


def _validate_start_position(start: str) -> None:
    if start not in (EARLIEST, LATEST):
        raise ValueError(
            f"the start position must be {EARLIEST} or {LATEST}, got {start!r}"
        )
