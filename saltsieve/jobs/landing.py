"""Ingest message streams into one table of decoded views, storing each message exactly once.

A redelivery matches its original in every column, so duplicates always share an arrival time. A
backlog is ingested in arrival-time ranges, so each range contains every copy of its messages. Only
messages in later files that overlap an already ingested range are checked against the ids stored
in their hourly partition.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from saltsieve.functions.payloads import TOMBSTONE, fault
from saltsieve.functions.periods import HOUR_MS, period_start, utc_date, utc_hour
from saltsieve.operators.codec import try_decode
from saltsieve.schemas import MESSAGES_SCHEMA, RECORD_KEY
from saltsieve.sinks.tables import AppendTable
from saltsieve.sources.tables import create_empty_df, read_output
from saltsieve.sources.topics import FolderTopic, Topic
from saltsieve.storage.scratch import persisted
from saltsieve.streaming.job import Run, StreamJob
from saltsieve.streaming.spans import OVERLAPS, OrderedIngestion

LANDED_VIEWS_SCHEMA = (
    "source string, partition_id bigint, msg_offset bigint, platform string, user_id string, "
    "record_ts timestamp, arrived_at timestamp"
)
DELIVERIES_TABLE = "deliveries"

_MESSAGE_KEY = ["msg_offset", "partition_id", "source"]
_HOUR_PARTITION_COLUMNS = ["day", "hour"]
_RAW_COLUMNS = ["topic", "msg_key", "payload"]


def start_landing(
    spark: SparkSession, topics: Mapping[str, Topic], run: Run
) -> StreamJob:
    """Write deduplicated views from named topics to a table partitioned by UTC day and hour.

    All other messages are deduplicated and quarantined. Delivery counts for each batch are
    appended to ``<output>_deliveries``.
    """
    job = StreamJob(spark, run, "landing", sources=list(topics))
    views_table = job.table(run.output, _HOUR_PARTITION_COLUMNS)
    quarantine_table = job.table(run.quarantine_table, _HOUR_PARTITION_COLUMNS)
    deliveries_table = job.table(run.side_table(DELIVERIES_TABLE))
    streams = [_read_messages(job, source, topic) for source, topic in topics.items()]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(_deduplicate_messages(batch_df, list(topics))) as messages:
            write_messages(messages, batch_id)

    def write_messages(messages: DataFrame, batch_id: int) -> None:
        with persisted(_summarize_deliveries(messages)) as delivery_stats:
            deliveries_table.append(delivery_stats.drop("overlap_from"), batch_id)
            overlapping_hours = delivery_stats.dropna(subset="overlap_from").collect()

        def exclude_existing(table: AppendTable, df: DataFrame) -> DataFrame:
            if not overlapping_hours:
                return df
            partitions = sorted(
                {f"day={row.day}/hour={row.hour}" for row in overlapping_hours}
            )
            overlap_start = timestamp_micros(
                lit(min(row.overlap_from for row in overlapping_hours))
            )
            existing = table.read(
                df.sparkSession,
                LANDED_VIEWS_SCHEMA,
                but_batch=batch_id,
                parts=partitions,
            )
            return df.join(
                existing.filter(col("arrived_at") >= overlap_start),
                _MESSAGE_KEY,
                "left_anti",
            )

        invalid = exclude_existing(
            quarantine_table, messages.filter("is_invalid").drop("copies", OVERLAPS)
        )
        rejected = invalid.drop(*RECORD_KEY, "is_invalid").withColumn(
            "reason", fault(col("payload"))
        )
        if run.strict:
            job.set_aside(rejected.dropna(subset="payload"), batch_id)
        quarantine_table.append(rejected, batch_id)
        valid = messages.filter("NOT is_invalid")
        views = valid.select(
            *_MESSAGE_KEY,
            *RECORD_KEY,
            "record_ts",
            "arrived_at",
            *_HOUR_PARTITION_COLUMNS,
        )
        views_table.append(exclude_existing(views_table, views), batch_id)

    job.add("landing", reduce(DataFrame.unionByName, streams), process_batch)
    return job.start()


def reconcile_deliveries(spark: SparkSession, run: Run) -> DataFrame:
    """Count deliveries by outcome for each source and hour; the four counts sum to the total."""
    base_schema = "source string, arrived_at timestamp"
    tables = [
        read_output(spark, run.output, base_schema).withColumn("is_stored", lit(True)),
        read_output(spark, run.quarantine_table, f"{base_schema}, reason string"),
        read_output(
            spark, run.side_table(DELIVERIES_TABLE), f"{base_schema}, deliveries bigint"
        ),
    ]
    stored_count = count("is_stored")
    rejected_count = count("reason")
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
        .groupBy("source", period_start("arrived_at", HOUR_MS).alias("hour_start"))
        .agg(
            stored_count.alias("stored_count"),
            count_if(col("reason") == TOMBSTONE).alias("tombstone_count"),
            count_if(col("reason") != TOMBSTONE).alias("invalid_count"),
            (F.sum("deliveries") - stored_count - rejected_count).alias(
                "redelivered_count"
            ),
        )
    )


def _read_messages(job: StreamJob, source: str, topic: Topic) -> DataFrame:
    progress_path = f"{job.run.progress}/sources/{source}"
    if isinstance(topic, FolderTopic):
        columns = [*create_empty_df(job.spark, MESSAGES_SCHEMA).columns, OVERLAPS]
        start_filter = topic.from_start(job.spark, progress_path)
        ingestion = OrderedIngestion(
            job, topic.table, columns, start_filter, name=f"intake-{source}"
        )
        messages = ingestion.stream()
    else:
        messages = topic.stream(job.spark, progress_path).withColumn(
            OVERLAPS, lit(False)
        )
    return messages.withColumn("source", lit(source))


def _deduplicate_messages(batch_df: DataFrame, sources: list[str]) -> DataFrame:
    """Deduplicate and decode a batch, adding ``day``, ``hour`` and a ``copies`` count per message.

    Only the quarantine stores the raw topic, key and payload, so they are set to null for views.
    """
    # Encode the source as an index to save memory, as the aggregation holds one row per message.
    source_names = lit(sources)
    encoded = batch_df.withColumn(
        "source", array_position(source_names, col("source")) - 1
    )
    messages = encoded.groupBy(*batch_df.drop(OVERLAPS).columns).agg(
        count("*").alias("copies"), bool_or(OVERLAPS).alias(OVERLAPS)
    )
    return (
        try_decode(messages.withColumn("source", source_names[col("source")]))
        .withColumns(
            {name: when(col("is_invalid"), col(name)) for name in _RAW_COLUMNS}
        )
        .withColumns({"day": utc_date("arrived_at"), "hour": utc_hour("arrived_at")})
    )


def _summarize_deliveries(messages: DataFrame) -> DataFrame:
    """Return the delivery count, first arrival and first overlapping arrival by source and hour."""
    return messages.groupBy("source", *_HOUR_PARTITION_COLUMNS).agg(
        F.sum("copies").alias("deliveries"),
        F.min("arrived_at").alias("arrived_at"),
        F.min(when(col(OVERLAPS), unix_micros("arrived_at"))).alias("overlap_from"),
    )
