"""Starting offsets and consumer lag for the message logs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from saltsieve.jobs.readers import RESUMED_VIEWS_SCHEMA, start_log_copy, start_takeover
from saltsieve.operators.message_log import compute_consumer_lag
from saltsieve.plans.runs import as_source, split_into_batches, one_off_run
from saltsieve.schemas import MESSAGE_LOG_TABLES, MESSAGES_SCHEMA
from saltsieve.sources.tables import get_input_table, read_output, read_table
from saltsieve.sources.topics import (
    COUNTING_GROUP,
    LATEST,
    START_OFFSETS_SCHEMA,
    FolderTopic,
    get_start_offsets_path,
)
from saltsieve.storage import files
from saltsieve.storage.scratch import materialize, get_scratch_root

# When the new consumer subscribes to the view log.
CONSUMER_JOIN_TIME = datetime(2025, 3, 9, tzinfo=timezone.utc)


def read_from_latest(
    spark: SparkSession, data_dir: str, *, join_at: datetime = CONSUMER_JOIN_TIME
) -> DataFrame:
    """Consume the view log from its end; return skipped and consumed offsets per partition."""
    log = get_input_table(data_dir, "view_messages")
    log_df = log.read(spark)
    is_before_join = col("arrived_at") < join_at
    with (
        one_off_run(spark, log) as run,
        files.temporary_folder(spark, get_scratch_root(spark), "topic") as topic_dir,
    ):
        for phase, messages in {
            "before": log_df.filter(is_before_join),
            "after": log_df.filter(~is_before_join),
        }.items():
            messages.write.parquet(f"{topic_dir}/{phase}")
            start_log_copy(spark, FolderTopic(topic_dir, LATEST), run).wait()
        start_offsets = materialize(
            read_output(
                spark, get_start_offsets_path(run.progress), START_OFFSETS_SCHEMA
            )
        )

    consumed_df = (
        read_output(spark, run.output, MESSAGES_SCHEMA)
        .groupBy("partition_id")
        .agg(
            count_distinct("msg_offset").alias("read_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    skipped_df = start_offsets.select(
        "partition_id", (col("next_offset") - 1).alias("skipped_through")
    )
    return skipped_df.join(consumed_df, "partition_id", "full").fillna(0, "read_count")


def resume_from_commits(
    spark: SparkSession, data_dir: str, *, reader_group: str = COUNTING_GROUP
) -> DataFrame:
    """Resume from a stopped consumer group's committed offsets and return the unread views."""
    log = get_input_table(data_dir, "view_messages")
    commits = get_input_table(data_dir, "reader_commits")
    with one_off_run(spark, log) as run:
        topic = as_source(split_into_batches(spark, log))
        start_takeover(
            spark, topic, run, commits=commits, reader_group=reader_group
        ).wait()
    return read_output(spark, run.output, RESUMED_VIEWS_SCHEMA)


def reader_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag and oldest pending arrival time per consumer group and partition."""
    view_log, dedup_log = (
        read_table(spark, data_dir, name) for name in MESSAGE_LOG_TABLES
    )
    return compute_consumer_lag(
        read_table(spark, data_dir, "reader_commits"), view_log.unionByName(dedup_log)
    )
