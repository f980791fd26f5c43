"""Resume consuming a topic from a stopped consumer group's committed offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from saltsieve.operators.message_log import (
    LOG_PARTITION_KEY,
    get_end_offsets,
    get_latest_commits,
)
from saltsieve.schemas import COMMITS_SCHEMA
from saltsieve.sources.tables import Table, read_output
from saltsieve.sources.topics import FolderTopic
from saltsieve.storage.scratch import get_or_create_lookup
from saltsieve.streaming.job import StreamJob

COMMITS_TABLE = "commits"


class ConsumerGroupOffsets:
    """Track and commit offsets for a job that takes over from a consumer group.

    Starting offsets are resolved on the job's first run. A partition with no commit starts at its
    end offset. New commits are appended to ``<output>_commits`` and take precedence over
    ``commits``, so a job resumes from them even without a checkpoint.
    """

    def __init__(
        self, job: StreamJob, topic: FolderTopic, commits: Table, reader_group: str
    ):
        if not isinstance(topic, FolderTopic):
            raise ValueError("going on from a table of commits needs a topic folder")
        self._reader_group = reader_group
        self._recorded = job.table(job.run.side_table(COMMITS_TABLE))
        job_commits = read_output(job.spark, self._recorded.path, COMMITS_SCHEMA)
        all_commits = commits.read(job.spark).unionByName(job_commits)
        end_offsets = get_end_offsets(topic.table.read(job.spark)).withColumnRenamed(
            "next_offset", "end"
        )
        start_offsets = (
            get_latest_commits(all_commits.filter(col("reader_group") == reader_group))
            .join(end_offsets, list(LOG_PARTITION_KEY), "full")
            .withColumn("next_offset", coalesce("next_offset", "end"))
        )
        self._start = get_or_create_lookup(
            start_offsets.drop("end"), f"{job.run.progress}/taken-over"
        )

    def with_unread_offsets(self, messages: DataFrame) -> DataFrame:
        """Add each message's offset as ``unread_offset``, or null if the group has consumed it."""
        is_unread = isnull("next_offset") | (col("msg_offset") >= col("next_offset"))
        return messages.join(self._start, list(LOG_PARTITION_KEY), "left").select(
            *messages.columns, when(is_unread, col("msg_offset")).alias("unread_offset")
        )

    def advance(
        self, processed: DataFrame, load_id: int, pending: DataFrame | None = None
    ) -> None:
        """Commit the end offsets of ``processed``, capped at any ``limit`` in ``pending``."""
        previous_commits = self._recorded.last_batch_before(
            processed.sparkSession, COMMITS_SCHEMA, load_id
        )
        next_offsets = get_end_offsets(processed)
        if pending is not None:
            next_offsets = next_offsets.join(pending, list(LOG_PARTITION_KEY), "left")
            next_offsets = next_offsets.withColumn(
                "next_offset", least("next_offset", "limit")
            )
        commits = (
            next_offsets.unionByName(
                self._start.unionByName(previous_commits), allowMissingColumns=True
            )
            .groupBy(lit(self._reader_group).alias("reader_group"), *LOG_PARTITION_KEY)
            .agg(
                coalesce(F.max("commit_id") + 1, lit(0)).alias("commit_id"),
                F.max("next_offset").alias("next_offset"),
                greatest(F.max("committed_at"), current_timestamp()).alias(
                    "committed_at"
                ),
            )
        )
        self._recorded.append(commits, load_id)
