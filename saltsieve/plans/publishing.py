"""Message producers, run standalone or end to end with the counting job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from saltsieve.jobs.publishing import publish_archive, publish_load
from saltsieve.operators.windows import USER_COUNT_TOTALS_SCHEMA
from saltsieve.plans.counting import start_user_count_job
from saltsieve.plans.runs import run_job
from saltsieve.sinks.topics import published_table
from saltsieve.sources.tables import get_input_table, read_output, read_table
from saltsieve.sources.topics import FolderTopic
from saltsieve.storage.scratch import make_scratch_path


def hot_key_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a synthetic single-platform load the size of the archive and read it back as text."""
    topic = FolderTopic(make_scratch_path(spark, "topic"))
    publish_load(spark, topic, count=read_table(spark, data_dir, "page_views").count())
    return _read_topic_as_text(spark, topic).select("msg_key", "topic", "payload")


def publish_views_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the archive as messages keyed by user, and read them back as text."""
    topic = FolderTopic(output or make_scratch_path(spark, "topic"))
    publish_archive(spark, get_input_table(data_dir, "page_views"), topic)
    return _read_topic_as_text(spark, topic).select(
        "view_id", "topic", "msg_key", "payload", "partition_id"
    )


def publish_then_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive, stream the messages back and count them per window and platform."""
    topic = FolderTopic(make_scratch_path(spark, "topic"))
    publish_archive(spark, get_input_table(data_dir, "page_views"), topic)
    run = run_job(spark, start_user_count_job(spark), topic.table, strict=True)
    return read_output(spark, run.output, USER_COUNT_TOTALS_SCHEMA)


def _read_topic_as_text(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    string_cols = {name: col(name).cast("string") for name in ("msg_key", "payload")}
    return published_table(topic).read(spark).withColumns(string_cols)
