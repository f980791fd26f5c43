"""Deployment smoke tests that run both streaming jobs while producers publish to their topics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, isnull, lit

from saltsieve.functions.keys import platform_key
from saltsieve.functions.periods import WINDOW_MS
from saltsieve.jobs.counting import WINDOWS_QUERY, start_window_totals
from saltsieve.jobs.exact_dedup import PASSED_RECORDS
from saltsieve.jobs.filter_dedup import start_user_filter_dedup
from saltsieve.jobs.publishing import forward_log, publish_load
from saltsieve.operators.windows import USER_COUNT_TOTALS_SCHEMA
from saltsieve.plans.runs import one_off_run
from saltsieve.schemas import MESSAGE_LOG_TABLES
from saltsieve.sources import topics
from saltsieve.sources.load import LOAD_SIZE
from saltsieve.sources.tables import get_input_table, read_output
from saltsieve.sources.topics import BrokerTopic, FolderTopic, Topic
from saltsieve.storage import files
from saltsieve.storage.scratch import get_scratch_root
from saltsieve.streaming.clocks import wait_for_last_window

# Spark config key for the address of a Kafka broker that the smoke test may write to.
BROKER_CONF_KEY = "spark.saltsieve.broker"


def live_broker_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    address: str | None = None,
    view_topic: str = topics.VIEW_TOPIC,
    counting_group: str = topics.COUNTING_GROUP,
    dedup_topic: str = topics.DEDUP_TOPIC,
    dedup_group: str = topics.DEDUP_GROUP,
    connector: str = BrokerTopic.connector,
    load: int = LOAD_SIZE,
    window_ms: int = WINDOW_MS,
) -> DataFrame:
    """Run the counting and dedup jobs against a broker and summarize their output per platform.

    Both logs are forwarded to their topics, and ``load`` synthetic views go to the view topic.
    The broker ``address`` defaults to the value of ``spark.saltsieve.broker``.
    """
    address = address or spark.conf.get(BROKER_CONF_KEY, None)
    if not address:
        raise ValueError(
            f"a broker is needed: give its address, or set {BROKER_CONF_KEY}"
        )
    make_topic = partial(BrokerTopic, address, connector=connector)
    view_source = make_topic(name=view_topic, reader_group=counting_group)
    dedup_source = make_topic(name=dedup_topic, reader_group=dedup_group)
    return _run_end_to_end(spark, data_dir, view_source, dedup_source, load, window_ms)


def folder_rehearsal_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward both logs to file-based topics while the two jobs run, and summarize their output.

    Demonstrates, without a broker, that running jobs consume newly published messages.
    """
    with (
        files.temporary_folder(spark, get_scratch_root(spark), "topic") as view_dir,
        files.temporary_folder(spark, get_scratch_root(spark), "topic") as dedup_dir,
    ):
        dedup_topic = FolderTopic(dedup_dir, name=topics.DEDUP_TOPIC)
        return _run_end_to_end(
            spark, data_dir, FolderTopic(view_dir), dedup_topic, 0, WINDOW_MS
        )


def _run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    view_topic: Topic,
    dedup_topic: Topic,
    load: int,
    window_ms: int,
) -> DataFrame:
    view_log, dedup_log = (
        get_input_table(data_dir, name) for name in MESSAGE_LOG_TABLES
    )
    capacity = dedup_log.read(spark).count()
    with (
        one_off_run(spark, view_log, once=False) as counting_run,
        one_off_run(spark, dedup_log, once=False) as dedup_run,
        start_window_totals(
            spark, view_topic, counting_run, window_ms=window_ms, list_users=False
        ) as counting_job,
        start_user_filter_dedup(
            spark, dedup_topic, dedup_run, capacity=capacity
        ) as dedup_job,
    ):
        # Broker consumers start at the latest offsets, which they must resolve before we publish.
        counting_job.wait_for_first_batch()
        dedup_job.wait_for_first_batch()
        forward_log(spark, view_log, view_topic)
        publish_load(spark, view_topic, count=load)
        forward_log(spark, dedup_log, dedup_topic)
        dedup_job.catch_up()
        if isinstance(view_topic, BrokerTopic):
            wait_for_last_window(counting_job.queries[WINDOWS_QUERY], window_ms)
        else:
            counting_job.catch_up()

    totals = read_output(spark, counting_run.output, USER_COUNT_TOTALS_SCHEMA)
    users = read_output(spark, dedup_run.output, PASSED_RECORDS)
    return (
        totals.unionByName(users, allowMissingColumns=True)
        .groupBy(platform_key())
        .agg(
            coalesce(F.sum("view_count"), lit(0)).alias("counted_views"),
            count_if(isnull("view_count")).alias("passed_users"),
        )
    )
