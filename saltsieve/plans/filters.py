"""Approximate deduplication with Bloom filters, at a 1% false positive rate.

Each key is emitted at most once, with its first view. False positives drop a few new keys; which
ones depends on the hash values.
"""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from saltsieve.functions.keys import key_hash
from saltsieve.functions.periods import HOUR_MS, period_start
from saltsieve.jobs import filter_dedup
from saltsieve.jobs.chained import NEW_USERS_SCHEMA, start_filter_then_count
from saltsieve.jobs.exact_dedup import PASSED_MESSAGES, PASSED_VIEWS
from saltsieve.operators.bloom import (
    STARTER_CAPACITY,
    BloomFilter,
    FilterShape,
    sufficient_capacity,
)
from saltsieve.operators.codec import decode_views
from saltsieve.plans.runs import split_into_batches, run_job
from saltsieve.schemas import RECORD_KEY, USER_KEY
from saltsieve.sources.tables import get_input_table, read_output, read_table
from saltsieve.storage.scratch import materialize, make_scratch_path
from saltsieve.streaming.fill import FILL, FILL_TABLE


def user_filter_dedup_job(
    spark: SparkSession, data_dir: str, *, capacity: int | None = None
) -> DataFrame:
    """Stream the dedup log through a fixed-size Bloom filter to deduplicate by user.

    ``capacity`` defaults to the message count, an upper bound on distinct users that needs no scan.
    """
    log = get_input_table(data_dir, "dedup_messages")
    capacity = capacity or log.read(spark).count()
    start_job = partial(filter_dedup.start_user_filter_dedup, capacity=capacity)
    return read_output(spark, run_job(spark, start_job, log).output, PASSED_MESSAGES)


def filter_fill_watch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dedup job's per-minute fill metrics for default and undersized Bloom filters.

    The ``tight`` sizing has capacity for a quarter of the users, to trigger the saturation warning.
    """
    log = get_input_table(data_dir, "dedup_messages")

    def measure_fill(sizing: str, **options) -> DataFrame:
        run = run_job(
            spark, partial(filter_dedup.start_user_filter_dedup, **options), log
        )
        metrics = read_output(spark, run.side_table(FILL_TABLE), FILL)
        # A minute spanning two batches has a row from each. Metrics never decrease, so take the max.
        max_exprs = (
            F.max(name).alias(name) for name in metrics.drop("minute_start").columns
        )
        return metrics.groupBy(lit(sizing).alias("sizing"), "minute_start").agg(
            *max_exprs
        )

    user_count = decode_views(log.read(spark)).select(*USER_KEY).distinct().count()
    tight_capacity = max(math.ceil(user_count / 4), STARTER_CAPACITY)
    return measure_fill("default").unionByName(
        measure_fill("tight", capacity=tight_capacity)
    )


def growing_filter_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive through a scalable Bloom filter that grows as new users arrive."""
    views = split_into_batches(spark, get_input_table(data_dir, "page_views"))
    run = run_job(spark, filter_dedup.start_growing_filter_dedup, views)
    return read_output(spark, run.output, PASSED_VIEWS).select(
        "user_id", "view_id", "platform"
    )


def rotating_filter_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive through hourly Bloom filters to deduplicate by (platform, user)."""
    views = get_input_table(data_dir, "page_views")
    capacity = sufficient_capacity(
        views.read(spark), RECORD_KEY, period_start("arrived_at", HOUR_MS)
    )
    start_job = partial(filter_dedup.start_rotating_filter_dedup, capacity=capacity)
    run = run_job(spark, start_job, views)
    deduped = read_output(spark, run.output, filter_dedup.PERIOD_VIEWS)
    return deduped.withColumnRenamed("period_start", "hour_start")


def filter_then_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and count first-time users per closed window and platform."""
    views = get_input_table(data_dir, "page_views")
    start_job = partial(
        start_filter_then_count,
        capacity=sufficient_capacity(views.read(spark), USER_KEY),
    )
    return read_output(spark, run_job(spark, start_job, views).output, NEW_USERS_SCHEMA)


def seen_filter_probe(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the users in the dedup history and probe it for each archived user."""
    history = read_table(spark, data_dir, "seen_views").select(*USER_KEY)
    shape = FilterShape(sufficient_capacity(history, USER_KEY))
    output = output or make_scratch_path(spark, "seen-filter")
    BloomFilter.empty(spark, shape, USER_KEY).add(history.distinct()).save(output)

    views = read_table(spark, data_dir, "page_views")
    users = views.groupBy(*USER_KEY).agg(count("*").alias("view_count"))
    return BloomFilter.load(spark, output).probe(users)


def filter_saturation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived users dropped as false positives at default, quarter and full capacity."""
    users = materialize(
        read_table(spark, data_dir, "page_views").select(*USER_KEY).distinct()
    )
    users_with_order = users.withColumn("turn", key_hash(*USER_KEY))
    user_count = users.count()
    capacities = {
        "default": STARTER_CAPACITY,
        "quarter": math.ceil(user_count / 4),
        "full": user_count,
    }

    def evaluate_sizing(sizing: str, shape: FilterShape) -> DataFrame:
        passed_ids = BloomFilter.empty(spark, shape, USER_KEY).passing_ids(
            users_with_order, "turn", col("turn")
        )
        return passed_ids.select(
            lit(sizing).alias("sizing"),
            lit(shape.capacity).cast("bigint").alias("capacity"),
            lit(shape.bit_count).cast("bigint").alias("bit_count"),
            lit(user_count).cast("bigint").alias("user_count"),
            count("*").alias("passed_users"),
            (user_count - count("*")).alias("lost_users"),
        )

    results = (
        evaluate_sizing(sizing, FilterShape(capacity))
        for sizing, capacity in capacities.items()
    )
    return reduce(DataFrame.unionByName, results)
