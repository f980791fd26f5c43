"""Rescale the state of a stopped dedup job without re-emitting users it has already seen."""

from pyspark.sql import SparkSession

from saltsieve.jobs.exact_dedup import MOVED_USERS, USER_DEDUP, user_dedup_query
from saltsieve.jobs.filter_dedup import USER_FILTER_DEDUP
from saltsieve.sources.tables import Table, create_empty_df
from saltsieve.storage import files
from saltsieve.streaming.moves import (
    record_migration,
    list_migrations,
    get_settings_history,
)
from saltsieve.streaming.spans import INTAKE


def repartition_user_dedup(
    spark: SparkSession, *, progress: str, state_partitions: int
) -> None:
    """Migrate the state of a stopped ``user-dedup`` job to a different number of partitions.

    Spark fixes the state partition count for the lifetime of a query, so users are exported from
    the state store to seed a new query on the next start. The job's position in the topic is
    tracked by its ingestion stage and is unaffected, which is why a folder topic is required.
    """
    get_settings_history(spark, progress, USER_DEDUP)
    if state_partitions < 1:
        raise ValueError(
            f"at least one state partition is needed, got {state_partitions}"
        )
    if not files.exists(spark, f"{progress}/{INTAKE}"):
        raise ValueError(
            "only the memory of a job that reads a topic folder can be moved"
        )

    migrations = list_migrations(spark, progress)
    checkpoint = f"{progress}/{user_dedup_query(migrations)}"
    num_started, num_committed = (
        _count_logged_batches(spark, f"{checkpoint}/{log}")
        for log in ("offsets", "commits")
    )
    if num_started != num_committed:
        raise ValueError(
            f"the job of {progress} has a batch to finish; run it once more first"
        )
    if num_committed:
        users = spark.read.format("statestore").load(checkpoint).select("key.user_id")
    elif migrations:
        users = Table(migrations[-1]["folder"], MOVED_USERS).read(spark)
    else:
        users = create_empty_df(spark, MOVED_USERS)
    first_batch = num_committed + (migrations[-1]["first_batch"] if migrations else 0)
    record_migration(
        spark, progress, {}, users, partitions=state_partitions, first_batch=first_batch
    )


def enlarge_user_filter(spark: SparkSession, *, progress: str, capacity: int) -> None:
    """Increase a stopped ``user-filter-dedup`` job's filter capacity; restart it with that value.

    Bits cannot be rehashed, so the old filter is kept and queried alongside the new one. Their
    false positive rates add up, so it is best to migrate before the old filter is full.
    """
    current_capacity = get_settings_history(spark, progress, USER_FILTER_DEDUP)[-1][
        "capacity"
    ]
    if capacity < current_capacity:
        raise ValueError(
            f"a filter cannot shrink from a capacity of {current_capacity} to {capacity}"
        )
    if capacity > current_capacity:
        record_migration(spark, progress, {"capacity": capacity})


def _count_logged_batches(spark: SparkSession, log_path: str) -> int:
    return max(map(int, files.list_names(spark, log_path)), default=-1) + 1
