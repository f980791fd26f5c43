"""Heavy-hitter detection for message keys, with memory usage independent of key cardinality."""

from pyspark.sql import SparkSession

from saltsieve.operators.heavy_keys import find_frequent_keys
from saltsieve.sinks.versioned import VersionedTable
from saltsieve.sources.topics import Topic
from saltsieve.streaming.job import Run, StreamJob


def heavy_keys_table(path: str) -> VersionedTable:
    """Return the output table of ``start_heavy_key_watch``."""
    return VersionedTable(path, "msg_key binary, count_estimate bigint", ("msg_key",))


def start_heavy_key_watch(
    spark: SparkSession,
    topic: Topic,
    run: Run,
    *,
    share: float = 0.005,
    error: float = 0.0006
) -> StreamJob:
    """Maintain a table of keys that account for at least ``share`` of all keyed messages so far.

    Counts are overestimated by at most ``error`` times the number of keyed messages.
    """
    job = StreamJob(spark, run, "heavy-keys", error=error)
    output_table = job.own(heavy_keys_table(run.output))
    frequent_keys = find_frequent_keys(
        topic.stream(spark, run.progress), "msg_key", share=share, error=error
    )
    job.add("keys", frequent_keys, output_table.replace, "complete")
    return job.start()
