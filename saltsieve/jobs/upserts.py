"""Upsert jobs that keep a keyed table up to date despite late, out-of-order or duplicate input.

Read each job's output with the ``VersionedTable`` returned by the matching ``*_table`` function.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    isnull,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from saltsieve.functions.keys import platform_key
from saltsieve.functions.periods import WINDOW_MS, period_start
from saltsieve.operators.partials import TOTAL_KEY, explode_partials
from saltsieve.schemas import PARTIALS, RECORD_KEY
from saltsieve.sinks.versioned import VersionedTable
from saltsieve.sources.tables import Table, create_empty_df
from saltsieve.sources.topics import Topic
from saltsieve.streaming.first_arrivals import track_keys
from saltsieve.streaming.intake import read_ordered_view_stream
from saltsieve.streaming.job import Run, StreamJob
from saltsieve.streaming.spans import OrderedIngestion

_MEASURES_SCHEMA = "view_count bigint, user_count bigint, last_arrived_at timestamp"
_MEASURE_AGGREGATES = {
    "view_count": F.sum,
    "user_count": F.sum,
    "last_arrived_at": F.max,
}


def partial_totals_table(path: str) -> VersionedTable:
    """Return the output table of ``start_partial_upsert``."""
    schema = (
        f"window_start bigint, window_end bigint, platform string, {_MEASURES_SCHEMA}"
    )
    return VersionedTable(path, schema, TOTAL_KEY, _MEASURE_AGGREGATES)


def start_partial_upsert(spark: SparkSession, partials: Table, run: Run) -> StreamJob:
    """Upsert streaming partials into a window totals table, deduplicating partials and users."""
    job = StreamJob(spark, run, "partial-upsert")
    totals_table = job.own(partial_totals_table(run.output))
    partials_stream = OrderedIngestion(
        job, partials, create_empty_df(spark, PARTIALS).columns
    ).stream()
    facts = explode_partials(partials_stream).withColumnRenamed(
        "partial_id", "count_id"
    )
    return _start_totals_upsert(job, facts, totals_table, F.max("view_count"))


def corrected_totals_table(path: str) -> VersionedTable:
    """Return the output table of ``start_late_correction``."""
    schema = f"window_start bigint, platform string, {_MEASURES_SCHEMA}"
    return VersionedTable(
        path, schema, ("window_start", "platform"), _MEASURE_AGGREGATES
    )


def start_late_correction(
    spark: SparkSession, views: Table, run: Run, *, window_ms: int = WINDOW_MS
) -> StreamJob:
    """Maintain totals by client event time, updating stored windows when late views arrive.

    Views without an event time are quarantined, or fail the run in strict mode.
    """
    job = StreamJob(spark, run, "late-correction", window_ms=window_ms)
    totals_table = job.own(corrected_totals_table(run.output))
    ingestion = OrderedIngestion(
        job,
        views,
        [*RECORD_KEY, "viewed_at", "arrived_at"],
        prepare=lambda df: df.withColumn("is_invalid", isnull("viewed_at")),
        fault=lit("undated"),
    )
    # Views are never duplicates of each other, so a batch's views share a single count_id.
    is_count = col("is_count")
    facts = (
        ingestion.stream()
        .withColumn("is_count", explode(lit([True, False])))
        .select(
            period_start("viewed_at", window_ms).alias("window_start"),
            platform_key(),
            when(~is_count, col("user_id")).alias("user_id"),
            when(is_count, unix_micros(current_timestamp())).alias("count_id"),
            "arrived_at",
        )
    )
    return _start_totals_upsert(job, facts, totals_table, count("count_id"))


def seen_pairs_table(path: str) -> VersionedTable:
    """Return the output table of ``start_seen_pairs_upsert``."""
    timestamp_fields = "first_seen_at timestamp, last_seen_at timestamp"
    return VersionedTable(
        path,
        f"platform string, user_id string, {timestamp_fields}, origin string",
        RECORD_KEY,
    )


def start_seen_pairs_upsert(
    spark: SparkSession, topic: Topic, run: Run, *, history: Table
) -> StreamJob:
    """Maintain the dedup state as a table of each pair's origin and first and last seen times.

    The exported ``history`` is read once, in the first batch, and is not modified.
    """
    job = StreamJob(spark, run, "seen-pairs-upsert")
    pairs_table = job.own(seen_pairs_table(run.output))
    views = read_ordered_view_stream(
        job, topic, [*RECORD_KEY, "arrived_at"], reject_tombstones=True
    )
    stream_df = views.withColumnRenamed("arrived_at", "seen_at").withColumn(
        "streamed", lit(True)
    )
    history_df = history.stream(spark).select(
        *RECORD_KEY, "seen_at", lit(False).alias("streamed")
    )
    origin = (
        when(bool_and("streamed"), "stream")
        .when(bool_or("streamed"), "both")
        .otherwise("history")
    )
    seen_pairs = (
        stream_df.unionByName(history_df)
        .groupBy(*RECORD_KEY)
        .agg(
            F.min("seen_at").alias("first_seen_at"),
            F.max("seen_at").alias("last_seen_at"),
            origin.alias("origin"),
        )
    )
    job.add("pairs", seen_pairs, pairs_table.upsert, "update")
    return job.start()


def _start_totals_upsert(
    job: StreamJob,
    facts: DataFrame,
    totals_table: VersionedTable,
    view_count_agg: Column,
) -> StreamJob:
    """Upsert the previously unseen facts of each batch into the totals table.

    A fact is either a view count (``view_count_agg``) keyed by ``count_id``, or the presence of a
    ``user_id`` in a window. The state store holds each distinct fact once, so a batch costs one
    lookup per fact regardless of how long the job has run, and totals are never recomputed.
    """
    tracked_facts = track_keys(
        facts,
        [*totals_table.keys, "count_id", "user_id"],
        view_count_agg.alias("views"),
        F.max("arrived_at").alias("arrived_at"),
    )

    def upsert_batch(new_facts: DataFrame, batch_id: int) -> None:
        increments = new_facts.groupBy(*totals_table.keys).agg(
            zeroifnull(F.sum("views")).alias("view_count"),
            count_if(isnull("count_id")).alias("user_count"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        totals_table.upsert(increments, batch_id)

    job.add("totals", tracked_facts.filter("is_new"), upsert_batch, "update")
    return job.start()
