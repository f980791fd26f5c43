"""Recovery scenarios: replaying repaired messages, catching up on a backlog and rescaling state."""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from saltsieve.jobs.counting import start_window_totals
from saltsieve.jobs.exact_dedup import PASSED_MESSAGES, start_user_dedup
from saltsieve.jobs.filter_dedup import start_user_filter_dedup
from saltsieve.jobs.recovery import replay_repairs, start_backlog_catch_up
from saltsieve.jobs.rescaling import enlarge_user_filter, repartition_user_dedup
from saltsieve.operators.bloom import STARTER_CAPACITY
from saltsieve.operators.codec import decode_views
from saltsieve.plans.runs import as_source, split_into_batches, one_off_run
from saltsieve.sinks.totals import TotalsTable
from saltsieve.sources.tables import get_input_table, read_output
from saltsieve.sources.topics import COUNTING_GROUP

# When the rescaling scenario stops its jobs.
RESCALING_TIME = datetime(2025, 3, 8, 23, 30, tzinfo=timezone.utc)


def replay_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the view log, replay repairs of quarantined messages, and return the new totals."""
    log = get_input_table(data_dir, "view_messages")
    repairs = get_input_table(data_dir, "message_repairs")
    with one_off_run(spark, log) as run:
        start_window_totals(spark, as_source(log), run).wait()
        paths = {"quarantine": run.quarantine_table, "output": run.output}
        replay_repairs(spark, repairs=repairs, progress=run.progress, **paths)
    return TotalsTable(run.output).read(spark).drop("user_count", "unread_count")


def backlog_catch_up_job(
    spark: SparkSession, data_dir: str, *, reader_group: str = COUNTING_GROUP
) -> DataFrame:
    """Recompute full totals for closed windows where a stopped consumer group left views unread."""
    log = split_into_batches(spark, get_input_table(data_dir, "view_messages"))
    group_options = {
        "commits": get_input_table(data_dir, "reader_commits"),
        "reader_group": reader_group,
    }
    with one_off_run(spark, log) as run:
        start_backlog_catch_up(spark, as_source(log), run, **group_options).wait()
    return TotalsTable(run.output).restored(spark).drop("window_end", "user_ids")


def rescale_dedup_job(
    spark: SparkSession, data_dir: str, *, move_at: datetime = RESCALING_TIME
) -> DataFrame:
    """Return the output of exact and Bloom filter user dedup before and after rescaling state.

    The ``memory`` column identifies the job. The exact job's state partitions are doubled. The
    Bloom filter is sized for the users of the first run, then resized for all users.
    """
    log = get_input_table(data_dir, "dedup_messages")
    topic = as_source(log)
    with one_off_run(spark, log) as exact_run:
        start_user_dedup(spark, topic, replace(exact_run, until=move_at)).wait()
        new_partition_count = 2 * exact_run.state_partitions
        repartition_user_dedup(
            spark, progress=exact_run.progress, state_partitions=new_partition_count
        )
        start_user_dedup(spark, topic, exact_run).wait()

    users = (
        decode_views(log.read(spark))
        .groupBy("user_id")
        .agg(F.min("arrived_at").alias("since"))
    )
    user_counts = users.select(count_if(col("since") < move_at), F.count("*")).first()
    initial_capacity, final_capacity = (
        max(count, STARTER_CAPACITY) for count in user_counts
    )
    with one_off_run(spark, log, skip_invalid=True) as bloom_run:
        first_run = replace(bloom_run, until=move_at)
        start_user_filter_dedup(
            spark, topic, first_run, capacity=initial_capacity
        ).wait()
        enlarge_user_filter(spark, progress=bloom_run.progress, capacity=final_capacity)
        start_user_filter_dedup(spark, topic, bloom_run, capacity=final_capacity).wait()

    exact_df, bloom_df = (
        read_output(spark, run.output, f"run_no int, {PASSED_MESSAGES}").select(
            lit(state_type).alias("memory"), "*"
        )
        for state_type, run in {"exact": exact_run, "filter": bloom_run}.items()
    )
    return exact_df.unionByName(bloom_df)
