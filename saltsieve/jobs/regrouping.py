"""The second stage without the merge: partition partials by window end, one output row each."""

from functools import partial

from pyspark.sql import SparkSession

from saltsieve.functions.lines import format_count_line
from saltsieve.operators.partials import regroup_by_window_end
from saltsieve.operators.windows import NUM_WORKERS
from saltsieve.sources.tables import Table
from saltsieve.streaming.job import Run, StreamJob

REGROUPED_SCHEMA = (
    "partial_id bigint, window_end bigint, platform string, view_count bigint, "
    "user_ids array<string>, group_no int"
)


def start_regrouping(
    spark: SparkSession, partials: Table, run: Run, *, groups: int = NUM_WORKERS
) -> StreamJob:
    """Remove each partial's salt and append it to the output partition for its window's group."""
    job = StreamJob(spark, run, "regrouping", groups=groups)
    write_batch = partial(job.emit, line=format_count_line(), split_by=["group_no"])
    job.add(
        "groups", regroup_by_window_end(partials.stream(spark), groups), write_batch
    )
    return job.start()
