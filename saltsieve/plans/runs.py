"""One-off runs of a streaming job over a stored table, using new shared scratch directories.

Jobs are started the same way as from the CLI. Batch size scales with the cluster size, so a
larger table produces more batches.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from saltsieve.schemas import MESSAGES_SCHEMA
from saltsieve.session import get_batch_bytes, core_count, get_shuffle_task_count
from saltsieve.sources.tables import Table
from saltsieve.sources.topics import FolderTopic
from saltsieve.storage import files
from saltsieve.storage.scratch import make_scratch_path
from saltsieve.streaming.job import Run, StreamJob

_TARGET_BATCH_COUNT = 3
_BYTES_PER_STATE_PARTITION = 64 << 20

# A job entry point from saltsieve.jobs, called with (spark, source, run).
StartJob = Callable[[SparkSession, Table | FolderTopic, Run], StreamJob]


def run_job(
    spark: SparkSession,
    start_job: StartJob,
    table: Table,
    *,
    restarts: Sequence[datetime] = (),
    with_lines: bool = False,
    **options,
) -> Run:
    """Run a job over an entire table. ``options`` are additional ``Run`` settings.

    At each timestamp in ``restarts`` (ascending), the job stops and resumes from its checkpoint.
    """
    with one_off_run(spark, table, **options) as run:
        if with_lines:
            run = replace(run, lines=run.side_table("lines"))
        for stop_at in (*restarts, None):
            start_job(spark, as_source(table), replace(run, until=stop_at)).wait()
    return run


@contextmanager
def one_off_run(
    spark: SparkSession, *inputs: Table, once: bool = True, **options
) -> Iterator[Run]:
    """Yield a ``Run`` in new directories. On exit, keep its tables and delete its checkpoint."""
    input_bytes = sum(files.size_in_bytes(spark, table.path) for table in inputs)
    target_partitions = max(
        core_count(spark), input_bytes // _BYTES_PER_STATE_PARTITION
    )
    run_dir = make_scratch_path(spark, "run")
    with files.temporary_folder(spark, run_dir, "progress") as checkpoint_dir:
        yield Run(
            output=f"{run_dir}/output",
            progress=checkpoint_dir,
            once=once,
            interval_seconds=0,
            state_partitions=min(target_partitions, get_shuffle_task_count(spark)),
            **options,
        )


def split_into_batches(spark: SparkSession, table: Table) -> Table:
    """Cap the table's batch size so that a job exercises its state across multiple batches."""
    target_batch_bytes = (
        files.size_in_bytes(spark, table.path) // _TARGET_BATCH_COUNT + 1
    )
    return replace(
        table, bytes_per_batch=min(target_batch_bytes, get_batch_bytes(spark))
    )


def as_source(table: Table) -> Table | FolderTopic:
    """Wrap a message table as a topic source; return any other table unchanged."""
    if table.schema == MESSAGES_SCHEMA:
        return FolderTopic(table.path, bytes_per_batch=table.bytes_per_batch)
    return table
