"""Streaming job lifecycle: directories, checkpoints and queries."""

import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, struct, to_json
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from saltsieve.session import SHUFFLE_PARTITIONS_CONF_KEY
from saltsieve.sinks.tables import AppendTable
from saltsieve.sinks.text import repartition_for_write
from saltsieve.sinks.versioned import VersionedTable
from saltsieve.storage import files
from saltsieve.storage.scratch import persisted
from saltsieve.storage.segments import SegmentStore
from saltsieve.streaming.carry import BatchStateStore
from saltsieve.streaming.moves import get_settings_history

BatchHandler = Callable[[DataFrame, int], None]

# Keep state in RocksDB rather than on the heap, checkpoint only each batch's changelog, and skip
# the lookups needed to count state rows. Store timestamps with statistics for data skipping.
# Values set explicitly on the session take precedence.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_POLL_SECONDS = 0.5
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class Run:
    """Output paths and runtime options for a streaming job.

    :param output: path of the output table.
    :param progress: checkpoint directory. A job restarted from it resumes without data loss or
        duplicates.
    :param quarantine: path of the table of rejected input; defaults to ``<output>_quarantine``.
    :param strict: fail on an invalid or late row instead of quarantining it.
    :param skip_invalid: drop invalid messages instead of quarantining them.
    :param lines: directory for an additional copy of the results as text lines.
    :param single_writer: write each batch's text output to a single file.
    :param preview: number of lines per batch to print to the console.
    :param once: process the currently available input, then stop.
    :param interval_seconds: trigger interval, the minimum time between batch starts.
    :param state_partitions: number of state store partitions. Fixed on the first run; defaults
        to the session's number of shuffle partitions.
    :param until: exclusive arrival-time cutoff for jobs that read a directory in arrival order.
        Rows arriving at or after it are deferred to a later run.
    """

    output: str
    progress: str
    quarantine: str | None = None
    strict: bool = False
    skip_invalid: bool = False
    lines: str | None = None
    single_writer: bool = False
    preview: int = 0
    once: bool = False
    interval_seconds: float = 1.0
    state_partitions: int | None = None
    until: datetime | None = None

    def __post_init__(self) -> None:
        if self.strict and self.skip_invalid:
            raise ValueError("a run cannot both fail on bad messages and skip them")

    def side_table(self, name: str) -> str:
        """Return the path of an auxiliary table stored alongside the output."""
        return f"{self.output.rstrip('/')}_{name}"

    @property
    def quarantine_table(self) -> str:
        """The path of the table of rejected input."""
        return self.quarantine or self.side_table("quarantine")


class StreamJob:
    """Streaming queries that share a checkpoint directory, and start, fail and stop together.

    ``settings`` are the parameters that the checkpointed state depends on, such as window length.
    They are recorded on the first run, and restarting with different values raises an error.
    """

    def __init__(self, spark: SparkSession, run: Run, name: str, **settings):
        self.spark = spark
        self.run = run
        self.queries: dict[str, StreamingQuery] = {}
        self._planned: dict[str, DataStreamWriter] = {}
        self._feeders: dict[str, DataStreamWriter] = {}
        self._spent_folders: deque[str] = deque()
        self._settings = {"job": name, **settings}
        self._writer, self.run_no = self._identify()

    def add(
        self, name: str, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Register a query that passes each micro-batch of ``df`` to ``handler``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._remove_spent_folders()
            handler(batch_df, batch_id)

        self._planned[name] = df.writeStream.outputMode(mode).foreachBatch(
            process_batch
        )

    def add_feeder(self, name: str, df: DataFrame, handler: BatchHandler) -> None:
        """Register a query that stages files for the main query, with backpressure via ``digest``."""
        self._feeders[name] = df.writeStream.foreachBatch(handler)

    def add_quarantine(self, rejected_df: DataFrame) -> None:
        """Register a query that quarantines ``rejected_df``, unless ``skip_invalid`` is set."""
        if not self.run.skip_invalid:
            self.add("quarantine", rejected_df, self.set_aside)

    def set_aside(self, rejected_df: DataFrame, batch_id: int) -> None:
        """Quarantine rows with their ``reason``. In strict mode, raise on the earliest instead."""
        if not self.run.strict:
            self.table(self.run.quarantine_table).append(rejected_df, batch_id)
        elif first_row := rejected_df.orderBy("arrived_at").first():
            raise ValueError(
                f"{_describe_row(first_row)} stops a strict run: {first_row.reason}"
            )

    def digest(self) -> bool:
        """Wait for the main query to process all staged input. Return False if the job is stopping."""
        for name in self._planned:
            self.queries[name].processAllAvailable()
        return all(self.queries[name].isActive for name in self._planned)

    def remove_between_batches(self, staging_dir: str) -> None:
        """Queue input this run staged and processed for deletion when no query is listing files."""
        self._spent_folders.append(staging_dir)

    def woken_at_start(self, df: DataFrame) -> DataFrame:
        """Return an equivalent stream that triggers a batch on startup even without new input.

        Windows are emitted in the batch after the one that closes them. If the job crashes between
        the two, Spark would otherwise not emit them until more rows arrive.
        """
        files.make_folder(self.spark, self._starts)
        trigger_df = (
            self.spark.readStream.text(self._starts).filter(lit(False)).select()
        )
        return df.unionByName(trigger_df, allowMissingColumns=True)

    def table(self, path: str, split_by: Sequence[str] = ()) -> AppendTable:
        """Return a table for this job to append batches to."""
        return AppendTable(path, self._writer, split_by)

    def own(self, table: VersionedTable) -> VersionedTable:
        """Return the keyed table for this job to update. It must not come from another checkpoint."""
        if self.run_no == 1 and table.is_started(self.spark):
            raise ValueError(
                f"{table.path} stems from progress other than {self.run.progress}"
            )
        return table

    def carry(self, name: str, schema: str) -> BatchStateStore:
        """Return a store for small state passed from each batch to the next."""
        return BatchStateStore(f"{self.run.progress}/carry/{name}", schema)

    def memory(self, name: str, schema: str) -> SegmentStore:
        """Return a store for large state that each batch updates incrementally."""
        return SegmentStore(f"{self.run.progress}/memory/{name}", schema)

    def emit(
        self,
        df: DataFrame,
        batch_id: int,
        *,
        line: Column | None = None,
        split_by: Sequence[str] = (),
    ) -> None:
        """Append a batch of results to the output table, tagged with the current ``run_no``.

        ``line`` formats each row for text output and console preview; it defaults to JSON.
        """
        output_table = self.table(self.run.output, split_by)
        output_df = df.withColumn("run_no", lit(self.run_no))
        if not (self.run.lines or self.run.preview):
            output_table.append(output_df, batch_id)
            return
        with persisted(output_df):
            output_table.append(output_df, batch_id)
            line_col = to_json(struct(*df.columns)) if line is None else line
            self._print(output_df.select(line_col.alias("line")), batch_id)

    def start(self) -> "StreamJob":
        """Start the registered queries without blocking."""
        if self.run.until and not self._feeders:
            raise ValueError(
                "only a job that takes a folder in the order of arrival can pause"
            )
        metadata = {"writer": self._writer, "settings": self._settings}
        files.write_json(self.spark, f"{self._starts}/{self.run_no:08d}.json", metadata)
        with _temporary_session_settings(self.spark, self._stream_settings()):
            try:
                for name, writer in (self._planned | self._feeders).items():
                    checkpoint = f"{self.run.progress}/{name}"
                    configured_writer = writer.trigger(**self._trigger(name))
                    self.queries[name] = configured_writer.start(
                        checkpointLocation=checkpoint
                    )
            except Exception:
                self.stop()
                raise
        return self

    def wait_for_first_batch(self) -> None:
        """Wait until every query has run a batch and therefore recorded its starting offsets."""
        for query in self.queries.values():
            while query.lastProgress is None and not query.awaitTermination(
                _POLL_SECONDS
            ):
                pass

    def catch_up(self) -> None:
        """Wait until all available source data has been processed."""
        for name in self._feeders:
            self.queries[name].processAllAvailable()
        self.digest()

    def wait(self) -> None:
        """Wait for the job to terminate. If a query fails, stop the others and raise its error."""
        with self:
            # A downstream query never terminates on its own; it is done when its feeder queries are.
            running = [self.queries[name] for name in self._feeders or self._planned]
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
                for error in filter(
                    None, (query.exception() for query in self.queries.values())
                ):
                    raise error

    def stop(self) -> None:
        """Stop all queries. An incomplete batch is replayed on restart."""
        for query in self.queries.values():
            query.stop()
        self._remove_spent_folders()

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    @property
    def _starts(self) -> str:
        return f"{self.run.progress}/starts"

    def _identify(self) -> tuple[str, int]:
        """Validate settings against previous runs and return the writer ID and current run number."""
        run_files = files.list_names(self.spark, self._starts)
        if not run_files:
            return f"w{uuid.uuid4().hex[:12]}", 1
        saved_settings = get_settings_history(self.spark, self.run.progress)[-1]
        if saved_settings != self._settings:
            raise ValueError(
                f"{self.run.progress} holds the progress of {saved_settings}, "
                f"which cannot be continued as {self._settings}"
            )
        return (
            files.read_json(self.spark, f"{self._starts}/{run_files[0]}")["writer"],
            len(run_files) + 1,
        )

    def _trigger(self, name: str) -> dict:
        if not self.run.once:
            return {"processingTime": f"{self.run.interval_seconds} seconds"}
        is_downstream = self._feeders and name not in self._feeders
        return (
            {"processingTime": "0 seconds"} if is_downstream else {"availableNow": True}
        )

    def _remove_spent_folders(self) -> None:
        while self._spent_folders:
            files.remove(self.spark, self._spent_folders.popleft())

    def _stream_settings(self) -> dict[str, str]:
        conf = self.spark.conf
        settings = {
            name: conf.get(name, default) for name, default in _STREAM_DEFAULTS.items()
        }
        if self.run.state_partitions:
            settings[SHUFFLE_PARTITIONS_CONF_KEY] = str(self.run.state_partitions)
        return settings

    def _print(self, lines_df: DataFrame, batch_id: int) -> None:
        if self.run.lines:
            text_table = AppendTable(self.run.lines, self._writer, file_format="text")
            text_table.append(
                repartition_for_write(lines_df, self.run.single_writer), batch_id
            )
        if self.run.preview:
            for row in lines_df.take(self.run.preview):
                print(row.line, flush=True)


def _describe_row(row: Row) -> str:
    if "msg_offset" in row:
        return f"The message at offset {row.msg_offset} of partition {row.partition_id}"
    return f"View {row.view_id}"


@contextmanager
def _temporary_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings so that starting queries inherit them when cloning the session."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
