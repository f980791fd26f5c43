"""Feed a directory's files to a streaming job in arrival order.

Input files and their rows are unordered, but windows and first-seen rules need earlier arrivals in
earlier micro-batches. A separate query therefore reads all new files as one *load*,
range-partitions it by ``arrived_at`` into *spans*, and moves one span at a time into the job's
source directory. A timestamp is never split across spans. Load size affects only the span count.

Every step is a rename or an idempotent write, so a job can resume after stopping at any point.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from saltsieve.functions.periods import epoch_micros, period_end
from saltsieve.operators.ordering import sample_range_bounds, with_bucket_index
from saltsieve.session import get_batch_bytes
from saltsieve.sources.tables import Table, create_empty_df
from saltsieve.storage import files
from saltsieve.streaming.job import BatchHandler, StreamJob

INTAKE = "intake"

# Quarantine reason for a row whose window closed before its file appeared.
LATE = "late"

# Optional column: whether a row arrived at or before the high watermark of earlier loads.
OVERLAPS = "overlaps"

# Span ID for rejected rows, which are not delivered to the job.
_EXCLUDED_SPAN_ID = -1

# Up to this many spans, each task writes one file per span. Above it, shuffle to avoid small files.
_MAX_UNSHUFFLED_SPANS = 8


@dataclass
class OrderedIngestion:
    """Ingestion stage that delivers a table's ``columns`` to a job in arrival order.

    :param prepare: transform applied to each load before partitioning. It may add an ``is_invalid``
        column; flagged rows are quarantined with ``fault`` as the reason.
    :param period_ms: the job's window duration, if any. Rows in later loads whose window has
        already closed are also quarantined rather than dropped.
    :param after_load: callback that receives a load's input rows and ID once the job has fully
        processed it.
    """

    job: StreamJob
    table: Table
    columns: Sequence[str]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    fault: Column | None = None
    period_ms: int | None = None
    after_load: BatchHandler | None = None
    name: str = INTAKE
    _own_loads: set[str] = field(default_factory=set)

    def stream(self) -> DataFrame:
        """Register the ingestion query and return the span stream for the job's only other query."""
        spark = self.job.spark
        spans_table = Table(
            f"{self._folder}/arrived", self._schema(self.columns), nested=True
        )
        files.make_folder(spark, spans_table.path)
        new_files = self.table.stream_files(spark)
        self.job.add_feeder(self.name, self.job.woken_at_start(new_files), self._take)
        return spans_table.stream_uncut(spark)

    @property
    def _folder(self) -> str:
        return _get_spans_path(self.job.run.progress, self.name)

    def _take(self, new_files: DataFrame, load_id: int) -> None:
        spark = self.job.spark
        loads_dir = f"{self._folder}/loads"
        file_sizes = dict(new_files.distinct().collect())
        if file_sizes and not files.exists(spark, f"{loads_dir}/{load_id:010d}"):
            self._cut(file_sizes, f"{loads_dir}/{load_id:010d}")
        # First process anything that a previous run delivered or left incomplete.
        can_continue = self.job.digest()
        for load_path in _list_loads(spark, self._folder):
            can_continue = can_continue and (
                _is_load_complete(spark, load_path) or self._deliver(load_path)
            )

    def _cut(self, file_sizes: dict[str, int], load_path: str) -> None:
        spark, until = self.job.spark, self.job.run.until
        previous_loads = _list_loads(spark, self._folder)
        watermark = (
            _read_load_metadata(spark, previous_loads[-1])["clock"]
            if previous_loads
            else None
        )
        df = self.table.read_files(spark, list(file_sizes))
        arrival_micros = unix_micros("arrived_at")

        num_spans = math.ceil(
            sum(file_sizes.values())
            / (self.table.bytes_per_batch or get_batch_bytes(spark))
        )
        bounds = (
            sample_range_bounds(df, arrival_micros, num_spans) if num_spans > 1 else []
        )
        bounds = sorted({*bounds, epoch_micros(until)} if until else bounds)
        observation = Observation()
        spans_df = with_bucket_index(
            self._judged(df, watermark, observation), "span", arrival_micros, bounds
        ).select(
            *dict.fromkeys([*self.columns, "arrived_at", "rejected"]),
            when(isnull("rejected"), col("span"))
            .otherwise(_EXCLUDED_SPAN_ID)
            .alias("span"),
        )
        if len(bounds) >= _MAX_UNSHUFFLED_SPANS:
            spans_df = spans_df.hint("rebalance", "span")

        staging_path = files.make_staging_path(load_path)
        spans_df.write.partitionBy("span").parquet(staging_path)
        if _list_pending_spans(spark, staging_path):
            watermark = observation.get["clock"]
        metadata = {"files": list(file_sizes), "cuts": bounds, "clock": watermark}
        files.write_json(spark, f"{staging_path}/_load.json", metadata)
        files.rename(spark, staging_path, load_path)
        self._own_loads.add(load_path)

    def _judged(
        self,
        df: DataFrame,
        watermark: int | None,
        observation: Observation | None = None,
    ) -> DataFrame:
        """Apply ``prepare`` and copy each invalid or late row into a ``rejected`` struct column.

        If given, ``observation`` records the high watermark of accepted rows so far as ``clock``.
        """
        prepared_df = self.prepare(df)
        watermark_col = lit(watermark).cast("bigint")
        is_invalid = (
            col("is_invalid") if "is_invalid" in prepared_df.columns else lit(False)
        )
        is_late = lit(False)
        if self.period_ms and watermark is not None:
            is_late = ~is_invalid & (
                period_end("arrived_at", self.period_ms) * 1_000 <= watermark_col
            )
        if self.job.run.skip_invalid:
            prepared_df = prepared_df.filter(~is_invalid)
        if observation:
            # Observing later in the plan would stop the writer from skipping a single span's sort.
            accepted_micros = when(is_invalid | is_late, None).otherwise(
                unix_micros("arrived_at")
            )
            new_watermark = greatest(F.max(accepted_micros), watermark_col)
            prepared_df = prepared_df.observe(observation, new_watermark.alias("clock"))
        row_struct = struct(*df.columns, is_late.alias("is_late"))
        return prepared_df.withColumns(
            {
                OVERLAPS: coalesce(
                    unix_micros("arrived_at") <= watermark_col, lit(False)
                ),
                "rejected": when(is_invalid | is_late, row_struct),
            }
        )

    def _deliver(self, load_path: str) -> bool:
        """Deliver a load's pending spans. Return False if the job stops or pauses first."""
        job = self.job
        spark = self.job.spark
        load_id = int(load_path.rpartition("/")[2])
        metadata = _read_load_metadata(spark, load_path)
        self._set_aside(f"{load_path}/span={_EXCLUDED_SPAN_ID}", load_id)
        upper_bounds = [*metadata["cuts"], math.inf]
        until_micros = epoch_micros(job.run.until) if job.run.until else math.inf
        for span_id in _list_pending_spans(spark, load_path):
            if upper_bounds[span_id] > until_micros:
                return False
            target_path = f"{self._folder}/arrived/{load_id}-{span_id}"
            files.rename(spark, f"{load_path}/span={span_id}", target_path)
            if not job.digest():
                return False
            if load_path in self._own_loads:
                job.remove_between_batches(target_path)
        if self.after_load:
            self.after_load(self.table.read_files(spark, metadata["files"]), load_id)
        files.write_json(spark, f"{load_path}/_done.json", {})
        for stale_path in [path for path in self._own_loads if path < load_path]:
            files.remove(spark, stale_path)
            self._own_loads.remove(stale_path)
        return True

    def _set_aside(self, folder: str, load_id: int) -> None:
        if files.exists(self.job.spark, folder):
            df = Table(folder, self._schema(["rejected"])).read(self.job.spark)
            reason = when(col("is_late"), LATE).otherwise(self.fault)
            rejected_df = (
                df.select("rejected.*").withColumn("reason", reason).drop("is_late")
            )
            self.job.set_aside(rejected_df, load_id)

    def _schema(self, columns: Sequence[str]) -> str:
        validated_df = self._judged(
            create_empty_df(self.job.spark, self.table.schema), None
        )
        return validated_df.select(*columns).schema.toNullable().toDDL()


def get_arrival_high_watermark(spark: SparkSession, checkpoint_dir: str) -> int | None:
    """Return the latest arrival time in a job's completed loads, in epoch microseconds."""
    completed_loads = [
        path
        for path in _list_loads(spark, _get_spans_path(checkpoint_dir, INTAKE))
        if _is_load_complete(spark, path)
    ]
    return (
        _read_load_metadata(spark, completed_loads[-1])["clock"]
        if completed_loads
        else None
    )


def _get_spans_path(checkpoint_dir: str, name: str) -> str:
    return f"{checkpoint_dir}/spans/{name}"


def _list_loads(spark: SparkSession, folder: str) -> list[str]:
    return [
        f"{folder}/loads/{name}" for name in files.list_names(spark, f"{folder}/loads")
    ]


def _read_load_metadata(spark: SparkSession, load_path: str) -> dict:
    return files.read_json(spark, f"{load_path}/_load.json")


def _is_load_complete(spark: SparkSession, load_path: str) -> bool:
    return files.exists(spark, f"{load_path}/_done.json")


def _list_pending_spans(spark: SparkSession, load_path: str) -> list[int]:
    span_ids = (
        int(name.removeprefix("span=")) for name in files.list_names(spark, load_path)
    )
    return sorted(span_id for span_id in span_ids if span_id != _EXCLUDED_SPAN_ID)
