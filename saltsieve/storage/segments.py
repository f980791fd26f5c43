"""A log-structured table updated per micro-batch, with write cost that scales with the changes.

Each batch writes a *segment* containing only its changes. Every 8th batch compacts the last 8
batches into one segment, every 64th the last 64, and so on. This keeps write amplification
logarithmic and the number of segments to read small.

A segment is visible only once committed, so readers never see a partial batch and batch writes
are idempotent. A directory is reused only long after its segment was compacted, which bounds
storage and gives slow readers time to finish.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from saltsieve.sources.tables import create_empty_df
from saltsieve.storage import files

_COMMIT_MARKER_FILE = "_complete.json"


class Segment(NamedTuple):
    """Changes from batches ``first`` through ``last``, with metadata as of the last batch."""

    folder: str
    first: int
    last: int
    note: dict


@dataclass(frozen=True)
class SegmentStore:
    """A directory of segments. Batch IDs are consecutive from 0, as in a streaming query."""

    path: str
    schema: str
    fan_in: int = 8

    def current(self, spark: SparkSession) -> list[Segment]:
        """Return the segments in the current snapshot, oldest first."""
        folders = (f"{self.path}/{name}" for name in files.list_names(spark, self.path))
        committed = filter(
            None, (_read_committed_segment(spark, folder) for folder in folders)
        )
        return self.before(
            spark, max((segment.last for segment in committed), default=-1) + 1
        )

    def before(self, spark: SparkSession, batch_id: int) -> list[Segment]:
        """Return the segments in the snapshot at the start of ``batch_id``, oldest first."""
        segments = []
        while batch_id > 0:
            segment = _read_committed_segment(spark, self._folder(batch_id - 1))
            if segment is None or segment.last != batch_id - 1:
                raise RuntimeError(f"{self.path} lacks what batch {batch_id - 1} wrote")
            segments.insert(0, segment)
            batch_id = segment.first
        return segments

    def read(self, spark: SparkSession, segments: Sequence[Segment]) -> DataFrame:
        """Read the given segments without merging their rows."""
        if not segments:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *(segment.folder for segment in segments)
        )

    def append(
        self,
        changes: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame], DataFrame],
        **metadata,
    ) -> None:
        """Append a batch's changes. ``merge`` combines multiple batches during compaction."""
        spark = changes.sparkSession
        num_batches = self._reach(batch_id)
        previous_segments = self.before(spark, batch_id) if num_batches > 1 else []
        to_compact = [
            segment
            for segment in previous_segments
            if segment.last > batch_id - num_batches
        ]
        df = (
            merge(changes.unionByName(self.read(spark, to_compact)))
            if to_compact
            else changes
        )
        self._write(
            df, to_compact[0].first if to_compact else batch_id, batch_id, metadata
        )

    def replace(self, df: DataFrame, batch_id: int, **metadata) -> None:
        """Replace the entire table with ``df``."""
        self._write(df, 0, batch_id, metadata)

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, metadata: dict
    ) -> None:
        spark = df.sparkSession
        folder = self._folder(last_batch)
        writer = df.write.mode("overwrite")
        existing = _read_committed_segment(spark, folder)
        if existing and existing.last >= last_batch:
            # A stateful stream commits its state only if the batch is fully evaluated.
            writer.format("noop").save()
            return
        writer.parquet(folder)
        files.write_json(
            spark,
            f"{folder}/{_COMMIT_MARKER_FILE}",
            {"first": first_batch, "last": last_batch, "note": metadata},
        )

    def _reach(self, batch_id: int) -> int:
        """Return the number of batches covered by the segment for ``batch_id``."""
        num_batches = 1
        while (batch_id + 1) % (num_batches * self.fan_in) == 0:
            num_batches *= self.fan_in
        return num_batches

    def _folder(self, batch_id: int) -> str:
        num_batches = self._reach(batch_id)
        return f"{self.path}/of-{num_batches}-slot-{batch_id // num_batches % (2 * self.fan_in)}"


def _read_committed_segment(spark: SparkSession, folder: str) -> Segment | None:
    marker_path = f"{folder}/{_COMMIT_MARKER_FILE}"
    return (
        Segment(folder, **files.read_json(spark, marker_path))
        if files.exists(spark, marker_path)
        else None
    )
