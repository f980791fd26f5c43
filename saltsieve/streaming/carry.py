"""State across micro-batches for steps that Spark's keyed state cannot express."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from saltsieve.sources.tables import create_empty_df
from saltsieve.storage import files


class BatchState(NamedTuple):
    """The state saved by a batch: a DataFrame and its metadata."""

    rows: DataFrame
    note: dict


@dataclass(frozen=True)
class BatchStateStore:
    """A small state table on the shared file system, passed from each batch to the next.

    Batches alternate between two directories. Only the latest batch is ever replayed, and the
    previous batch's state is still intact, so storage stays constant and replays are idempotent.
    """

    path: str
    schema: str

    def load(self, spark: SparkSession, batch_id: int) -> BatchState:
        """Load the state saved by the batch before ``batch_id``, or empty state for batch 0."""
        if batch_id == 0:
            return BatchState(create_empty_df(spark, self.schema), {})
        state_dir = self._folder(batch_id - 1)
        metadata = files.read_json(spark, f"{state_dir}/_note.json")
        if metadata.pop("batch_id") != batch_id - 1:
            raise RuntimeError(
                f"{state_dir} was not left by the batch before batch {batch_id}"
            )
        return BatchState(spark.read.schema(self.schema).parquet(state_dir), metadata)

    def latest(self, spark: SparkSession) -> DataFrame:
        """Return the rows saved by the latest batch. Do not call while a batch is running."""
        metadata_paths = [f"{self._folder(parity)}/_note.json" for parity in (0, 1)]
        existing_paths = (path for path in metadata_paths if files.exists(spark, path))
        batch_ids = [
            files.read_json(spark, path)["batch_id"] for path in existing_paths
        ]
        return self.load(spark, max(batch_ids, default=-1) + 1).rows

    def save(self, df: DataFrame, batch_id: int, **metadata) -> DataFrame:
        """Save ``df`` and ``metadata`` for the next batch, and return the stored rows."""
        spark = df.sparkSession
        state_dir = self._folder(batch_id)
        df.write.mode("overwrite").parquet(state_dir)
        files.write_json(
            spark, f"{state_dir}/_note.json", {"batch_id": batch_id, **metadata}
        )
        return spark.read.schema(self.schema).parquet(state_dir)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{'odd' if batch_id % 2 else 'even'}"
