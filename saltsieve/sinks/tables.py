"""Parquet table sinks that overwrite data or append one micro-batch at a time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from saltsieve.sources.tables import create_empty_df, read_output
from saltsieve.storage import files

_OUTPUT_MARKER_FILE = "_saltsieve.json"

# The only entries Spark leaves in a directory after a failed write.
_FAILED_WRITE_ARTIFACTS = {"_temporary"}


def overwrite_folder(
    df: DataFrame, path: str, file_format: str, split_by: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` with ``df`` if it is new, empty or a matching previous output.

    Any other directory raises ``FileExistsError``, so a mistyped path cannot cause data loss.
    """
    spark = df.sparkSession
    marker_path = f"{path}/{_OUTPUT_MARKER_FILE}"
    metadata = {"format": file_format, "columns": df.columns}
    marker_matches = (
        files.exists(spark, marker_path)
        and files.read_json(spark, marker_path) == metadata
    )
    if (
        not marker_matches
        and set(files.list_names(spark, path, hidden=True)) - _FAILED_WRITE_ARTIFACTS
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output of this job"
        )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*split_by).format(file_format).save(path)
    files.write_json(spark, marker_path, metadata)


def overwrite_table(
    df: DataFrame, path: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table with ``df`` and read it back."""
    overwrite_folder(df, path, "parquet", split_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def overwrite_partitions(
    df: DataFrame, path: str, split_by: Sequence[str], file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*split_by).format(file_format).save(path)


@dataclass(frozen=True)
class AppendTable:
    """A table to which each micro-batch is appended exactly once.

    Each batch has its own ``batch=<writer>-<number>`` partitions under the ``split_by`` partitions.
    A retry overwrites them, and an empty batch creates none. The ``writer`` ID prevents a job with
    a new checkpoint from overwriting the batches of a previous job.
    """

    path: str
    writer: str
    split_by: Sequence[str] = ()
    file_format: str = "parquet"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""
        labelled_df = df.withColumn("batch", lit(self._label(batch_id)))
        overwrite_partitions(
            labelled_df, self.path, [*self.split_by, "batch"], self.file_format
        )

    def has_other_writers(self, spark: SparkSession) -> bool:
        """Return whether a table without ``split_by`` has batches from a different checkpoint."""
        return any(
            not name.startswith(self._prefix)
            for name in files.list_names(spark, self.path)
        )

    def last_batch_before(
        self, spark: SparkSession, schema: str, batch_id: int
    ) -> DataFrame:
        """Read this writer's latest batch before ``batch_id`` from a table without ``split_by``."""
        last_partition = f"batch={self._label(batch_id - 1)}"
        if not files.exists(spark, f"{self.path}/{last_partition}"):
            names = files.list_names(spark, self.path)
            last_partition = max(
                (name for name in names if self._prefix < name < last_partition),
                default=last_partition,
            )
        return read_output(spark, f"{self.path}/{last_partition}", schema)

    def read(
        self,
        spark: SparkSession,
        schema: str,
        *,
        but_batch: int,
        parts: Sequence[str] = ("",),
    ) -> DataFrame:
        """Read all batches except ``but_batch``. ``parts`` limits listing to those partitions."""
        paths = [f"{self.path}/{partition}" for partition in parts]
        existing_paths = [path for path in paths if files.exists(spark, path)]
        if not existing_paths:
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(f"{schema}, batch string")
            .load(existing_paths, self.file_format, basePath=self.path)
            .filter(col("batch") != self._label(but_batch))
            .drop("batch", *self.split_by)
        )

    @property
    def _prefix(self) -> str:
        return f"batch={self.writer}-"

    def _label(self, batch_id: int) -> str:
        return f"{self.writer}-{batch_id:010d}"
