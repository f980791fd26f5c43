"""Parquet tables with a declared schema, read in batch or as a file stream."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from saltsieve import schemas
from saltsieve.session import get_batch_bytes
from saltsieve.storage import files

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory.

    ``nested`` enables recursive file lookup; otherwise subdirectories may define partition columns.
    ``bytes_per_batch`` limits the micro-batch size; the default depends on the cluster size.
    """

    path: str
    schema: str
    nested: bool = False
    bytes_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows currently in the table."""
        reader = spark.read.schema(self.schema).option(
            "recursiveFileLookup", self.nested
        )
        return reader.parquet(self.path)

    def read_files(self, spark: SparkSession, uris: Sequence[str]) -> DataFrame:
        """Read specific files, given URIs returned by ``stream_files``."""
        reader = spark.read.schema(self.schema)
        if not (self.nested or files.is_file(spark, self.path)):
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in uris)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream rows from existing and newly added files, oldest file first."""
        return self._stream(
            spark, maxBytesPerTrigger=self.bytes_per_batch or get_batch_bytes(spark)
        )

    def stream_uncut(self, spark: SparkSession) -> DataFrame:
        """Like ``stream``, but read all available files in one batch with no size limit."""
        return self._stream(spark)

    def stream_files(self, spark: SparkSession) -> DataFrame:
        """Stream the source file URI and size for each new row, without reading data columns."""
        return self._stream(spark).select("_metadata.file_path", "_metadata.file_size")

    def check(self, spark: SparkSession) -> None:
        """Raise if declared columns are missing, since Spark would silently read them as nulls."""
        try:
            inferred_df = spark.read.option("recursiveFileLookup", self.nested).parquet(
                self.path
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return  # There are no files yet.
            raise
        missing = [
            name for name in self.read(spark).columns if name not in inferred_df.columns
        ]
        if missing:
            raise ValueError(f"{self.path} lacks the columns {', '.join(missing)}")

    def _stream(self, spark: SparkSession, **options) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        # By default Spark ignores files more than a week older than the newest one it has seen.
        reader = reader.options(
            recursiveFileLookup=self.nested, maxFileAge="36500d", **options
        )
        if files.is_file(spark, self.path):
            # The file stream source accepts a directory or a glob, but not a single file path.
            return reader.parquet(f"{self.path[:-1]}[{self.path[-1]}]")
        return reader.parquet(self.path)


def get_input_table(data_dir: str, name: str) -> Table:
    """Return the named input table in ``data_dir``."""
    return Table(
        f"{str(data_dir).rstrip('/')}/{name}.parquet", schemas.SCHEMAS_BY_TABLE[name]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return get_input_table(data_dir, name).read(spark)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the declared columns of a job's output table; empty if it does not exist yet."""
    empty_df = create_empty_df(spark, schema)
    if not files.exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(empty_df.columns)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
