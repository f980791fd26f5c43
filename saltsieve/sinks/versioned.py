"""A keyed table in plain Parquet that supports per-batch upserts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from saltsieve.operators.dedup import keep_first
from saltsieve.storage.segments import SegmentStore


@dataclass(frozen=True)
class VersionedTable:
    """A table with one row per key, whose write cost scales with batch size, not table size.

    By default, a new row replaces the stored one. If ``combine`` maps every non-key column to an
    aggregate such as ``sum``, the rows are merged instead. Batch writes are atomic for readers
    and idempotent.
    """

    path: str
    schema: str
    keys: Sequence[str]
    combine: Mapping[str, Callable[[str], Column]] | None = None
    fan_in: int = SegmentStore.fan_in

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of its last committed batch."""
        segments = self._segments.current(spark)
        df = self._segments.read(spark, segments)
        return (self._merged(df) if len(segments) > 1 else df).drop("_age")

    def is_started(self, spark: SparkSession) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._segments.current(spark))

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the entire table with ``df``."""
        self._segments.replace(_with_batch_age(df, batch_id), batch_id)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and update rows with existing keys."""
        self._segments.append(_with_batch_age(df, batch_id), batch_id, self._merged)

    @property
    def _segments(self) -> SegmentStore:
        return SegmentStore(self.path, f"{self.schema}, _age bigint", self.fan_in)

    def _merged(self, df: DataFrame) -> DataFrame:
        if self.combine is None:
            return keep_first(df, self.keys, ["_age"])
        agg_exprs = (
            agg_fn(name).alias(name)
            for name, agg_fn in {**self.combine, "_age": F.min}.items()
        )
        return df.groupBy(*self.keys).agg(*agg_exprs).select(df.columns)


def _with_batch_age(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("_age", lit(-batch_id).cast("bigint"))
