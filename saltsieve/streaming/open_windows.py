"""Windowing downstream of a per-batch step, where Spark's built-in watermark is unavailable."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_millis

from saltsieve.functions.periods import period_end
from saltsieve.streaming.carry import BatchStateStore


@dataclass(frozen=True)
class WindowBuffer:
    """Buffers rows until the window containing their ``time`` value has closed."""

    carry: BatchStateStore
    time: str
    window_ms: int

    def clock_before(self, spark: SparkSession, batch_id: int) -> int | None:
        """Return the watermark at the start of a batch in epoch milliseconds; None before any row."""
        return self.carry.load(spark, batch_id).note.get("clock_ms")

    def advance(
        self, df: DataFrame, watermark_ms: int | None, batch_id: int
    ) -> DataFrame:
        """Buffer a batch, advance the watermark, and return the rows of newly closed windows.

        The watermark never decreases. The caller must filter out late rows whose window has
        already closed, so each window is emitted in full exactly once.
        """
        buffered_df, metadata = self.carry.load(df.sparkSession, batch_id)
        previous_ms = metadata.get("clock_ms")
        current_ms = max(
            (ms for ms in (previous_ms, watermark_ms) if ms is not None), default=None
        )
        pending_df = df.select(buffered_df.columns).unionByName(buffered_df)
        self.carry.save(
            pending_df.filter(~self._closed_at(current_ms)),
            batch_id,
            clock_ms=current_ms,
        )
        return pending_df.filter(self._closed_at(current_ms))

    def _closed_at(self, watermark_ms: int | None) -> Column:
        if watermark_ms is None:
            return lit(False)
        return period_end(self.time, self.window_ms) <= watermark_ms


def get_max_time_ms(df: DataFrame, time_col: str) -> int | None:
    """Return the maximum of ``time_col`` in epoch milliseconds, or None if it has no values."""
    return df.select(unix_millis(F.max(time_col))).first()[0]
