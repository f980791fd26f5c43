"""Exact stream deduplication using Spark's state store.

``dropDuplicates`` shuffles every duplicate of a hot key to one task and keeps whichever arrives
first. A streaming aggregation avoids both problems: duplicates are combined before the shuffle,
and ``min`` selects the first row in sort order. These streams must run in update output mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from saltsieve.functions.keys import sort_prefix
from saltsieve.operators.dedup import first_row_agg


def track_keys(
    df: DataFrame, keys: Sequence[str | Column], *aggregations: Column
) -> DataFrame:
    """Emit running aggregates and an ``is_new`` flag for the keys updated in each batch.

    A key is new if all its rows share one batch timestamp. That timestamp is checkpointed, so
    replaying a batch gives the same result.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("is_new"), *aggregations)
    )


def dedup_stream(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    *,
    per: Column | None = None
) -> DataFrame:
    """Emit each key's first row by ``order`` once, in the batch where the key first appears.

    If ``per`` is a window over the watermark column, keys are deduplicated within each window,
    and a window's state is evicted when it closes.
    """
    group_cols = [*keys] if per is None else [per, *keys]
    if set(df.columns) == set(keys):
        return track_keys(df, group_cols).filter("is_new").select(df.columns)
    tracked_df = track_keys(
        df, [sort_prefix(*keys), *group_cols], first_row_agg(df, keys, order)
    )
    return tracked_df.filter("is_new").select(*keys, "first.*").select(df.columns)
