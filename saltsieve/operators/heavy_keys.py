"""Approximate heavy-hitter detection without counting every key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, inline, lit, unhex

from saltsieve.functions.keys import key_hash

# Expected number of sampled rows for a key exactly at the hot-key threshold.
_EXPECTED_SAMPLE_HITS = 16

# After N rows, a sketch tracking m keys overcounts by less than this factor times N / m.
_ERROR_FACTOR = 3.5


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Return the ``key_hash`` of each key estimated by sampling to have ``min_rows`` or more."""
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / min_rows)
    sample_counts = (
        df.sample(fraction, seed=0).groupBy(key_hash(*keys).alias("key_hash")).count()
    )
    return sample_counts.filter(col("count") >= min_rows * fraction).select("key_hash")


def find_frequent_keys(
    df: DataFrame, key: str, *, share: float, error: float
) -> DataFrame:
    """Return the values of a binary ``key`` that make up at least ``share`` of its non-null rows.

    There are no false negatives. ``count_estimate`` overcounts by at most ``error`` times the row
    count, so a value further than that below the threshold is never returned.

    ``approx_top_k`` keeps a fixed-size mergeable sketch (Anderson et al., "A High-Performance
    Algorithm for Identifying Frequent Items in Data Streams", 2017). Each task emits one sketch,
    and the streaming state is a single row.
    """
    if not 0 < error < share <= 1:
        raise ValueError(
            f"need 0 < error < share <= 1, got error {error} and share {share}"
        )
    max_tracked = math.ceil(_ERROR_FACTOR / error)
    k = min(math.ceil(1 / (share - error)), max_tracked)
    top_k = call_function("approx_top_k", F.hex(key), lit(k), lit(max_tracked))
    return (
        df.dropna(subset=key)
        .agg(count("*").alias("row_count"), top_k.alias("leaders"))
        .select("row_count", inline("leaders"))
        .filter(col("count") / col("row_count") >= share)
        .select(unhex("item").alias(key), col("count").alias("count_estimate"))
    )
