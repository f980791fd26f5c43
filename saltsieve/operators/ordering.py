"""Skew-resistant running aggregates that never process a large group in a single task.

A window function sorts each partition in a single task, which does not scale to hot keys or a
global ordering. These operators sample the data to split time into *range buckets* of roughly
equal size (the ``_stretch`` column). Each bucket is processed independently, seeded with a one-row
summary of the preceding buckets. A timestamp with too many rows for one bucket becomes a range
bound and is split further by row ID. The bounds affect task balance, but never the result.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
)

from saltsieve.functions.keys import isin_integers, key_hash
from saltsieve.session import get_shuffle_task_count

MAX_RANGE_BUCKETS = 16_384
_RANGE_BUCKETS_PER_TASK = 8
_SAMPLED_ROWS_PER_BUCKET = 8
_MIN_SAMPLED_ROWS = 2_000

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
RunningAggregate = tuple[Callable[[str], Column], Column]


def sample_range_bounds(rows: DataFrame, column: Column, num_buckets: int) -> list[int]:
    """Sample an integer ``column`` for ascending bounds that give roughly equal-sized buckets."""
    return _compute_range_bounds(
        (value for (value,) in _sample_rows(rows.select(column), num_buckets)),
        num_buckets,
    )


def with_bucket_index(
    rows: DataFrame, name: str, column: Column, bounds: Iterable[int]
) -> DataFrame:
    """Add ``name``, the number of ``bounds`` at or below ``column``, compared as doubles."""
    splits = sorted({float(bound) for bound in bounds})
    if not splits:
        return rows.withColumn(name, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_in", outputCol="_out"
    )
    bucketed = bucketizer.transform(rows.withColumn("_in", column))
    return bucketed.withColumn(name, col("_out").cast("int")).drop("_in", "_out")


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    row_id: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group; they are null for the first row.

    Rows are ordered by ``time``, then by the unique ``row_id``; neither may be null. Only large
    groups are split, so the table is shuffled once.
    """
    num_buckets = _get_range_bucket_count(rows.sparkSession)
    inputs = {name: value for name, (_, value) in aggregates.items()}
    rows = rows.withColumns(
        {**inputs, "_group": key_hash(*keys), "_instant": unix_micros(time)}
    )
    sample = _sample_rows(rows.select("_group", "_instant", row_id), num_buckets)
    sizes = Counter(row["_group"] for row in sample)
    is_large = isin_integers(
        "_group", (group for group in sizes if sizes[group] * num_buckets > len(sample))
    )
    time_bounds = _filter_double_safe_bounds(
        _compute_range_bounds((row["_instant"] for row in sample), num_buckets)
    )
    id_bounds = _compute_range_bounds((row[row_id] for row in sample), num_buckets)

    rows = with_bucket_index(
        _with_range_bucket(rows, time_bounds), "_part", col(row_id), id_bounds
    )
    sub_bucket = when(isin_integers("_instant", time_bounds), col("_part")).otherwise(0)
    bucket = when(is_large, col("_stretch") * num_buckets + sub_bucket)
    rows = rows.withColumn("_stretch", bucket).drop("_instant", "_part")

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding_rows)
            for name, (agg_fn, _) in aggregates.items()
        }

    summaries = (
        rows.filter(is_large)
        .groupBy("_stretch", "_group", *keys)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(aggregate_preceding(["_group", *keys], ["_stretch"]))
    )
    # A summary row has a null time, so it sorts first in its bucket.
    return (
        rows.unionByName(summaries, allowMissingColumns=True)
        .withColumns(aggregate_preceding(["_group", *keys, "_stretch"], [time, row_id]))
        .dropna(subset=time)
        .drop("_group", "_stretch")
    )


def with_preceding_max(
    rows: DataFrame, value: str, *, time: str, row_id: str, name: str
) -> DataFrame:
    """Add ``name``, the maximum ``value`` over all rows with a strictly earlier ``time``."""
    num_buckets = _get_range_bucket_count(rows.sparkSession)
    rows = rows.withColumn("_instant", unix_micros(time))
    bounds = _filter_double_safe_bounds(
        sample_range_bounds(rows, col("_instant"), num_buckets)
    )
    rows = _with_range_bucket(rows, bounds)

    # At most 2 * MAX_RANGE_BUCKETS rows: small enough to process in one task and broadcast.
    preceding_buckets = Window.orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summaries = (
        rows.groupBy("_stretch")
        .agg(F.max(value).alias("_greatest"))
        .select("_stretch", F.max("_greatest").over(preceding_buckets).alias("_before"))
    )
    # Rows with the same timestamp do not affect each other, so hot timestamps can be salted.
    salt = when(isin_integers("_instant", bounds), pmod(xxhash64(row_id), num_buckets))
    preceding_rows = (
        Window.partitionBy("_stretch", salt)
        .orderBy("_instant")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn(name, F.max(value).over(preceding_rows))
        .join(broadcast(summaries), "_stretch", "left")
        .withColumn(name, greatest(name, "_before"))
        .drop("_instant", "_stretch", "_before")
    )


def _get_range_bucket_count(spark: SparkSession) -> int:
    return min(
        _RANGE_BUCKETS_PER_TASK * get_shuffle_task_count(spark), MAX_RANGE_BUCKETS
    )


def _sample_rows(rows: DataFrame, num_buckets: int) -> list[Row]:
    """Collect a sample of a few rows per bucket, regardless of table size."""
    sample_size = max(num_buckets * _SAMPLED_ROWS_PER_BUCKET, _MIN_SAMPLED_ROWS)
    return rows.sample(sample_size / max(rows.count(), sample_size), seed=0).collect()


def _compute_range_bounds(sample: Iterable[int], num_buckets: int) -> list[int]:
    values = sorted(sample)
    return sorted(
        {
            values[len(values) * n // num_buckets]
            for n in range(1, num_buckets)
            if values
        }
    )


def _filter_double_safe_bounds(bounds: Sequence[int]) -> list[int]:
    """Keep bounds within the safe integer range of a double (timestamps up to the year 2255)."""
    return [bound for bound in bounds if abs(bound) < 2**53]


def _with_range_bucket(rows: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Assign range buckets by ``_instant``, giving each bound its own bucket."""
    edges = (edge for bound in bounds for edge in (bound, bound + 1))
    return with_bucket_index(rows, "_stretch", col("_instant"), edges)
