"""Tests that running aggregates are exact and distribute skewed keys and timestamps across tasks."""

import random
from bisect import bisect_right

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, unix_micros

from saltsieve import schemas
from saltsieve.operators import ordering
from tests.datasets import to_multiset, to_tuples
from tests.traffic import to_arrow_table, timestamp_at

ROW_COUNT = 6_000
ORDER_COLUMNS = {"time": "arrived_at", "row_id": "view_id"}
PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


@pytest.fixture(scope="module", params=[8, 4_000], ids="{} partitions".format)
def views(spark, request):
    """Return skewed page views: about half share a user ID, and about half an arrival timestamp.

    The larger, cluster-scale shuffle partition count yields the maximum number of bucket boundaries.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", request.param)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    rng = random.Random(3)
    rows = [
        (
            view_id,
            "app",
            rng.choice([None, str(rng.randint(0, 300))]),
            rng.choice([None, timestamp_at(rng.uniform(0, 1_000))]),
            timestamp_at(rng.choice([500, rng.randint(0, 1_000)])),
        )
        for view_id in rng.sample(range(-ROW_COUNT, ROW_COUNT), ROW_COUNT)
    ]
    return session.createDataFrame(
        to_arrow_table(rows, schemas.PAGE_VIEWS_SCHEMA)
    ).repartition(3)


def get_max_rows_per_task(df) -> int:
    rows_per_task = to_multiset(
        df.withColumn("task", spark_partition_id()).toArrow().select(["task"])
    )
    return max(rows_per_task.values())


@pytest.mark.parametrize("cuts", [[], [4], [-3, 0, 1, 7], list(range(-9, 9, 2))])
def test_bucket_index_matches_bisect_right(spark, cuts):
    actual_df = ordering.with_bucket_index(
        spark.range(-10, 11), "passed", col("id"), cuts
    )
    assert to_tuples(actual_df) == [
        (value, bisect_right(cuts, value)) for value in range(-10, 11)
    ]


def test_preceding_aggregates_match_native_window(views):
    aggregates = {"before": (F.sum, lit(1)), "latest": (F.max, col("viewed_at"))}
    actual_df = ordering.with_preceding_aggregates(
        views, ["user_id"], **ORDER_COLUMNS, **aggregates
    )
    window = (
        Window.partitionBy("user_id")
        .orderBy(*ORDER_COLUMNS.values())
        .rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    expected_df = views.select(
        "*", F.sum(lit(1)).over(window), F.max("viewed_at").over(window)
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert get_max_rows_per_task(actual_df) < ROW_COUNT / 4


def test_preceding_max_matches_native_window(views):
    actual_df = ordering.with_preceding_max(
        views, "viewed_at", **ORDER_COLUMNS, name="mark"
    )
    window = Window.orderBy(unix_micros("arrived_at")).rangeBetween(
        *PRECEDING_ROWS_FRAME
    )
    assert to_multiset(actual_df) == to_multiset(
        views.select("*", F.max("viewed_at").over(window))
    )
    assert get_max_rows_per_task(actual_df) < ROW_COUNT / 4
