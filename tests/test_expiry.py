"""Test deduplication with expiry against a sequential scan of all views."""

import random

import pytest

from saltsieve import schemas
from saltsieve.operators.expiry import dedup_until_expiry
from saltsieve.operators.heavy_keys import find_hot_key_hashes
from tests.traffic import to_arrow_table, view


def reference_dedup_until_expiry(rows, expiry_seconds):
    last_emitted_by_key, emitted_ids = {}, []
    for view_id, *key, _, arrival_time in sorted(
        rows, key=lambda row: (row[-1], row[0])
    ):
        last_emitted_at = last_emitted_by_key.get(tuple(key))
        if (
            last_emitted_at is None
            or (arrival_time - last_emitted_at).total_seconds() >= expiry_seconds
        ):
            last_emitted_by_key[tuple(key)] = arrival_time
            emitted_ids.append(view_id)
    return sorted(emitted_ids)


def collect_deduplicated_ids(spark, rows, **options):
    views_df = spark.createDataFrame(to_arrow_table(rows, schemas.PAGE_VIEWS_SCHEMA))
    with dedup_until_expiry(views_df, **options) as deduplicated_df:
        return sorted(row.view_id for row in deduplicated_df.collect())


@pytest.mark.parametrize(
    "lanes, hot_views",
    [([1], 1), ([7], 1), ([23, 3], 1), ([3_600, 60], 100), ([7], 10**9)],
)
def test_hot_key_pruning_does_not_change_results(spark, lanes, hot_views):
    rng = random.Random(lanes[0])
    users = ["guest"] * 40 + [None] * 4 + ["rare", ""]
    rows = [
        view(
            view_id,
            round(rng.uniform(-200, 200), rng.randint(0, 2)),
            None,
            rng.choice(users),
        )
        for view_id in range(4_000)
    ]
    actual_ids = collect_deduplicated_ids(
        spark, rows, expiry_ms=10_000, lanes=lanes, hot_views=hot_views
    )
    assert actual_ids == reference_dedup_until_expiry(rows, 10)


def test_key_expires_at_exact_boundary_and_duplicates_do_not_extend_expiry(spark):
    times = [0, 0, 3_599.999999, 3_600, 7_199]
    rows = [view(view_id, seconds, "app", "u") for view_id, seconds in enumerate(times)]
    assert collect_deduplicated_ids(spark, rows) == [0, 3]


def test_sampling_detects_only_the_hot_key(spark):
    users_df = spark.range(90_000).selectExpr("if(id % 3 = 0, NULL, id) AS user_id")
    assert find_hot_key_hashes(users_df, ["user_id"], 4_096).count() == 1
