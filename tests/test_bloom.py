"""Test the Bloom filter table against a reference filter that inserts keys sequentially."""

import random

import pytest
from pyspark.sql.functions import array, format_string

from saltsieve import schemas
from saltsieve.functions.keys import key_hash
from saltsieve.operators.heavy_keys import find_frequent_keys
from saltsieve.schemas import USER_KEY, VIEW_ORDER
from tests.datasets import to_tuples
from tests.traffic import to_arrow_table, timestamp_at, view


def create_users_df(spark, start, end):
    return spark.range(start, end).select(
        format_string("user-%d", "id").alias("user_id")
    )


def ids(df):
    return sorted(view_id for (view_id,) in to_tuples(df.select("view_id")))


def simulate_sequential_bloom_dedup(views_df, shape):
    ordered_df = views_df.withColumn("hashed", key_hash(*USER_KEY)).orderBy(*VIEW_ORDER)
    probes_df = ordered_df.select(
        "view_id", shape.block_of("hashed"), array(*shape.bits_of("hashed"))
    )
    set_bits, emitted_ids = set(), []
    for view_id, block, bits in to_tuples(probes_df):
        key_bits = {(block, bit) for bit in bits}
        if not key_bits <= set_bits:
            set_bits |= key_bits
            emitted_ids.append(view_id)
    return sorted(emitted_ids)


@pytest.fixture(scope="module")
def views(spark):
    rng = random.Random(5)
    user_ids = [None, *map(str, range(3_000))]
    times = rng.sample(range(10_000), 5_000)
    rows = [
        view(view_id, time, "app", rng.choice(user_ids))
        for view_id, time in enumerate(times)
    ]
    return spark.createDataFrame(
        to_arrow_table(rows, schemas.PAGE_VIEWS_SCHEMA)
    ).repartition(3)


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 260 = 1 THEN 'light' ELSE string(id) END"
    keys_df = spark.range(400_000).selectExpr(f"binary({key_expr}) AS key")
    ((frequent_key, estimate),) = to_tuples(
        find_frequent_keys(keys_df, "key", share=0.005, error=0.0006)
    )
    assert frequent_key == b"heavy"
    assert 2_000 <= estimate <= 2_000 + 0.0006 * 400_000
