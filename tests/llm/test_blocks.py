"""Test that a block shuffle routes every row to its shard, regardless of the number of passes."""

import numpy as np
import pyarrow as pa
import pytest

from saltsieve.llm.support.blocks import BLOCKS_SCHEMA, BlockShuffle


@pytest.mark.parametrize("fan_out", [3, 7, 20])
def test_routes_every_row_to_its_shard(spark, fan_out):
    shuffle = BlockShuffle(20, columns=4, fan_out=fan_out)
    rng = np.random.default_rng(0)
    matrix = rng.integers(
        [[-(2**63)], [0], [0]], [[2**63 - 1], [300], [20]], (3, 5_000)
    )
    slices = np.split(matrix, [0, 1, 900, 2_000, 4_000], axis=1)
    batches = [shuffle.deal(rows, rows[2]) for rows in slices]
    assert max(map(len, batches)) <= fan_out

    blocks_df = spark.createDataFrame(
        pa.Table.from_batches(batches), BLOCKS_SCHEMA
    ).repartition(4)
    shuffled = shuffle.delivered(blocks_df).toArrow()
    for shard in range(20):
        rows = shuffle.gather(
            shuffled["block"].filter(shuffled["shard"].to_numpy() == shard)
        )
        expected = [[*row, 0] for row in matrix.T.tolist() if row[2] == shard]
        assert sorted(rows.T.tolist()) == sorted(expected)


def test_large_task_output_is_repartitioned_in_bounded_chunks(spark):
    shuffle = BlockShuffle(4, columns=1, fan_out=2)
    numbers = np.arange(3_000_000)
    batches = [shuffle.deal([rows], rows % 2) for rows in np.split(numbers, 60)]
    blocks_df = spark.createDataFrame(
        pa.Table.from_batches(batches), BLOCKS_SCHEMA
    ).coalesce(1)
    chunks = [
        shuffle.gather([block])[0]
        for block in shuffle.delivered(blocks_df).toArrow()["block"]
    ]
    assert max(map(len, chunks)) <= 200_000
    assert np.array_equal(np.sort(np.concatenate(chunks)), numbers)


@pytest.mark.parametrize("fan_out", [2, 20, 200])
def test_grouped_shards_are_processed_separately(spark, fan_out):
    shuffle = BlockShuffle(701, columns=2, fan_out=fan_out, shards_per_group=50)
    matrix = np.random.default_rng(0).integers(
        [[-(2**63)], [0]], [[2**63 - 1], [701]], (2, 2_000)
    )
    matrix[1, 0] = 50
    batches = [
        shuffle.deal(rows, rows[1]) for rows in np.split(matrix, [0, 1, 900], axis=1)
    ]
    blocks_df = spark.createDataFrame(pa.Table.from_batches(batches), BLOCKS_SCHEMA)

    def summarize_shard(rows):
        return pa.record_batch(
            {"shards": [np.unique(rows[1])], "numbers": [np.sort(rows[0])]}
        )

    result_df = shuffle.map_shards(
        blocks_df, summarize_shard, "shards array<bigint>, numbers array<bigint>"
    )
    expected = [([n], sorted(matrix[0, matrix[1] == n])) for n in np.unique(matrix[1])]
    assert sorted(map(tuple, result_df.collect())) == expected
