"""Shuffle large numbers of small integer rows as compressed blocks.

A corpus has as many n-grams as words. Stored as Spark rows, they would be several times larger than
the text; packed into one block per input slice and destination, they take a few bytes each.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from saltsieve.llm.support.arrays import (
    lengths_to_offsets,
    downcast_unsigned,
    run_starts,
)
from saltsieve.llm.support.tasks import Batches, stream_groups

# ``shard`` is the first shard in the block's destination range.
BLOCKS_SCHEMA = "shard int, block binary"

FAN_OUT = 1_024

# Approximate number of rows to decompress from a pool at a time.
_CHUNK_ROWS = 1 << 18

# Byte planes at least this long are worth a separate entropy coding table.
_LONG_PLANE_THRESHOLD = 1_024


class _DecodedBlock(NamedTuple):
    numbers: bytes
    planes: np.ndarray


@dataclass(frozen=True)
class BlockShuffle:
    """Shuffles the rows of 64-bit matrices with ``columns`` columns into ``shards`` shards.

    Consecutive shards are shuffled in groups of ``shards_per_group`` (at most 256). The receiving
    task keeps a group compressed and decompresses one shard at a time.

    Partitioning a slice across millions of groups would leave one row per block, so a slice is
    split into at most ``fan_out`` blocks. Each block targets a range of groups, is pooled with other
    slices' blocks for that range, and is repartitioned. A 1,000x larger corpus therefore needs one
    additional shuffle.
    """

    shards: int
    columns: int
    fan_out: int = FAN_OUT
    shards_per_group: int = 1

    def deal(
        self, matrix: Sequence[np.ndarray], shard_ids: np.ndarray
    ) -> pa.RecordBatch:
        """Partition a matrix into ``BLOCKS_SCHEMA`` rows within a task. Missing columns are zero."""
        return _partition_into_blocks(
            matrix, shard_ids.astype(np.int64, copy=False), self._range_widths[0]
        )

    def delivered(self, blocks_df: DataFrame) -> DataFrame:
        """Repartition the blocks until each one belongs to a single shard group."""
        shuffled_df = blocks_df.withColumn("pool", spark_partition_id())
        for width, next_width in pairwise(self._range_widths):
            pooled_df = shuffled_df.withColumn(
                "pool", col("pool") % (width // self.shards_per_group)
            )
            repartition_pool = partial(self._cut_again, width=next_width)
            shuffled_df = stream_groups(
                pooled_df,
                ["shard", "pool"],
                repartition_pool,
                f"{BLOCKS_SCHEMA}, pool int",
            )
        return shuffled_df.drop("pool")

    def gather(
        self, blocks: Iterable[pa.BinaryScalar], shard_offset: int = 0
    ) -> np.ndarray:
        """Build the matrix for ``shard_offset`` from a group's shuffled blocks, within a task."""
        return _concat_blocks(
            (_extract_shard(shard_offset, _decode_block(block)) for block in blocks),
            self.columns,
        )[1:]

    def map_shards(
        self,
        blocks_df: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks and apply ``func`` to the matrix of each non-empty shard."""

        def process_group(batches: Batches) -> Batches:
            blocks = pa.Table.from_batches(batches)["block"]
            for shard_offset in range(self.shards_per_group):
                matrix = self.gather(blocks, shard_offset)
                if matrix.size:
                    yield func(matrix)

        return stream_groups(
            self.delivered(blocks_df), ["shard"], process_group, schema
        )

    @property
    def _range_widths(self) -> list[int]:
        """The number of shards a block covers in each shuffle. All shuffles use the same fan-out."""
        num_groups = math.ceil(self.shards / self.shards_per_group)
        num_shuffles = next(n for n in count(1) if self.fan_out**n >= num_groups)
        num_splits = next(n for n in count(1) if n**num_shuffles >= num_groups)
        return [
            self.shards_per_group * num_splits**remaining
            for remaining in reversed(range(num_shuffles))
        ]

    def _cut_again(self, pool: Batches, width: int) -> Batches:
        """Repartition a pool into blocks that each cover ``width`` shards.

        A pool may hold the entire output of several tasks, so it is decompressed in chunks.
        """
        first_batch = next(pool)
        blocks = (
            block for batch in chain([first_batch], pool) for block in batch["block"]
        )
        for chunk in _chunk_blocks(map(_decode_block, blocks)):
            rows = _concat_blocks(chunk, self.columns)
            shard_offsets, *matrix = rows.take(
                np.argsort(rows[1], kind="stable"), axis=1
            )
            output_batch = _partition_into_blocks(
                matrix, first_batch["shard"][0].as_py() + shard_offsets, width
            )
            yield output_batch.append_column(
                "pool", pa.repeat(first_batch["pool"][0], len(output_batch))
            )


def _partition_into_blocks(
    matrix: Sequence[np.ndarray], shard_ids: np.ndarray, width: int
) -> pa.RecordBatch:
    """Build one block per shard range, prepending each row's shard offset within that range.

    A block stores *byte planes*: one byte of one column for all its rows, ordered by shard.
    High-order planes that are all zero are omitted, and a header lists the rest. The matrix's first
    column is delta-encoded within each shard, so it compresses best if the rows are sorted by it.
    """
    order = np.argsort(downcast_unsigned(shard_ids), kind="stable")
    sorted_shards = shard_ids[order]
    shard_offsets = sorted_shards % width
    shard_starts = run_starts(sorted_shards)
    block_starts = shard_starts[run_starts(sorted_shards[shard_starts] // width)]
    plane_ids, planes = [], []
    for column_index, values in enumerate(
        chain([shard_offsets], (column[order] for column in matrix))
    ):
        if column_index == 1:
            values[1:] = np.diff(values)
            values[shard_starts] = matrix[0][order[shard_starts]]
        num_bytes = max(
            -(-int(values.view(np.uint64).max(initial=0)).bit_length() // 8),
            column_index == 1,
        )
        plane_ids.extend(range(8 * column_index, 8 * column_index + num_bytes))
        planes.extend(
            values.view(np.uint8)[byte::8].copy() for byte in range(num_bytes)
        )

    header, planes = bytes([len(plane_ids), *plane_ids]), np.stack(planes)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        header + _compress_planes(planes[:, start:stop], compressor)
        for start, stop in pairwise([*block_starts, len(order)])
    ]
    target_shards = (sorted_shards[block_starts] - shard_offsets[block_starts]).astype(
        np.int32
    )
    return pa.record_batch(
        {"shard": target_shards, "block": pa.array(blocks, pa.binary())}
    )


def _compress_planes(planes: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    if planes.shape[1] < _LONG_PLANE_THRESHOLD:
        return compressor.compress(planes.copy())
    stream = compressor.compressobj(planes.size)
    chunks = []
    for plane in planes:
        chunks += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, stream.flush()])


def _decode_block(block: pa.BinaryScalar) -> _DecodedBlock:
    content = block.as_py()
    plane_ids = content[1 : 1 + content[0]]
    compressed = content[1 + content[0] :]
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return _DecodedBlock(plane_ids, planes.reshape(len(plane_ids), -1))


def _extract_shard(shard_offset: int, block: _DecodedBlock) -> _DecodedBlock:
    """Copy one shard's rows, so that the rest of the block can be garbage collected."""
    plane_ids, planes = block
    shard_offsets = planes[0] if plane_ids[0] == 0 else np.zeros_like(planes[0])
    start, stop = (
        shard_offsets.searchsorted(np.uint8(shard_offset), side)
        for side in ("left", "right")
    )
    return _DecodedBlock(plane_ids, planes[:, start:stop].copy())


def _chunk_blocks(blocks: Iterable[_DecodedBlock]) -> Iterator[list[_DecodedBlock]]:
    chunk, num_rows = [], 0
    for block in blocks:
        chunk.append(block)
        num_rows += block.planes.shape[1]
        if num_rows >= _CHUNK_ROWS:
            yield chunk
            chunk, num_rows = [], 0
    if chunk:
        yield chunk


def _concat_blocks(blocks: Iterable[_DecodedBlock], num_columns: int) -> np.ndarray:
    """Concatenate blocks into one matrix, with the shard offsets before the data columns."""
    planes_by_header = defaultdict(list)
    for plane_ids, planes in blocks:
        if planes.size:
            planes_by_header[plane_ids].append(planes)

    block_offsets = lengths_to_offsets(
        [planes.shape[1] for group in planes_by_header.values() for planes in group]
    )
    matrix = np.zeros((1 + num_columns, block_offsets[-1]), np.int64)
    byte_view = matrix.view(np.uint8).reshape(len(matrix), -1, 8)
    start = 0
    for plane_ids, group in planes_by_header.items():
        planes = np.concatenate(group, axis=1)
        for plane_id, plane in zip(plane_ids, planes):
            byte_view[plane_id // 8, start : start + len(plane), plane_id % 8] = plane
        start += planes.shape[1]

    # Delta encoding restarts at each shard of each block.
    restarts = np.union1d(block_offsets[:-1], run_starts(matrix[0]))
    matrix[1, restarts[1:]] -= np.add.reduceat(matrix[1], restarts)[:-1]
    np.cumsum(matrix[1], out=matrix[1])
    return matrix
