"""Pack tokenized documents into fixed-length training sequences.

A document is split only if it exceeds the sequence length. Pieces are randomly assigned to groups
of bounded size, and each group is packed independently with first-fit decreasing (Johnson, 1974).
A few thousand pieces pack nearly as tightly as the whole corpus, so only one shuffle is needed.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from saltsieve.llm.support.arrays import lengths_to_offsets, positions_by_label
from saltsieve.llm.support.tasks import (
    Batches,
    map_groups,
    map_texts,
    estimate_num_partitions,
)
from saltsieve.llm.support.tokens import (
    ENCODING_SLICE_BYTES,
    ID_TYPE,
    TextEncoder,
    to_binary_array,
)

SEQUENCE_LENGTH = 4096
GROUP_TEXT_BYTES = 8 << 20

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint"
SEQUENCES_SCHEMA = f"sequence_id bigint, ids binary, pieces array<struct<{_PIECE_SCHEMA}, offset bigint>>"


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    pad_id: int = 0,
    group_text_bytes: int = GROUP_TEXT_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into one row per sequence, with ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` holds little-endian unsigned 32-bit token ids, padded to ``sequence_length`` unless the
    token count is already a power of two. A piece is ``length`` tokens of a document beginning at
    index ``start``, stored at ``offset`` in the sequence. Every token belongs to exactly one piece.
    Sequence ids are unique, but not consecutive.

    Only ``doc_id`` and ``text`` are read. Null or empty text encodes to just the end token, and a
    null ``doc_id`` is preserved. Duplicate rows are each packed, with independently assigned
    groups. Ties in piece length are broken by ``doc_id`` and ``start``. Empty input produces no
    sequences.
    """
    if sequence_length < 1:
        raise ValueError(f"a sequence must hold at least one id, got {sequence_length}")
    num_groups = estimate_num_partitions(documents, group_text_bytes)
    texts = documents.select(
        col("doc_id").cast("bigint"),
        make_valid_utf8("text").alias("text"),
        xxhash64("doc_id", "text").alias("row_hash"),
    )
    split_fn = partial(_split_into_pieces, encoder=encoder, limit=sequence_length)
    pieces = map_texts(
        texts,
        split_fn,
        f"{_PIECE_SCHEMA}, ids binary, draw bigint",
        ENCODING_SLICE_BYTES,
    )
    grouped = pieces.withColumn(
        "group", pmod(xxhash64("draw", "start", lit(seed)), num_groups)
    )
    pack_fn = partial(_pack_group, capacity=sequence_length, pad_id=pad_id)
    return map_groups(grouped.drop("draw"), ["group"], pack_fn, SEQUENCES_SCHEMA)


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with that piece's slice of ``ids``."""
    bytes_per_id = ID_TYPE.itemsize
    piece_ids = substring(
        "ids", col("offset") * bytes_per_id + 1, col("length") * bytes_per_id
    )
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", piece_ids
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each length, in order, to the first bin with enough space and return the bin indices.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in
    its subtree, so both lookups and updates take logarithmic time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        bins.append(node - num_leaves)
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins


def _split_into_pieces(slices: Batches, encoder: TextEncoder, limit: int) -> Batches:
    # Number duplicate rows within each task so the shuffle keys do not depend on row order.
    occurrences = Counter()
    for batch in slices:
        shuffle_keys = []
        for row_hash in batch["row_hash"].to_numpy().tolist():
            shuffle_keys.append(row_hash ^ occurrences[row_hash])
            occurrences[row_hash] += 1
        ids, doc_tokens = encoder.encode(batch["text"])
        piece_counts = -(-doc_tokens // limit)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        start = (
            np.arange(len(row_indices)) - lengths_to_offsets(piece_counts)[row_indices]
        ) * limit
        length = np.minimum(limit, doc_tokens[row_indices] - start)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[row_indices],
                "ids": to_binary_array(ids, length),
                "draw": np.array(shuffle_keys)[row_indices],
            }
        )


def _pack_group(pieces: pa.Table, capacity: int, pad_id: int) -> pa.Table:
    piece_metadata = pieces.drop_columns(["ids", "group"]).append_column(
        "row", [np.arange(len(pieces))]
    )
    longest_first = piece_metadata.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    ).to_pylist()
    bins = first_fit([piece["length"] for piece in longest_first], capacity)

    piece_ids = pieces["ids"]
    padding = np.array([pad_id], ID_TYPE).tobytes()
    sequences, layouts = [], []
    for _, piece_indices in positions_by_label(np.array(bins)):
        buffers, layout, num_tokens = [], [], 0
        for piece in (longest_first[index] for index in piece_indices):
            buffers.append(piece_ids[piece.pop("row")].as_buffer())
            layout.append({**piece, "offset": num_tokens})
            num_tokens += piece["length"]
        if num_tokens.bit_count() > 1:
            buffers.append(padding * (capacity - num_tokens))
        sequences.append(b"".join(buffers))
        layouts.append(layout)

    piece_type = pa.struct([(name, pa.int64()) for name in layouts[0][0]])
    return pa.table(
        {
            "sequence_id": (pieces["group"][0].as_py() << 32)
            + np.arange(len(sequences)),
            "ids": pa.array(sequences, pa.binary()),
            "pieces": pa.array(layouts, pa.list_(piece_type)),
        }
    )
