"""Build compact shingle sets for a corpus, keeping only what is needed to compute distances.

Three reductions are applied, all of which preserve the distances between distinct sets:

- Documents with identical sets are deduplicated into one set.
- A shingle unique to one set counts toward that set's size, but is otherwise dropped.
- Shingles occurring in exactly the same documents form one *bundle*, weighted by shingle count.

A near-duplicate of a long text then needs a few bundles instead of thousands of shingles, and most
sets have too little overlap to be near-duplicates at all. Shingles are compared by 64-bit hashes.
"""

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from saltsieve.llm.support.arrays import (
    lengths_to_offsets,
    find_sorted,
    concat_ranges,
    row_hashes,
    run_starts,
    mix64,
    segment_sums,
    sum_by_key,
)
from saltsieve.llm.support.blocks import BLOCKS_SCHEMA, FAN_OUT, BlockShuffle
from saltsieve.llm.support.tasks import Batches, map_texts
from saltsieve.llm.support.words import split_words
from saltsieve.storage.scratch import prepare_lookup, materialize

# A bundle is one integer: a hash with the weight in these low bits. Bundles that overflow are split.
WEIGHT_MASK = 0xFF

_SHINGLES_PER_SHARD = 1 << 20

# Shards are grouped when that saves a shuffle. Each compressed shard adds about 9 MB to a task.
_MAX_SHARDS_PER_GROUP = 8

# One in N shingles of each document is sampled, and frequently sampled shingles are *hot* keys.
# Documents containing a hot shingle are never grouped on it: the shingle stays its own bundle, and
# its document frequency is estimated. This affects the cost of the join, but never which pairs
# match. At most 16 MB of hot shingles are broadcast.
SHINGLE_SAMPLE_ONE_IN = 512
_HOT_SAMPLE_THRESHOLD = 8
_MAX_HOT_SHINGLES = 1 << 20

# Each row counts a document's shingles that occur in the same documents, identified by a signature.
_BUNDLE_COLUMNS = ("doc_id", "signature", "holders", "shingles")


class ShingleSets(NamedTuple):
    """A corpus represented as shingle sets.

    :param members: each ``doc_id`` with its set ``size``, ``set_id`` (the minimum id of documents
        with that set) and ``copies`` (the count of those documents). Empty sets are not
        deduplicated.
    :param shared: each ``bundle`` that a set may share with another, with the set's statistics.
        Bundles follow one global order, rarest first, and ``onward`` is the fraction of the set
        contained in this and all later bundles.
    """

    members: DataFrame
    shared: DataFrame


class _HotShingles(NamedTuple):
    shingles: np.ndarray
    holders: np.ndarray


def shingle_sets(
    documents: DataFrame, words: int, reported_one_in: int = SHINGLE_SAMPLE_ONE_IN
) -> ShingleSets:
    """Build sets of ``words``-word shingles from ``text``. Each ``doc_id`` must be unique."""
    profile_fn = partial(_profile_documents, words=words, one_in=reported_one_in)
    schema = (
        "doc_id bigint, size bigint, sum_1 bigint, sum_2 bigint, reported array<bigint>"
    )
    profiles = materialize(map_texts(documents, profile_fn, schema))
    members = _assign_set_ids(profiles.drop("reported"))
    is_canonical = col("doc_id") == col("set_id")
    canonical_docs = members.filter(is_canonical)
    duplicate_ids = prepare_lookup(members.filter(~is_canonical).select("doc_id"))

    hot = _find_hot_shingles(
        profiles.join(duplicate_ids, "doc_id", "left_anti"), reported_one_in
    )
    num_shards = math.ceil(
        (canonical_docs.select(F.sum("size")).first()[0] or 1) / _SHINGLES_PER_SHARD
    )
    bundles = _build_bundles(
        documents.join(duplicate_ids, "doc_id", "left_anti"), words, hot, num_shards
    )

    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "bundle")
    suffix_fraction = F.sum(weight_of(col("bundle"))).over(frequency_window) / col(
        "size"
    )
    shared = (
        bundles.join(canonical_docs, "doc_id")
        .withColumn("onward", suffix_fraction)
        .select(
            col("doc_id").alias("set_id"),
            "size",
            "copies",
            "bundle",
            "holders",
            "onward",
        )
    )
    return ShingleSets(members, shared)


def weight_of(bundle: Column) -> Column:
    """Return the number of shingles a bundle represents."""
    return bundle.bitwiseAND(WEIGHT_MASK)


def _assign_set_ids(profiles: DataFrame) -> DataFrame:
    fingerprint_cols = ["sum_1", "sum_2", "size"]
    duplicate_sets = (
        profiles.filter(col("size") > 0)
        .groupBy(*fingerprint_cols)
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return materialize(
        profiles.join(prepare_lookup(duplicate_sets), fingerprint_cols, "left").select(
            "doc_id",
            "size",
            coalesce("set_id", "doc_id").alias("set_id"),
            coalesce("copies", lit(1)).alias("copies"),
        )
    )


def _find_hot_shingles(profiles: DataFrame, one_in: int) -> _HotShingles:
    sample_counts = (
        profiles.select(explode("reported").alias("shingle")).groupBy("shingle").count()
    )
    hot_counts = sample_counts.filter(col("count") >= _HOT_SAMPLE_THRESHOLD).orderBy(
        desc("count"), "shingle"
    )
    hot_table = hot_counts.limit(_MAX_HOT_SHINGLES).toArrow().sort_by("shingle")
    return _HotShingles(
        hot_table["shingle"].to_numpy(), one_in * hot_table["count"].to_numpy()
    )


def _build_bundles(
    documents: DataFrame, words: int, hot_shingles: _HotShingles, num_shards: int
) -> DataFrame:
    """Return one row per ``doc_id`` and ``bundle``, with its document frequency in ``holders``.

    Postings are sharded by shingle, and each shard emits shared shingle counts per document.
    """
    hot = documents.sparkSession.sparkContext.broadcast(hot_shingles)
    shards_per_group = min(math.ceil(num_shards / FAN_OUT), _MAX_SHARDS_PER_GROUP)
    postings = BlockShuffle(num_shards, columns=2, shards_per_group=shards_per_group)
    count_shuffle = BlockShuffle(
        num_shards, columns=len(_BUNDLE_COLUMNS), shards_per_group=shards_per_group
    )
    postings_fn = partial(_emit_postings, words=words, hot=hot, postings=postings)
    count_fn = partial(_emit_shared_shingle_counts, hot=hot, answers=count_shuffle)
    partial_counts = postings.map_shards(
        map_texts(documents, postings_fn, BLOCKS_SCHEMA), count_fn, BLOCKS_SCHEMA
    )

    schema = ", ".join(f"{name} bigint" for name in _BUNDLE_COLUMNS)
    weight = least(col("shingles") - col("first") + 1, lit(WEIGHT_MASK))
    return (
        count_shuffle.map_shards(partial_counts, _sum_shingle_counts, schema)
        .withColumn("first", explode(sequence(lit(1), "shingles", lit(WEIGHT_MASK))))
        .withColumn(
            "bundle", xxhash64("signature", "first").bitwiseAND(~WEIGHT_MASK) + weight
        )
    )


def _distinct_shingles(
    batch: pa.RecordBatch, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each distinct shingle in each text."""
    hashes, codes, lengths = split_words(batch["text"])
    # Zero-pad each text so that one shorter than a full shingle still yields a single shingle.
    starts = lengths_to_offsets(lengths + words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hashes[codes]
    counts = np.minimum(lengths, np.maximum(lengths - words + 1, 1))
    windows = np.lib.stride_tricks.sliding_window_view(padded, words)
    shingles = row_hashes(windows.T)[concat_ranges(starts[:-1], counts)].view(np.int64)
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    row_indices = np.repeat(np.arange(len(batch)), counts)
    distinct = run_starts(row_indices, shingles)
    return row_indices[distinct], shingles[distinct]


def _profile_documents(slices: Batches, words: int, one_in: int) -> Batches:
    for batch in slices:
        row_indices, shingles = _distinct_shingles(batch, words)
        sizes = np.bincount(row_indices, minlength=len(batch))
        sample_hashes = mix64(
            mix64(batch["doc_id"].to_numpy())[row_indices] ^ shingles.view(np.uint64)
        )
        is_sampled = sample_hashes <= np.iinfo(np.uint64).max // one_in
        offsets = lengths_to_offsets(
            np.bincount(row_indices[is_sampled], minlength=len(batch))
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "sum_1": segment_sums(shingles, sizes),
                "sum_2": segment_sums(mix64(shingles).view(np.int64), sizes),
                "reported": pa.ListArray.from_arrays(offsets, shingles[is_sampled]),
            }
        )


def _emit_postings(
    slices: Batches, words: int, hot: Broadcast, postings: BlockShuffle
) -> Batches:
    for batch in slices:
        batch = batch.sort_by("doc_id")
        row_indices, shingles = _distinct_shingles(batch, words)
        doc_ids = batch["doc_id"].to_numpy()
        is_hot = find_sorted(hot.value.shingles, shingles) >= 0
        shard_keys = np.where(
            is_hot, mix64(doc_ids)[row_indices], shingles.view(np.uint64)
        )
        yield postings.deal(
            [doc_ids[row_indices], shingles], shard_keys % postings.shards
        )


def _emit_shared_shingle_counts(
    posted: np.ndarray, hot: Broadcast, answers: BlockShuffle
) -> pa.RecordBatch:
    """Emit this shard's shingle counts per document, grouped by the documents sharing them."""
    doc_ids, shingles = posted.take(np.argsort(posted[1]), axis=1)
    is_hot = find_sorted(hot.value.shingles, shingles) >= 0
    run_lengths = np.diff(run_starts(shingles), append=len(doc_ids))
    shared = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths) | is_hot)
    shared = shared[np.lexsort((doc_ids[shared], shingles[shared]))]
    doc_ids = doc_ids[shared]
    shingles = shingles[shared]
    is_hot = is_hot[shared]

    starts = run_starts(shingles)
    doc_freqs = np.diff(starts, append=len(doc_ids))
    doc_set_hashes = segment_sums(mix64(doc_ids).view(np.int64), doc_freqs)
    signatures = np.where(is_hot[starts], shingles[starts], doc_set_hashes)
    signatures, first_indices, counts = np.unique(
        signatures, return_index=True, return_counts=True
    )
    starts = starts[first_indices]
    doc_freqs = doc_freqs[first_indices]
    bundle_stats = np.stack([signatures, doc_freqs, counts])
    hot_indices = find_sorted(hot.value.shingles, signatures)
    bundle_stats[1, hot_indices >= 0] = hot.value.holders[hot_indices[hot_indices >= 0]]
    doc_bundles = np.vstack(
        [
            doc_ids[concat_ranges(starts, doc_freqs)],
            bundle_stats.repeat(doc_freqs, axis=1),
        ]
    )
    return answers.deal(doc_bundles, mix64(doc_bundles[0]) % answers.shards)


def _sum_shingle_counts(answered: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(sum_by_key(answered, len(_BUNDLE_COLUMNS) - 1)), names=_BUNDLE_COLUMNS
    )
