"""Train an unpruned Kneser-Ney language model by counting the n-grams in a corpus.

The first pass builds the vocabulary, assigning small ids to frequent words. The second counts the
highest-order n-grams. Each shard is written out and emits counts for the next lower order: every
n-gram adds one distinct preceding word to its suffix and one continuation to its context. This
takes one shuffle per order, with the shards of each file shuffled together.

Every statistic is a sum, is pre-aggregated map-side, and is partitioned by the full n-gram. A
frequent word or phrase therefore produces one row per input batch and causes no skew.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from saltsieve.llm.language_model import (
    CONTEXT_COLUMNS,
    COUNT_CLASSES,
    FIRST_WORD_ID,
    LanguageModel,
    ngram_columns,
    split_tokens,
)
from saltsieve.llm.support.arrays import row_hashes, run_starts, sum_by_key
from saltsieve.llm.support.blocks import BLOCKS_SCHEMA, BlockShuffle
from saltsieve.llm.support.tasks import (
    Batches,
    map_batches,
    map_texts,
    estimate_num_partitions,
    stream_groups,
)
from saltsieve.session import core_count
from saltsieve.storage import files

ORDER = 3
SHARD_TEXT_BYTES = 6 << 20

# Fewer, larger files make lookups faster, but each file is aggregated by a single task.
_MAX_SHARDS_PER_FILE = 16
_MIN_FILES_PER_CORE = 8

# Adjusted counts at or above this value share one bucket in the counts-of-counts histogram.
_HISTOGRAM_COUNT_CAP = 5


def train_language_model(
    documents: DataFrame,
    path: str,
    *,
    order: int = ORDER,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> LanguageModel:
    """Train a model on the full text of every document and save it to a new shared directory.

    Only ``text`` is read. Null or empty text contributes just the end token, and duplicate rows are
    counted each time they occur. Empty input produces a model with an empty vocabulary.
    """
    spark = documents.sparkSession
    texts = documents.select("text")
    if order < 1:
        raise ValueError(f"the order of a model is at least 1, got {order}")
    if files.exists(spark, f"{path}/model.json"):
        raise FileExistsError(f"{path} already holds a language model")
    num_shards = estimate_num_partitions(texts, shard_text_bytes)
    target_num_files = _MIN_FILES_PER_CORE * core_count(spark)
    shards_per_file = min(
        math.ceil(num_shards / target_num_files), _MAX_SHARDS_PER_FILE
    )
    num_files = math.ceil(num_shards / shards_per_file)
    name = f"arrays-{uuid.uuid4().hex}"
    model = LanguageModel(
        files.get_qualified_uri(spark, path), name, order, num_files, shards_per_file
    )
    file_ids = spark.range(model.files).toDF("file")

    def write_by_file(
        map_output: DataFrame, shuffle: BlockShuffle, write_fn: Callable
    ) -> DataFrame:
        blocks = shuffle.delivered(map_output).withColumn(
            "file", floor(col("shard") / shards_per_file)
        )
        # A file that receives no rows must still be written.
        padded_blocks = blocks.unionByName(file_ids, allowMissingColumns=True)
        return stream_groups(
            padded_blocks, ["file"], partial(write_fn, model=model), BLOCKS_SCHEMA
        )

    word_counts = map_texts(texts, partial(_count_words, model=model), BLOCKS_SCHEMA)
    write_by_file(word_counts, _word_shuffle(model), _write_vocabulary).count()

    ngrams = map_texts(texts, partial(_count_ngrams, model=model), BLOCKS_SCHEMA)
    for length in range(order, 0, -1):
        ngrams = write_by_file(
            ngrams, _ngram_shuffle(model, length), partial(_write_ngrams, length=length)
        )
    ngrams.count()

    counts_of_counts = _compute_counts_of_counts(file_ids, model)
    model = replace(
        model, train_tokens=counts_of_counts[-1][0], spectra=counts_of_counts
    )
    model.save_summary(spark)
    return model


def _word_shuffle(model: LanguageModel) -> BlockShuffle:
    """Build the shuffle for (word hash, count) rows."""
    return _build_shuffle(model, columns=2)


def _ngram_shuffle(model: LanguageModel, length: int) -> BlockShuffle:
    """Build the shuffle for rows of n-gram token ids followed by their value columns."""
    return _build_shuffle(model, length + model.grams(length).columns)


def _build_shuffle(model: LanguageModel, columns: int) -> BlockShuffle:
    shards_per_file = model.shards_per_file
    return BlockShuffle(
        model.files * shards_per_file, columns, shards_per_group=shards_per_file
    )


def _count_words(slices: Batches, model: LanguageModel) -> Batches:
    for batch in slices:
        hashes, codes, _ = split_tokens(batch["text"])
        word_counts = np.stack([hashes.view(np.int64), np.bincount(codes)])[
            :, np.argsort(hashes)
        ]
        yield _word_shuffle(model).deal(
            word_counts, model.vocabulary().shard_of(word_counts[0])
        )


def _write_vocabulary(batches: Batches, model: LanguageModel) -> Batches:
    file_blocks = pa.Table.from_batches(batches)
    shuffle = _word_shuffle(model)
    file_id = file_blocks["file"][0].as_py()

    def assign_word_ids(shard_idx: int) -> tuple[np.ndarray, np.ndarray]:
        word_counts = sum_by_key(shuffle.gather(_blocks(file_blocks), shard_idx), 1)
        hashes, counts = word_counts[:, np.argsort(word_counts[0].view(np.uint64))]
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        ids = (
            FIRST_WORD_ID
            + ranks * shuffle.shards
            + file_id * model.shards_per_file
            + shard_idx
        )
        return hashes.view(np.uint64), np.stack([ids, counts])

    model.vocabulary().write_file(
        file_id, map(assign_word_ids, range(model.shards_per_file))
    )
    return iter(())


def _blocks(file: pa.Table) -> Iterator[pa.BinaryScalar]:
    """Iterate over a file's non-null blocks, avoiding the copy that a table filter would make."""
    return (block for block in file["block"] if block.is_valid)


def _count_ngrams(slices: Batches, model: LanguageModel) -> Batches:
    vocabulary = model.vocabulary()
    for batch in slices:
        hashes, codes, lengths = split_tokens(batch["text"])
        ids = vocabulary.look_up(hashes)[0][codes]
        occurrences = np.stack(
            [*ngram_columns(ids, lengths, model.order), np.ones_like(ids)]
        )
        yield _to_shuffle_blocks(
            sum_by_key(occurrences, model.order), model, model.order
        )


def _write_ngrams(batches: Batches, model: LanguageModel, length: int) -> Batches:
    """Write one n-gram file and yield each shard's counts for the next lower order."""
    file_blocks, shuffle = pa.Table.from_batches(batches), _ngram_shuffle(model, length)
    writer = model.grams(length).file_writer(file_blocks["file"][0].as_py())

    def write_shard(shard_idx: int) -> Batches:
        rows = sum_by_key(shuffle.gather(_blocks(file_blocks), shard_idx), length)
        writer.add(row_hashes(rows[:length]), rows[length:])
        if length > 1:
            # Skip the start-of-text padding, which is a context but has no count of its own.
            rows = rows[: length + 1].compress(rows[length] > 0, axis=1)
            for to_lower_order in (_to_suffix_counts, _to_context_counts):
                yield _to_shuffle_blocks(
                    to_lower_order(rows[:-1], rows[-1]), model, length - 1
                )

    for shard_idx in range(model.shards_per_file):
        yield from write_shard(shard_idx)
    # Release the shuffle blocks to free memory for the output arrays.
    file_blocks = None
    writer.finish()


def _to_suffix_counts(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute each suffix's adjusted count: the number of distinct words that precede it."""
    return sum_by_key(np.vstack([ids[1:], np.ones_like(counts)]), len(ids) - 1)


def _to_context_counts(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Aggregate each context's continuations in total and by count class; its own count stays 0."""
    hashes = row_hashes(ids[:-1])
    order = np.argsort(hashes)
    starts = run_starts(hashes[order])
    counts = counts[order]
    rows = np.zeros((len(ids) + CONTEXT_COLUMNS, len(starts)), np.int64)
    rows[: len(ids) - 1] = ids[:-1].take(order[starts], axis=1)
    rows[len(ids)] = np.add.reduceat(counts, starts)
    count_classes = counts.clip(max=COUNT_CLASSES)
    for n in range(1, CONTEXT_COLUMNS):
        rows[len(ids) + n] = np.add.reduceat(count_classes == n, starts, dtype=np.int64)
    return rows


def _to_shuffle_blocks(
    rows: np.ndarray, model: LanguageModel, length: int
) -> pa.RecordBatch:
    """Partition aggregated n-grams by shard. Sorts ``rows`` in place for better compression."""
    order = np.argsort(rows[0])
    for column in rows:
        column[:] = column[order]
    shard_ids = model.grams(length).shard_of(row_hashes(rows[:length]))
    return _ngram_shuffle(model, length).deal(rows, shard_ids)


def _compute_counts_of_counts(
    file_ids: DataFrame, model: LanguageModel
) -> list[list[int]]:
    """Return, per order, the sum of the adjusted counts and how many equal 1, 2, 3, 4 and 5+."""

    def compute_histogram(length: int, file: int) -> list[int]:
        (counts, *_), num_ngrams = model.grams(length).value_counts(file)
        buckets = counts.clip(max=_HISTOGRAM_COUNT_CAP)
        return [
            counts @ num_ngrams,
            *(
                num_ngrams[buckets == n].sum()
                for n in range(1, _HISTOGRAM_COUNT_CAP + 1)
            ),
        ]

    def compute_file_histograms(file_batches: Batches) -> Batches:
        for batch in file_batches:
            for file in batch["file"].to_pylist():
                cells = np.ravel(
                    [compute_histogram(n + 1, file) for n in range(model.order)]
                )
                yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

    cells = map_batches(file_ids, compute_file_histograms, "cell bigint, value bigint")
    sums = sorted(cells.groupBy("cell").sum("value").collect())
    return np.reshape([value for _, value in sums], (model.order, -1)).tolist()
