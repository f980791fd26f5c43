"""A toxicity classifier over character n-grams (based on Wang and Manning, 2012).

Each n-gram feature is scaled by its naive Bayes log-count ratio, and a logistic regression is
fitted on top. Regularization is therefore weakest for n-grams that naive Bayes finds predictive.
Only n-grams significantly associated with the label are selected, so the model is small, and
scoring is one pass over the texts without a shuffle.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, xxhash64
from pyspark.sql.types import DoubleType, StructType

from saltsieve.llm.support.arrays import (
    lengths_to_offsets,
    find_sorted,
    run_starts,
    sum_by_key,
)
from saltsieve.llm.support.blocks import BLOCKS_SCHEMA, BlockShuffle
from saltsieve.llm.support.tasks import (
    Batches,
    map_groups,
    map_texts,
    estimate_num_partitions,
    make_text_udf,
)
from saltsieve.storage.scratch import materialize

MAX_TRAINING_ROWS = 30_000
MAX_FEATURES = 8_192
NGRAM_LENGTHS = (4, 6, 8)

# Class weight of toxic examples relative to clean ones during training.
TOXIC_WEIGHT = 3.0

# Minimum chi-squared statistic of an n-gram against the label (a p-value of about 0.001).
_MIN_FEATURE_SCORE = 10.8
_MIN_DOC_FREQUENCY = 3

# L1 and L2 regularization strengths, relative to the summed loss.
_LASSO, _RIDGE = 1.0, 2.0

# Features count occurrences per thousand characters; lengths are padded to smooth short texts.
_DENSITY_CHARS, _EXTRA_CHARS = 1_000, 200

_TEXT_BYTES_PER_SHARD = 1 << 20
_EXAMPLES_PER_TASK = 4_000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class NgramFeatures:
    """Selected n-grams, stored as sorted 32-bit ``hashes`` with their log-count ``ratios``."""

    lengths: Sequence[int]
    hashes: np.ndarray
    ratios: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero features as COO (rows, columns, values), sorted by row and column."""
        code_points, sizes = _to_code_points(texts)
        ends = np.cumsum(sizes)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes >> (32 - _PREFILTER_BITS)] = True
        coords = []
        for length, ngram_hashes in _iter_ngram_hashes(code_points, self.lengths):
            starts = np.flatnonzero(
                prefilter.take(ngram_hashes >> (32 - _PREFILTER_BITS))
            )
            columns = find_sorted(self.hashes, ngram_hashes[starts])
            rows = np.searchsorted(ends, starts, side="right")
            coords.append(
                (rows << 32 | columns)[(columns >= 0) & (starts + length <= ends[rows])]
            )
        coords, counts = np.unique(np.concatenate(coords), return_counts=True)
        rows, columns = np.divmod(coords, 1 << 32)
        density = counts * _DENSITY_CHARS / (sizes[rows] + _EXTRA_CHARS)
        return rows, columns, np.log2(1 + density) * self.ratios[columns]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier with a bounded number of features, serialized with each task."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` for each row's full ``text``, from 0 (clean) to 1 (toxic).

        The score depends only on the text, so equal texts get equal scores. A null or empty text
        scores the same as one with no selected n-grams. An existing ``score`` column is replaced.
        """
        score_udf = make_text_udf(documents.sparkSession, self.probabilities, "double")
        return documents.withColumn("score", score_udf("text"))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability that each text is toxic."""
        rows, columns, values = self.features.of(texts)
        log_odds = self.intercept + np.bincount(
            rows, values * self.weights[columns], len(texts)
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
    ngram_lengths: Sequence[int] = NGRAM_LENGTHS,
    toxic_weight: float = TOXIC_WEIGHT,
) -> ToxicityModel:
    """Fit a model to the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    At most ``max_rows`` labelled documents are used, sampled by the hash of their id. Other labels,
    including null, are ignored. Examples are deduplicated by id, keeping the lexicographically
    greatest text; an id is toxic if any of its labels is. Unless both classes are present, the
    model predicts a constant: the smoothed fraction of toxic examples.
    """
    sampled_labels = (
        labels.filter(col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("bigint")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    n_total, n_toxic = examples.select(count("*"), count_if(col("label") == 1)).first()

    selected = []
    if 0 < n_toxic < n_total:
        ngram_stats = _log_count_ratios(
            examples, ngram_lengths, n_toxic, n_total - n_toxic
        )
        selected = sorted(
            ngram_stats.orderBy(desc("evidence"), "gram").take(max_features)
        )
    hashes = np.array([row.gram for row in selected], np.uint32)
    features = NgramFeatures(
        ngram_lengths, hashes, np.array([row.ratio for row in selected])
    )
    if not selected:
        return ToxicityModel(
            features, np.zeros(0), math.log((n_toxic + 1) / (n_total - n_toxic + 1))
        )

    schema = StructType().add("label", DoubleType()).add("features", VectorUDT())
    vectors = map_texts(examples, partial(_vectorize, features=features), schema)
    weighted = vectors.withColumn("weight", 1 + (toxic_weight - 1) * col("label"))
    lr_model = LogisticRegression(
        regParam=(_LASSO + _RIDGE) / n_total,
        elasticNetParam=_LASSO / (_LASSO + _RIDGE),
        standardization=False,
        weightCol="weight",
        tol=1e-4,
    ).fit(weighted.repartition(math.ceil(n_total / _EXAMPLES_PER_TASK)))
    return ToxicityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def _log_count_ratios(
    examples: DataFrame, lengths: Sequence[int], n_toxic: int, n_clean: int
) -> DataFrame:
    """Return each significant ``gram``, its log-count ``ratio`` and chi-squared ``evidence``."""
    shuffle = BlockShuffle(
        estimate_num_partitions(examples, _TEXT_BYTES_PER_SHARD), columns=3
    )
    n_total = n_toxic + n_clean

    def count_doc_frequencies(slices: Batches) -> Batches:
        for batch in slices:
            code_points, sizes = _to_code_points(batch["text"])
            doc_indices = np.repeat(np.arange(len(batch), dtype=np.int32), sizes)
            for length, hashes in _iter_ngram_hashes(code_points, lengths):
                start_doc = doc_indices[: len(hashes)]
                end_doc = doc_indices[length - 1 :]
                packed_keys = (hashes.astype(np.int64) << 31 | start_doc)[
                    start_doc == end_doc
                ]
                packed_keys.sort()
                ngrams, doc_index = np.divmod(
                    packed_keys[run_starts(packed_keys)], 1 << 31
                )
                starts = run_starts(ngrams)
                toxic_freq = np.add.reduceat(
                    batch["label"].to_numpy()[doc_index], starts
                )
                counts = np.stack(
                    [ngrams[starts], toxic_freq, np.diff(starts, append=len(ngrams))]
                )
                yield shuffle.deal(counts, counts[0] * shuffle.shards >> 32)

    def score_ngrams(shard: pa.Table) -> pa.Table:
        ngrams, toxic_freq, doc_freq = sum_by_key(shuffle.gather(shard["block"]), 1)
        clean_freq = doc_freq - toxic_freq
        cross_diff = (toxic_freq * n_clean - clean_freq * n_toxic).astype(float)
        marginal_product = (
            float(n_toxic * n_clean) * doc_freq * np.maximum(n_total - doc_freq, 1)
        )
        chi_squared = n_total * cross_diff**2 / marginal_product
        # Additive smoothing: one pseudo-count, split between the classes in proportion to size.
        ratio = np.log(
            (toxic_freq / n_toxic + 1 / n_total) / (clean_freq / n_clean + 1 / n_total)
        )
        table = pa.table({"gram": ngrams, "ratio": ratio, "evidence": chi_squared})
        return table.filter(
            (chi_squared >= _MIN_FEATURE_SCORE) & (doc_freq >= _MIN_DOC_FREQUENCY)
        )

    blocks = shuffle.delivered(
        map_texts(examples, count_doc_frequencies, BLOCKS_SCHEMA)
    )
    return map_groups(
        blocks, ["shard"], score_ngrams, "gram bigint, ratio double, evidence double"
    )


def _vectorize(slices: Batches, features: NgramFeatures) -> Batches:
    for batch in slices:
        rows, columns, values = features.of(batch["text"])
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch))).astype(
            np.int32
        )
        # Match the struct layout that Spark ML's VectorUDT uses for sparse vectors.
        fields = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), len(features.hashes), np.int32),
            "indices": pa.ListArray.from_arrays(offsets, columns.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, values),
        }
        vectors = pa.record_batch(fields).to_struct_array()
        yield pa.record_batch(
            {"label": batch["label"].cast("double"), "features": vectors}
        )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the normalized texts, and the length of each.

    Normalization lowercases the text and leaves a single space around each word.
    """
    lowercased = [f" {text.lower()} " for text in texts.to_numpy(zero_copy_only=False)]
    starts = lengths_to_offsets([len(text) for text in lowercased])[:-1]
    code_points = _build_alnum_lookup().take(
        np.frombuffer("".join(lowercased).encode("utf-32-le"), "<u4")
    )
    keep_mask = code_points != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[starts] = True
    return code_points[keep_mask], np.add.reduceat(keep_mask, starts, dtype=np.int64)


@cache
def _build_alnum_lookup() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.strings.isalnum(code_points.view("U1")), code_points, ord(" "))


def _iter_ngram_hashes(
    code_points: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the hashes of the n-grams starting at each position."""
    hashes = np.zeros_like(code_points)
    for length in range(1, max(lengths) + 1):
        last_code_points = code_points[length - 1 :]
        hashes = hashes[: len(last_code_points)]
        hashes ^= last_code_points
        hashes *= _HASH_MULTIPLIER
        if length in lengths:
            yield length, hashes
