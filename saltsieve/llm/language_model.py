"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for scoring text.

A text is tokenized into ASCII-lowercased words followed by one end token. The model is stored as a
directory of sorted hash arrays: the vocabulary, plus one table per n-gram length. Each n-gram row
holds its adjusted count and, below the highest order, its continuation statistics as a context.
Scoring uses lookups in memory-mapped files, so it needs no shuffle. See ``ngram_counts`` for
training.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from saltsieve.llm.hash_arrays import ShardedHashTable
from saltsieve.llm.support.arrays import lengths_to_offsets, row_hashes, segment_sums
from saltsieve.llm.support.tasks import Batches, map_texts
from saltsieve.llm.support.words import Words, split_words
from saltsieve.storage import files

# Id 0 is reserved for out-of-vocabulary words. START_ID pads the context at the start of a text.
START_ID = 1
FIRST_WORD_ID = 2

# Counts of 1, 2 and 3+ each have a separate discount.
COUNT_CLASSES = 3

# A context stores the total count of its continuations and how many fall in each count class.
CONTEXT_COLUMNS = 1 + COUNT_CLASSES

# Used when the counts are too sparse or irregular to estimate valid discounts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Words are never empty, so the empty string can represent the end token.
_END_HASH = np.uint64(xxh3_64_intdigest(b""))

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model of the given ``order``, stored in the directory ``uri``.

    :param name: subdirectory holding the arrays. Must be unique per model, because Spark
        downloads all added files into the same directory on an executor.
    :param train_tokens: number of tokens in the training corpus.
    :param spectra: counts of counts for each order, starting at 1: the sum of the adjusted counts,
        followed by the number of n-grams with an adjusted count of 1, 2, 3, 4 and 5+.
    """

    uri: str
    name: str
    order: int
    files: int
    shards_per_file: int
    train_tokens: int = 0
    spectra: Sequence[Sequence[int]] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a trained model from ``path``."""
        return cls(
            files.get_qualified_uri(spark, path),
            **files.read_json(spark, f"{path}/model.json"),
        )

    def save_summary(self, spark: SparkSession) -> None:
        """Write the metadata file that marks the model directory as complete."""
        summary = {name: value for name, value in asdict(self).items() if name != "uri"}
        files.write_json(spark, f"{self.uri}/model.json", summary)

    def vocabulary(self) -> ShardedHashTable:
        """Return the table of token ids and raw counts."""
        return self._table("vocabulary", columns=2, key_bits=64)

    def grams(self, length: int) -> ShardedHashTable:
        """Return the table of n-grams of the given length, keyed by the hash of their token ids."""
        num_columns = 1 + CONTEXT_COLUMNS * (length < self.order)
        return self._table(f"{length}-grams", columns=num_columns)

    def discounts(self, length: int) -> np.ndarray:
        """Return the discounts for adjusted counts of 0, 1, 2 and 3+."""
        histogram = self.spectra[length - 1]
        if all(histogram[1:5]):
            ratio = histogram[1] / (histogram[1] + 2 * histogram[2])
            estimates = [
                n - (n + 1) * ratio * histogram[n + 1] / histogram[n] for n in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *_FALLBACK_DISCOUNTS])

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the log10 probability of its full ``text``.

        The output also includes ``perplexity``, ``n_tokens``, the number of in-vocabulary tokens
        (``n_known``), and ``base_score``, a unigram baseline with add-0.5 smoothing.
        All out-of-vocabulary words are treated as a single unknown token.

        Null or empty text is scored as just the end token. Null ids are passed through, duplicate
        rows get equal scores, other columns are ignored, and empty input returns no rows. A model
        trained on an empty corpus has only the unknown token and scores every text as 0.
        """
        is_mounted = _is_mounted(self.uri)
        if not is_mounted:
            # Memory mapping requires local files, so Spark downloads one copy per executor.
            documents.sparkSession.sparkContext.addFile(
                f"{self.uri}/{self.name}", recursive=True
            )

        def score_batches(batches: Batches) -> Batches:
            uri = (
                self.uri if is_mounted else posixpath.dirname(SparkFiles.get(self.name))
            )
            scorer = _Scorer(replace(self, uri=uri))
            for batch in batches:
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **scorer.scores(batch["text"])}
                )

        texts = documents.select(col("doc_id").cast("bigint"), "text")
        perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
        return map_texts(texts, score_batches, _SCORES_SCHEMA).withColumn(
            "perplexity", perplexity
        )

    def _table(self, table_name: str, **layout: int) -> ShardedHashTable:
        table_uri = f"{self.uri}/{self.name}/{table_name}"
        return ShardedHashTable(table_uri, self.files, self.shards_per_file, **layout)


def split_tokens(texts: pa.Array) -> Words:
    """Split each text into words and append an end token."""
    hashes, codes, lengths = split_words(texts)
    token_codes = np.insert(codes, np.cumsum(lengths), len(hashes))
    return Words(np.append(hashes, _END_HASH), token_codes, lengths + 1)


def lag_tokens(
    values: np.ndarray, lengths: np.ndarray, fill_value: int | np.ndarray
) -> np.ndarray:
    """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
    lagged = np.roll(values, 1, axis=-1)
    lagged[..., lengths_to_offsets(lengths)[:-1]] = fill_value
    return lagged


def ngram_columns(ids: np.ndarray, lengths: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the token ids of the n-gram ending at each token, as one array per position."""
    columns = [ids]
    while len(columns) < order:
        columns.insert(0, lag_tokens(columns[0], lengths, START_ID))
    return columns


def _is_mounted(uri: str) -> bool:
    return uri.startswith("file:")


class _Scorer:
    """Per-task scorer backed by the model's memory-mapped files."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._vocabulary = model.vocabulary()
        self._grams = [model.grams(length) for length in range(1, model.order + 1)]

    def scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the output columns for a batch of texts."""
        hashes, codes, lengths = split_tokens(texts)
        ids, counts = self._vocabulary.look_up(hashes)
        vocab_size = sum(self._model.spectra[0][1:]) + 1
        base_log_probs = np.log10(
            (counts + 0.5) / (self._model.train_tokens + 0.5 * vocab_size)
        )
        probs = self._chances(ids[codes], lengths, vocab_size)
        return {
            "n_tokens": lengths,
            "n_known": segment_sums(np.sign(counts)[codes], lengths),
            "base_score": segment_sums(base_log_probs[codes], lengths),
            "score": segment_sums(np.log10(probs), lengths),
        }

    def _chances(
        self, ids: np.ndarray, lengths: np.ndarray, vocab_size: int
    ) -> np.ndarray:
        """Compute token probabilities, interpolating from uniform up to the highest order."""
        columns = ngram_columns(ids, lengths, self._model.order)
        total, n1, n2, *n3_plus = self._model.spectra[0]
        context = np.array([[total], [n1], [n2], [sum(n3_plus)]])
        probs = np.full(len(ids), 1 / vocab_size)
        for length, table in enumerate(self._grams, 1):
            rows = table.look_up(row_hashes(columns[-length:]))
            discounts = self._model.discounts(length)
            discounted = rows[0] - discounts.take(rows[0], mode="clip")
            backoff_mass = sum(
                discount * n for discount, n in zip(discounts[1:], context[1:])
            )
            np.divide(
                discounted + backoff_mass * probs,
                context[0],
                out=probs,
                where=context[0] > 0,
            )
            # The n-gram ending at one token is the context for the next token.
            start_context = table.look_up(row_hashes(np.full((length, 1), START_ID)))
            context = lag_tokens(rows[1:], lengths, start_context[1:])
        return probs
