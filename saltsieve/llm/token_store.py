"""Store a tokenized corpus as a directory of wavelet matrix files.

Each file is a shard holding the complete documents for one id range, as compressed bit planes that
serve as both data and index. The ``manifest`` table lists the shards and their start offsets in the
corpus. It is written last, and any file it does not list is not part of the store.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
)

from saltsieve.llm.support import array_files
from saltsieve.llm.support.arrays import lengths_to_offsets
from saltsieve.llm.support.tasks import (
    Batches,
    map_batches,
    map_texts,
    estimate_num_partitions,
)
from saltsieve.llm.support.tokens import (
    ENCODING_SLICE_BYTES,
    ID_TYPE,
    TextEncoder,
    to_binary_array,
)
from saltsieve.llm.wavelet import WaveletMatrix
from saltsieve.session import core_count, get_shuffle_task_count
from saltsieve.storage import files

# A task needs about 25 bytes of memory per token in a shard.
SHARD_TOKENS = 1 << 22

# Gives each task enough text for a few shards.
_TASK_BYTES_PER_SHARD_TOKEN = 12

_SHARDS_SCHEMA = "file string, task int, part int, n_documents bigint, n_tokens bigint"


class _Shard(NamedTuple):
    start: int
    matrix: WaveletMatrix
    doc_ids: pa.Array
    doc_borders: np.ndarray


@dataclass(frozen=True)
class TokenStore:
    """Reads a store created by ``write_token_store``. Queries run across shards in parallel."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return one row per shard, with its ``file``, sizes and ``start`` offset in the corpus."""
        return self.spark.read.schema(f"{_SHARDS_SCHEMA}, start bigint").parquet(
            f"{self.path}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

        ``ids`` holds little-endian unsigned 32-bit integers, including the end-of-document id.
        """

        def decode(shard: _Shard) -> dict:
            lengths = np.diff(shard.doc_borders)
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_borders[:-1],
                "n_tokens": lengths,
                "ids": to_binary_array(shard.matrix.tokens(), lengths),
            }

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self._ask(self.manifest(), decode, schema)

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Read the ``token`` at each ``position`` in ``[start, stop)`` from the overlapping shards."""

        def read_range(shard: _Shard) -> dict:
            shard_end = shard.start + len(shard.matrix)
            positions = np.arange(max(start, shard.start), min(stop, shard_end))
            tokens = shard.matrix.access(positions - shard.start)
            return {"position": positions, "token": tokens.astype(np.int64)}

        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        return self._ask(
            self.manifest().filter(overlaps),
            read_range,
            "position bigint, token bigint",
        )

    def count(self, token: int) -> int:
        """Count the occurrences of a token in the corpus."""
        counts_df = self._ask(
            self.manifest(),
            lambda shard: {"found": [shard.matrix.count(token)]},
            "found bigint",
        )
        return counts_df.select(F.sum("found")).first()[0] or 0

    def occurrences(self, token: int) -> DataFrame:
        """Return each corpus ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def locate(shard: _Shard) -> dict:
            positions = shard.matrix.occurrences(token)
            doc_indices = (
                np.searchsorted(shard.doc_borders, positions, side="right") - 1
            )
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.doc_borders[doc_indices],
            }

        return self._ask(
            self.manifest(), locate, "position bigint, doc_id bigint, offset bigint"
        )

    def _ask(
        self, shards_df: DataFrame, query: Callable[[_Shard], dict], schema: str
    ) -> DataFrame:
        folder = files.get_qualified_uri(self.spark, self.path)

        def query_shards(batches: Batches) -> Batches:
            for batch in batches:
                for row in batch.to_pylist():
                    yield pa.record_batch(
                        query(_open_shard(f"{folder}/{row['file']}", row["start"]))
                    )

        repartitioned_df = shards_df.select("file", "start").repartition(
            get_shuffle_task_count(self.spark)
        )
        return map_batches(repartitioned_df, query_shards, schema)


def write_token_store(
    documents_df: DataFrame,
    encoder: TextEncoder,
    path: str,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize documents and write them to a dedicated directory in ascending ``doc_id`` order.

    Only ``doc_id`` and ``text`` are read. Null or empty text is stored as just the end-of-document
    id. Null ids sort first, ties are broken by text, and duplicate rows are preserved. A shard is
    closed soon after reaching ``shard_tokens``, but documents are never split, regardless of length.
    Empty input produces a store with no shards. Raises ``FileExistsError`` if ``path`` already
    contains a store.
    """
    spark = documents_df.sparkSession
    if files.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds a token store")
    num_partitions = max(
        estimate_num_partitions(
            documents_df, _TASK_BYTES_PER_SHARD_TOKEN * shard_tokens
        ),
        core_count(spark),
    )
    sorted_df = (
        documents_df.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange(num_partitions, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumns({"text": make_valid_utf8("text"), "task": spark_partition_id()})
    )
    folder = files.get_qualified_uri(spark, path)
    write_partition = partial(
        _write_shards, encoder=encoder, folder=folder, shard_tokens=shard_tokens
    )
    # An unpartitioned window is fine here: there is only one small row per multi-megabyte shard.
    preceding_window = Window.orderBy("task", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offset = coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    shards_df = map_texts(
        sorted_df, write_partition, _SHARDS_SCHEMA, ENCODING_SLICE_BYTES
    )
    shards_df.withColumn("start", start_offset).write.parquet(f"{path}/manifest")
    return TokenStore(spark, path)


def _tokenize_into_shards(
    slices: Batches, encoder: TextEncoder, shard_tokens: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each shard's rows (without ``text``), token ids and per-row token counts."""
    for first_batch in slices:
        batches = []
        ids = np.zeros(0, ID_TYPE)
        lengths = np.zeros(0, np.int64)
        for batch in chain([first_batch], slices):
            batch_ids, batch_lengths = encoder.encode(batch["text"])
            batches.append(batch.drop_columns("text"))
            ids = np.append(ids, batch_ids)
            lengths = np.append(lengths, batch_lengths)
            if len(ids) >= shard_tokens:
                break
        yield pa.concat_batches(batches), ids, lengths


def _write_shards(
    slices: Batches, encoder: TextEncoder, folder: str, shard_tokens: int
) -> Batches:
    # File names are unique per task attempt, so a lost task cannot corrupt the output of its retry.
    attempt_id = uuid.uuid4().hex[:8]
    for part, (rows, ids, lengths) in enumerate(
        _tokenize_into_shards(slices, encoder, shard_tokens)
    ):
        file_name = (
            f"shards/{rows['task'][0].as_py():07d}-{part:04d}-{attempt_id}.wavelet"
        )
        doc_arrays = {
            "doc_ids": rows["doc_id"].fill_null(0).to_numpy(),
            "null_ids": np.array([rows["doc_id"].null_count]),
            "doc_borders": lengths_to_offsets(lengths),
        }
        array_files.write(
            f"{folder}/{file_name}",
            {**WaveletMatrix.of(ids).arrays, **doc_arrays},
            "zstd",
        )
        yield pa.record_batch(
            {
                "file": [file_name],
                "task": rows["task"][:1],
                "part": pa.array([part], pa.int32()),
                "n_documents": [len(rows)],
                "n_tokens": [len(ids)],
            }
        )


def _open_shard(uri: str, start: int) -> _Shard:
    arrays = array_files.read(uri)
    is_null = np.arange(len(arrays["doc_ids"])) < arrays["null_ids"][0]
    doc_ids = pa.array(arrays["doc_ids"], mask=is_null)
    return _Shard(start, WaveletMatrix(arrays), doc_ids, arrays["doc_borders"])
