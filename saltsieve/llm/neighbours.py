"""Approximate nearest neighbour search by cosine similarity, using random-projection forests.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors cannot cause
skew. Each shard has its own forest. A query probes leaves from a priority queue shared by the
forest's trees, the candidates are reranked exactly, and the top results are merged across shards.

The number of leaves to probe depends on how clustered the data is. Each shard therefore calibrates
a leaf budget that reaches the target recall, by comparing its forest against brute force on a
sample of its own vectors. Search cost scales with queries x shards x leaf budget.

Shards and query blocks are stored as files in a shared directory. A *tile* searches one query block
against a range of shards and keeps only a running top-k, which avoids shuffling each vector once
per shard.
"""

import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    exists,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from saltsieve.llm.forest import Forest
from saltsieve.llm.support import array_files
from saltsieve.llm.support.arrays import lengths_to_offsets, concat_ranges
from saltsieve.llm.support.tasks import Batches, map_batches, map_groups
from saltsieve.session import core_count
from saltsieve.storage import files
from saltsieve.storage.scratch import prepare_lookup, materialize, make_scratch_path

# A full tile takes a few minutes, which bounds the work redone after losing an executor.
QUERIES_PER_TILE = 256
SHARDS_PER_TILE = 256

# Gather candidates in chunks of about this many vector elements so they fit in the CPU cache.
_GATHER_CHUNK_CELLS = 1 << 16

# Shards and query blocks are both numbered separately for each vector dimension.
_PART_KEY = ["dimension", "part"]
_PARTS_SCHEMA = "dimension int, part bigint"
_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building an index.

    :param shard_cells: approximate number of elements (vectors x dimension) per shard.
    :param recall: target fraction of the ``trial_neighbours`` true nearest neighbours to find.
    :param trial_queries: maximum number of vectors each shard samples to measure recall.
    """

    trees: int = 32
    leaf_size: int = 64
    shard_cells: int = 1 << 21
    recall: float = 0.98
    trial_queries: int = 64
    trial_neighbours: int = 10
    seed: int = 0


@dataclass(frozen=True)
class NeighbourIndex:
    """An index stored at ``uri``, with one file (vectors and forest) per row of ``shards``."""

    uri: str
    shards: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourIndex":
        """Load an existing index from ``path``."""
        return cls(
            files.get_qualified_uri(spark, path),
            spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/shards"),
        )

    def search(
        self, queries: DataFrame, count: int, *, shards_per_tile: int = SHARDS_PER_TILE
    ) -> DataFrame:
        """Find ``count`` approximate nearest neighbours for each ``vec_id`` and ``embedding``.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity in
        double precision. The query's own id is excluded, and ties go to the smaller id. If there
        are fewer than ``count`` candidates, all are returned. Queries are filtered and deduplicated
        like the indexed vectors, and are compared only with vectors of the same dimension.
        """
        spark = queries.sparkSession
        blocks_uri = files.get_qualified_uri(spark, make_scratch_path(spark, "queries"))
        num_blocks = greatest(
            ceil(F.count("*") / QUERIES_PER_TILE), lit(core_count(spark))
        )
        write_fn = partial(_write_block, uri=blocks_uri)
        blocks = materialize(
            map_groups(
                _partition_vectors(queries, num_blocks),
                _PART_KEY,
                write_fn,
                _PARTS_SCHEMA,
            )
        )
        range_id = floor(col("part") / shards_per_tile).alias("run")
        shard_ranges = self.shards.groupBy("dimension", range_id).agg(
            collect_list("part").alias("shards")
        )
        tiles = blocks.join(prepare_lookup(shard_ranges), "dimension")
        search_fn = partial(
            _search_tiles, blocks_uri=blocks_uri, index_uri=self.uri, count=count
        )
        candidates = map_batches(
            tiles.repartition(max(tiles.count(), 1)), search_fn, _NEIGHBOURS_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= count).select(
            "query_id", "rank", "vec_id", "score"
        )


def build_index(
    vectors: DataFrame,
    settings: IndexSettings = IndexSettings(),
    path: str | None = None,
) -> NeighbourIndex:
    """Index the valid ``vec_id`` and ``embedding`` rows into a new shared directory.

    A row is skipped if its id is null, or if its vector is null, empty, all zeros, or contains a
    null or non-finite element. Rows are deduplicated by id, keeping the vector that sorts first.
    Other columns are ignored. Searching an empty index returns no rows.
    """
    spark = vectors.sparkSession
    path = path or make_scratch_path(spark, "neighbours")
    num_shards = ceil(F.count("*") * col("dimension") / settings.shard_cells)
    build_fn = partial(
        _build_shard, uri=files.get_qualified_uri(spark, path), settings=settings
    )
    map_groups(
        _partition_vectors(vectors, num_shards), _PART_KEY, build_fn, _PARTS_SCHEMA
    ).write.parquet(f"{path}/shards")
    return NeighbourIndex.load(spark, path)


class _Shard:
    """An in-memory shard: its distinct vectors, the ids for each vector, and its forest."""

    def __init__(self, arrays: array_files.Arrays, dimension: int):
        self._vectors = arrays["vectors"].reshape(-1, dimension)
        self._norms = _norms(self._vectors)
        self._ids = arrays["ids"]
        self._id_borders = arrays["id_borders"]
        self._leaf_budget = arrays["leaf_budget"][0]
        members = arrays["members"].reshape(-1, len(self._vectors))
        offsets = arrays["offsets"].reshape(len(members), -1)
        self._forest = Forest(
            arrays["normals"].reshape(*offsets.shape, -1), offsets, members
        )

    def nearest(
        self, query_id: int, query: np.ndarray, count: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and cosine similarities of the top candidates, excluding ``query_id``."""
        # Fetch one extra candidate, since one may be the query itself.
        k = count + 1
        unit_query = _normalize_vectors(query)
        rows = self._shortlist(self._candidates(unit_query, k), unit_query, k)
        scores = _dot_products(self._vectors, rows, query) / (
            self._norms[rows] * _norms(query)
        )

        top_indices = np.flatnonzero(scores >= np.sort(scores)[-k:][0])
        starts = self._id_borders[rows[top_indices]]
        id_counts = np.minimum(self._id_borders[rows[top_indices] + 1] - starts, k)
        ids = self._ids[concat_ranges(starts, id_counts)]
        scores = np.repeat(scores[top_indices], id_counts)
        return _top_k(ids[ids != query_id], scores[ids != query_id], count)

    def _candidates(self, unit_query: np.ndarray, k: int) -> np.ndarray:
        """Return candidate row indices, exceeding the leaf budget if needed to reach ``k``."""
        leaves = self._forest.leaves_near(unit_query)
        is_candidate = np.zeros(len(self._vectors), bool)
        is_candidate[np.concatenate(list(islice(leaves, self._leaf_budget)))] = True
        while np.count_nonzero(is_candidate) < min(k, len(self._vectors)):
            is_candidate[next(leaves)] = True
        return np.flatnonzero(is_candidate)

    def _shortlist(
        self, rows: np.ndarray, unit_query: np.ndarray, k: int
    ) -> np.ndarray:
        """Prefilter a large candidate set in float32, keeping rows that may be in the top ``k``."""
        if len(rows) * len(unit_query) <= _GATHER_CHUNK_CELLS:
            return rows
        cosines = (
            _dot_products(self._rounded_vectors, rows, unit_query) / self._norms[rows]
        )
        # Rounding error stays below this bound, so a pruned row cannot reach or tie the top k.
        error_bound = (len(unit_query) + 2) * np.finfo(np.float32).eps
        return rows[cosines >= np.sort(cosines)[-k:][0] - 2 * error_bound]

    @cached_property
    def _rounded_vectors(self) -> np.ndarray:
        return self._vectors.astype(np.float32)


def _dot_products(
    vectors: np.ndarray, rows: np.ndarray, query: np.ndarray
) -> np.ndarray:
    step = math.ceil(_GATHER_CHUNK_CELLS / len(query))
    chunks = (
        vectors.take(rows[i : i + step], axis=0) for i in range(0, len(rows), step)
    )
    return np.concatenate([np.einsum("ij,j->i", chunk, query) for chunk in chunks])


def _top_k(
    ids: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


def _partition_vectors(vectors: DataFrame, num_parts: Column) -> DataFrame:
    """Assign valid vectors a ``part`` by id hash. ``num_parts`` is a per-dimension aggregate."""
    valid_vectors = materialize(_filter_valid_vectors(vectors))
    counts = prepare_lookup(
        valid_vectors.groupBy("dimension").agg(num_parts.alias("parts"))
    )
    part = pmod(xxhash64("vec_id"), col("parts"))
    return valid_vectors.join(counts, "dimension").select(
        *valid_vectors.columns, part.alias("part")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        vectors.filter(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
        .withColumn("dimension", size("vector"))
    )


def _build_shard(rows: pa.Table, uri: str, settings: IndexSettings) -> pa.Table:
    vectors, vector_indices = np.unique(
        _to_scaled_matrix(rows), axis=0, return_inverse=True
    )
    ids = rows["vec_id"].to_numpy()
    points = _normalize_vectors(vectors)
    rng = np.random.default_rng([settings.seed, rows["part"][0].as_py()])
    forest = Forest.grow(points, settings.trees, settings.leaf_size, rng)
    arrays = {
        **asdict(forest),
        "vectors": vectors,
        "ids": ids[np.lexsort((ids, vector_indices))],
        "id_borders": lengths_to_offsets(np.bincount(vector_indices)),
        "leaf_budget": np.array([_leaf_budget(forest, points, settings, rng)]),
    }
    return _write_part(rows, uri, arrays)


def _write_block(rows: pa.Table, uri: str) -> pa.Table:
    return _write_part(
        rows,
        uri,
        {"ids": rows["vec_id"].to_numpy(), "vectors": _to_scaled_matrix(rows)},
    )


def _write_part(rows: pa.Table, uri: str, arrays: array_files.Arrays) -> pa.Table:
    """Write a shard or query block file and return its manifest row."""
    manifest_row = rows.select(_PART_KEY).slice(0, 1)
    array_files.write(_file(uri, **manifest_row.to_pylist()[0]), arrays)
    return manifest_row


def _file(uri: str, dimension: int, part: int) -> str:
    return f"{uri}/{dimension}/{part}.arrow"


def _leaf_budget(
    forest: Forest,
    points: np.ndarray,
    settings: IndexSettings,
    rng: np.random.Generator,
) -> int:
    """Estimate how many leaves to probe for the target recall, using sampled points as queries."""
    probe_counts = []
    for query_idx in rng.permutation(len(points))[: settings.trial_queries]:
        is_missing = np.zeros(len(points), bool)
        is_missing[
            np.argsort(points @ -points[query_idx])[: settings.trial_neighbours + 1]
        ] = True
        is_missing[query_idx] = False
        expected_hits = len(probe_counts) + np.count_nonzero(is_missing)
        for num_probes, members in enumerate(forest.leaves_near(points[query_idx]), 1):
            probe_counts += [num_probes] * np.count_nonzero(is_missing[members])
            is_missing[members] = False
            if len(probe_counts) == expected_hits:
                break
    return int(np.quantile(probe_counts or [1], settings.recall, method="higher"))


def _search_tiles(
    batches: Batches, blocks_uri: str, index_uri: str, count: int
) -> Batches:
    for batch in batches:
        for tile in batch.to_pylist():
            dimension = tile["dimension"]
            block = array_files.read(_file(blocks_uri, dimension, tile["part"]))
            shard_data = (
                array_files.read(_file(index_uri, dimension, n)) for n in tile["shards"]
            )
            shards = (_Shard(arrays, dimension) for arrays in shard_data)
            yield _search_tile(
                block["ids"], block["vectors"].reshape(-1, dimension), shards, count
            )


def _search_tile(
    query_ids: np.ndarray, queries: np.ndarray, shards: Iterable[_Shard], count: int
) -> pa.RecordBatch:
    """Return each query's top matches across ``shards``, holding one shard in memory at a time."""
    ids = [np.zeros(0, np.int64)] * len(queries)
    scores = [np.zeros(0)] * len(queries)
    for shard in shards:
        for i, query in enumerate(queries):
            new_ids, new_scores = shard.nearest(query_ids[i], query, count)
            merged = np.append(ids[i], new_ids), np.append(scores[i], new_scores)
            ids[i], scores[i] = _top_k(*merged, count)
        del shard
    result_query_ids = np.repeat(query_ids, [len(match_ids) for match_ids in ids])
    return pa.record_batch(
        {
            "query_id": result_query_ids,
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two so that squaring cannot overflow.

    Scaling does not affect cosine similarity.
    """
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=-1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _norms(vectors)[..., None]).astype(np.float32)
