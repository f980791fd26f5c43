"""Test nearest-neighbour search against a brute-force reference."""

import math
from collections import defaultdict
from itertools import islice, product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from saltsieve.llm import neighbours, queries
from saltsieve.llm.forest import Forest
from saltsieve.llm.neighbours import IndexSettings, NeighbourIndex, build_index
from saltsieve.llm.support import array_files
from tests.llm import corpus

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_id, count=5):
    query = np.array(vectors[query_id])
    cosines = {
        vec_id: np.dot(query, vector) / (np.linalg.norm(query) * np.linalg.norm(vector))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return (
        cosines,
        sorted(cosines, key=lambda vec_id: (-cosines[vec_id], vec_id))[:count],
    )


def group_results_by_query(results_df):
    by_query = defaultdict(list)
    for row in results_df.orderBy("rank").collect():
        by_query[row.query_id].append(row)
        assert row.rank == len(by_query[row.query_id])
    return by_query


def recall(vectors, by_query):
    hits = 0
    for query_id, rows in by_query.items():
        cosines, nearest_ids = brute_force_neighbours(vectors, query_id)
        assert all(
            row.score == pytest.approx(cosines[row.vec_id], rel=1e-12) for row in rows
        )
        assert (
            rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
            and len(rows) == 5
        )
        hits += len({row.vec_id for row in rows} & set(nearest_ids))
    return hits / (5 * len(by_query))


def test_recall_on_unclustered_vectors_across_shards(spark):
    points = np.random.default_rng(0).normal(size=(6_000, 32))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = corpus.table(spark, vectors.items(), VECTORS_SCHEMA)
    index = build_index(vectors_df, IndexSettings(leaf_size=16, shard_cells=64_000))
    by_query = group_results_by_query(
        index.search(vectors_df.filter("vec_id % 100 = 0"), 5)
    )
    assert index.shards.count() == 3 and len(by_query) == 60
    assert [row.vec_id for row in by_query[300]] == [0, 3, 6, 9, 12]
    assert recall(vectors, {n: rows for n, rows in by_query.items() if n % 3}) >= 0.9


def test_saved_index_results_are_independent_of_tile_size(spark, tmp_path):
    points = np.random.default_rng(1).integers(1, 4, (900, 6)).astype(float)
    vectors_df = corpus.table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    path = str(tmp_path / "a b")
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    index = build_index(vectors_df, IndexSettings(leaf_size=8, shard_cells=800), path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        build_index(queries_df, path=path)
    tiled_results = (
        NeighbourIndex.load(spark, path)
        .search(queries_df, 5, shards_per_tile=3)
        .collect()
    )
    assert index.shards.count() == 7 and len(tiled_results) == 90 * 5
    assert sorted(tiled_results) == sorted(index.search(queries_df, 5).collect())


def test_nearest_embeddings_meets_recall_target(spark):
    vectors = {
        row["vec_id"]: row["embedding"] for row in corpus.read_sample_rows("embeddings")
    }
    by_query = group_results_by_query(
        queries.nearest_embeddings(spark, corpus.get_sample_dir())
    )
    assert set(by_query) == {vec_id for vec_id in vectors if vec_id % 50 == 0}
    assert recall(vectors, by_query) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1e300, 1e300]), (3, [-1e-300, 0.0])]
    rows += [(4, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = corpus.table(spark, rows, VECTORS_SCHEMA)
    by_query = group_results_by_query(build_index(vectors_df).search(vectors_df, 5))
    assert set(by_query) == {1, 2, 3}
    assert [row[2:] for row in by_query[1]] == [(2, pytest.approx(0.5**0.5)), (3, -1.0)]


def test_empty_index_returns_no_results(spark):
    index = build_index(corpus.table(spark, [], VECTORS_SCHEMA))
    assert (
        index.search(corpus.table(spark, [(1, [1.0])], VECTORS_SCHEMA), 5).count() == 0
    )


@pytest.mark.parametrize("count", [1, 2, 9, 333])
def test_queue_yields_each_leaf_once_starting_with_those_containing_the_query(count):
    rng = np.random.default_rng(count)
    points = rng.normal(size=(count, 8)).astype(np.float32)
    leaves = list(Forest.grow(points, 3, 4, rng).leaves_near(points[0]))
    assert sorted(np.concatenate(leaves)) == sorted([*range(count)] * 3)
    assert max(map(len, leaves)) <= 4 and all(0 in leaf for leaf in leaves[:3])


def test_queue_orders_leaves_by_sum_of_squared_margins_crossed():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(64, 8)).astype(np.float32)
    forest = Forest.grow(points, 3, 4, rng)

    def path_cost(tree, node):
        if node == 1:
            return 0.0
        parent = node // 2
        margin = float(
            forest.normals[tree, parent].dot(points[0]) - forest.offsets[tree, parent]
        )
        return path_cost(tree, parent) + margin**2 * (node % 2 != (margin > 0))

    leaves = sorted(product(range(3), range(16, 32)), key=lambda leaf: path_cost(*leaf))
    expected = [forest.members[tree].reshape(16, 4)[node - 16] for tree, node in leaves]
    assert np.array_equal(list(forest.leaves_near(points[0])), expected)


@pytest.mark.parametrize("leaves, trees_entered", [(2, 2), (40, 3)])
def test_point_is_projected_once_per_visited_tree(monkeypatch, leaves, trees_entered):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(64, 8)).astype(np.float32)
    forest = Forest.grow(points, 3, 4, rng)
    monkeypatch.setattr(np, "vecdot", Mock(wraps=np.vecdot))
    assert len(list(islice(forest.leaves_near(points[0]), leaves))) == leaves
    assert np.vecdot.call_count == trees_entered


def test_search_exceeds_leaf_budget_until_enough_neighbours_are_found(spark):
    points = np.random.default_rng(4).normal(size=(40, 2))
    vectors_df = corpus.table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = build_index(
        vectors_df, IndexSettings(trees=2, leaf_size=2, trial_neighbours=1)
    )
    assert [
        index.search(vectors_df.filter("vec_id = 0"), k).count() for k in (30, 50)
    ] == [30, 39]


def build_single_leaf_shard(points, folder):
    count, dimension = points.shape
    shard_keys = {"dimension": [dimension] * count, "part": [0] * count}
    table = pa.table({"vec_id": range(count), "vector": points.tolist(), **shard_keys})
    neighbours._build_shard(
        table, folder.as_uri(), IndexSettings(trees=1, leaf_size=count)
    )
    return neighbours._Shard(
        array_files.read(f"{folder.as_uri()}/{dimension}/0.arrow"), dimension
    )


def test_only_top_candidates_are_scored_in_double_precision(tmp_path, monkeypatch):
    points = np.random.default_rng(5).normal(size=(3_000, 64))
    shard = build_single_leaf_shard(points, tmp_path)
    monkeypatch.setattr(np, "einsum", Mock(wraps=np.einsum))
    ids, _ = shard.nearest(0, points[0], 5)
    scored_batches = [call.args[1] for call in np.einsum.call_args_list]
    assert (
        5
        <= sum(
            len(vectors) for vectors in scored_batches if vectors.dtype == np.float64
        )
        < 30
    )
    assert ids.tolist() == brute_force_neighbours(dict(enumerate(points)), 0)[1]


@pytest.mark.parametrize("spread", [1e-2, 1e-3, 1e-5])
def test_cosines_too_close_for_single_precision_are_ranked_exactly(tmp_path, spread):
    rng = np.random.default_rng(6)
    points = rng.normal(size=64) + spread * rng.normal(size=(3_000, 64))
    ids, _ = build_single_leaf_shard(points, tmp_path).nearest(0, points[0], 5)
    assert ids.tolist() == brute_force_neighbours(dict(enumerate(points)), 0)[1]
