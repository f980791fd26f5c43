"""Test the similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from saltsieve.llm import queries
from saltsieve.llm.components import connected_components
from saltsieve.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from saltsieve.llm.shingle_sets import shingle_sets
from saltsieve.llm.voronoi_join import VoronoiJoin
from tests.datasets import computed_ahead
from tests.llm import corpus


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts, width, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = corpus.split_words(text, lower=True)
        starts = range(max(len(words) - width + 1, 1)) if words else []
        shingles[doc_id] = {
            hash(tuple(words[start : start + width])) for start in starts
        }
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingles.items(), 2)
        if 100 * min(len(set_a), len(set_b))
        >= threshold_pct * max(len(set_a), len(set_b), 1)
        and 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b)
    ]
    components = find_connected_components(shingles, edges)
    degrees = Counter(n for edge in edges for n in edge)
    return sorted(
        (n, len(doc_shingles), components[n], degrees[n])
        for n, doc_shingles in shingles.items()
    )


def generate_near_duplicates(seed, num_texts, words=80):
    """Generate texts by changing one word of a recent text, so that differences accumulate."""
    rng = random.Random(seed)
    texts = [corpus.generate_text(seed, words).split()]
    while len(texts) < num_texts:
        edited = list(rng.choice(texts[-25:]))
        edited[rng.randrange(words)] = corpus.make_word(rng.randrange(10**6))
        texts.append(edited)
    return [" ".join(text) for text in texts]


@pytest.fixture(scope="module")
def texts():
    boilerplate = corpus.generate_text(7, 40)
    unique_words = [f"w{n}" for n in range(23)]
    doc_texts = [
        *generate_near_duplicates(1, 260),
        *generate_near_duplicates(2, 30, words=300),
        *(boilerplate + corpus.generate_text(n, n % 30) for n in range(100, 160)),
        *[corpus.generate_text(3, 50)] * 40,
        *(corpus.generate_text(4, 30_000) + suffix for suffix in ("", "more")),
        *corpus.EDGE_CASE_TEXTS * 2,
        "two words",
        # 20, 17 and 16 four-word shingles: Jaccard similarity at the threshold and just below it.
        *(
            " ".join(unique_words[start:stop])
            for start, stop in ((0, 23), (0, 20), (4, 23))
        ),
    ]
    doc_ids = random.Random(0).sample(range(-(2**61), 2**61), len(doc_texts))
    return dict(zip(doc_ids, doc_texts))


@pytest.fixture(scope="module")
def joined(request, spark, texts):
    docs_df = corpus.documents(spark, texts.items())

    def compute_clusters(case):
        words, threshold_pct, leaf_sets = case
        result_df = find_near_duplicates(
            docs_df, words=words, percent=threshold_pct, leaf_sets=leaf_sets
        )
        return sorted(result_df.collect())

    with computed_ahead(request, "case", compute_clusters) as futures:
        yield futures


@pytest.mark.parametrize(
    "case", [(4, 85, 16), (1, 97, 6), (2, 50, 999), (3, 100, 16)], ids=str
)
def test_components_and_edge_counts_match_brute_force(texts, joined, case):
    assert joined[case].result() == brute_force_clusters(texts, *case[:2])


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(
    spark, texts
):
    duplicate_id = min(texts)
    edge_case_rows = [
        (duplicate_id, texts[duplicate_id]),
        (duplicate_id, None),
        (None, "no id"),
        (None, "no id"),
    ]
    docs_df = corpus.documents(spark, [*texts.items(), *edge_case_rows])
    deduped_df = drop_near_duplicates(docs_df, leaf_sets=16)
    representatives = {
        (row[2], texts[row[2]]) for row in brute_force_clusters(texts, 5, 80)
    }
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [*representatives, *edge_case_rows[2:]]
    )


def test_hot_shingles_do_not_affect_edge_counts(spark):
    texts = dict(enumerate(generate_near_duplicates(5, 120)))
    shingles = shingle_sets(
        corpus.documents(spark, texts.items()), 4, reported_one_in=2
    )
    degrees_df = VoronoiJoin(85).links(shingles.shared).groupBy("a").agg(F.sum("links"))
    assert dict(degrees_df.collect()) == {
        row[0]: row[3] for row in brute_force_clusters(texts, 4, 85) if row[3]
    }


def test_over_a_thousand_shards_require_no_extra_shuffle(spark, monkeypatch):
    docs_df = corpus.documents(spark, generate_near_duplicates(6, 40))
    few_shards_df = shingle_sets(docs_df, 4).shared
    monkeypatch.setattr("saltsieve.llm.shingle_sets._SHINGLES_PER_SHARD", 2)
    many_shards_df = shingle_sets(docs_df, 4).shared
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (few_shards_df, many_shards_df)
    ]
    assert [plan.count("FlatMapGroupsInArrow") for plan in plans] == [2, 2]
    assert sorted(many_shards_df.collect()) == sorted(few_shards_df.collect())


def test_query_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in corpus.read_sample_rows("documents")}
    result_df = queries.near_duplicate_components(spark, corpus.get_sample_dir())
    assert sorted(map(tuple, result_df.collect())) == brute_force_clusters(texts, 4, 85)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(corpus.documents(spark, [])).count() == 0


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(900, n) for n in range(500, 600)]
        + [(-1, -1)]
    )
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    nodes = {node for edge in edges[:-1] for node in edge}
    assert dict(result_df.collect()) == find_connected_components(nodes, edges[:-1])
