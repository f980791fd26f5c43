"""Test source mixing against a reference budget allocation and sort-based sampling."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from saltsieve.llm import mixing, queries
from tests.llm import corpus


def allocate_budget(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_valid_mixing_plan(rows, texts):
    rows_by_source = defaultdict(list)
    for row in rows:
        assert (
            row.size == len(corpus.split_words(texts[row.doc_id]))
            and 0 <= row.copies <= 2
        )
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = allocate_budget(
        sizes, dict(zip(sorted_sources, cycle([3, 1, 2]))), 1.5, 2
    )
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == [
            pytest.approx(targets[source])
        ] * len(source_rows)
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 9 + ["a", "B", "", "ｕ", "😀", None]
    records = [
        (n, corpus.generate_text(n, rng.randrange(30)), rng.choice(sources))
        for n in range(900)
    ]
    records += [(900 + n, text, "odd") for n, text in enumerate(corpus.EDGE_CASE_TEXTS)]
    return [
        *records,
        (None, corpus.generate_text(0, 5_000), "long"),
        (999, None, "wordless"),
    ]


def test_plan_meets_source_targets_and_mix_matches_plan(spark, rows):
    docs_df = corpus.table(spark, rows, corpus.DOCUMENTS_SCHEMA)
    plan = mixing.plan_mix(docs_df, **queries.MIX_CONFIG).collect()
    assert len(plan) == len(rows)
    assert_valid_mixing_plan(plan, {doc_id: text for doc_id, text, _ in rows})
    mixed_df = mixing.mix_sources(docs_df.repartition(5), **queries.MIX_CONFIG)
    assert mixed_df.columns == docs_df.columns
    expected_copies = Counter({row.doc_id: row.copies for row in plan})
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_smaller_mix_is_subset_of_larger_and_duplicates_are_sampled_together(
    spark, rows
):
    docs_df = corpus.table(spark, rows * 2, corpus.DOCUMENTS_SCHEMA)
    small_mix, large_mix = (
        Counter(
            mixing.mix_sources(
                docs_df, {"hot": 2, None: 1}, budget=b, max_epochs=3
            ).collect()
        )
        for b in (0.1, 0.4)
    )
    assert small_mix and small_mix < large_mix
    assert {row.source for row in large_mix} == {"hot", None}
    assert all(copies % 2 == 0 for copies in large_mix.values())


def test_thresholds_match_sort_based_sampling_for_skewed_hashes(spark):
    rng = random.Random(1)
    hashes = sorted({rng.getrandbits(rng.choice([8, 20, 45, 60])) for _ in range(400)})
    sizes = [rng.randrange(1, 50) for _ in hashes]
    docs_df = spark.createDataFrame(
        [("s", *pair) for pair in zip(hashes, sizes)],
        "source string, draw bigint, size bigint",
    )
    budgets = [0.0, 0.1, 777.3, 4_000.3, 8_000.3, 1e9]
    budgets_df = spark.createDataFrame(
        [("s", b) for b in budgets], "source string, budget double"
    )
    thresholds = sorted(mixing.find_hash_thresholds(docs_df, budgets_df).collect())
    assert [row.budget for row in thresholds] == budgets
    for _, budget, threshold in thresholds:
        nearest_total = min(
            [0, *accumulate(sizes)], key=lambda total: abs(total - budget)
        )
        assert (
            sum(size for doc_hash, size in zip(hashes, sizes) if doc_hash <= threshold)
            == nearest_total
        )


def test_empty_input_returns_empty_mix(spark):
    assert (
        mixing.mix_sources(corpus.documents(spark, []), **queries.MIX_CONFIG).count()
        == 0
    )


def test_query_meets_source_targets(spark):
    texts = {row["doc_id"]: row["text"] for row in corpus.read_sample_rows("documents")}
    rows = queries.source_mix(spark, corpus.get_sample_dir()).collect()
    assert len(rows) == len(texts) and all(
        row.taken == row.size * row.copies for row in rows
    )
    assert_valid_mixing_plan(rows, texts)
