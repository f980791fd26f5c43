"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest

from saltsieve.plans.catalog import QUERIES
from saltsieve.storage import scratch


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(sample_data, plan_of):
    return lambda name: plan_of(QUERIES[name](sample_data.spark, sample_data.folder))


def steps(plan: str) -> list[str]:
    """Return operator names from the scans upward, skipping projections as they keep every row."""
    return re.findall(r"^\(\d+\) (?!Project)(\w+)", plan, re.MULTILINE)


def test_unused_partials_filter_is_pushed_down(query_plan):
    assert re.search(
        r"PushedFilters: .*Not\(EqualTo\(salted_key", query_plan("merge_partials")
    )


@pytest.mark.parametrize(
    "limit, join", [(1 << 20, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, plan_of, monkeypatch, limit, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", limit)
    with scratch.temporary_lookup(session.range(10)) as lookup_df:
        assert join in steps(plan_of(session.range(1_000).join(lookup_df, "id")))
