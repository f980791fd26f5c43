"""Tests that salting to distribute hot keys leaves window totals unchanged."""

import pytest
from saltsieve.operators import windows
from saltsieve.plans.counting_sql import ARCHIVE_WINDOW_TOTALS
from saltsieve.sources.tables import read_table
from tests.datasets import to_multiset, to_tuples


@pytest.mark.parametrize("salts", [1, 3, 500])
def test_totals_are_independent_of_salt_count(hostile_data, salts):
    views_df = read_table(hostile_data.spark, hostile_data.folder, "page_views")
    totals_df = windows.compute_window_totals(views_df, salts=salts)
    assert to_multiset(totals_df.drop("user_count")) == to_multiset(
        hostile_data.table(ARCHIVE_WINDOW_TOTALS)
    )
    assert totals_df.filter("user_count != size(user_ids)").isEmpty()
