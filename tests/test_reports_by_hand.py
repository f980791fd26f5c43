"""Tests for batch report thresholds and tie-breaking, using hand-computed expected rows.

The malformed payloads are synthetic test data.
"""

from collections import Counter

import pytest

from saltsieve.plans.catalog import QUERIES
from tests.datasets import to_multiset
from tests.traffic import BASE_TIME_MS, timestamp_at, make_message, view, write_tables


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        write_tables(tmp_path, tables)
        return to_multiset(QUERIES[name](spark, str(tmp_path)))

    return run_report


def make_views(*groups):
    """Build page views with sequential IDs from (count, seconds, platform, user) tuples."""
    rows = (row for count, *row in groups for _ in range(count))
    return [view(view_id, *row) for view_id, row in enumerate(rows)]


def test_hot_user_requires_twenty_views_and_share_above_five_percent(report):
    regular_users = [
        (19, 0, platform, str(n)) for platform in ("at", "above") for n in range(20)
    ]
    boundary_users = [(20, 0, "at", "u"), (21, 0, "above", "u"), (19, 0, "few", "u")]
    null_users = [(10, 0, None, None), (10, 0, "null", None)]
    assert report(
        "hot_users", page_views=make_views(*regular_users, *boundary_users, *null_users)
    ) == Counter([("above", "u", 21, round(21 / 401, 9)), ("null", None, 20, 1.0)])


def test_salt_count_doubles_until_largest_bucket_is_within_limit(report):
    # With 40 views, the limit is 2 per salt. The hashes of "a", "c" and "b" end in hex 9, 0 and e.
    mixed_parity_hashes = [(2, 0, "two", "a"), (1, 0, "two", "c")]
    even_hashes = [(2, 0, "four", "b"), (2, 0, "four", "c")]
    rows = make_views(
        (2, 0, "one", "a"), *mixed_parity_hashes, *even_hashes, (31, 0, "never", "a")
    )
    assert report("salt_count_search", page_views=rows) == Counter(
        [
            ("one", 1, 2, True),
            ("two", 2, 2, True),
            ("four", 4, 2, True),
            ("never", 1024, 31, False),
        ]
    )


def test_adaptive_salt_count_is_not_rounded_up_on_exact_division(report):
    rows = make_views(
        (2, 0, "a", "1"),
        (3, 0, "b", None),
        (35, 3_599.9, "c", "1"),
        (1, 3_600, "c", "1"),
    )
    first_hour = [("a", 1, 2, 1), ("b", 2, 3, 1), ("c", 18, 35, 1)]
    assert report("adaptive_salt_totals", page_views=rows) == Counter(
        [
            *((BASE_TIME_MS, *row) for row in first_hour),
            (BASE_TIME_MS + 3_600_000, "c", 20, 1, 1),
        ]
    )


def test_peak_window_tie_is_broken_by_earliest_start(report):
    rows = make_views(
        (1, 9.9, "a", "1"), (3, 10, "a", None), (3, 25, "a", "1"), (1, 0, None, "1")
    )
    assert report("platform_skew_report", page_views=rows) == Counter(
        [
            ("a", 7, 2, 0.875, 3, BASE_TIME_MS + 10_000),
            ("null", 1, 1, 0.125, 1, BASE_TIME_MS),
        ]
    )


def test_highest_commit_id_breaks_tie_even_if_offset_rewinds(report):
    commits = [
        (1, "g", "page.view", 0, 9, timestamp_at(0)),
        (2, "g", "page.view", 0, 5, timestamp_at(0)),
    ]
    commits += [
        (3, "g", "page.view", 0, 0, timestamp_at(-1)),
        (4, "g", "Page.View", 0, 0, timestamp_at(0)),
    ]
    messages = [make_message(offset, offset, None) for offset in (4, 5, 8, 8)]
    assert report(
        "reader_backlog", reader_commits=commits, view_messages=messages
    ) == Counter(
        [
            ("g", "page.view", 0, 5, 2, timestamp_at(5)),
            ("g", "Page.View", 0, 0, 0, None),
        ]
    )


def test_partition_is_idle_after_exactly_one_second_without_messages(report):
    def make_row(partition, sent_secs, arrival_secs):
        return (
            int(arrival_secs * 10),
            partition,
            "page.view",
            None,
            None,
            timestamp_at(sent_secs),
            0,
            timestamp_at(arrival_secs),
        )

    messages = [
        make_row(0, 8, 10),
        make_row(1, 1, 9),
        make_row(1, 2, 19.5),
        make_row(0, 19, 20),
        make_row(0, 3, 29.5),
    ]
    expected = [(10_000, 1, 8_000), (20_000, 2, 8_000), (30_000, 1, 19_000)]
    assert report("watermark_with_idle_partitions", view_messages=messages) == Counter(
        (BASE_TIME_MS + tick, active_count, BASE_TIME_MS + watermark)
        for tick, active_count, watermark in expected
    )


def test_gap_on_bucket_boundary_falls_in_upper_bucket(report):
    rows = make_views(
        (2, 0, None, "u"),
        (1, 1, None, "u"),
        (1, 10.999, None, "u"),
        (1, 5, "null", "u"),
    )
    rows += [view(9, 86_410.999, None, "u")]
    assert report("repeat_gap_histogram", page_views=rows) == Counter(
        [(0, 1, 0.25), (1, 2, 0.75), (86_400, 1, 1.0)]
    )


def test_watermark_delay_must_exceed_lateness_and_on_time_platforms_are_reported(
    report,
):
    rows = [
        view(1, 20, "punctual", "u"),
        (2, "late", "u", timestamp_at(9), timestamp_at(21)),
    ]
    late_counts = {0: 1, 1: 1, 10: 1, 60: 0, 600: 0, 3_600: 0}
    assert report("watermark_allowance_report", page_views=rows) == Counter(
        row
        for delay_secs, late_count in late_counts.items()
        for row in (("late", 1, delay_secs, late_count), ("punctual", 1, delay_secs, 0))
    )
