"""Tests for the invariants and error bounds of approximate or nondeterministic queries."""

import json
import math
import time
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from saltsieve.plans.catalog import QUERIES
from saltsieve.plans.counting_sql import CLOSED_WINDOW_TOTALS
from saltsieve.plans.dedup_sql import FIRST_VIEW_PER_USER
from saltsieve.plans.shared_sql import (
    COALESCED_PLATFORM,
    USER_COUNT,
    floor_to,
    filter_to_closed_windows,
    period_start,
    select_valid_views,
)
from saltsieve.plans.stream_dedup_sql import FIRST_MESSAGE_PER_USER_BY_RUN
from tests.datasets import computed_ahead, to_tuples

HOUR = period_start("arrived_at", 3_600_000)
DAY = period_start("arrived_at", 86_400_000)
FIRST_MESSAGES_SQL = f"SELECT * EXCLUDE run_no FROM ({FIRST_MESSAGE_PER_USER_BY_RUN})"

PROPERTY_CHECKS = {}


def law(check):
    """Register ``check(rows, data)`` as the property check for the query of the same name."""
    PROPERTY_CHECKS[check.__name__] = check
    return check


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def sort_distinct_users(users):
    return tuple(
        sorted(set(users), key=lambda user: (user is not None, (user or "").encode()))
    )


def assert_evenly_salted(views_per_salt: Counter):
    total = views_per_salt.total()
    assert set(views_per_salt) <= set(range(20))
    for salt in range(20):
        assert abs(views_per_salt[salt] - total / 20) <= 2 * math.sqrt(total) + 5


def assert_nearly_complete(rows, exact_rows, max_loss_rate):
    assert len(set(rows)) == len(rows)
    assert set(rows) <= set(exact_rows)
    assert len(exact_rows) - len(rows) <= max_loss_rate * len(exact_rows) + 5


def assert_estimates_within_tolerance(rows, exact_rows):
    estimates, counts = (
        {row[:-1]: row[-1] for row in table} for table in (rows, exact_rows)
    )
    assert len(rows) == len(exact_rows) and estimates.keys() == counts.keys()
    for key, count in counts.items():
        assert estimates[key] >= 1
        assert abs(estimates[key] - count) <= max(0.05 * count, 2)


@law
def window_partials_job(rows, data):
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    view_counts = defaultdict(Counter)
    user_ids = defaultdict(list)
    for start, end, key, platform, view_count, users in rows:
        assert platform == key.partition("@")[0]
        assert users == sort_distinct_users(users) and len(users) <= view_count
        unsalted_key, _, salt = key.rpartition("@")
        view_counts[start, end, unsalted_key][int(salt)] = view_count
        user_ids[start, end, unsalted_key] += users
    merged = {
        (*key, counts.total(), sort_distinct_users(user_ids[key]))
        for key, counts in view_counts.items()
    }
    assert merged == set(data.rows(CLOSED_WINDOW_TOTALS))
    for counts in view_counts.values():
        assert_evenly_salted(counts)


@law
def approx_window_users(rows, data):
    select_clause = "SELECT window_start, platform, view_count, len(user_ids)"
    assert_estimates_within_tolerance(
        rows, data.rows(f"{select_clause} FROM ({CLOSED_WINDOW_TOTALS})")
    )


@law
def approx_user_rollup(rows, data):
    exact_sql = " UNION ALL ".join(
        f"SELECT '{grain}', {start}, {COALESCED_PLATFORM}, count(*), {USER_COUNT} "
        "FROM page_views GROUP BY ALL"
        for grain, start in {"hour": HOUR, "day": DAY, "all": 0}.items()
    )
    assert_estimates_within_tolerance(rows, data.rows(exact_sql))


@law
def wall_clock_window_job(rows, data):
    totals_sql = f"SELECT {COALESCED_PLATFORM}, count(*), {USER_COUNT} FROM page_views GROUP BY ALL"
    assert Counter(row[:3] for row in rows) == Counter(data.rows(totals_sql))
    assert all(
        1 <= window_count <= view_count for _, view_count, _, window_count in rows
    )


@law
def publish_views_job(rows, data):
    decoded = []
    for view_id, topic, key, payload, partition in rows:
        fields = json.loads(payload)
        assert (topic, key, list(fields)) == (
            "page.view",
            fields["userId"],
            ["platform", "userId"],
        )
        assert 0 <= partition < 12
        decoded.append((view_id, *fields.values()))
    archived = data.rows("SELECT view_id, platform, user_id FROM page_views")
    assert Counter(decoded) == Counter(archived)
    key_partitions = {
        (key, partition) for _, _, key, _, partition in rows if key is not None
    }
    assert len(key_partitions) == len(dict(key_partitions))
    assert len(key_partitions) < 200 or len(set(dict(key_partitions).values())) == 12


@law
def folder_rehearsal_jobs(rows, data):
    totals_sql = f"SELECT platform, sum(view_count)::BIGINT FROM ({CLOSED_WINDOW_TOTALS}) GROUP BY ALL"
    assert {platform: count for platform, count, _ in rows if count} == dict(
        data.rows(totals_sql)
    )
    user_count = len(data.rows(FIRST_MESSAGES_SQL))
    assert 0 <= user_count - sum(row[2] for row in rows) <= 0.01 * user_count + 5


@law
def wall_clock_topic_job(rows, data):
    totals_sql = f"SELECT {COALESCED_PLATFORM}, count(*), {USER_COUNT} FROM {select_valid_views('view_messages')}"
    exact_rows = data.rows(f"{totals_sql} GROUP BY ALL")
    expected = [
        (output, *row) for output in ("partials", "totals") for row in exact_rows
    ]
    assert Counter(row[:4] for row in rows) == Counter(expected)
    for output, *_, emitted_count, window_count, last_end_ms in rows:
        assert (
            window_count
            <= emitted_count
            <= window_count * (20 if output == "partials" else 1)
        )
        assert (
            last_end_ms % 10_000 == 0 and 0 <= time.time() - last_end_ms / 1_000 < 3_600
        )


@law
def rescale_dedup_job(rows, data):
    dedup_sql = f"""
        SELECT if(arrived_at < TIMESTAMPTZ '2025-03-08 23:30:00+00', 1, 2) AS run_no,
            user_id, platform, partition_id, msg_offset
        FROM {select_valid_views("dedup_messages")}
        QUALIFY row_number() OVER (
            PARTITION BY %s ORDER BY arrived_at, partition_id, msg_offset
        ) = 1
    """
    exact_rows, per_run_rows = (
        set(data.rows(dedup_sql % key)) for key in ("user_id", "user_id, run_no")
    )
    rows_by_mode = group_by_key((row[0], row[1:]) for row in rows)
    assert Counter(rows_by_mode["exact"]) == Counter(exact_rows)
    assert len({row[1] for row in rows_by_mode["filter"]}) == len(
        rows_by_mode["filter"]
    )
    assert set(rows_by_mode["filter"]) <= per_run_rows
    assert len(exact_rows - set(rows_by_mode["filter"])) <= 0.02 * len(exact_rows) + 5


@law
def user_filter_dedup_job(rows, data):
    assert_nearly_complete(rows, data.rows(FIRST_MESSAGES_SQL), 0.01)


@law
def filter_fill_watch_job(rows, data):
    minute_expr = period_start("arrived_at", 60_000)
    views = data.rows(
        f"SELECT {minute_expr}, user_id FROM {select_valid_views('dedup_messages')} ORDER BY 1"
    )
    tight_capacity = max(10, math.ceil(len({user for _, user in views}) / 4))
    metrics_by_sizing = group_by_key((row[0], row[1:]) for row in sorted(rows))
    for sizing in ("default", "tight"):
        assert [row[0] for row in metrics_by_sizing[sizing]] == list(
            group_by_key(views)
        )
        input_users, prev_emitted_count = [], 0
        for metrics, users in zip(
            metrics_by_sizing[sizing], group_by_key(views).values()
        ):
            _, capacity, view_count, emitted_count, fill_ratio, is_over_capacity = (
                metrics
            )
            input_users += users
            distinct_count = len(set(input_users))
            assert (
                capacity == tight_capacity
                if sizing == "tight"
                else capacity >= 1_000_000
            )
            assert (
                max(prev_emitted_count, 0.99 * min(distinct_count, capacity) - 5)
                <= emitted_count
                <= distinct_count
            )
            assert (view_count, fill_ratio) == (
                len(input_users),
                round(emitted_count / capacity, 9),
            )
            assert is_over_capacity == (emitted_count > capacity) and (
                is_over_capacity or distinct_count < 2 * capacity
            )
            prev_emitted_count = emitted_count


@law
def growing_filter_dedup(rows, data):
    exact_rows = data.rows(
        f"SELECT user_id, view_id, platform FROM ({FIRST_VIEW_PER_USER})"
    )
    assert_nearly_complete(rows, exact_rows, 0.01)


@law
def rotating_filter_dedup(rows, data):
    exact_rows = data.rows(
        f"SELECT {HOUR}, platform, user_id, first(view_id ORDER BY arrived_at, view_id) "
        "FROM page_views GROUP BY ALL"
    )
    for hour in {row[0] for row in rows + exact_rows}:
        actual, expected = (
            [row for row in table if row[0] == hour] for table in (rows, exact_rows)
        )
        assert_nearly_complete(actual, expected, 0.01)


@law
def filter_then_count_job(rows, data):
    first_views_sql = filter_to_closed_windows(
        f"({FIRST_VIEW_PER_USER})", clock="page_views"
    )
    exact_counts = Counter(
        data.rows(f"SELECT window_start, platform FROM {first_views_sql}")
    )
    actual_counts = Counter(
        {(start, platform): user_count for start, platform, user_count in rows}
    )
    assert len(actual_counts) == len(rows) and actual_counts <= exact_counts
    assert (
        exact_counts.total() - actual_counts.total() <= 0.01 * exact_counts.total() + 5
    )


@law
def seen_filter_probe(rows, data):
    counts = data.rows("SELECT user_id, count(*) FROM page_views GROUP BY ALL")
    assert Counter(row[:2] for row in rows) == Counter(counts)
    seen_users = {user for (user,) in data.rows("SELECT user_id FROM seen_views")}
    probes_by_membership = group_by_key(
        (user in seen_users, maybe_seen) for user, _, maybe_seen in rows
    )
    assert all(probes_by_membership[True])
    assert (
        sum(probes_by_membership[False]) <= 0.02 * len(probes_by_membership[False]) + 5
    )


@law
def filter_saturation_report(rows, data):
    distinct_count = len(data.rows("SELECT DISTINCT user_id FROM page_views"))
    capacities = {
        "default": 10,
        "quarter": math.ceil(distinct_count / 4),
        "full": distinct_count,
    }
    assert sorted(row[:2] for row in rows) == sorted(capacities.items())
    for sizing, capacity, num_bits, user_count, emitted_count, false_positives in rows:
        optimal_bits = int(capacity * -math.log(0.01) / math.log(2) ** 2)
        assert num_bits == max(1, math.ceil(optimal_bits / 64)) * 64
        assert (
            user_count == distinct_count == emitted_count + false_positives
            and emitted_count <= num_bits
        )
        expected_false_positives = sum(
            (1 - math.exp(-7 * n / num_bits)) ** 7 for n in range(distinct_count)
        )
        assert (
            abs(false_positives - expected_false_positives)
            <= 0.03 * distinct_count + 15
        )
        assert sizing != "full" or false_positives <= 0.01 * distinct_count + 5


@law
def salt_platform_keys(rows, data):
    views = [
        (view_id, user, key.removesuffix(f"@{salt}"))
        for view_id, user, salt, key in rows
    ]
    expected = data.rows(
        f"SELECT view_id, user_id, {COALESCED_PLATFORM} FROM page_views"
    )
    assert Counter(views) == Counter(expected)
    for col_index in (1, 2):
        for salts in group_by_key(
            (view[col_index], row[2]) for view, row in zip(views, rows)
        ).values():
            assert_evenly_salted(Counter(salts))


@law
def approx_heavy_keys(rows, data):
    keys = data.rows("SELECT msg_key FROM view_messages WHERE msg_key IS NOT NULL")
    counts = Counter(key for (key,) in keys)
    estimates = dict(rows)
    assert len(estimates) == len(rows)
    assert {
        key for key, count in counts.items() if count >= 0.005 * len(keys)
    } <= estimates.keys()
    for key, estimate in rows:
        assert counts[key] >= 0.004 * len(keys)
        assert abs(estimate - counts[key]) <= math.ceil(0.001 * len(keys))


@law
def balanced_archive_write(rows, data):
    groups = data.rows(
        "SELECT arrived_at::DATE, platform, count(*) FROM page_views GROUP BY ALL"
    )
    assert Counter(row[:3] for row in rows) == Counter(groups)
    max_rows_per_file = math.ceil(sum(group[2] for group in groups) / 100)
    for _, _, view_count, file_count, largest_file_rows in rows:
        assert (
            file_count == math.ceil(view_count / max_rows_per_file)
            and largest_file_rows <= max_rows_per_file
        )


@law
def regroup_partials_by_window(rows, data):
    partials_sql = "SELECT partial_id, window_end, salted_key, view_count, user_ids FROM view_partials"
    expected = [
        (
            partial_id,
            end,
            key and key.partition("@")[0],
            view_count,
            users and sort_distinct_users(users),
        )
        for partial_id, end, key, view_count, users in data.rows(partials_sql)
    ]
    assert Counter(row[:5] for row in rows) == Counter(expected)
    window_groups = {(row[1], row[5]) for row in rows}
    group_ids = set(dict(window_groups).values())
    assert len(window_groups) == len(dict(window_groups)) and group_ids <= set(
        range(10)
    )
    assert len(window_groups) < 150 or len(group_ids) == 10


@law
def arrival_delay_quantiles(rows, data):
    delay_expr = floor_to("epoch_us(arrived_at) - epoch_us(viewed_at)", 1_000)
    delays = group_by_key(
        data.rows(
            f"SELECT {COALESCED_PLATFORM}, {delay_expr} // 1000 FROM page_views "
            "WHERE viewed_at IS NOT NULL ORDER BY 2"
        )
    )
    assert Counter(row[:2] for row in rows) == Counter(
        (key, len(ms)) for key, ms in delays.items()
    )
    for platform, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(delays[platform], estimate) + 1
            max_rank = bisect_right(delays[platform], estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@pytest.fixture(scope="module", params=["sample_data", "hostile_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, data):
    def run_query(name):
        return to_tuples(QUERIES[name](data.spark, data.folder))

    with computed_ahead(request, "name", run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", PROPERTY_CHECKS)
def test_query_satisfies_invariants(data, results, name):
    PROPERTY_CHECKS[name](results[name].result(), data)
