"""Tests for deduplicating producer retries, with and without hot keys.

The keys and malformed payloads are synthetic test data.
"""

from collections import Counter
from unittest.mock import Mock

import pytest

from saltsieve.operators import message_log
from tests.datasets import to_multiset
from tests.test_physical_plans import steps
from tests.traffic import Feed, timestamp_at


def make_sent_message(
    offset,
    key,
    payload,
    *,
    partition=0,
    sent_at=timestamp_at(0),
    arrival=1,
    topic="page.view",
):
    return (offset, partition, topic, key, payload, sent_at, 0, timestamp_at(arrival))


@pytest.fixture
def log_of(spark, tmp_path):
    return (
        lambda rows: Feed(tmp_path / "log")
        .add(rows[::2])
        .add(rows[1::2])
        .table.read(spark)
    )


@pytest.mark.parametrize("hot_rows, listed", [(1_000, 100), (5, 100), (1, 100), (1, 2)])
def test_deduplicates_edge_cases_regardless_of_hot_key_settings(
    log_of, monkeypatch, hot_rows, listed
):
    monkeypatch.setattr(message_log, "_MAX_HOT_SENDS", listed)
    retry_groups = [
        [
            make_sent_message(9, b"k", b"{"),
            make_sent_message(1, b"k", b"{", partition=1),
            make_sent_message(2, b"k", b"{", arrival=2),
        ],
        [
            make_sent_message(offset, None, None, sent_at=None)
            for offset in (None, 3, 4)
        ],
        [
            make_sent_message(5, None, b"k", topic=None),
            make_sent_message(5, None, b"k"),
        ],
        [make_sent_message(5, b"k", None)],
        [make_sent_message(6, b"k", b"")],
        [make_sent_message(7, None, None)],
    ]
    messages_df = log_of(
        [row for group in retry_groups for row in group for _ in range(2)]
    )
    deduplicated_df = message_log.drop_retries(messages_df, hot_rows=hot_rows)
    assert to_multiset(deduplicated_df) == Counter(
        (*group[0], len(group)) for group in retry_groups
    )


def test_log_without_hot_keys_is_shuffled_and_sorted_once(log_of, capsys):
    message_log.drop_retries(
        log_of([make_sent_message(n, b"k", b"{}") for n in range(9)])
    ).explain("formatted")
    operator_counts = Counter(steps(capsys.readouterr().out))
    assert (
        operator_counts["Scan"],
        operator_counts["Exchange"],
        operator_counts["Sort"],
    ) == (1, 1, 1)


def test_hot_key_is_not_shuffled_to_single_task(log_of, monkeypatch):
    distinct_spy = Mock(wraps=message_log._distinct_by_send)
    monkeypatch.setattr(message_log, "_distinct_by_send", distinct_spy)
    hot_key_rows = [
        make_sent_message(n, None, None)
        for n in range(4 * message_log.HOT_KEY_MIN_ROWS)
    ]
    message_log.drop_retries(
        log_of([*hot_key_rows, make_sent_message(-1, b"k", b"{}")])
    )
    assert to_multiset(*distinct_spy.call_args.args) == Counter(
        [make_sent_message(-1, b"k", b"{}")]
    )
