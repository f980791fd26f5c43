"""Tests for the key, salt, time period and line formatting functions."""

import hashlib
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array, lit, struct

from saltsieve.functions import keys, lines, periods
from tests.traffic import EPOCH


def evaluate(spark, column, schema, rows):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_salted_key_prefix_splits_on_first_separator(spark):
    key = keys.salted_key("platform", lit(7))
    platforms = [("web",), (None,), ("",), ("a@b",)]
    assert evaluate(
        spark, array(key, keys.salted_key_prefix(key)), "platform string", platforms
    ) == [
        ["web@7", "web"],
        ["null@7", "null"],
        ["@7", ""],
        ["a@b@7", "a"],
    ]


def test_has_valid_salt_accepts_only_canonical_integers_in_range(spark):
    valid = ["a@0", "@19", "a@b@3"]
    invalid = [None, "3", "a@20", "a@01", "a@1\n", "a@٣", "a@" + "9" * 30]
    actual = evaluate(
        spark, keys.has_valid_salt("key"), "key string", list(zip(valid + invalid))
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_portable_hash_matches_md5_prefix(spark):
    texts = ["7", "é🦉", "", None]
    expected = [
        int(hashlib.md5((text or "").encode()).hexdigest()[:8], 16) for text in texts
    ]
    assert (
        evaluate(spark, keys.portable_hash("text"), "text string", list(zip(texts)))
        == expected
    )


def test_key_hash_distinguishes_null_positions(spark):
    pairs = [("a", None), (None, "a"), (None, None), ("", None), ("a", ""), ("", "a")]
    hashes = evaluate(
        spark, keys.key_hash("one", "two"), "one string, two string", pairs
    )
    assert len(set(hashes)) == len(pairs)


def test_hash_salt_rejects_zero_salts(spark):
    with pytest.raises(ValueError, match="at least one salt"):
        keys.hash_salt("user_id", 0)


def test_periods_round_down_before_and_after_epoch(spark):
    period_fields = struct(
        periods.period_start("at", 10_000),
        periods.utc_date("at"),
        periods.utc_hour("at"),
    )
    timestamps = [
        (EPOCH + timedelta(microseconds=micros),) for micros in (-1, 0, 9_999_999)
    ]
    assert evaluate(spark, period_fields, "at timestamp", timestamps) == [
        (-10_000, date(1969, 12, 31), 23),
        (0, date(1970, 1, 1), 0),
        (0, date(1970, 1, 1), 0),
    ]


def test_format_view_line_does_not_escape_quotes(spark):
    rows = [("it's", None)]
    assert evaluate(
        spark, lines.format_view_line(), "platform string, user_id string", rows
    ) == ["PageView{platform='it's', userId='null'}"]


def test_format_accumulator_line_deduplicates_and_sorts_user_ids(spark):
    schema = "salted_key string, view_count int, user_ids array<string>"
    rows = [("a@1", 3, ["9", None, "10", "9"]), ("", 0, []), (None, None, None)]
    assert evaluate(spark, lines.format_accumulator_line(), schema, rows) == [
        "PageViewAccumulator{f0=a@1, f1=3, f2=[null, 10, 9]}",
        "PageViewAccumulator{f0=, f1=0, f2=[]}",
        "PageViewAccumulator{f0=null, f1=null, f2=null}",
    ]
