"""Tests that jobs ingest unordered files in bounded micro-batches without data loss."""

import os
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from saltsieve import schemas
from saltsieve.functions.periods import epoch_micros
from saltsieve.jobs import chained, readers
from saltsieve.plans.runs import as_source
from saltsieve.sources.tables import Table, get_input_table, read_output
from saltsieve.streaming.job import StreamJob
from saltsieve.streaming.spans import OrderedIngestion, get_arrival_high_watermark
from tests.datasets import to_multiset, to_tuples
from tests.traffic import (
    BASE_TIME,
    Feed,
    timestamp_at,
    make_message,
    make_payload,
    get_dir_size,
    view,
)


@pytest.fixture
def archive(hostile_data):
    return get_input_table(hostile_data.folder, "page_views")


def with_batch_count(table, count):
    return replace(table, bytes_per_batch=get_dir_size(Path(table.path)) // count + 1)


def collect_batches(spark, table, run, batches=None, fail_at=None):
    batches = [] if batches is None else batches

    def collect_batch(batch_df, batch_id):
        assert batch_id != fail_at, "a crash, made up for the test"
        batches.append(to_tuples(batch_df))

    job = StreamJob(spark, run, "test")
    job.add(
        "rows",
        OrderedIngestion(job, table, table.read(spark).columns).stream(),
        collect_batch,
    )
    job.start().wait()
    return batches


@pytest.mark.parametrize("count", [1, 3, 16])
def test_batches_cover_all_rows_in_arrival_order(spark, archive, run, count):
    batches = collect_batches(spark, with_batch_count(archive, count), run)
    assert Counter(sum(batches, [])) == to_multiset(archive.read(spark))
    assert count / 2 < len(batches) <= count
    arrival_times = [[row[-1] for row in batch] for batch in batches]
    assert all(max(earlier) < min(later) for earlier, later in pairwise(arrival_times))
    assert not list(Path(run.progress).rglob("*.parquet"))


def test_rows_at_or_after_cutoff_are_deferred_to_next_run(spark, archive, run):
    table = with_batch_count(archive, 4)
    all_rows = to_multiset(archive.read(spark))
    run_configs = (replace(run, until=cutoff) for cutoff in (BASE_TIME, None))
    initial_rows, deferred_rows = (
        sum(collect_batches(spark, table, config), []) for config in run_configs
    )
    assert Counter(initial_rows) == Counter(
        row for row in all_rows if row[-1] < BASE_TIME
    )
    assert Counter(initial_rows + deferred_rows) == all_rows


def test_restart_after_mid_load_failure_preserves_rows_and_order(spark, archive, run):
    table, batches = with_batch_count(archive, 5), []
    with pytest.raises(StreamingQueryException, match="a crash"):
        collect_batches(spark, table, run, batches, fail_at=2)
    arrival_times = [
        [row[-1] for row in batch]
        for batch in collect_batches(spark, table, run, batches)
    ]
    assert Counter(sum(batches, [])) == to_multiset(archive.read(spark))
    assert all(max(earlier) < min(later) for earlier, later in pairwise(arrival_times))


def test_ingests_paths_with_special_characters(spark, tmp_path, run):
    (tmp_path / "views").mkdir()
    Feed(tmp_path / "views" / "a b%20[c]{d}é", schemas.PAGE_VIEWS_SCHEMA).add(
        [view(1, 0, "app", "a")]
    )
    table = replace(
        get_input_table("", "page_views"), path=str(tmp_path / "views"), nested=True
    )
    assert collect_batches(spark, table, run) == [[view(1, 0, "app", "a")]]


def test_ingests_new_file_with_old_modification_time(spark, tmp_path, run):
    feed = Feed(tmp_path / "views", schemas.PAGE_VIEWS_SCHEMA).add(
        [view(1, 0, "app", "a")]
    )
    collect_batches(spark, feed.table, run)
    feed.add([view(2, 1, "app", "a")])
    os.utime(tmp_path / "views" / "1.parquet", (1e9, 1e9))
    assert collect_batches(spark, feed.table, run) == [[view(2, 1, "app", "a")]]


@pytest.mark.parametrize("count", [1, 16])
def test_high_watermark_is_computed_without_rereading_staged_batches(
    spark, archive, run, count
):
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        batches = collect_batches(spark, with_batch_count(archive, count), run)
    assert {call.args[0].path for call in read_spy.call_args_list} == {archive.path}
    assert get_arrival_high_watermark(spark, run.progress) == epoch_micros(
        max(row[-1] for row in batches[-1])
    )


def test_high_watermark_is_monotonic_and_ignores_rejected_rows(spark, tmp_path, run):
    def flag_invalid(views_df):
        return views_df.withColumn("is_invalid", views_df.user_id.isNull())

    feed = Feed(tmp_path / "views", schemas.PAGE_VIEWS_SCHEMA)
    watermarks = []
    invalid = view(1, 9, "app", None)
    undated = (2, "app", "a", None, None)
    for rows in (
        [invalid],
        [invalid, view(3, 5, None, "a")],
        [],
        [undated, view(4, 1, "", "a")],
    ):
        job = StreamJob(spark, run, "test")
        ingestion = OrderedIngestion(
            job, feed.add(rows).table, ["view_id"], flag_invalid
        )
        job.add("rows", ingestion.stream(), lambda batch_df, batch_id: None)
        job.start().wait()
        watermarks.append(get_arrival_high_watermark(spark, run.progress))
    assert watermarks == [None, *[epoch_micros(timestamp_at(5))] * 3]


def as_message(number, seconds, platform, user):
    return make_message(number, seconds, make_payload(platform, user))


@pytest.mark.parametrize(
    "start, options, make",
    [
        (chained.start_dedup_then_count, {}, as_message),
        (chained.start_filter_then_count, {}, view),
    ],
)
def test_row_for_closed_window_is_quarantined_as_late(
    spark, tmp_path, run, start, options, make
):
    feed = Feed(
        tmp_path / "input",
        schemas.PAGE_VIEWS_SCHEMA if make is view else schemas.MESSAGES_SCHEMA,
    )
    for rows in (
        [make(1, 5, "app", "a")],
        [make(2, -1, "app", "b"), make(3, 0, "app", "c")],
    ):
        start(spark, as_source(feed.add(rows).table), run, **options).wait()
    quarantined_df = read_output(
        spark, run.quarantine_table, "arrived_at timestamp, reason string"
    )
    assert to_tuples(quarantined_df) == [(timestamp_at(-1), "late")]


def test_takeover_ingests_out_of_order_offsets_from_later_files(spark, tmp_path, run):
    commits = Feed(tmp_path / "commits", schemas.COMMITS_SCHEMA)
    commits.add([(1, "old", "page.view", 0, 2, timestamp_at(0))])
    log = Feed(tmp_path / "log")
    group_options = {"commits": commits.table, "reader_group": "old"}
    for offsets in ([9, 3], [1, 5, 9, 4], []):
        log.add(
            make_message(offset, offset, b"{bad" if offset == 4 else b"{}")
            for offset in offsets
        )
        readers.start_takeover(spark, log.topic(), run, **group_options).wait()
    assert sorted(to_tuples(read_output(spark, run.output, "msg_offset bigint"))) == [
        (3,),
        (5,),
        (9,),
    ]
    assert to_tuples(read_output(spark, run.quarantine_table, "msg_offset bigint")) == [
        (4,)
    ]
