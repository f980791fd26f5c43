"""Tests for streaming job behaviour: output timing, retained state and quarantined rows.

The malformed payloads are synthetic test data.
"""

import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from saltsieve import schemas
from saltsieve.jobs import (
    event_time,
    landing,
    readers,
    upserts,
)
from saltsieve.sources.tables import read_output
from saltsieve.sources.topics import LATEST
from saltsieve.storage import files
from saltsieve.storage.segments import SegmentStore
from tests.datasets import to_tuples
from tests.traffic import (
    BASE_TIME_MS,
    Feed,
    timestamp_at,
    make_message,
    make_payload,
    view,
)

BLOOM_FILTER_SCHEMA = "layer bigint, block bigint, bitmap binary"


@pytest.fixture
def log(tmp_path):
    return Feed(tmp_path / "log")


@pytest.fixture
def archive(tmp_path):
    return Feed(tmp_path / "archive", schemas.PAGE_VIEWS_SCHEMA)


def read_sorted_output(spark, path, schema):
    return sorted(to_tuples(read_output(spark, path, schema)))


def read_current_state(spark, run, state_name, schema, segment_slice=slice(None)):
    state_store = SegmentStore(f"{run.progress}/memory/{state_name}", schema)
    return sorted(
        to_tuples(state_store.read(spark, state_store.current(spark)[segment_slice]))
    )


def count_state_rows(spark, run, query_name):
    return spark.read.format("statestore").load(f"{run.progress}/{query_name}").count()


def test_late_and_undated_views_are_reported(spark, archive, run):
    undated = (3, "app", "a", None, timestamp_at(21))
    late = (4, "app", "a", timestamp_at(9), timestamp_at(22))
    archive.add([view(1, 0, "app", "a"), view(2, 20, "app", "a"), undated, late])
    event_time.start_event_time_totals(spark, archive.table, run).wait()
    report_path = run.side_table(event_time.LATENESS_TABLE)
    assert read_sorted_output(spark, report_path, event_time.LATENESS_SCHEMA) == [
        (4, 1, 1)
    ]
    quarantined_rows = read_sorted_output(
        spark, run.quarantine_table, "view_id bigint, reason string"
    )
    assert quarantined_rows == [(3, "undated"), (4, "late")]


def test_late_view_updates_window_and_undated_view_is_quarantined(spark, archive, run):
    late_batch = [
        (2, None, "a", timestamp_at(3), timestamp_at(9_000)),
        (3, None, "b", None, timestamp_at(9_000)),
    ]
    for batch in ([view(1, 0, None, "a")], late_batch):
        upserts.start_late_correction(spark, archive.add(batch).table, run).wait()
    totals_df = upserts.corrected_totals_table(run.output).read(spark)
    assert to_tuples(totals_df) == [(BASE_TIME_MS, "null", 2, 1, timestamp_at(9_000))]
    assert read_sorted_output(spark, run.quarantine_table, "view_id bigint") == [(3,)]


def test_late_correction_fails_on_undated_view_in_strict_mode(spark, archive, run):
    archive.add([(3, None, "b", None, timestamp_at(0))])
    with pytest.raises(StreamingQueryException, match="View 3 .*: undated"):
        upserts.start_late_correction(
            spark, archive.table, replace(run, strict=True)
        ).wait()


def test_sparse_event_times_are_written_incrementally_to_few_files(spark, archive, run):
    for view_ids in (range(600), [600]):
        archive.add(
            (n, "app", "a", timestamp_at(-3_600 * (n % 600)), timestamp_at(n))
            for n in view_ids
        )
        upserts.start_late_correction(spark, archive.table, run).wait()
    part_files = list(Path(run.output).parent.glob("[op]*/**/*.parquet"))
    assert (
        len(part_files) <= 4
        and sum(pq.read_metadata(path).num_rows for path in part_files) == 601
    )
    totals_df = upserts.corrected_totals_table(run.output).read(spark)
    assert to_tuples(totals_df.filter("view_count > 1")) == [
        (BASE_TIME_MS, "app", 2, 1, timestamp_at(600))
    ]


def test_partial_upsert_deduplicates_across_batches(spark, tmp_path, run):
    partials = Feed(tmp_path / "partials", schemas.PARTIALS)
    duplicate = (1, "app@1", 0, 10_000, 2**31 - 1, ["a", None], timestamp_at(5))
    for batch in (
        [duplicate],
        [duplicate, (2, "app@2", 0, 10_000, 2, ["a", "b"], timestamp_at(0))],
    ):
        upserts.start_partial_upsert(spark, partials.add(batch).table, run).wait()
    totals_df = upserts.partial_totals_table(run.output).read(spark)
    assert to_tuples(totals_df) == [(0, 10_000, "app", 2**31 + 1, 3, timestamp_at(5))]

    new_checkpoint_run = replace(run, progress=str(tmp_path / "other-progress"))
    with pytest.raises(ValueError, match="stems from progress other than"):
        upserts.start_partial_upsert(spark, partials.table, new_checkpoint_run)


def test_landing_deduplicates_redeliveries_across_batches(spark, log, run):
    first_batch = [
        make_message(0, 1, make_payload("a", "1")),
        make_message(1, 2, None),
        make_message(2, 3, b"[]"),
    ]
    for batch in (
        first_batch,
        [*first_batch, make_message(3, 4, make_payload("a", "1"))],
    ):
        landing.start_landing(spark, {"log": log.add(batch).topic()}, run).wait()
    assert read_sorted_output(
        spark, f"{run.output}/day=2025-03-09/hour=0", "msg_offset bigint"
    ) == [(0,), (3,)]
    assert to_tuples(landing.reconcile_deliveries(spark, run)) == [
        ("log", BASE_TIME_MS, 2, 1, 1, 3)
    ]


def test_landing_reads_each_batch_once(spark, log, run):
    rows = [
        make_message(0, 1, make_payload("a", "1")),
        make_message(1, 2, None),
        make_message(2, 3, b"[]"),
    ] * 2
    job = landing.start_landing(spark, {"log": log.add(rows).topic()}, run)
    job.wait()
    assert sum(
        progress.numInputRows for progress in job.queries["landing"].recentProgress
    ) == len(rows)


def test_landing_drops_only_exact_duplicates_and_quarantines_full_messages(
    spark, log, run
):
    same_offset_rows = [
        make_message(0, 1, make_payload("a", None)),
        make_message(0, 1, b'{"platform":"a"}'),
    ]
    malformed = (1, 0, "page.view", b"key", b"", None, 0, timestamp_at(2))
    tombstone = (None, None, None, None, None, None, None, timestamp_at(3))
    log.add([*same_offset_rows, malformed, tombstone] * 3)
    landing.start_landing(spark, {"log": log.topic()}, run).wait()
    assert to_tuples(landing.reconcile_deliveries(spark, run)) == [
        ("log", BASE_TIME_MS, 2, 1, 1, 8)
    ]
    quarantined_df = spark.read.parquet(run.quarantine_table).drop(
        "day", "hour", "batch"
    )
    assert set(to_tuples(quarantined_df)) == {
        (*malformed, "log", "not_json"),
        (*tombstone, "log", "tombstone"),
    }


def test_reader_starting_at_latest_does_not_skip_messages_on_restart(spark, log, run):
    old_message = make_message(5, 0, b"{}")
    downtime_messages = [
        make_message(6, 1, None),
        make_message(0, 1, None, partition=1),
    ]
    for batch in ([old_message], [old_message, *downtime_messages]):
        readers.start_log_copy(spark, log.add(batch).topic(LATEST), run).wait()
    assert read_sorted_output(
        spark, run.output, "partition_id bigint, msg_offset bigint"
    ) == [(0, 6), (1, 0)]


def test_takeover_commits_offsets_to_prevent_duplicates(spark, tmp_path, log, run):
    commits = Feed(tmp_path / "commits", schemas.COMMITS_SCHEMA)
    commits.add([(1, "old", "page.view", 0, 2, timestamp_at(0))])
    log.add(
        [
            *(make_message(n, n, b"{}") for n in range(4)),
            make_message(9, 0, b"{}", partition=1),
        ]
    )

    def run_takeover(checkpoint_name):
        run_config = replace(run, progress=str(tmp_path / checkpoint_name))
        readers.start_takeover(
            spark, log.topic(), run_config, commits=commits.table, reader_group="old"
        ).wait()
        return read_sorted_output(spark, run.output, "msg_offset bigint")

    assert run_takeover("first") == [(2,), (3,)]
    assert run_takeover("second") == [(2,), (3,)]
    log.add([make_message(3, 3, b"{}"), make_message(4, 4, b"{}")])
    assert run_takeover("second") == [(2,), (3,), (4,)]
