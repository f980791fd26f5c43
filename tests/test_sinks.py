"""Tests that sinks are idempotent and never destroy data they did not write."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from saltsieve import schemas
from saltsieve.jobs.archive import backfill_window_totals, write_balanced_archive
from saltsieve.sinks.tables import AppendTable, overwrite_table
from saltsieve.sinks.text import write_lines
from saltsieve.sinks.versioned import VersionedTable
from saltsieve.sources.tables import get_input_table, read_output
from saltsieve.storage import scratch
from saltsieve.storage.segments import SegmentStore
from saltsieve.streaming.carry import BatchStateStore
from tests.datasets import to_multiset, to_tuples
from tests.traffic import BASE_TIME_MS, Feed, view

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA).coalesce(2)


def test_overwrite_replaces_own_table_but_rejects_unrelated_paths(pairs, tmp_path):
    table_path = str(tmp_path / "own")
    overwrite_table(pairs(("a", 1)), table_path, ["key"])
    assert to_tuples(overwrite_table(pairs(("b", 2)), table_path, ["key"])) == [
        ("b", 2)
    ]

    unrelated_file = tmp_path / "precious.txt"
    unrelated_file.write_text("keep me")
    for unrelated_path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            overwrite_table(pairs(("a", 1)), str(unrelated_path))
    assert unrelated_file.read_text() == "keep me"


def test_single_writer_writes_all_lines_to_one_utf8_file(pairs, tmp_path):
    lines_df = pairs(("é", 1), ("🦉", 2)).select("key").repartition(2)
    write_lines(lines_df, str(tmp_path / "lines"), single_writer=True)
    (output_file,) = (tmp_path / "lines").glob("*.txt")
    assert sorted(output_file.read_text(encoding="utf-8").split()) == ["é", "🦉"]


def test_append_is_idempotent_per_batch(spark, pairs, tmp_path):
    table = AppendTable(str(tmp_path), "writer")
    for batch_id in (0, 1, 1):
        table.append(pairs(("a", batch_id)), batch_id)
    assert sorted(to_tuples(read_output(spark, table.path, KEY_VALUE_SCHEMA))) == [
        ("a", 0),
        ("a", 1),
    ]


def test_versioned_table_returns_latest_rows_with_bounded_storage(
    spark, pairs, tmp_path
):
    table = VersionedTable(str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fan_in=2)
    batches = [
        {"a": 9, None: 1},
        {"a": None},
        {"b": 3},
        {None: 0},
        {},
        {"c": 5},
        {},
        {"b": 7},
    ]
    expected = {}
    for batch_id, updates in enumerate(batches):
        table.upsert(pairs(*updates.items()), batch_id)
        expected |= updates
        assert to_multiset(table.read(spark)) == dict.fromkeys(expected.items(), 1)
    assert len(list(tmp_path.iterdir())) == 6


def test_versioned_table_ignores_uncommitted_and_replayed_batches(
    spark, pairs, tmp_path
):
    table = VersionedTable(str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(pairs(("a", 1)), 0)
    pairs(("half", 0)).write.parquet(f"{tmp_path}/of-1-slot-1")
    assert to_tuples(table.read(spark)) == [("a", 1)]
    table.upsert(pairs(("a", 2)), 1)
    table.upsert(pairs(("a", 3)), 1)
    assert to_tuples(table.read(spark)) == [("a", 2)]


def test_compaction_write_amplification_is_logarithmic(spark, pairs, tmp_path):
    store = SegmentStore(str(tmp_path), KEY_VALUE_SCHEMA, fan_in=3)
    rows_written = 0
    for batch_id in range(27):
        store.append(pairs(("a", batch_id)), batch_id, lambda df: df.coalesce(1))
        rows_written += store.read(spark, store.current(spark)[-1:]).count()
    stored_df = store.read(spark, store.current(spark))
    assert sorted(to_tuples(stored_df)) == [("a", batch_id) for batch_id in range(27)]
    assert rows_written == 3 * 27


def test_replayed_batch_loads_previous_batch_state(spark, pairs, tmp_path):
    state_store = BatchStateStore(str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in range(3):
        state_store.save(pairs(("a", batch_id)), batch_id, clock=batch_id)
    state_df, metadata = state_store.load(spark, 2)
    assert (to_tuples(state_df), metadata) == ([("a", 1)], {"clock": 1})
    with pytest.raises(RuntimeError, match="was not left by"):
        state_store.load(spark, 1)


def test_backfill_overwrites_only_recomputed_date_partitions(spark, tmp_path):
    output_path = str(tmp_path / "totals")
    two_day_views = [view(1, -5, "app", "a"), view(2, 15, "gone", "a")]
    for name, rows in {
        "first": two_day_views,
        "second": [view(3, 5, "web", "a")],
    }.items():
        archive = Feed(tmp_path / name, schemas.PAGE_VIEWS_SCHEMA).add(rows)
        backfill_window_totals(spark, archive.table, output_path)
    totals_df = read_output(spark, output_path, "window_start bigint, platform string")
    assert sorted(to_tuples(totals_df)) == [
        (BASE_TIME_MS - 10_000, "app"),
        (BASE_TIME_MS, "web"),
    ]


def test_balanced_archive_matches_source_after_rerun(hostile_data, tmp_path):
    spark = hostile_data.spark
    views = get_input_table(hostile_data.folder, "page_views")
    for rows_per_file in (500, 70):
        write_balanced_archive(spark, views, str(tmp_path), rows_per_file=rows_per_file)
    assert to_multiset(
        read_output(spark, str(tmp_path), schemas.PAGE_VIEWS_SCHEMA)
    ) == to_multiset(views.read(spark))
    for part_file in Path(tmp_path).glob("view_date=*/*.parquet"):
        platforms = pq.read_table(part_file)["platform"].to_pylist()
        assert len(set(platforms)) == 1 and len(platforms) <= 70


def test_temporary_lookup_is_stored_in_scratch_root_and_deleted_on_exit(spark, pairs):
    with scratch.temporary_lookup(pairs(("a", 1))) as lookup_df:
        part_file = Path(lookup_df.inputFiles()[0].removeprefix("file://"))
        assert part_file.is_relative_to(
            scratch.get_scratch_root(spark).removeprefix("file:")
        )
    assert not part_file.exists()


def test_overwrite_is_blocked_by_hidden_files_but_not_by_failed_write(spark, tmp_path):
    for subdir in ("foreign/.history", "failed/_temporary"):
        (tmp_path / subdir).mkdir(parents=True)
    with pytest.raises(FileExistsError):
        overwrite_table(spark.range(3), str(tmp_path / "foreign"))
    assert (tmp_path / "foreign/.history").exists()
    assert overwrite_table(spark.range(3), str(tmp_path / "failed")).count() == 3
