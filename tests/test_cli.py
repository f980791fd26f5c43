"""Test the CLI end to end, from load generation to text output."""

from pathlib import Path

import pytest

from saltsieve.cli import JOBS, main
from tests.datasets import to_tuples


@pytest.fixture
def command(spark, tmp_path):
    return lambda line: main(
        [arg.replace("$OUT", str(tmp_path)) for arg in line.split()]
    )


@pytest.mark.parametrize("name", [*JOBS, "query"])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: saltsieve {name}" in capsys.readouterr().out


def test_load_published_twice_is_deduplicated(command, tmp_path, capsys):
    for _ in range(2):
        command(
            "publish-load --count 50 --platform tv --topic dedupe --output $OUT/topic"
        )
    assert capsys.readouterr().out == "50 messages stored\n" * 2

    command(
        "user-filter-dedup --source $OUT/topic --output $OUT/passed --progress $OUT/progress "
        "--capacity 1000 --error-rate 0.001 --lines $OUT/lines --single-writer --once"
    )
    (output_file,) = Path(tmp_path, "lines").rglob("*.txt")
    expected = [f"PageView{{platform='tv', userId='{user}'}}" for user in range(50)]
    assert sorted(output_file.read_text().splitlines()) == sorted(expected)


def test_streaming_totals_for_published_archive_match_backfill(
    spark, command, hostile_data, tmp_path
):
    archive_path = f"{hostile_data.folder}/page_views.parquet"
    command(
        f"publish-archive --source {archive_path} --output $OUT/topic --partitions 3"
    )
    command(
        "window-totals --source $OUT/topic --output $OUT/streamed --progress $OUT/progress "
        "--window-ms 60000 --salts 4 --no-list-users --state-partitions 2 --batch-size 20000 --once"
    )
    command(
        f"backfill --source {archive_path} --output $OUT/backfilled --window-ms 60000"
    )

    columns = ["window_start", "window_end", "platform", "view_count", "user_count"]
    streamed, backfilled = (
        sorted(to_tuples(spark.read.parquet(f"{tmp_path}/{name}").select(columns)))
        for name in ("streamed", "backfilled")
    )
    assert streamed == [row for row in backfilled if row[0] < backfilled[-1][0]]


def test_query_prints_or_saves_results(spark, command, hostile_data, tmp_path, capsys):
    command(f"query salting_gain_report --data {hostile_data.folder}")
    assert "skew_ratio" in capsys.readouterr().out
    command(
        f"query salting_gain_report --data {hostile_data.folder} --save $OUT/report"
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 4


@pytest.mark.parametrize(
    "line, complaint",
    [
        (
            "record-dedup --source $VIEWS --progress $OUT/progress",
            "lacks the columns msg_offset",
        ),
        (
            "record-dedup --source $OUT/nowhere --progress $OUT/progress",
            "does not exist",
        ),
        ("backfill --source $VIEWS --window-ms 7", "do not divide the days"),
        ("backfill --source $OUT --salts 0", "at least one salt"),
    ],
)
def test_invalid_input_exits_with_error_message(
    command, hostile_data, capsys, line, complaint
):
    views_path = f"{hostile_data.folder}/page_views.parquet"
    with pytest.raises(SystemExit, match="1"):
        command(f"{line} --output $OUT/output".replace("$VIEWS", views_path))
    assert complaint in capsys.readouterr().err
