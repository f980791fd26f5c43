"""Small test datasets. All users, payloads and malformed messages are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from saltsieve import schemas
from saltsieve.sources.tables import Table
from saltsieve.sources.topics import EARLIEST, FolderTopic

BASE_TIME = datetime(2025, 3, 9, tzinfo=timezone.utc)
BASE_TIME_MS = int(BASE_TIME.timestamp()) * 1_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

CONFUSABLE_STRINGS = [None, "", "null", "7", "07", "7 ", "\u00e9", "e\u0301"]
EDGE_CASE_STRINGS = [
    *CONFUSABLE_STRINGS,
    "a@b",
    "@x",
    "\U0001f989",
    "\uff55",
    'q"\\\t\n\x1f',
]
PLATFORMS = ["app"] * 12 + ["web"] * 4 + ["App", "a", *EDGE_CASE_STRINGS]
USERS = ["guest"] * 30 + [*EDGE_CASE_STRINGS, *map(str, range(100, 150))]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{bad",
    b"[]",
    b"17",
    b"null",
    b'{"platform":"t\xe9l\xe9"}',
    b'{"platform":"app"} {}',
    b'{"platform":["app"]}',
    b'{"platform":"app","userid":"1","extra":{"userId":[]}}',
    b'{"userId":{},"extra":1}',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after BASE_TIME (midnight UTC)."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_payload(platform: str | None, user: str | None) -> bytes:
    return json.dumps({"platform": platform, "userId": user}).encode()


def make_message(
    offset: int, seconds: float, payload: bytes | None, partition: int = 0
) -> tuple:
    return (
        offset,
        partition,
        "page.view",
        None,
        payload,
        timestamp_at(seconds),
        0,
        timestamp_at(seconds),
    )


def view(view_id: int, seconds: float, platform: str | None, user: str | None) -> tuple:
    return (view_id, platform, user, timestamp_at(seconds), timestamp_at(seconds))


def to_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = map(str.split, schema.split(","))
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in fields
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


class Feed:
    """A source directory that tests append to, one Parquet file per batch of rows."""

    def __init__(self, folder: Path, schema: str = schemas.MESSAGES_SCHEMA):
        folder.mkdir()
        self.table = Table(str(folder), schema)
        self._names = (folder / f"{file_index}.parquet" for file_index in count())

    def topic(self, start: str = EARLIEST) -> FolderTopic:
        return FolderTopic(self.table.path, start)

    def add(self, rows: Iterable[tuple]) -> "Feed":
        pq.write_table(to_arrow_table(list(rows), self.table.schema), next(self._names))
        return self


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> None:
    """Write each input table as three Parquet files. Omitted tables are written empty."""
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        storage_schema = (
            schema.replace("timestamp", "timestamp_ntz") if name == "events" else schema
        )
        feed = Feed(folder / f"{name}.parquet", storage_schema)
        for file_index in range(3):
            feed.add(tables.get(name, [])[file_index::3])


def get_dir_size(folder: Path) -> int:
    return sum(file.stat().st_size for file in folder.iterdir())


def generate_adversarial_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate randomly ordered tables with skew, boundary timestamps, duplicates and nulls.

    One user and one timestamp are hot keys. A few rows have arrival times before the Unix epoch.
    """
    rng = random.Random(seed)
    tables = {
        "view_messages": _with_duplicates(rng, _random_messages(rng, "page.view")),
        "dedup_messages": _with_duplicates(rng, _random_messages(rng, "dedupe")),
        "page_views": [_random_view(rng, view_id) for view_id in range(-200, 1_000)],
        "view_partials": _with_duplicates(
            rng,
            [_random_partial_aggregate(rng, partial_id) for partial_id in range(300)],
        ),
        "seen_views": _with_duplicates(
            rng,
            [
                (rng.choice(USERS), rng.choice(PLATFORMS), _random_arrival_time(rng))
                for _ in range(80)
            ],
        ),
        "reader_commits": [_random_commit(rng, commit_id) for commit_id in range(60)],
        "events": _with_duplicates(rng, [_random_event(rng) for _ in range(300)]),
    }
    repairs = [
        _random_repair(rng, repair_id, tables["view_messages"])
        for repair_id in range(1_500)
    ]
    tables["message_repairs"] = _with_duplicates(rng, repairs)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20


def _random_arrival_time(rng: random.Random) -> datetime:
    if rng.random() < 0.02:
        return EPOCH + timedelta(seconds=rng.choice([-90_000, -25, -5, 0]))
    boundary = rng.choice([10 * rng.randint(-4, 4), 3_600 * rng.randint(-3, 3), 5])
    near_boundary = boundary + rng.choice([-1, -1e-6, 0, 0, 1e-6])
    return timestamp_at(
        rng.choice(
            [-17, near_boundary, rng.uniform(-40, 40), rng.uniform(-9_000, 9_000)]
        )
    )


def _random_client_time(rng: random.Random, arrival_time: datetime) -> datetime:
    if rng.random() < 0.03:
        return EPOCH + timedelta(microseconds=rng.choice([-10_000_001, -1, 0, 999]))
    return arrival_time - timedelta(
        seconds=rng.choice([0, 0, rng.random(), -3, 12, 4_000])
    )


def _random_messages(rng: random.Random, topic: str) -> list[tuple]:
    rows = []
    for index, arrival_time in enumerate(
        sorted(_random_arrival_time(rng) for _ in range(700))
    ):
        platform = rng.choice(PLATFORMS)
        user = rng.choice(USERS)
        reformatted_payload = json.dumps(
            {"userId": user, "platform": platform}, indent=1
        ).encode()
        edge_case_payload = rng.choice(
            [*MALFORMED_PAYLOADS, b"{}", b'{"userId":107}', b'{"platform":true}']
        )
        payload = rng.choices(
            [make_payload(platform, user), reformatted_payload, edge_case_payload],
            [8, 1, 1],
        )[0]
        key = user if rng.random() < 0.9 else rng.choice(USERS)
        key = None if key is None else key.encode()
        # Partition 3 only receives messages before BASE_TIME, and partition 4 only from then on.
        partition = rng.choice([0, 0, 1, 2, 3 if arrival_time < BASE_TIME else 4])
        offset = (partition << 32) + 2 * index
        rows.append(
            (
                offset,
                partition,
                topic,
                key,
                payload,
                _random_client_time(rng, arrival_time),
                0,
                arrival_time,
            )
        )
    return [
        *rows,
        (1, 5, topic, None, None, timestamp_at(20_000), 0, timestamp_at(20_000)),
    ]


def _random_view(rng: random.Random, view_id: int) -> tuple:
    arrival_time = _random_arrival_time(rng)
    viewed_at = None if rng.random() < 0.05 else _random_client_time(rng, arrival_time)
    return (view_id, rng.choice(PLATFORMS), rng.choice(USERS), viewed_at, arrival_time)


def _random_partial_aggregate(rng: random.Random, partial_id: int) -> tuple:
    salt = rng.choice(["@0", "@7", "@19", "@19", "@20", "@07", "@-1", "@1\n", "@", ""])
    platform = rng.choice(PLATFORMS)
    window_start_ms = rng.choice([BASE_TIME_MS, BASE_TIME_MS, 0]) + rng.choice(
        [-70_000, -10_000, 0, 0, 2_500]
    )
    window_end_ms = window_start_ms + rng.choice([10_000, 10_000, 20_000])
    view_count = rng.choice([None, 0, 1, 3, 9, 9, 2**31 - 1, -(2**31)])
    users = None if rng.random() < 0.1 else rng.choices(USERS, k=rng.randint(0, 5))
    salted_key = None if platform is None else platform + salt
    return (
        partial_id,
        salted_key,
        window_start_ms,
        window_end_ms,
        view_count,
        users,
        _random_arrival_time(rng),
    )


def _random_commit(rng: random.Random, commit_id: int) -> tuple:
    consumer_group = rng.choice(["window-counter", "deduper"])
    topic = rng.choice(["page.view", "page.view", "dedupe", "Page.View"])
    partition = rng.choice([0, 1, 3, 9])
    next_offset = (partition << 32) + rng.randint(0, 1_500)
    return (
        commit_id,
        consumer_group,
        topic,
        partition,
        next_offset,
        timestamp_at(rng.randint(0, 2)),
    )


def _random_repair(rng: random.Random, repair_id: int, messages: list[tuple]) -> tuple:
    offset, partition, *_ = rng.choice(messages)
    payload = rng.choice(
        [
            make_payload(rng.choice(PLATFORMS), rng.choice(USERS)),
            rng.choice(MALFORMED_PAYLOADS),
        ]
    )
    return (
        repair_id,
        partition,
        offset + rng.choice([0, 0, 0, 1]),
        payload,
        timestamp_at(rng.randint(0, 2)),
    )


def _random_event(rng: random.Random) -> tuple:
    event_time = (
        None if rng.random() < 0.1 else _random_arrival_time(rng).replace(tzinfo=None)
    )
    return (
        rng.randint(0, 99),
        event_time,
        rng.choice([None, 9, 10, -1]),
        rng.choice(PLATFORMS),
    )
