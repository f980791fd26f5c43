"""A fake Spark Kafka connector with the same options and columns that needs no server.

The bootstrap server address is a directory. Each write appends one segment file to the topic's
subdirectory, and each reader creates a marker file there named after its consumer group.
"""

import pickle
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)


class FakeBroker(DataSource):
    @classmethod
    def name(cls):
        return "broker_stand_in"

    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int"
        )

    def streamReader(self, schema):
        folder = self._topic_folder("subscribe")
        (folder / f"{self.options.get('kafka.group.id')}.group").touch()
        return _Reader(folder, self.options["startingOffsets"])

    def writer(self, schema, overwrite):
        return _Writer(self._topic_folder("topic"))

    def _topic_folder(self, option):
        folder = Path(self.options["kafka.bootstrap.servers"]) / self.options[option]
        folder.mkdir(exist_ok=True)
        return folder


def _segments(folder: Path) -> list[Path]:
    return sorted(folder.glob("*.records"))


class _Reader(DataSourceStreamReader):
    def __init__(self, folder: Path, start: str):
        self._folder = folder
        self._start = start

    def initialOffset(self):
        return self.latestOffset() if self._start == "latest" else {"segments": 0}

    def latestOffset(self):
        return {"segments": len(_segments(self._folder))}

    def partitions(self, start, end):
        return [InputPartition(range(start["segments"], end["segments"]))]

    def read(self, partition):
        now = datetime.now(timezone.utc)
        for segment_index in partition.value:
            records = pickle.loads(_segments(self._folder)[segment_index].read_bytes())
            for offset, (key, value) in enumerate(records, segment_index << 32):
                yield key, value, self._folder.name, 0, offset, now, 0


class _CommitMessage(WriterCommitMessage):
    def __init__(self, records: list):
        self.records = records


class _Writer(DataSourceWriter):
    def __init__(self, folder: Path):
        self._folder = folder

    def write(self, iterator):
        return _CommitMessage([(row.key, row.value) for row in iterator])

    def commit(self, messages):
        staging_path = self._folder / "draft"
        staging_path.write_bytes(
            pickle.dumps([record for message in messages for record in message.records])
        )
        staging_path.rename(
            self._folder / f"{len(_segments(self._folder)):06d}.records"
        )
