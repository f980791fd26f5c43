"""Test the jobs' broker integration with a fake connector and a placeholder address."""

import pytest
from pyspark import cloudpickle
from saltsieve.plans.live import live_broker_jobs
from saltsieve.sources.topics import BrokerTopic
from tests import broker_stand_in
from tests.datasets import to_tuples
from tests.traffic import view

TOPIC = BrokerTopic("broker.invalid:9094", reader_group="counter")


def test_readers_start_at_latest_offsets_and_use_separate_consumer_groups():
    assert TOPIC.reader_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9094",
        "subscribe": "page.view",
        "startingOffsets": "latest",
        "kafka.group.id": "counter",
        "maxOffsetsPerTrigger": "10000000",
    }
    assert TOPIC.for_side_reader("quarantine").reader_group == "counter-quarantine"


def test_writes_wait_for_all_replicas():
    assert TOPIC.writer_options()["kafka.acks"] == "all"


@pytest.fixture
def trial_topic(spark, tmp_path):
    cloudpickle.register_pickle_by_value(broker_stand_in)
    spark.dataSource.register(broker_stand_in.FakeBroker)
    return BrokerTopic(
        str(tmp_path), name="mine", connector=broker_stand_in.FakeBroker.name()
    )


def test_live_jobs_require_a_broker(spark, hostile_data):
    with pytest.raises(ValueError, match="a broker is needed"):
        live_broker_jobs(spark, hostile_data.folder)
