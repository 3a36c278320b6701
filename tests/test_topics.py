"""Topic options, exported logs and the summary topic sink, without a broker."""

from __future__ import annotations

import pytest

from helpers import messages
from tillstream.sources import topics

# Made-up connection settings for the test; no broker is contacted.
SECURITY = {
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.mechanism": "EXAMPLE_MECHANISM",
    "kafka.sasl.jaas.config": "example.LoginModule required;",
}


def test_read_options():
    opts = topics.kafka_options("b1:9098", "pay.events.v1", SECURITY, startingOffsets="earliest",
                                endingOffsets="latest", minPartitions=8)
    assert opts["kafka.bootstrap.servers"] == "b1:9098"
    assert opts["subscribe"] == "pay.events.v1"
    assert (opts["startingOffsets"], opts["endingOffsets"], opts["minPartitions"]) == ("earliest", "latest", "8")
    assert all(opts[k] == v for k, v in SECURITY.items())


def test_unset_settings_are_left_out():
    opts = topics.kafka_options("b1:9098", "t", None, maxOffsetsPerTrigger=None)
    assert "maxOffsetsPerTrigger" not in opts


def test_write_options_name_the_topic_not_a_subscription():
    opts = topics.kafka_options("b1:9098", None, SECURITY, topic="pay.country-summary")
    assert opts["topic"] == "pay.country-summary" and "subscribe" not in opts


def test_sink_needs_a_destination(spark):
    with pytest.raises(ValueError):
        topics.TopicSink("t").write(messages(spark, ["{}"]))


def test_log_sink_round_trip(spark, scratch):
    sink = topics.TopicSink("pay.country-summary", log_path=f"{scratch}/log")
    sink.write(messages(spark, ['{"a":1}', None]).select("value"))
    back = topics.read_log(spark, f"{scratch}/log").collect()
    assert sorted(((r.key, r.value, r.topic) for r in back), key=str) == sorted(
        [(None, b'{"a":1}', "pay.country-summary"), (None, None, "pay.country-summary")], key=str
    )
