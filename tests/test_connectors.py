"""Reader and writer options for Kafka, JDBC and S3-compatible stores.

No broker, database or object store runs in the tests; these check the
options the jobs hand to Spark's connectors.
"""

import json

from sessionlake.sources.change_log import kafka_options
from sessionlake.sources.jdbc import jdbc_options
from sessionlake.sources.object_store import object_store_options


def test_kafka_whole_topic():
    opts = kafka_options("broker:9092", "cdc.sessions")
    assert opts["startingOffsets"] == "earliest" and opts["endingOffsets"] == "latest"
    assert opts["subscribe"] == "cdc.sessions"


def test_kafka_time_window_in_epoch_millis():
    opts = kafka_options("broker:9092", "cdc.sessions", since="2024-03-20")
    assert opts["startingTimestamp"] == "1710892800000"
    assert opts["startingOffsetsByTimestampStrategy"] == "latest" and "startingOffsets" not in opts
    # Messages needn't be in order of time, so the end is left to the exact filter.
    assert opts["endingOffsets"] == "latest" and opts["failOnDataLoss"] == "true"


def test_kafka_starts_at_the_given_offsets():
    opts = kafka_options("broker:9092", "t", offsets={("t", 0): 17, ("t", 2): 5, ("other", 7): 1}, partitions=4)
    assert json.loads(opts["startingOffsets"]) == {"t": {"0": 17, "1": -2, "2": 5, "3": -2}}


def test_jdbc_options_carry_batching():
    # Placeholder URL and credentials, made up for the test.
    opts = jdbc_options("jdbc:clickhouse://marts:8123/analytics", "data_mart_device", user="u", password="p",
                        batchsize=100, numPartitions=1)
    assert opts == {"url": "jdbc:clickhouse://marts:8123/analytics", "dbtable": "data_mart_device", "user": "u",
                    "password": "p", "batchsize": "100", "numPartitions": "1"}


def test_object_store_settings():
    opts = object_store_options("http://store:9000", path_style=True, ssl=False)
    assert opts["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert opts["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert opts["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert "spark.hadoop.fs.s3a.access.key" not in opts
