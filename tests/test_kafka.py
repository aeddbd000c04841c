from vidlake.operators.events import decode_events
from vidlake.sources import kafka
from vidlake.sources.tables import read_view_events
from tests.helpers import spark_rows


def test_source_starts_at_the_end_and_tolerates_lost_offsets():
    opts = kafka.source_options("broker:9092")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "user_events",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert kafka.source_options("b:1", starting_offsets="earliest")["startingOffsets"] == "earliest"


def test_sink_retries_and_times_out():
    opts = kafka.sink_options("broker:9092")
    assert opts["kafka.retries"] == "3"
    assert opts["kafka.request.timeout.ms"] == "30000"
    assert opts["kafka.acks"] == "all"


def test_published_records_are_unkeyed_json_that_decodes_back(spark, data_dir):
    events = read_view_events(spark, f"{data_dir}/odd")
    records = kafka.topic_records(events)
    assert records.columns == ["key", "value", "topic"]
    assert records.where("key is not null or topic != 'user_events'").count() == 0
    assert spark_rows(decode_events(records)) == spark_rows(events)
