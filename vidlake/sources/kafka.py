"""The ``user_events`` topic as a Spark source and sink.

Records carry no key and hold one UTF-8 JSON event each.  The Kafka
connector (``spark-sql-kafka``) must be on the classpath of the cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.operators.events import encode_events

TOPIC = "user_events"

# Producer delivery settings: retries per record and request timeout.
PRODUCER_RETRIES = 3
REQUEST_TIMEOUT_MS = 30_000


def source_options(servers: str, topic: str = TOPIC, starting_offsets: str = "latest", fail_on_data_loss: bool = False) -> dict:
    """Options of the topic subscription.

    A first start reads from ``starting_offsets`` (the end of the topic by
    default); later starts resume from the query checkpoint.  Offsets aged
    out of the topic before they were read are skipped instead of failing
    the query.
    """
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(bool(fail_on_data_loss)).lower(),
    }


def read_event_stream(
    spark: SparkSession, servers: str, topic: str = TOPIC, starting_offsets: str = "latest", fail_on_data_loss: bool = False
) -> DataFrame:
    """Subscribe to the event topic; rows are the raw topic records."""
    reader = spark.readStream.format("kafka")
    for k, v in source_options(servers, topic, starting_offsets, fail_on_data_loss).items():
        reader = reader.option(k, v)
    return reader.load()


def topic_records(events: DataFrame, topic: str = TOPIC) -> DataFrame:
    """The records to publish: NULL key, the JSON payload, the topic name."""
    return encode_events(events).select(F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"))


def sink_options(servers: str) -> dict:
    """Producer settings: retries, request timeout, and acknowledgement by
    all in-sync replicas so a delivered record is not lost; a record that
    still fails fails the write."""
    return {
        "kafka.bootstrap.servers": servers,
        "kafka.retries": str(PRODUCER_RETRIES),
        "kafka.request.timeout.ms": str(REQUEST_TIMEOUT_MS),
        "kafka.acks": "all",
    }


def publish_to_folder(events: DataFrame, path: str, topic: str = TOPIC) -> None:
    """Deliver the same records to a folder of Parquet files, where no broker is at hand."""
    topic_records(events, topic).write.mode("append").parquet(path)


def publish_events(events: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Send every event as one unkeyed JSON record (batch write)."""
    writer = topic_records(events, topic).write.format("kafka")
    for k, v in sink_options(servers).items():
        writer = writer.option(k, v)
    writer.save()
