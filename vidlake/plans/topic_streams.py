"""Streaming jobs over topic records, run until the landed records are
processed and returned as their sinks read back.

Topic records arrive here as Parquet files of the seven topic columns in a
landing folder; on a cluster the same transformations take the Kafka source
of ``vidlake.sources.kafka.read_event_stream``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vidlake.operators.events import decode_events
from vidlake.operators.metrics import daily_metrics
from vidlake.operators.quality import decode_quality_by_hour, late_event_counts
from vidlake.schemas import EVENT_SCHEMA, TOPIC_SCHEMA
from vidlake.sources.tables import stream_table
from vidlake.sources.workspace import new_work_dir, streaming_session
from vidlake.streaming import topic as ST
from vidlake.streaming.metrics import run_to_completion
from vidlake.streaming.sinks import batch_folder_writer, read_batches, read_latest_batch


def _records(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(streaming_session(spark), root, "event_messages")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_completion(query, True)


def read_event_stream(spark: SparkSession, root: str) -> DataFrame:
    """Raw topic records delivered by the stream, stored once each."""
    out, checkpoint = new_work_dir(spark, "topic-copy"), new_work_dir(spark, "checkpoint")
    _run(_records(spark, root).writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.schema(TOPIC_SCHEMA).parquet(out)


LANDED_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType(), True), T.StructField("offset", T.LongType(), True)]
    + EVENT_SCHEMA.fields
    + [T.StructField("event_date", T.DateType(), True)]
)


def land_topic_events(spark: SparkSession, root: str) -> DataFrame:
    """Decoded topic records landed as Parquet partitioned by event day."""
    out, checkpoint = new_work_dir(spark, "landing"), new_work_dir(spark, "checkpoint")
    writer = (
        ST.landed_topic_events(_records(spark, root))
        .writeStream.format("parquet")
        .option("path", out)
        .partitionBy("event_date")
    )
    _run(writer, checkpoint)
    return spark.read.schema(LANDED_SCHEMA).parquet(out).select(*LANDED_SCHEMA.fieldNames())


def stream_dedupe_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Topic records without producer redeliveries."""
    out, checkpoint = new_work_dir(spark, "payload-slots"), new_work_dir(spark, "checkpoint")
    _run(_records(spark, root).writeStream.foreachBatch(ST.payload_slot_writer(out)), checkpoint)
    return ST.first_copies(read_batches(spark, out, ST.SLOT_SCHEMA))


def _snapshot(spark: SparkSession, result: DataFrame, schema: T.StructType, name: str, writer=None) -> DataFrame:
    out, checkpoint = new_work_dir(spark, name), new_work_dir(spark, "checkpoint")
    sink = writer(out) if writer else batch_folder_writer(out)
    _run(result.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)
    return read_latest_batch(spark, out, schema)


def stream_late_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, late topic events and the worst broker delay."""
    schema = T.StructType(
        [
            T.StructField("event_date", T.DateType(), True),
            T.StructField("late_events", T.LongType(), True),
            T.StructField("max_delay_seconds", T.LongType(), True),
        ]
    )
    return _snapshot(spark, late_event_counts(_records(spark, root)), schema, "late-audit")


def stream_decode_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per broker hour, records received and records unusable."""
    schema = T.StructType(
        [
            T.StructField("hour_start", T.TimestampType(), True),
            T.StructField("records", T.LongType(), True),
            T.StructField("not_json", T.LongType(), True),
            T.StructField("no_timestamp", T.LongType(), True),
        ]
    )
    return _snapshot(spark, decode_quality_by_hour(_records(spark, root)), schema, "decode-quality")


def stream_running_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs over every decoded topic record so far."""
    schema = T.StructType(
        [
            T.StructField("total_views", T.LongType(), True),
            T.StructField("total_hours", T.DoubleType(), True),
            T.StructField("avg_rating", T.DoubleType(), True),
            T.StructField("watchlist_adds", T.LongType(), True),
        ]
    )
    metrics = daily_metrics(decode_events(_records(spark, root)))
    return _snapshot(spark, metrics, schema, "running-kpis", ST.kpi_snapshot_writer)


def stream_hourly_top_titles(spark: SparkSession, root: str) -> DataFrame:
    """The three most-viewed titles of every closed event-time hour."""
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType(), True),
            T.StructField("window_end", T.TimestampType(), True),
            T.StructField("rank", T.IntegerType(), True),
            T.StructField("movie_id", T.StringType(), True),
            T.StructField("views", T.LongType(), True),
        ]
    )
    out, checkpoint = new_work_dir(spark, "hourly-top"), new_work_dir(spark, "checkpoint")
    hourly = ST.hourly_views(decode_events(_records(spark, root)))
    _run(hourly.writeStream.outputMode("append").foreachBatch(ST.top_titles_writer(out)), checkpoint)
    return read_batches(spark, out, schema).select(*schema.fieldNames())


def approx_viewers_per_hour_stream(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct viewers of every closed event-time hour."""
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType(), True),
            T.StructField("window_end", T.TimestampType(), True),
            T.StructField("viewers_estimate", T.LongType(), True),
        ]
    )
    out, checkpoint = new_work_dir(spark, "hourly-viewers"), new_work_dir(spark, "checkpoint")
    hourly = ST.hourly_viewers_estimate(decode_events(_records(spark, root)))
    _run(hourly.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return spark.read.schema(schema).parquet(out)
