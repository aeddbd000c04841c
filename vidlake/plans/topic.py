"""Batch jobs over raw topic records (``event_messages``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.operators import events, metrics, quality
from vidlake.plans.lake_jobs import merge_records_into_lake
from vidlake.sources.tables import read_event_messages
from vidlake.sources.workspace import materialised, new_work_dir, path_exists


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_event_messages(spark, root)


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    return events.decode_events(_records(spark, root), keep=("partition", "offset"))


def topic_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_metrics(events.decode_events(_records(spark, root)))


QUARANTINE_SCHEMA = "partition int, offset bigint, reason string, value binary"
COUNTS_SCHEMA = "delivery string, good bigint, quarantined bigint"
COUNTS_DIR = "_counts"  # in the quarantine's root, where its readers skip it


def quarantine_and_aggregate(records: DataFrame, quarantine_path: str, lake_path: str) -> dict:
    """Validate a delivery of topic records and route them.

    Good records are merged into the lake's daily metrics, beside those of
    earlier deliveries; the others are added to the quarantine with a reason and
    their raw value.  Returns the counts of both and stores them by delivery.
    Records are known by their offsets, so a rerun, also after a cut-off, adds
    nothing twice.
    """
    spark = records.sparkSession
    named = records.withColumnRenamed("timestamp", "broker_time")
    tagged = materialised(quality.classify_records(named, keep=("topic", "partition", "offset")).select("topic", "partition", "offset", "value", "reason"), "classified")
    bad = tagged.where("reason IS NOT NULL").select("partition", "offset", "reason", "value")
    if path_exists(spark, quarantine_path):
        there = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
        bad = bad.join(there.select("partition", "offset"), ["partition", "offset"], "left_anti").select(*there.columns)
    bad.write.mode("append").parquet(quarantine_path)
    merge_records_into_lake(spark, tagged.where("reason IS NULL").drop("reason"), lake_path)

    good = F.col("reason").isNull()
    offsets = F.format_string("%016x", F.coalesce(F.expr("bit_xor(xxhash64(topic, partition, offset))"), F.lit(0)))
    counts = tagged.agg(offsets.alias("delivery"), F.count_if(good).alias("good"), F.count_if(~good).alias("quarantined")).first()
    row = spark.createDataFrame([counts], COUNTS_SCHEMA).coalesce(1)
    row.write.mode("overwrite").parquet(f"{quarantine_path}/{COUNTS_DIR}/{counts['delivery']}")
    return {"good": counts["good"], "quarantined": counts["quarantined"]}


def quarantine_counts(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """(delivery, good, quarantined) of every delivery so far."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{quarantine_path}/{COUNTS_DIR}/*")


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Run the validation job on the topic records and return the quarantine
    table it wrote."""
    quarantine_path, lake_path = new_work_dir(spark, "quarantine"), new_work_dir(spark, "lake")
    quarantine_and_aggregate(_records(spark, root), quarantine_path, lake_path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)


def publish_records(spark: SparkSession, root: str) -> DataFrame:
    """Publish the landed events and return the records as they were delivered.

    They go to a folder that stands for the topic; ``kafka.publish_events``
    sends the same records to a broker.
    """
    from vidlake.sources.kafka import publish_to_folder
    from vidlake.sources.tables import read_view_events

    path = new_work_dir(spark, "published")
    publish_to_folder(read_view_events(spark, root), path)
    return spark.read.schema("key binary, value binary, topic string").parquet(path)
