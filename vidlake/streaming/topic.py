"""Streaming jobs on the event topic: landing, de-duplication and monitors.

Monitors whose result is a small table (one row per day or per hour) run as
complete-mode aggregations and store a snapshot per micro-batch; windowed
rankings run in append mode, so each closed hour is ranked exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.functions.time import utc_date
from vidlake.operators.events import decode_events
from vidlake.operators.reports import kpis
from vidlake.streaming.sinks import batch_folder_writer, rank_within

DEFAULT_LATENESS = "1 hour"


# ---------------------------------------------------------------- landing

def landed_topic_events(records: DataFrame) -> DataFrame:
    """Typed event rows of topic records, with partition, offset and day."""
    decoded = decode_events(records, keep=("partition", "offset"))
    return decoded.withColumn("event_date", utc_date("timestamp"))


# ----------------------------------------------------------- de-duplication

REDELIVERY_WINDOW_SECONDS = 600

SLOT_SCHEMA = T.StructType(
    [
        T.StructField("value", T.BinaryType(), True),
        T.StructField("slot", T.LongType(), True),
        T.StructField(
            "first",
            T.StructType(
                [
                    T.StructField("timestamp", T.TimestampType(), True),
                    T.StructField("partition", T.IntegerType(), True),
                    T.StructField("offset", T.LongType(), True),
                ]
            ),
            True,
        ),
        T.StructField("last", T.TimestampType(), True),
    ]
)


def payload_slots(records: DataFrame, window_seconds: int = REDELIVERY_WINDOW_SECONDS) -> DataFrame:
    """Per payload and window-long slot of broker time: the first record and the
    last time.  Records without a payload stay rows of their own.

    Slots are partial aggregates: those of several batches fold into those of
    all records, whatever order the records arrive in.
    """
    order = F.struct("timestamp", "partition", "offset")
    slot = F.floor(F.unix_micros("timestamp") / F.lit(window_seconds * 1_000_000))
    filled = records.where(F.col("value").isNotNull()).groupBy("value", slot.alias("slot"))
    slots = filled.agg(F.min(order).alias("first"), F.max("timestamp").alias("last"))
    empty = records.where(F.col("value").isNull())
    return slots.unionByName(empty.select("value", F.lit(None).cast("long").alias("slot"), order.alias("first"), F.col("timestamp").alias("last")))


def first_copies(slots: DataFrame, window_seconds: int = REDELIVERY_WINDOW_SECONDS) -> DataFrame:
    """Records that are not redeliveries, from the payload slots of any number of batches.

    A record is a redelivery when an identical value comes earlier in
    (timestamp, partition, offset) order at most ``window_seconds`` before it.
    Inside a slot every record after the first is that close to the one before
    it, so only a slot's first can be kept, and it is kept unless the previous
    slot's last copy is close enough.
    """
    filled = slots.where(F.col("value").isNotNull()).groupBy("value", "slot")
    filled = filled.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    previous = filled.select("value", (F.col("slot") + 1).alias("slot"), F.col("last").alias("before"))
    gap = F.unix_micros("first.timestamp") - F.unix_micros("before")
    kept = filled.join(previous, ["value", "slot"], "left").where(F.col("before").isNull() | (gap > window_seconds * 1_000_000))
    kept = kept.select("first", "value").unionByName(slots.where(F.col("value").isNull()).select("first", "value"))
    return kept.select("first.partition", "first.offset", "first.timestamp", "value")


def payload_slot_writer(root: str):
    """foreachBatch function: store the payload slots of each micro-batch."""
    store = batch_folder_writer(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        store(payload_slots(batch), batch_id)

    return write


# ----------------------------------------------------------------- monitors

def kpi_snapshot_writer(root: str):
    """foreachBatch function: headline KPIs of the complete metrics table."""
    store = batch_folder_writer(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        store(kpis(batch), batch_id)

    return write


def hourly_views(events: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Views per (closed UTC hour, title), emitted once per hour."""
    timed = events.where(F.col("timestamp").isNotNull() & F.col("movie_id").isNotNull()).withWatermark(
        "timestamp", lateness
    )
    per_hour = timed.groupBy(F.window("timestamp", "1 hour").alias("_h"), "movie_id").agg(
        F.count("user_id").alias("views")
    )
    return per_hour.select(
        F.col("_h.start").alias("window_start"), F.col("_h.end").alias("window_end"), "movie_id", "views"
    )


def top_titles_writer(root: str, k: int = 3):
    """foreachBatch function: the k most-viewed titles of each closed hour.

    An hour's rows all close in the same micro-batch, so ranking inside the
    batch ranks the whole hour.
    """
    store = batch_folder_writer(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = rank_within(batch, ["window_start"], [F.col("views").desc(), F.col("movie_id").asc()], k)
        store(ranked.select("window_start", "window_end", "rank", "movie_id", "views"), batch_id)

    return write


def hourly_viewers_estimate(events: DataFrame, lateness: str = DEFAULT_LATENESS, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct viewers per closed UTC hour (HyperLogLog++ state)."""
    timed = events.where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull()).withWatermark(
        "timestamp", lateness
    )
    per_hour = timed.groupBy(F.window("timestamp", "1 hour").alias("_h")).agg(
        F.approx_count_distinct("user_id", rsd).alias("viewers_estimate")
    )
    return per_hour.select(
        F.col("_h.start").alias("window_start"), F.col("_h.end").alias("window_end"), "viewers_estimate"
    )
