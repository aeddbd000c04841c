"""Daily metrics on an event stream: final (closed days) or live.

* ``closed_day_metrics`` -- append mode.  A day is emitted once, after the
  watermark (greatest event time seen minus the allowed lateness) passes its
  end at the next UTC midnight.  An event that isn't after the watermark of its
  batch is dropped, also if its day is still open.  The aggregation state of a day is
  evicted once it is emitted.
* ``live_metrics`` -- update mode with no watermark.  Every event counts,
  late or not; each micro-batch emits the current measures of the keys it
  changed.  State grows with the number of keys.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from vidlake.functions.time import utc_date
from vidlake.operators.metrics import _event_measures, daily_metrics
from vidlake.schemas import METRICS_COLUMNS
from vidlake.streaming.sinks import batch_folder_writer, lake_append_writer

DEFAULT_LATENESS = "1 hour"


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
GATES = 256  # keys over which events are dealt while they pass the gate
MEASURED = "timestamp timestamp, movie_id string, country string, device string, user_id string, duration_seconds int, rating int, watchlist_added boolean"


class LatenessGate(StatefulProcessor):
    """Lets through the events after the watermark of their batch, all before there is one; keeps no state."""

    def init(self, handle) -> None:
        pass

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        for events in rows:
            events = events[(events["micros"] > watermark) | (watermark == 0)]
            # Times must be after the watermark, also the 0 before there is one.  They are taken from
            # the microseconds, as local times are ambiguous when clocks go back.
            times = events["micros"].clip(lower=watermark + 1)
            yield events.assign(timestamp=pd.to_datetime(times, unit="us", utc=True)).drop(columns=["micros", "gate", "event_time"])

    def close(self) -> None:
        pass


def drop_late_events(events: DataFrame) -> DataFrame:
    """The events, watermarked by ``event_time``, that aren't late, with the columns that metrics are made of.

    Spark's window aggregate by itself drops an event only once its day has closed.
    """
    events.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    columns = [c.split()[0] for c in MEASURED.split(", ")]
    gate = F.pmod(F.xxhash64("user_id", "movie_id", "timestamp"), F.lit(GATES)).cast("int").alias("gate")
    dealt = events.select(*columns, "event_time", F.unix_micros("timestamp").alias("micros"), gate)
    return dealt.groupBy("gate").transformWithStateInPandas(LatenessGate(), MEASURED, "append", "eventTime", eventTimeColumnName="timestamp")


def closed_day_metrics(events: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Daily metrics per UTC day, emitted once per day after it closes.

    Events without a timestamp cannot be placed against the watermark and
    are left out.
    """
    # Spark takes a time of 0 for late before there is any watermark, so it's moved by a millisecond.
    seen = F.greatest(F.col("timestamp"), F.timestamp_millis(F.lit(1))).alias("event_time")
    timed = drop_late_events(events.where(F.col("timestamp").isNotNull()).select("*", seen).withWatermark("event_time", lateness))
    per_day = timed.groupBy(
        F.window("timestamp", "1 day").alias("_day"), "movie_id", "country", "device"
    ).agg(*_event_measures(mergeable=True))
    return per_day.select(utc_date(F.col("_day.start")).alias("event_date"), *METRICS_COLUMNS[1:], "rating_sum", "rating_count")


def live_metrics(events: DataFrame) -> DataFrame:
    """Daily metrics of every event so far (use with update output mode)."""
    return daily_metrics(events)


def start_closed_day_job(
    events: DataFrame,
    lake_path: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    once: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run closed-day metrics into the partitioned lake.

    ``once`` processes what is available now and stops (the scheduled daily
    run); otherwise the query runs until stopped.  Both resume from the same
    checkpoint, so a daily run and a continuous run can take turns.
    """
    writer = (
        closed_day_metrics(events, lateness)
        .writeStream.outputMode("append")
        .foreachBatch(lake_append_writer(lake_path, checkpoint))
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_live_job(events: DataFrame, root: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Run live metrics; each batch's changed keys land in ``batch_id=<n>``."""
    writer = (
        live_metrics(events)
        .writeStream.outputMode("update")
        .foreachBatch(batch_folder_writer(root))
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_completion(query: StreamingQuery, once: bool) -> None:
    """Wait for a query; a failed query raises its error to the caller."""
    if once:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_pipeline(
    records: DataFrame,
    lake_path: str,
    checkpoint: str,
    once: bool = False,
    lateness: str = DEFAULT_LATENESS,
    column: str = "value",
) -> None:
    """The topic-to-lake job: decode records, close days, append to the lake.

    ``records`` is the raw record stream (for example ``read_event_stream``).
    With ``once`` it processes what has arrived and returns (the scheduled
    daily run); otherwise it blocks until the query stops.  Either way it
    resumes from ``checkpoint`` and raises the query's error if it fails.
    """
    from vidlake.operators.events import decode_events

    query = start_closed_day_job(decode_events(records, column), lake_path, checkpoint, lateness, once=once)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
