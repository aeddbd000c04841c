"""Streaming jobs run end to end on landed files.

Landed event files and topic records both arrive as Parquet files in a
landing folder here; the same transformations run unchanged on the Kafka
source (see ``vidlake.sources.kafka``).  Each job runs until everything
available is processed, then returns its sink read back as a batch frame.
"""

from pyspark.sql import DataFrame, SparkSession

from vidlake.operators.events import decode_events
from vidlake.plans.events import DAILY_METRICS_SQL
from vidlake.schemas import MERGEABLE_METRICS_SCHEMA, METRIC_KEYS, METRICS_SCHEMA
from vidlake.sources import lake
from vidlake.sources.tables import stream_table
from vidlake.sources.workspace import new_work_dir, streaming_session
from vidlake.streaming import metrics as SM
from vidlake.streaming import sessions as SS
from vidlake.streaming.sinks import read_newest_per_key


def _landed_events(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(streaming_session(spark), root, "view_events")


def _topic_events(spark: SparkSession, root: str) -> DataFrame:
    return decode_events(stream_table(streaming_session(spark), root, "event_messages"))


def _closed_days(spark: SparkSession, events: DataFrame, once: bool) -> DataFrame:
    lake_path, checkpoint = new_work_dir(spark, "lake"), new_work_dir(spark, "checkpoint")
    SM.run_to_completion(SM.start_closed_day_job(events, lake_path, checkpoint, once=once), once)
    return lake.read_metrics(spark, lake_path)


def _live(spark: SparkSession, events: DataFrame) -> DataFrame:
    root, checkpoint = new_work_dir(spark, "live"), new_work_dir(spark, "checkpoint")
    SM.run_to_completion(SM.start_live_job(events, root, checkpoint, once=True), True)
    return read_newest_per_key(spark, root, METRICS_SCHEMA, METRIC_KEYS)


def stream_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Closed-day metrics of landed event files read as a stream."""
    return _closed_days(spark, _landed_events(spark, root), once=True)


def stream_live_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Live metrics of landed event files read as a stream."""
    return _live(spark, _landed_events(spark, root))


def stream_topic_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Continuous topic-to-lake job: decode, close days, append to the lake."""
    return _closed_days(spark, _topic_events(spark, root), once=False)


def daily_catchup_run(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled run: process what the topic holds now, then stop."""
    return _closed_days(spark, _topic_events(spark, root), once=True)


def rebuild_lake_from_topic(spark: SparkSession, root: str) -> DataFrame:
    """Lake replayed from the earliest topic records, with a new checkpoint."""
    lake_path = new_work_dir(spark, "lake")
    replay_into_lake(_topic_events(spark, root), lake_path, new_work_dir(spark, "checkpoint"))
    return lake.read_metrics(spark, lake_path)


def replay_into_lake(events: DataFrame, lake_path: str, checkpoint: str) -> None:
    """Put the closed days of a whole event stream in place of a lake's contents.

    The old lake stays until the replay is complete.  ``checkpoint`` must be new;
    the continuous job can go on from it.
    """
    spark, staging = events.sparkSession, new_work_dir(events.sparkSession, "replayed-lake")
    SM.run_to_completion(SM.start_closed_day_job(events, staging, checkpoint, once=True), True)
    lake.replace_lake(lake.read_metrics(spark, staging, MERGEABLE_METRICS_SCHEMA), lake_path)


def live_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live metrics of the topic stream, late events included."""
    return _live(spark, _topic_events(spark, root))


def _sessions(spark: SparkSession, events: DataFrame) -> DataFrame:
    out, checkpoint = new_work_dir(spark, "sessions"), new_work_dir(spark, "checkpoint")
    query = (
        SS.session_stream(events)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    SM.run_to_completion(query, True)
    return spark.read.schema(SS.SESSION_SCHEMA).parquet(out)


def stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session numbering of landed event files read as a stream."""
    return _sessions(spark, _landed_events(spark, root))


def session_stream(spark: SparkSession, root: str) -> DataFrame:
    """Session numbering of the topic stream."""
    return _sessions(spark, _topic_events(spark, root))


# ----------------------------------------------------------------------------
# Final results when the whole table arrives in one batch, in SQL over a
# ``view_events`` view, used by the tests.

STREAM_DAILY_METRICS_SQL = """
WITH e AS (SELECT * FROM view_events WHERE "timestamp" IS NOT NULL),
     w AS (SELECT timezone('UTC', max("timestamp")) - INTERVAL 1 HOUR AS watermark FROM e)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, movie_id, country, device,
       count(user_id) AS total_views,
       CAST(sum(duration_seconds) AS BIGINT) AS total_duration,
       avg(rating) AS avg_rating,
       CAST(sum(CAST(watchlist_added AS INTEGER)) AS BIGINT) AS watchlist_count
FROM e
WHERE CAST(timezone('UTC', "timestamp") AS DATE) + INTERVAL 1 DAY <= (SELECT watermark FROM w)
GROUP BY ALL"""

STREAM_LIVE_METRICS_SQL = DAILY_METRICS_SQL

STREAM_SESSIONS_SQL = """
WITH e AS (SELECT * FROM view_events WHERE "timestamp" IS NOT NULL),
     s AS (SELECT *, CAST(sum(CASE WHEN action = 'play' THEN 1 ELSE 0 END) OVER (
             PARTITION BY user_id, movie_id ORDER BY "timestamp"
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_id FROM e)
SELECT * FROM s WHERE "timestamp" <= (SELECT max("timestamp") - INTERVAL 1 HOUR FROM e)"""
