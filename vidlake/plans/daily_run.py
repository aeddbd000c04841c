"""The whole daily run: publish what landed, store its metrics, report the newest day.

Every step continues where it stopped.  The stream's checkpoint knows which
landed files are published, and the lake knows which records it holds.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.functions.rounding import round_half_even
from vidlake.operators.reports import rating_bin, top_movies
from vidlake.plans.events import DAILY_METRICS_SQL
from vidlake.plans.lake_jobs import merge_records_into_lake
from vidlake.schemas import TOPIC_SCHEMA
from vidlake.sources import lake
from vidlake.sources.kafka import topic_records
from vidlake.sources.tables import stream_table
from vidlake.sources.workspace import new_work_dir

RUN_DATE = dt.date(2025, 6, 21)
DELIVERED_SCHEMA = T.StructType([TOPIC_SCHEMA[c] for c in ("key", "value", "topic", "offset", "partition")])


def publish_new_events(landed: DataFrame, topic_path: str, checkpoint: str) -> None:
    """Publish each event that landed since the last run as one unkeyed record, then stop.

    ``landed`` is a stream.  The records go to a folder that stands for the
    topic, where every delivery is a partition of its own.  A delivery that was
    cut off is written anew as a whole; one that can't be written fails the run,
    and the next run repeats it.
    """

    def deliver(events: DataFrame, delivery: int) -> None:
        records = topic_records(events).withColumn("offset", F.monotonically_increasing_id())
        records.write.mode("overwrite").parquet(f"{topic_path}/partition={delivery}")

    landed.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def newest_day_report(metrics: DataFrame, run_date: dt.date) -> DataFrame:
    """The newest stored day up to ``run_date`` in sections: total, country, device, rating and top.

    Days after it come from clocks that run ahead.  All sections but the top
    titles are grouping sets of one scan over that day's directories.
    """
    newest = metrics.where(F.col("event_date") <= F.lit(run_date)).agg(F.max("event_date")).scalar()
    day = metrics.where(F.col("event_date") == newest)

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)

    keys = ["country", "device", "position"]
    sets = day.withColumn("position", rating_bin()).groupingSets([[], *([k] for k in keys)], *keys).agg(
        F.when(F.grouping("country") == 0, "country").when(F.grouping("device") == 0, "device").when(F.grouping("position") == 0, "rating").otherwise("total").alias("section"),
        F.max("event_date").alias("event_date"),
        *(total(c) for c in ("total_views", "total_duration", "watchlist_count")),
        F.avg("avg_rating").alias("avg_rating"),
        F.count("*").alias("row_count"),
    )
    whole = F.col("section") == "total"
    sets = sets.where(whole | F.coalesce(F.col("country"), F.col("device"), F.col("position").cast("string")).isNotNull())
    sets = sets.withColumns({
        "movie_id": F.lit(None).cast("string"),
        "avg_rating": F.when(whole, round_half_even(F.col("avg_rating"))).otherwise(F.col("avg_rating")),
        "total_hours": F.when(whole, round_half_even(F.col("total_duration") / F.lit(3600.0))),
    })
    top = top_movies(day, extra=("total_duration",)).withColumnRenamed("rank", "position").na.fill(0, ["total_views", "total_duration", "watchlist_count"])
    top = top.withColumns({"section": F.lit("top"), "total_hours": F.lit(None).cast("double"), "row_count": F.lit(1).cast("bigint")})
    columns = ["section", "position", "event_date", "movie_id", "country", "device", "total_views", "total_duration", "avg_rating", "watchlist_count", "total_hours", "row_count"]
    return sets.select(*columns).unionByName(top.select(*columns))


def run_daily(landed: DataFrame, topic_path: str, lake_path: str, checkpoint: str, run_date: dt.date) -> DataFrame:
    """Publish, store and report; ``landed`` is a stream of events.  Running it again without new events changes nothing."""
    spark = landed.sparkSession
    publish_new_events(landed, topic_path, checkpoint)
    delivered = lake.read_metrics(spark, topic_path, DELIVERED_SCHEMA)
    merge_records_into_lake(spark, delivered, lake_path)
    return newest_day_report(lake.read_metrics(spark, lake_path), run_date)


def events_to_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Report of the newest day after a first run over all landed events."""
    topic_path, lake_path, checkpoint = (new_work_dir(spark, name) for name in ("topic", "lake", "checkpoint"))
    return run_daily(stream_table(spark, root, "view_events"), topic_path, lake_path, checkpoint, RUN_DATE)


EVENTS_TO_DASHBOARD_SQL = f"""
WITH m AS ({DAILY_METRICS_SQL}),
     d AS (SELECT *, CASE WHEN avg_rating >= 0.5 AND avg_rating < 5.5 THEN CAST(floor(avg_rating + 0.5) AS INTEGER) END AS bin
           FROM m WHERE event_date = (SELECT max(event_date) FROM m WHERE event_date <= DATE '{RUN_DATE}')),
     g AS (SELECT CASE WHEN grouping(country) = 0 THEN 'country' WHEN grouping(device) = 0 THEN 'device'
                       WHEN grouping(bin) = 0 THEN 'rating' ELSE 'total' END AS section,
                  bin AS position, max(event_date) AS event_date, CAST(NULL AS VARCHAR) AS movie_id, country, device,
                  coalesce(sum(total_views), 0) AS total_views, coalesce(sum(total_duration), 0) AS total_duration,
                  avg(avg_rating) AS avg_rating, coalesce(sum(watchlist_count), 0) AS watchlist_count, count(*) AS row_count
           FROM d GROUP BY GROUPING SETS ((), (country), (device), (bin)) HAVING count(*) > 0),
     t AS (SELECT *, row_number() OVER (ORDER BY total_views DESC NULLS LAST, movie_id NULLS FIRST, country NULLS FIRST, device NULLS FIRST) AS place FROM d)
SELECT section, position, event_date, movie_id, country, device, CAST(total_views AS BIGINT) AS total_views,
       CAST(total_duration AS BIGINT) AS total_duration, CASE section WHEN 'total' THEN round_even(avg_rating, 2) ELSE avg_rating END AS avg_rating,
       CAST(watchlist_count AS BIGINT) AS watchlist_count, CASE section WHEN 'total' THEN round_even(total_duration / 3600, 2) END AS total_hours, row_count
FROM g WHERE section = 'total' OR coalesce(country, device, CAST(position AS VARCHAR)) IS NOT NULL
UNION ALL
SELECT 'top', CAST(place AS INTEGER), event_date, movie_id, country, device, coalesce(total_views, 0), coalesce(total_duration, 0), avg_rating,
       coalesce(watchlist_count, 0), NULL, 1 FROM t WHERE place <= 10"""
