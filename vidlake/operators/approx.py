"""Approximate aggregates and sampling for exploration at scale.

Distinct viewers use Spark's HyperLogLog++ (``approx_count_distinct``), a
fixed-size partial aggregate, so a day or title with a huge audience costs
the same memory as a small one.  Quantiles use ``percentile_approx``
(Greenwald-Khanna summaries merged across tasks); every returned quantile is
a value that occurs in the data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlake.functions.time import utc_date


def approx_unique_viewers(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct viewers per (event_date, title); NULL keys are groups."""
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy(utc_date("timestamp").alias("event_date"), "movie_id")
        .agg(F.approx_count_distinct("user_id", rsd).alias("viewers_estimate"))
    )


def approx_daily_active_viewers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct viewers per UTC day over all titles and slices."""
    return (
        events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("event_date"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("viewers_estimate"))
    )


def approx_watch_time_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device: event count and approximate p50, p90, p99 of seconds watched.

    ``accuracy`` bounds the rank error at 1 / accuracy of the device's events.
    """
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    per_device = (
        events.where(F.col("device").isNotNull() & F.col("duration_seconds").isNotNull())
        .groupBy("device")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    )
    return per_device.select(
        "device",
        "events",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_top_titles(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most-viewed titles with their view counts.

    Counting per title is a partial aggregate whose output has one row per
    title, so the exact count is as cheap as a sketch here and its error is
    zero; ``orderBy().limit()`` becomes a per-task top-k merged once.
    """
    counts = (
        events.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("views_estimate"))
    )
    order = [F.col("views_estimate").desc(), F.col("movie_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "movie_id", "views_estimate")


def sampled_events(events: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample: each row, each copy of a repeated row on its own, is
    kept with probability ``fraction``.  A row's place in its file decides, so
    the same seed and files give the same rows however the scan is split."""
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return events.where(F.pmod(place, F.lit(1_000_000)) < round(fraction * 1_000_000))
