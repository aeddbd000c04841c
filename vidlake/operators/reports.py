"""Dashboard reports over a daily-metrics frame.

Reports follow the dashboard's NULL rules: sums of nothing are 0, means of
nothing are NULL, and rows with a NULL dimension drop out of per-dimension
breakdowns.  Ratings in reports are means of the stored group means.  Every
report is one aggregation (or a projection) over the metrics, so filters and
column pruning reach the lake scan and partition filters prune directories.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.functions.rounding import round_half_even
from vidlake.schemas import DEVICES, METRIC_KEYS

ALL = "All"


def has_data(metrics: DataFrame) -> DataFrame:
    """One row, ``has_data``: does the frame hold any row?  Reads at most one."""
    return metrics.select(F.lit(1).alias("_one")).limit(1).agg((F.count(F.lit(1)) > 0).alias("has_data"))


def latest_day(metrics: DataFrame) -> DataFrame:
    """All rows of the greatest non-NULL ``event_date``.

    The newest day is a scalar subquery, so on a lake partitioned by day the
    filter becomes a runtime partition filter and only that day is read.
    """
    newest = metrics.agg(F.max("event_date")).scalar()
    return metrics.where(F.col("event_date") == newest)


def filter_metrics(metrics: DataFrame, country: str | None = None, device: str | None = None) -> DataFrame:
    """Rows matching the chosen country and device exactly.

    ``None`` or ``"All"`` skips a filter; NULL keys never match a value.
    """
    out = metrics
    if country is not None and country != ALL:
        out = out.where(F.col("country") == F.lit(country))
    if device is not None and device != ALL:
        out = out.where(F.col("device") == F.lit(device))
    return out


def filter_options(metrics: DataFrame) -> DataFrame:
    """Distinct non-NULL countries and devices as (dimension, value) rows."""
    pairs = metrics.select(
        F.explode(
            F.array(
                F.struct(F.lit("country").alias("dimension"), F.col("country").alias("value")),
                F.struct(F.lit("device").alias("dimension"), F.col("device").alias("value")),
            )
        ).alias("p")
    ).select("p.*")
    return pairs.where(F.col("value").isNotNull()).distinct()


def _kpi_columns() -> list[Column]:
    return [
        F.coalesce(F.sum("total_views"), F.lit(0)).cast("bigint").alias("total_views"),
        round_half_even(F.coalesce(F.sum("total_duration"), F.lit(0)).cast("double") / F.lit(3600.0)).alias(
            "total_hours"
        ),
        round_half_even(F.avg("avg_rating")).alias("avg_rating"),
        F.coalesce(F.sum("watchlist_count"), F.lit(0)).cast("bigint").alias("watchlist_adds"),
    ]


def kpis(metrics: DataFrame) -> DataFrame:
    """Headline figures in one pass: views, watched hours, mean rating, adds.

    Hours and rating are rounded to two places, halves to even; the rating is
    the unweighted mean of the group means.  An empty frame gives 0, 0.0,
    NULL, 0.
    """
    return metrics.agg(*_kpi_columns())


def daily_kpi_trend(metrics: DataFrame) -> DataFrame:
    """The headline figures per stored day, in day order."""
    return (
        metrics.where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(*_kpi_columns())
        .orderBy("event_date")
    )


def views_by_country(metrics: DataFrame) -> DataFrame:
    """Summed views per non-NULL country, in country order."""
    return (
        metrics.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.coalesce(F.sum("total_views"), F.lit(0)).cast("bigint").alias("total_views"))
        .orderBy("country")
    )


def views_by_device(metrics: DataFrame) -> DataFrame:
    """Summed views per non-NULL device and its share of all those views.

    The share divides by a window total over the already aggregated rows (one
    per device), so the extra step costs nothing at any data size.
    """
    per_device = (
        metrics.where(F.col("device").isNotNull())
        .groupBy("device")
        .agg(F.coalesce(F.sum("total_views"), F.lit(0)).cast("bigint").alias("total_views"))
    )
    total = F.sum("total_views").over(Window.partitionBy(F.lit(1)))
    return per_device.select(
        "device",
        "total_views",
        F.try_divide(F.col("total_views").cast("double"), total.cast("double")).alias("share"),
    ).orderBy("device")


def rating_bin(low: float = 0.5, high: float = 5.5, width: float = 1.0) -> Column:
    """Number of the bin that ``avg_rating`` lies in; NULL outside [low, high)."""
    r = F.col("avg_rating")
    first_bin = int(round(low + width / 2))
    return F.when((r >= low) & (r < high), F.floor((r - F.lit(low)) / F.lit(width)) + F.lit(first_bin)).cast("int")


def rating_histogram(metrics: DataFrame, low: float = 0.5, high: float = 5.5, width: float = 1.0) -> DataFrame:
    """Metrics rows per one-star bin of ``avg_rating``.

    Bin k holds ratings in [k - 0.5, k + 0.5), so bins are centred on the
    stars; NULL ratings, ratings outside [low, high) and empty bins are left
    out.  Rows are counted, not events.
    """
    binned = metrics.select(rating_bin(low, high, width).alias("rating_bin")).where("rating_bin IS NOT NULL")
    return binned.groupBy("rating_bin").agg(F.count(F.lit(1)).alias("row_count")).orderBy("rating_bin")


def country_engagement(metrics: DataFrame) -> DataFrame:
    """Per non-NULL country: summed views, seconds and adds, mean group rating."""
    return (
        metrics.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.coalesce(F.sum("total_views"), F.lit(0)).cast("bigint").alias("total_views"),
            F.coalesce(F.sum("total_duration"), F.lit(0)).cast("bigint").alias("total_duration"),
            F.avg("avg_rating").alias("avg_rating"),
            F.coalesce(F.sum("watchlist_count"), F.lit(0)).cast("bigint").alias("watchlist_count"),
        )
        .orderBy("country")
    )


def watchlist_vs_rating(metrics: DataFrame) -> DataFrame:
    """Scatter points: one per metrics row, no aggregation."""
    return metrics.select("avg_rating", "watchlist_count", "total_views", "country")


def _ranked(top: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    # ``top`` holds at most k rows already (TakeOrderedAndProject), so the
    # unpartitioned window below only numbers those k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def top_movies(metrics: DataFrame, k: int = 10, extra: tuple[str, ...] = ()) -> DataFrame:
    """The k metrics rows with most views, ranked without regrouping.

    ``extra`` names further columns to keep.

    Ties go by day, title, country and device ascending, NULLs first; the
    remaining measures only make the order of identical keys deterministic.
    """
    order = [
        F.col("total_views").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in METRIC_KEYS],
        F.col("avg_rating").asc_nulls_first(),
        F.col("watchlist_count").asc_nulls_first(),
        F.col("total_duration").asc_nulls_first(),
    ]
    columns = [*METRIC_KEYS, "total_views", "avg_rating", "watchlist_count", *extra]
    top = metrics.orderBy(*order).limit(k)
    return _ranked(top, order, columns)


def top_movies_per_movie(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The k titles with most views after regrouping rows by title."""
    per_movie = (
        metrics.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.coalesce(F.sum("total_views"), F.lit(0)).cast("bigint").alias("total_views"),
            F.avg("avg_rating").alias("avg_rating"),
            F.coalesce(F.sum("watchlist_count"), F.lit(0)).cast("bigint").alias("watchlist_count"),
        )
    )
    order = [F.col("total_views").desc(), F.col("movie_id").asc()]
    top = per_movie.orderBy(*order).limit(k)
    return _ranked(top, order, ["movie_id", "total_views", "avg_rating", "watchlist_count"])


def title_daily_trend(metrics: DataFrame) -> DataFrame:
    """Views, seconds and adds per (day, title) across countries and devices."""
    return (
        metrics.where(F.col("event_date").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("event_date", "movie_id")
        .agg(
            F.coalesce(F.sum("total_views"), F.lit(0)).cast("bigint").alias("total_views"),
            F.coalesce(F.sum("total_duration"), F.lit(0)).cast("bigint").alias("total_duration"),
            F.coalesce(F.sum("watchlist_count"), F.lit(0)).cast("bigint").alias("watchlist_count"),
        )
    )


def country_device_views(metrics: DataFrame, devices=DEVICES) -> DataFrame:
    """Country-by-device matrix of summed views, one column per device.

    A fixed device list makes this a single aggregation of conditional sums;
    device values outside the list are ignored.
    """
    cols = [
        F.coalesce(F.sum(F.when(F.col("device") == F.lit(d), F.col("total_views"))), F.lit(0))
        .cast("bigint")
        .alias(d)
        for d in devices
    ]
    return metrics.where(F.col("country").isNotNull()).groupBy("country").agg(*cols)
