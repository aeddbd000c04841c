"""Daily metrics: the aggregate the lake stores.

One row per (event_date, movie_id, country, device), keys compared exactly
and NULL being a key value of its own:

* ``total_views``     -- events with a viewer (non-NULL user_id), any action;
* ``total_duration``  -- summed seconds, NULL when no event had a duration;
* ``avg_rating``      -- mean of the non-NULL ratings, NULL when none;
* ``watchlist_count`` -- true watchlist flags, NULL when every flag is NULL.

The grouping is a partial (map-side) plus final hash aggregate, so a hot
key -- the hit title on one day and device -- is reduced inside every map
task before the shuffle and never lands in one task whole.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.time import utc_date
from vidlake.schemas import METRIC_KEYS, METRICS_COLUMNS


def _event_measures(mergeable: bool):
    aggs = [
        F.count("user_id").alias("total_views"),
        F.sum("duration_seconds").cast("bigint").alias("total_duration"),
        F.avg("rating").alias("avg_rating"),
        F.sum(F.col("watchlist_added").cast("int")).cast("bigint").alias("watchlist_count"),
    ]
    if mergeable:
        aggs += [
            F.sum("rating").cast("bigint").alias("rating_sum"),
            F.count("rating").alias("rating_count"),
        ]
    return aggs


def daily_metrics(events: DataFrame, mergeable: bool = False) -> DataFrame:
    """Aggregate viewing events into daily metrics (UTC days).

    With ``mergeable`` the rows also carry ``rating_sum`` and ``rating_count``
    so that later partial aggregates of the same key can be folded in exactly.
    """
    keyed = events.select(
        utc_date("timestamp").alias("event_date"),
        "movie_id",
        "country",
        "device",
        "user_id",
        "duration_seconds",
        "rating",
        "watchlist_added",
    )
    out = keyed.groupBy(*METRIC_KEYS).agg(*_event_measures(mergeable))
    cols = METRICS_COLUMNS + (["rating_sum", "rating_count"] if mergeable else [])
    return out.select(*cols)


def combine_metrics(*parts: DataFrame) -> DataFrame:
    """Fold mergeable metrics of the same keys into one row per key.

    Views, seconds, watchlist adds and the rating sum and count add up; the
    mean rating is recomputed from them, so it is the mean over all ratings of
    all parts rather than a mean of means.  NULL measures stay NULL only when
    every part is NULL, as a single aggregation would give.
    """
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    written_by = [F.max("written_by").alias("written_by")] if "written_by" in union.columns else []
    out = union.groupBy(*METRIC_KEYS).agg(
        F.sum("total_views").cast("bigint").alias("total_views"),
        F.sum("total_duration").cast("bigint").alias("total_duration"),
        F.sum("watchlist_count").cast("bigint").alias("watchlist_count"),
        F.sum("rating_sum").cast("bigint").alias("rating_sum"),
        F.sum("rating_count").cast("bigint").alias("rating_count"),
        *written_by,
    )
    return out.select(
        *METRIC_KEYS,
        "total_views",
        "total_duration",
        F.try_divide(F.col("rating_sum").cast("double"), F.col("rating_count").cast("double")).alias("avg_rating"),
        "watchlist_count",
        "rating_sum",
        "rating_count",
        *(["written_by"] if written_by else []),
    )


def metrics_restatement_report(metrics: DataFrame) -> DataFrame:
    """Keys stored more than once, with how many distinct measure tuples.

    ``rows`` counts the rows of a key, ``versions`` the distinct
    (total_views, total_duration, avg_rating, watchlist_count) tuples among
    them (NULL equal to NULL), and ``restated`` tells reruns that changed the
    values from byte-identical repeats.
    """
    tuples = F.struct("total_views", "total_duration", "avg_rating", "watchlist_count")
    per_key = metrics.groupBy(*METRIC_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(tuples).alias("versions")
    )
    return per_key.where(F.col("rows") > 1).select(
        *METRIC_KEYS, "rows", "versions", (F.col("versions") > 1).alias("restated")
    )


def merge_restated_metrics(metrics: DataFrame, version=None) -> DataFrame:
    """One current row per key: the row with the greatest ``version``.

    ``version`` orders rows by when they were written (for example the lake
    file's modification time and the row's position in it); by default the
    file metadata of a Parquet-backed frame is used.  ``max_by`` is a
    partial aggregate, so a key written many times is reduced map-side.
    """
    if version is None:
        version = F.struct(
            F.col("_metadata.file_modification_time"),
            F.col("_metadata.file_path"),
            F.col("_metadata.row_index"),
        )
    measures = F.struct("total_views", "total_duration", "avg_rating", "watchlist_count")
    latest = metrics.groupBy(*METRIC_KEYS).agg(F.max_by(measures, version).alias("_m"))
    return latest.select(*METRIC_KEYS, "_m.*")
