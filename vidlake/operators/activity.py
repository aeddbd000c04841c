"""Per-viewer activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.time import utc_date
from vidlake.operators.events import is_play


def viewer_daily_activity(events: DataFrame) -> DataFrame:
    """Per (user_id, UTC day): events, plays, watched seconds, distinct titles.

    Rows without a viewer are left out; a NULL timestamp forms a NULL day.
    The distinct-title count is planned by Spark as a two-level aggregate
    (viewer, day, title) then (viewer, day), both partial, so a very active
    viewer does not concentrate in one task.
    """
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", utc_date("timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum(is_play("action")).cast("bigint").alias("plays"),
            F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("bigint").alias("watch_seconds"),
            F.count_distinct("movie_id").alias("titles"),
        )
    )
