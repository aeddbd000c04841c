"""Jobs that clean the landed events, and reports that need them clean."""

from pyspark.sql import DataFrame, SparkSession

from vidlake.operators import audience
from vidlake.operators.cleaning import clean_events, standardised, unusable_events
from vidlake.plans.lake_jobs import all_events
from vidlake.schemas import ACTIONS, COUNTRIES, DEVICES, EVENT_SCHEMA, PLATFORMS
from vidlake.sources.tables import read_view_events
from vidlake.sources.workspace import new_work_dir


def store_clean_events(events: DataFrame, clean_path: str, unusable_path: str) -> None:
    """Write the clean events and, apart from them, the unusable ones.  Neither folder may exist yet."""
    clean_events(events).write.parquet(clean_path)
    unusable_events(events).write.parquet(unusable_path)


def clean_landed_events(spark: SparkSession, root: str) -> DataFrame:
    """The table of clean events, as stored for later jobs."""
    clean_path = new_work_dir(spark, "clean-events")
    store_clean_events(read_view_events(spark, root), clean_path, new_work_dir(spark, "unusable-events"))
    return spark.read.schema(EVENT_SCHEMA).parquet(clean_path)


def active_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly reach over landed and topic events."""
    return audience.active_viewers(standardised(all_events(spark, root)))


def accounts_in_two_places(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that are probably shared or stolen."""
    return audience.accounts_in_two_places(standardised(read_view_events(spark, root)))


def _label_sql(column: str, allowed: list[str]) -> str:
    cases = " ".join(f"WHEN '{label.lower()}' THEN '{label}'" for label in allowed)
    return f"CASE lower(trim({column}, ' ')) {cases} END AS {column}"


CLEAN_LANDED_EVENTS_SQL = f"""
SELECT DISTINCT user_id, movie_id, {_label_sql("action", ACTIONS)}, "timestamp",
       CASE WHEN duration_seconds BETWEEN 0 AND 3600 THEN duration_seconds END AS duration_seconds,
       {_label_sql("country", COUNTRIES)}, {_label_sql("device", DEVICES)}, {_label_sql("platform", PLATFORMS)},
       CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating, watchlist_added
FROM view_events WHERE "timestamp" IS NOT NULL"""

ACCOUNTS_IN_TWO_PLACES_SQL = f"""
WITH clean AS ({CLEAN_LANDED_EVENTS_SQL}),
     e AS (SELECT user_id, country, "timestamp" AS t FROM clean WHERE user_id IS NOT NULL AND country IS NOT NULL),
     c AS (SELECT * FROM e WHERE EXISTS (SELECT 1 FROM e o WHERE o.user_id = e.user_id AND o.country != e.country
             AND o.t BETWEEN e.t - INTERVAL 1 HOUR AND e.t + INTERVAL 1 HOUR))
SELECT user_id, count(*) AS conflict_events, list_sort(list(DISTINCT country)) AS countries,
       min(t) AS first_conflict_at, max(t) AS last_conflict_at
FROM c GROUP BY user_id"""
