"""Dashboard reports over the stored daily metrics (``metrics_archive``)."""

from pyspark.sql import DataFrame, SparkSession

from vidlake.operators import metrics as M
from vidlake.operators import reports as R
from vidlake.sources.tables import read_metrics_archive

# The slice the dashboard opens with.
DEFAULT_COUNTRY = "US"
DEFAULT_DEVICE = "web"


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_metrics_archive(spark, root)


def has_data(spark: SparkSession, root: str) -> DataFrame:
    return R.has_data(_metrics(spark, root))


def latest_day_metrics(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_day(_metrics(spark, root))


def filter_metrics(spark: SparkSession, root: str, country=DEFAULT_COUNTRY, device=DEFAULT_DEVICE) -> DataFrame:
    return R.filter_metrics(_metrics(spark, root), country, device)


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return R.filter_options(_metrics(spark, root))


def kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.kpis(_metrics(spark, root))


def slice_kpis(spark: SparkSession, root: str, country=DEFAULT_COUNTRY, device=DEFAULT_DEVICE) -> DataFrame:
    return R.kpis(R.filter_metrics(_metrics(spark, root), country, device))


def latest_day_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.kpis(R.latest_day(_metrics(spark, root)))


def daily_kpi_trend(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_kpi_trend(_metrics(spark, root))


def views_by_country(spark: SparkSession, root: str) -> DataFrame:
    return R.views_by_country(_metrics(spark, root))


def views_by_device(spark: SparkSession, root: str) -> DataFrame:
    return R.views_by_device(_metrics(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    return R.rating_histogram(_metrics(spark, root))


def country_engagement(spark: SparkSession, root: str) -> DataFrame:
    return R.country_engagement(_metrics(spark, root))


def watchlist_vs_rating(spark: SparkSession, root: str) -> DataFrame:
    return R.watchlist_vs_rating(_metrics(spark, root))


def top_movies(spark: SparkSession, root: str) -> DataFrame:
    return R.top_movies(_metrics(spark, root))


def top_movies_per_movie(spark: SparkSession, root: str) -> DataFrame:
    return R.top_movies_per_movie(_metrics(spark, root))


def latest_day_top_movies(spark: SparkSession, root: str) -> DataFrame:
    return R.top_movies(R.latest_day(_metrics(spark, root)))


def title_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return R.title_daily_trend(_metrics(spark, root))


def country_device_views(spark: SparkSession, root: str) -> DataFrame:
    return R.country_device_views(_metrics(spark, root))


def metrics_restatement_report(spark: SparkSession, root: str) -> DataFrame:
    return M.metrics_restatement_report(_metrics(spark, root))


def merge_restated_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.merge_restated_metrics(_metrics(spark, root))


# ----------------------------------------------------------------------------
# The same reports in plain SQL over a ``metrics_archive`` view, used by the
# tests as an independent statement of each result.

_KPI_SQL = """
    CAST(coalesce(sum(total_views), 0) AS BIGINT) AS total_views,
    round_even(CAST(coalesce(sum(total_duration), 0) AS DOUBLE) / 3600 * 100, 0) / 100 AS total_hours,
    round_even(avg(avg_rating) * 100, 0) / 100 AS avg_rating,
    CAST(coalesce(sum(watchlist_count), 0) AS BIGINT) AS watchlist_adds"""

_NEWEST_DAY_SQL = "event_date = (SELECT max(event_date) FROM metrics_archive)"

_TOP_ROWS_ORDER_SQL = """total_views DESC, event_date ASC NULLS FIRST, movie_id ASC NULLS FIRST,
    country ASC NULLS FIRST, device ASC NULLS FIRST, avg_rating ASC NULLS FIRST,
    watchlist_count ASC NULLS FIRST, total_duration ASC NULLS FIRST"""

HAS_DATA_SQL = "SELECT count(*) > 0 AS has_data FROM metrics_archive"

LATEST_DAY_METRICS_SQL = f"SELECT * FROM metrics_archive WHERE {_NEWEST_DAY_SQL}"

FILTER_METRICS_SQL = "SELECT * FROM metrics_archive WHERE country = 'US' AND device = 'web'"

FILTER_OPTIONS_SQL = """
SELECT DISTINCT 'country' AS dimension, country AS value FROM metrics_archive WHERE country IS NOT NULL
UNION
SELECT DISTINCT 'device' AS dimension, device AS value FROM metrics_archive WHERE device IS NOT NULL"""

KPIS_SQL = f"SELECT {_KPI_SQL} FROM metrics_archive"

SLICE_KPIS_SQL = f"SELECT {_KPI_SQL} FROM metrics_archive WHERE country = 'US' AND device = 'web'"

LATEST_DAY_KPIS_SQL = f"SELECT {_KPI_SQL} FROM metrics_archive WHERE {_NEWEST_DAY_SQL}"

DAILY_KPI_TREND_SQL = f"""
SELECT event_date, {_KPI_SQL}
FROM metrics_archive WHERE event_date IS NOT NULL GROUP BY event_date ORDER BY event_date"""

VIEWS_BY_COUNTRY_SQL = """
SELECT country, CAST(coalesce(sum(total_views), 0) AS BIGINT) AS total_views
FROM metrics_archive WHERE country IS NOT NULL GROUP BY country ORDER BY country"""

VIEWS_BY_DEVICE_SQL = """
WITH d AS (
  SELECT device, CAST(coalesce(sum(total_views), 0) AS BIGINT) AS total_views
  FROM metrics_archive WHERE device IS NOT NULL GROUP BY device)
SELECT device, total_views, CAST(total_views AS DOUBLE) / nullif(sum(total_views) OVER (), 0) AS share
FROM d ORDER BY device"""

RATING_HISTOGRAM_SQL = """
SELECT CAST(floor(avg_rating + 0.5) AS INTEGER) AS rating_bin, count(*) AS row_count
FROM metrics_archive WHERE avg_rating >= 0.5 AND avg_rating < 5.5 GROUP BY 1 ORDER BY 1"""

COUNTRY_ENGAGEMENT_SQL = """
SELECT country,
       CAST(coalesce(sum(total_views), 0) AS BIGINT) AS total_views,
       CAST(coalesce(sum(total_duration), 0) AS BIGINT) AS total_duration,
       avg(avg_rating) AS avg_rating,
       CAST(coalesce(sum(watchlist_count), 0) AS BIGINT) AS watchlist_count
FROM metrics_archive WHERE country IS NOT NULL GROUP BY country ORDER BY country"""

WATCHLIST_VS_RATING_SQL = "SELECT avg_rating, watchlist_count, total_views, country FROM metrics_archive"

TOP_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_TOP_ROWS_ORDER_SQL}) AS INTEGER) AS rank,
       event_date, movie_id, country, device, total_views, avg_rating, watchlist_count
FROM metrics_archive QUALIFY rank <= 10 ORDER BY rank"""

LATEST_DAY_TOP_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_TOP_ROWS_ORDER_SQL}) AS INTEGER) AS rank,
       event_date, movie_id, country, device, total_views, avg_rating, watchlist_count
FROM metrics_archive WHERE {_NEWEST_DAY_SQL} QUALIFY rank <= 10 ORDER BY rank"""

TOP_MOVIES_PER_MOVIE_SQL = """
WITH m AS (
  SELECT movie_id,
         CAST(coalesce(sum(total_views), 0) AS BIGINT) AS total_views,
         avg(avg_rating) AS avg_rating,
         CAST(coalesce(sum(watchlist_count), 0) AS BIGINT) AS watchlist_count
  FROM metrics_archive WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, movie_id) AS INTEGER) AS rank,
       movie_id, total_views, avg_rating, watchlist_count
FROM m QUALIFY rank <= 10 ORDER BY rank"""

TITLE_DAILY_TREND_SQL = """
SELECT event_date, movie_id,
       CAST(coalesce(sum(total_views), 0) AS BIGINT) AS total_views,
       CAST(coalesce(sum(total_duration), 0) AS BIGINT) AS total_duration,
       CAST(coalesce(sum(watchlist_count), 0) AS BIGINT) AS watchlist_count
FROM metrics_archive WHERE event_date IS NOT NULL AND movie_id IS NOT NULL GROUP BY event_date, movie_id"""

COUNTRY_DEVICE_VIEWS_SQL = """
SELECT country,
       CAST(coalesce(sum(total_views) FILTER (WHERE device = 'web'), 0) AS BIGINT) AS web,
       CAST(coalesce(sum(total_views) FILTER (WHERE device = 'mobile'), 0) AS BIGINT) AS mobile,
       CAST(coalesce(sum(total_views) FILTER (WHERE device = 'smart_tv'), 0) AS BIGINT) AS smart_tv,
       CAST(coalesce(sum(total_views) FILTER (WHERE device = 'tablet'), 0) AS BIGINT) AS tablet
FROM metrics_archive WHERE country IS NOT NULL GROUP BY country"""

METRICS_RESTATEMENT_REPORT_SQL = """
WITH v AS (
  SELECT event_date, movie_id, country, device, total_views, total_duration, avg_rating, watchlist_count,
         count(*) AS n
  FROM metrics_archive GROUP BY ALL)
SELECT event_date, movie_id, country, device, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions,
       count(*) > 1 AS restated
FROM v GROUP BY event_date, movie_id, country, device HAVING sum(n) > 1"""
