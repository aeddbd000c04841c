"""Jobs over landed viewing events (``view_events``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.operators import activity, approx, audience, engagement, events, metrics, quality, reports, sessions
from vidlake.functions.time import utc_date
from vidlake.sources.tables import read_metrics_archive, read_table, read_view_events


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_view_events(spark, root)


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_metrics(_events(spark, root))


def events_to_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpis(metrics.daily_metrics(_events(spark, root)))


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    return events.enrich_events(_events(spark, root))


def encode_events(spark: SparkSession, root: str) -> DataFrame:
    return events.encode_events(_events(spark, root))


def assign_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.assign_sessions(_events(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_summary(_events(spark, root))


def viewer_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.viewer_daily_activity(_events(spark, root))


def event_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.event_quality_report(_events(spark, root))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_event_report(_events(spark, root))


def approx_unique_viewers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_unique_viewers(_events(spark, root))


def approx_daily_active_viewers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_viewers(_events(spark, root))


def approx_watch_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_watch_time_quantiles(_events(spark, root))


def approx_top_titles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_titles(_events(spark, root))


def sampled_events(spark: SparkSession, root: str) -> DataFrame:
    return approx.sampled_events(_events(spark, root))


def session_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return engagement.session_gap_report(_events(spark, root))


def device_switching(spark: SparkSession, root: str) -> DataFrame:
    return engagement.device_switching(_events(spark, root))


def title_retention(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day return of new viewers per title; the newest observed day is
    the newest one that isn't in the future, so clock-skewed events do not
    count as observation time."""
    from vidlake.operators.models import newest_past_day

    events_ = _events(spark, root)
    per_day = events_.where("timestamp is not null").groupBy(utc_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("views")
    )
    # The archive's first day is the first on which anything was measured.
    opened = read_metrics_archive(spark, root).agg(F.min("event_date")).scalar()
    since = F.coalesce(opened, F.lit("0001-01-01").cast("date"))
    return engagement.title_retention(events_, last_day=newest_past_day(per_day), since=since)


def completion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of plays stopped within the title's running time, per title."""
    return engagement.completion_rate(_events(spark, root), read_table(spark, root, "titles"))


def peak_concurrent_streams(spark: SparkSession, root: str) -> DataFrame:
    """Most streams running at once per day and country, to plan delivery capacity."""
    return audience.peak_concurrent_streams(_events(spark, root))


def similar_titles(spark: SparkSession, root: str) -> DataFrame:
    """Ten titles per title that its viewers also watched."""
    return audience.similar_titles(_events(spark, root))


# ----------------------------------------------------------------------------
# The same jobs in plain SQL over a ``view_events`` view (timestamps with time
# zone), used by the tests as an independent statement of each result.

_UTC_DATE_SQL = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
_IS_PLAY_SQL = "CASE WHEN action = 'play' THEN 1 ELSE 0 END"

DAILY_METRICS_SQL = f"""
SELECT {_UTC_DATE_SQL} AS event_date, movie_id, country, device,
       count(user_id) AS total_views,
       CAST(sum(duration_seconds) AS BIGINT) AS total_duration,
       avg(rating) AS avg_rating,
       CAST(sum(CAST(watchlist_added AS INTEGER)) AS BIGINT) AS watchlist_count
FROM view_events GROUP BY ALL"""

EVENTS_TO_KPIS_SQL = f"""
WITH m AS ({DAILY_METRICS_SQL})
SELECT CAST(coalesce(sum(total_views), 0) AS BIGINT) AS total_views,
       round_even(CAST(coalesce(sum(total_duration), 0) AS DOUBLE) / 3600 * 100, 0) / 100 AS total_hours,
       round_even(avg(avg_rating) * 100, 0) / 100 AS avg_rating,
       CAST(coalesce(sum(watchlist_count), 0) AS BIGINT) AS watchlist_adds
FROM m"""

ENRICH_EVENTS_SQL = f"""
SELECT *, {_UTC_DATE_SQL} AS event_date, {_IS_PLAY_SQL} AS is_play, duration_seconds AS session_duration
FROM view_events"""

ASSIGN_SESSIONS_SQL = f"""
SELECT *, CAST(sum({_IS_PLAY_SQL}) OVER (
         PARTITION BY user_id, movie_id ORDER BY "timestamp" ASC NULLS FIRST
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_id
FROM view_events"""

SESSION_SUMMARY_SQL = f"""
WITH s AS ({ASSIGN_SESSIONS_SQL})
SELECT user_id, movie_id, session_id,
       min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS events, CAST(sum({_IS_PLAY_SQL}) AS BIGINT) AS plays,
       CAST(sum(duration_seconds) AS BIGINT) AS watch_seconds
FROM s WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY user_id, movie_id, session_id"""

VIEWER_DAILY_ACTIVITY_SQL = f"""
SELECT user_id, {_UTC_DATE_SQL} AS event_date, count(*) AS events,
       CAST(sum({_IS_PLAY_SQL}) AS BIGINT) AS plays,
       CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS watch_seconds,
       count(DISTINCT movie_id) AS titles
FROM view_events WHERE user_id IS NOT NULL GROUP BY ALL"""

DUPLICATE_EVENT_REPORT_SQL = f"""
WITH r AS (SELECT *, count(*) AS c FROM view_events GROUP BY ALL)
SELECT {_UTC_DATE_SQL} AS event_date, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS extra_copies
FROM r GROUP BY 1"""


def _quality_sql() -> str:
    from vidlake.operators.quality import LABELLED, RANGED
    from vidlake.schemas import EVENT_COLUMNS

    parts = [f"SELECT '{c}' AS column_name, 'null' AS issue, count(*) FILTER (WHERE \"{c}\" IS NULL) AS rows FROM view_events" for c in EVENT_COLUMNS]
    parts += [
        f"SELECT '{c}', 'out_of_range', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT BETWEEN {lo} AND {hi}) FROM view_events"
        for c, (lo, hi) in RANGED.items()
    ]
    for c, allowed in LABELLED.items():
        values = ", ".join(f"'{v}'" for v in allowed)
        parts.append(f"SELECT '{c}', 'unknown_value', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({values})) FROM view_events")
    return "\nUNION ALL\n".join(parts)


EVENT_QUALITY_REPORT_SQL = _quality_sql()


DEVICE_SWITCHING_SQL = f"""
WITH p AS (
  SELECT {_UTC_DATE_SQL} AS event_date, user_id, movie_id, count(DISTINCT device) AS devices
  FROM view_events
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND device IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY ALL)
SELECT event_date, count(*) AS active_pairs, count(*) FILTER (WHERE devices > 1) AS switching_pairs,
       count(DISTINCT user_id) FILTER (WHERE devices > 1) AS switching_viewers
FROM p GROUP BY event_date"""

COMPLETION_RATE_SQL = """
WITH e AS (SELECT user_id, movie_id, action, "timestamp" AS t FROM view_events
           WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL),
     p AS (SELECT e.*, length_seconds AS l FROM e LEFT JOIN titles USING (movie_id) WHERE action = 'play'),
     j AS (SELECT movie_id, l, EXISTS (SELECT 1 FROM e s WHERE s.action = 'stop' AND s.user_id = p.user_id
             AND s.movie_id = p.movie_id AND s.t > p.t AND s.t <= p.t + to_seconds(p.l)) AS done FROM p)
SELECT movie_id, count(*) AS plays,
       CAST(sum(CASE WHEN l >= 1 THEN CAST(done AS INTEGER) END) AS BIGINT) AS completed,
       sum(CASE WHEN l >= 1 THEN CAST(done AS INTEGER) END) / count(*) AS completion_rate
FROM j GROUP BY movie_id"""

PEAK_CONCURRENT_STREAMS_SQL = """
WITH p AS (SELECT DISTINCT * FROM view_events WHERE action = 'play' AND duration_seconds > 0 AND "timestamp" IS NOT NULL),
     s AS (SELECT country, timezone('UTC', "timestamp") AS t, duration_seconds AS d FROM p),
     c AS (SELECT country, t, 1 AS n FROM s UNION ALL SELECT country, t + to_seconds(d), -1 FROM s
           UNION ALL SELECT country, date_trunc('day', t), 0 FROM s),
     i AS (SELECT country, t, sum(n) AS n FROM c GROUP BY ALL),
     r AS (SELECT country, t, CAST(sum(n) OVER (PARTITION BY country ORDER BY t) AS BIGINT) AS running FROM i),
     o AS (SELECT *, row_number() OVER (PARTITION BY country, CAST(t AS DATE) ORDER BY running DESC, t) AS place FROM r)
SELECT CAST(t AS DATE) AS event_date, country, running AS peak_streams, timezone('UTC', t) AS peak_at
FROM o WHERE place = 1 AND EXISTS (SELECT 1 FROM s WHERE s.country IS NOT DISTINCT FROM o.country AND CAST(s.t AS DATE) = CAST(o.t AS DATE))"""

SIMILAR_TITLES_SQL = """
WITH v AS (SELECT DISTINCT user_id, movie_id FROM view_events WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
     n AS (SELECT movie_id, count(*) AS viewers FROM v GROUP BY movie_id),
     p AS (SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS shared_viewers
           FROM v a JOIN v b ON a.user_id = b.user_id AND a.movie_id != b.movie_id GROUP BY ALL),
     s AS (SELECT p.*, shared_viewers / (x.viewers + y.viewers - shared_viewers) AS similarity
           FROM p JOIN n x ON x.movie_id = p.movie_id JOIN n y ON y.movie_id = similar_movie_id),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS INTEGER) AS rank FROM s)
SELECT movie_id, rank, similar_movie_id, shared_viewers, similarity FROM r WHERE rank <= 10"""
