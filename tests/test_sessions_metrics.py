import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.fixtures import EDGE_DAILY_METRICS, EDGE_EVENTS, edge_events
from tests.helpers import assert_matches_sql, rows, spark_rows
from vidlake.operators import reports as R
from vidlake.operators.metrics import combine_metrics, daily_metrics, merge_restated_metrics, metrics_restatement_report
from vidlake.operators.sessions import assign_sessions, session_summary
from vidlake.plans import events as event_jobs
from vidlake.plans import reporting
from vidlake.schemas import EVENT_COLUMNS, EVENT_SCHEMA, METRICS_SCHEMA
from vidlake.sources.tables import read_metrics_archive, read_view_events


def test_session_ids_on_edge_cases(spark):
    got = assign_sessions(edge_events(spark)).collect()
    by_row = {(r["user_id"], r["movie_id"], r["action"], r["duration_seconds"]): r["session_id"] for r in got}
    for e in EDGE_EVENTS:
        assert by_row[(e[0], e[1], e[2], e[4])] == e[10]


def _plain_window(events):
    w = Window.partitionBy("user_id", "movie_id").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    play = F.when(F.col("action") == "play", 1).otherwise(0)
    return events.select(*EVENT_COLUMNS, F.sum(play).over(w).cast("bigint").alias("session_id"))


@pytest.mark.parametrize(
    "grains",
    [{}, {"coarse_micros": 10_000_000, "fine_micros": 1_000}, {"busy_events": 0}, {"busy_events": 0, "coarse_micros": 10_000_000, "fine_micros": 1_000}],
)
def test_three_level_count_equals_a_plain_window(spark, data_dir, grains):
    events = read_view_events(spark, f"{data_dir}/odd")
    assert spark_rows(assign_sessions(events, **grains)) == spark_rows(_plain_window(events))


def test_session_summary_matches_sql(spark, data_dir):
    assert_matches_sql(session_summary(read_view_events(spark, f"{data_dir}/odd")), f"{data_dir}/odd", event_jobs.SESSION_SUMMARY_SQL)


def test_daily_metrics_on_edge_cases(spark):
    assert spark_rows(daily_metrics(edge_events(spark))) == rows(EDGE_DAILY_METRICS)


def test_daily_metrics_law_views_equal_viewer_rows(spark, data_dir):
    events = read_view_events(spark, f"{data_dir}/odd")
    total = daily_metrics(events).agg(F.sum("total_views")).first()[0]
    assert total == events.where(F.col("user_id").isNotNull()).count()


def test_daily_metrics_do_not_depend_on_partitioning(spark, data_dir):
    events = read_view_events(spark, f"{data_dir}/odd")
    assert spark_rows(daily_metrics(events.repartition(3))) == spark_rows(daily_metrics(events.repartition(17, "movie_id")))


def test_combined_partial_metrics_equal_one_aggregation(spark, data_dir):
    events = read_view_events(spark, f"{data_dir}/odd")
    a, b = events.randomSplit([0.5, 0.5], seed=3)
    merged = combine_metrics(daily_metrics(a, mergeable=True), daily_metrics(b, mergeable=True))
    cols = ["event_date", "movie_id", "country", "device", "total_views", "total_duration", "avg_rating", "watchlist_count"]
    assert spark_rows(merged.select(*cols)) == spark_rows(daily_metrics(events))


def _metrics(spark):
    return daily_metrics(edge_events(spark))


def test_reports_on_edge_cases(spark):
    m = _metrics(spark)
    assert R.kpis(m).first().asDict() == {"total_views": 7, "total_hours": 1.04, "avg_rating": 2.33, "watchlist_adds": 3}
    empty = R.kpis(m.where("false")).first().asDict()
    assert empty == {"total_views": 0, "total_hours": 0.0, "avg_rating": None, "watchlist_adds": 0}
    assert [tuple(r) for r in R.views_by_device(m).select("device", "total_views").collect()] == [("mobile", 1), ("tablet", 1), ("web", 5)]
    assert [tuple(r) for r in R.rating_histogram(m).collect()] == [(1, 1), (2, 1), (4, 1)]
    assert [tuple(r) for r in R.country_engagement(m).collect()] == [("UK", 1, 0, None, 0), ("US", 5, 155, 2.5, 2)]
    assert [tuple(r)[:3] for r in R.top_movies_per_movie(m).collect()] == [(1, "m1", 6), (2, "m2", 1)]
    assert R.latest_day(m).count() == 2
    assert R.has_data(m).first()[0] is True and R.has_data(m.where("false")).first()[0] is False


@pytest.mark.parametrize("seconds, hours", [(18, 0.0), (90, 0.02), (1962, 0.55)])
def test_hours_round_like_numpy(spark, seconds, hours):
    df = spark.createDataFrame([(dt.date(2025, 6, 1), "m", "US", "web", 1, seconds, None, 0)], METRICS_SCHEMA)
    assert R.kpis(df).first()["total_hours"] == hours


def test_filter_all_and_none_skip(spark):
    m = _metrics(spark)
    assert R.filter_metrics(m, "All", None).count() == m.count()
    assert R.filter_metrics(m, "US", "web").count() == 3


@pytest.mark.parametrize(
    "name",
    ["kpis", "views_by_country", "views_by_device", "rating_histogram", "country_engagement", "top_movies",
     "top_movies_per_movie", "latest_day_top_movies", "title_daily_trend", "country_device_views",
     "metrics_restatement_report", "daily_kpi_trend", "filter_options", "latest_day_metrics"],
)
def test_reports_match_sql_on_odd_rows(spark, data_dir, name):
    root = f"{data_dir}/odd"
    sql = getattr(reporting, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(reporting, name)(spark, root), root, sql)


def test_restatements_and_current_rows(spark, data_dir):
    archive = read_metrics_archive(spark, f"{data_dir}/odd")
    report = metrics_restatement_report(archive)
    merged = merge_restated_metrics(archive)
    keys = ["event_date", "movie_id", "country", "device"]
    assert merged.count() == archive.select(*keys).distinct().count()
    assert report.where("rows < 2").count() == 0
    assert report.where("restated != (versions > 1)").count() == 0


def test_country_views_add_up_to_the_kpi_without_null_keys(spark, data_dir):
    m = read_metrics_archive(spark, f"{data_dir}/sf0.01").where("country is not null")
    assert R.views_by_country(m).agg(F.sum("total_views")).first()[0] == R.kpis(m).first()["total_views"]


def test_hot_pair_numbering_and_plan(spark):
    # Made-up events: one logged-out viewer on one title holds a third of
    # all rows, with ties, NULL times and plays spread over several hours.
    rows_ = []
    base = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    for i in range(6000):
        t = None if i % 997 == 0 else base + dt.timedelta(seconds=(i * 7) % 20000, microseconds=(i % 3) * 250000)
        rows_.append((None, "movie_1", "play" if i % 5 == 0 else "pause", t, i % 60, "US", "web", "web", None, False))
    for i in range(12000):
        t = base + dt.timedelta(seconds=i * 13)
        rows_.append((f"user_{i % 400}", f"movie_{i % 37}", "play" if i % 3 == 0 else "seek", t, 5, "UK", "tv", "tv", 3, None))
    events = spark.createDataFrame(rows_, EVENT_SCHEMA)
    numbered = assign_sessions(events)
    assert spark_rows(numbered) == spark_rows(_plain_window(events))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    raw_windows = [line for line in plan.splitlines() if "Window [" in line and "_within" in line]
    assert raw_windows and all("_g2" in line for line in raw_windows)
    # With the hot pair alone cut into slots, and with all pairs.
    for busy_events in (1000, 0):
        assert spark_rows(assign_sessions(events, busy_events=busy_events)) == spark_rows(numbered)


def test_events_of_quiet_pairs_are_moved_once(spark):
    numbered = assign_sessions(edge_events(spark))
    numbered.collect()
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.split("Initial Plan")[0].splitlines() if "Exchange hashpartitioning" in line]
    assert sum("_bucket" not in line for line in moved) == 1


def test_session_counts_add_three_columns_to_the_moved_events(spark):
    plans, widths = [assign_sessions(edge_events(spark))._jdf.queryExecution().optimizedPlan()], []
    while plans:
        plan = plans.pop()
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
        if plan.nodeName() == "Union":
            widths.append(plan.output().size())
    assert max(widths) == len(EVENT_COLUMNS) + 3
