"""The physical plans the jobs rely on for scale."""

import re

from vidlake.operators import reports as R
from vidlake.operators.events import decode_events
from vidlake.operators.metrics import daily_metrics
from vidlake.operators.sessions import assign_sessions
from vidlake.sources import lake
from vidlake.sources.tables import read_event_messages, read_metrics_archive, read_view_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_filters_reach_the_scan(spark, data_dir):
    plan = _plan(R.filter_metrics(read_metrics_archive(spark, f"{data_dir}/sf0.01"), "US", "web"))
    assert "PushedFilters" in plan and "EqualTo(country,US)" in plan and "EqualTo(device,web)" in plan


def test_slice_and_newest_day_prune_lake_directories(spark, data_dir, scratch):
    lake.write_metrics(read_metrics_archive(spark, f"{data_dir}/sf0.001"), f"{scratch}/lake")
    metrics = lake.read_metrics(spark, f"{scratch}/lake")
    sliced = _plan(R.filter_metrics(metrics, "US", "web"))
    assert "PartitionFilters" in sliced and "(country#" in sliced
    newest = _plan(R.latest_day(metrics))
    assert re.search(r"PartitionFilters: \[isnotnull\(event_date#\d+\), \(event_date#\d+ = Subquery", newest)


def test_reports_prune_columns(spark, data_dir):
    plan = _plan(R.views_by_country(read_metrics_archive(spark, f"{data_dir}/sf0.01")))
    assert "ReadSchema: struct<country:string,total_views:bigint>" in plan


def test_top_k_is_take_ordered(spark, data_dir):
    assert "TakeOrderedAndProject" in _plan(R.top_movies(read_metrics_archive(spark, f"{data_dir}/sf0.01")))


def test_aggregations_are_partial_then_final(spark, data_dir):
    plan = _plan(daily_metrics(read_view_events(spark, f"{data_dir}/sf0.01")))
    assert plan.count("HashAggregate") >= 2


def test_batch_jobs_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for df in (
        daily_metrics(decode_events(read_event_messages(spark, root))),
        assign_sessions(read_view_events(spark, root)),
        R.kpis(read_metrics_archive(spark, root)),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_events_are_parsed_once_per_record(spark, data_dir):
    """The other parse is the strict check, which only flagged records reach."""
    plan = _plan(decode_events(read_event_messages(spark, f"{data_dir}/sf0.01")))
    assert plan.count("from_json(StructField") == 1
    assert plan.count("from_json(MapType") == 1
    assert plan.count("from_json") == 2
