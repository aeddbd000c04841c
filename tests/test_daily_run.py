import datetime as dt
import pathlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, spark_rows
from vidlake.operators.metrics import daily_metrics
from vidlake.plans import daily_run
from vidlake.sources.tables import read_view_events, stream_table


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_report_matches_sql(spark, data_dir, size):
    assert_matches_sql(daily_run.events_to_dashboard(spark, f"{data_dir}/{size}"), f"{data_dir}/{size}", daily_run.EVENTS_TO_DASHBOARD_SQL)


def test_a_later_run_adds_only_what_landed_since(spark, data_dir, scratch):
    events = read_view_events(spark, f"{data_dir}/sf0.001").where("timestamp >= '2025-06-21' AND timestamp < '2025-06-22' AND device = 'web'")
    places = [f"{scratch}/{name}" for name in ("topic", "lake", "checkpoint")]

    def run():
        return spark_rows(daily_run.run_daily(stream_table(spark, f"{scratch}/landed", "view_events"), *places, dt.date(2025, 6, 21)))

    early = F.pmod(F.hash("user_id"), F.lit(2)) == 0
    pathlib.Path(f"{scratch}/landed").mkdir()
    pq.write_table(events.where(early).toArrow(), f"{scratch}/landed/view_events-1.parquet")
    first = run()
    assert run() == first == spark_rows(daily_run.newest_day_report(daily_metrics(events.where(early)), dt.date(2025, 6, 21)))
    pq.write_table(events.where(~early).toArrow(), f"{scratch}/landed/view_events-2.parquet")
    assert run() == spark_rows(daily_run.newest_day_report(daily_metrics(events), dt.date(2025, 6, 21)))
    assert spark.read.parquet(places[0]).count() == events.count()


def test_a_failed_delivery_fails_the_run_and_is_repeated(spark, data_dir, scratch):
    landed = stream_table(spark, f"{data_dir}/sf0.001", "view_events")
    pathlib.Path(f"{scratch}/blocked").write_text("a file where the topic's folder should be")
    with pytest.raises(StreamingQueryException):
        daily_run.publish_new_events(landed, f"{scratch}/blocked", f"{scratch}/checkpoint")
    daily_run.publish_new_events(landed, f"{scratch}/topic", f"{scratch}/checkpoint")
    assert spark.read.parquet(f"{scratch}/topic").count() == read_view_events(spark, f"{data_dir}/sf0.001").count()


def test_no_day_up_to_the_run_date_gives_no_rows(spark, data_dir):
    metrics = daily_metrics(read_view_events(spark, f"{data_dir}/sf0.001"))
    assert daily_run.newest_day_report(metrics, dt.date(1900, 1, 1)).count() == 0
