import datetime as dt
import json

from pyspark.sql import functions as F

from tests.helpers import rows, spark_rows
from tests.python_decoder import decode
from vidlake.operators import reports as R
from vidlake.operators.events import decode_events
from vidlake.operators.metrics import daily_metrics
from vidlake.operators.sessions import assign_sessions
from vidlake.plans import dashboard, streams, topic
from vidlake.sources.tables import read_event_messages, read_metrics_archive


def _python_daily_metrics(events):
    """Daily metrics of event dicts, one group at a time."""
    groups = {}
    for e in events:
        ts = e["timestamp"]  # naive UTC in both sources
        day = ts.date() if ts is not None else None
        g = groups.setdefault((day, e["movie_id"], e["country"], e["device"]), [0, None, [], None])
        g[0] += e["user_id"] is not None
        if e["duration_seconds"] is not None:
            g[1] = (g[1] or 0) + e["duration_seconds"]
        if e["rating"] is not None:
            g[2].append(e["rating"])
        if e["watchlist_added"] is not None:
            g[3] = (g[3] or 0) + int(e["watchlist_added"])
    return [(*k, v[0], v[1], (sum(v[2]) / len(v[2])) if v[2] else None, v[3]) for k, v in groups.items()]


def _python_decoded(spark, root):
    return [decode(r["value"]) for r in read_event_messages(spark, root).select("value").collect()]


def test_topic_daily_metrics_match_brute_force(spark, data_dir):
    root = f"{data_dir}/odd"
    expected = rows(_python_daily_metrics(_python_decoded(spark, root)))
    assert spark_rows(topic.topic_daily_metrics(spark, root)) == expected


def test_topic_session_stream_matches_batch_numbering(spark, data_dir):
    root = f"{data_dir}/odd"
    decoded = decode_events(read_event_messages(spark, root)).where(F.col("timestamp").isNotNull())
    wm = decoded.agg(F.max("timestamp")).first()[0] - dt.timedelta(hours=1)
    expected = assign_sessions(decoded).where(F.col("timestamp") <= F.lit(wm))
    assert spark_rows(streams.session_stream(spark, root)) == spark_rows(expected)


def test_dashboard_sections_describe_the_newest_day(spark, data_dir):
    root = f"{data_dir}/odd"
    report = dashboard.dashboard_refresh(spark, root).collect()
    sections = {}
    for r in report:
        sections.setdefault(r["section"], []).append(json.loads(r["row"]))
    assert set(sections) == {
        "has_data", "filter_options", "kpis", "detail", "views_by_country", "views_by_device",
        "top_movies", "rating_histogram", "watchlist_vs_rating", "country_engagement",
    }
    latest = R.latest_day(read_metrics_archive(spark, root))
    assert sections["kpis"] == [R.kpis(latest).first().asDict()]
    assert len(sections["detail"]) == latest.count()
    assert {d["event_date"] for d in sections["detail"]} == {str(latest.first()["event_date"])}
    assert sections["has_data"] == [{"has_data": True}]


def test_quarantine_job_routes_every_record_once(spark, data_dir, scratch):
    from vidlake.operators.quality import payload_quarantine
    from vidlake.sources import lake

    root = f"{data_dir}/odd"
    records = read_event_messages(spark, root)
    counts = topic.quarantine_and_aggregate(records, f"{scratch}/q", f"{scratch}/lake")
    assert counts["good"] + counts["quarantined"] == records.count()
    stored = spark.read.schema(topic.QUARANTINE_SCHEMA).parquet(f"{scratch}/q")
    assert spark_rows(stored) == spark_rows(payload_quarantine(records))
    views = lake.read_metrics(spark, f"{scratch}/lake").agg(F.sum("total_views")).first()[0]
    good = decode_events(records).where("timestamp is not null and user_id is not null").count()
    assert views == good


def test_deliveries_add_up_and_reruns_change_nothing(spark, data_dir, scratch):
    from vidlake.sources import lake

    records = read_event_messages(spark, f"{data_dir}/sf0.001")
    deliveries = [records.where("offset % 3 = 0"), records.where("offset % 3 != 0")]

    def state():
        return (
            spark_rows(spark.read.schema(topic.QUARANTINE_SCHEMA).parquet(f"{scratch}/q")),
            spark_rows(lake.read_metrics(spark, f"{scratch}/lake")),
            spark_rows(topic.quarantine_counts(spark, f"{scratch}/q")),
        )

    found = [topic.quarantine_and_aggregate(d, f"{scratch}/q", f"{scratch}/lake") for d in deliveries]
    after = state()
    good = decode_events(records).where("timestamp is not null")
    assert after[1] == spark_rows(daily_metrics(good))
    assert len(after[0]) == found[0]["quarantined"] + found[1]["quarantined"] == records.count() - good.count() > 0
    assert sorted(c[1:] for c in after[2]) == sorted((f["good"], f["quarantined"]) for f in found)
    topic.quarantine_and_aggregate(deliveries[0], f"{scratch}/q", f"{scratch}/lake")
    assert state() == after
