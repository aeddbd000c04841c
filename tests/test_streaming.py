import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, rows, spark_rows
from tests.python_decoder import decode
from vidlake.operators.events import decode_events
from vidlake.operators.metrics import daily_metrics
from vidlake.operators.reports import kpis
from vidlake.plans import streams, topic_streams
from vidlake.schemas import EVENT_SCHEMA, MERGEABLE_METRICS_SCHEMA, METRIC_KEYS, METRICS_SCHEMA, TOPIC_SCHEMA
from vidlake.sources import lake
from vidlake.sources.tables import read_event_messages, stream_table
from vidlake.streaming import metrics as SM
from vidlake.streaming import topic as ST
from vidlake.streaming.sinks import lake_append_writer, read_batches, read_newest_per_key

UTC = dt.timezone.utc


def _write_events(folder, step, times):
    """One landed file of single-key events (invented for the test)."""
    n = len(times)
    table = pa.table(
        {
            "user_id": ["u1"] * n, "movie_id": ["m1"] * n, "action": ["play"] * n,
            "timestamp": pa.array([t.replace(tzinfo=UTC) if t else None for t in times], pa.timestamp("us", tz="UTC")),
            "duration_seconds": pa.array([10] * n, pa.int32()), "country": ["US"] * n, "device": ["web"] * n,
            "platform": ["web"] * n, "rating": pa.array([None] * n, pa.int32()), "watchlist_added": [False] * n,
        }
    )
    pq.write_table(table, f"{folder}/view_events-{step:03d}.parquet")


def _views(df):
    return {r["event_date"]: r["total_views"] for r in df.collect()}


D = dt.datetime
STEPS = [
    [D(2025, 6, 1, 10), D(2025, 6, 1, 12), None],
    [D(2025, 6, 2, 0, 30)],
    [D(2025, 6, 1, 23, 45), D(2025, 6, 2, 2)],
    [D(2025, 6, 1, 8)],
    [D(2025, 6, 4)],
    [],
]
d1, d2, d4 = dt.date(2025, 6, 1), dt.date(2025, 6, 2), dt.date(2025, 6, 4)
CLOSED = [{}, {}, {d1: 3}, {d1: 3}, {d1: 3, d2: 2}, {d1: 3, d2: 2}]
LIVE = [
    {d1: 2, None: 1},
    {d1: 2, d2: 1, None: 1},
    {d1: 3, d2: 2, None: 1},
    {d1: 4, d2: 2, None: 1},
    {d1: 4, d2: 2, d4: 1, None: 1},
    {d1: 4, d2: 2, d4: 1, None: 1},
]


def test_late_data_and_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    lake_path, live_root = f"{scratch}/lake", f"{scratch}/live"
    for i, times in enumerate(STEPS):
        if times:
            _write_events(landing, i, times)
        stream = spark.readStream.schema(EVENT_SCHEMA).parquet(landing)
        SM.run_to_completion(SM.start_closed_day_job(stream, lake_path, f"{scratch}/ck-closed", once=True), True)
        SM.run_to_completion(SM.start_live_job(stream, live_root, f"{scratch}/ck-live", once=True), True)
        assert _views(lake.read_metrics(spark, lake_path)) == CLOSED[i], i
        assert _views(read_newest_per_key(spark, live_root, METRICS_SCHEMA, METRIC_KEYS)) == LIVE[i], i


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_live_and_closed_day_metrics_match_batch(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    assert_matches_sql(streams.stream_live_metrics(spark, root), root, streams.STREAM_LIVE_METRICS_SQL)
    assert_matches_sql(streams.stream_daily_metrics(spark, root), root, streams.STREAM_DAILY_METRICS_SQL)


def test_session_stream_matches_batch_numbering(spark, data_dir):
    root = f"{data_dir}/odd"
    assert_matches_sql(streams.stream_sessions(spark, root), root, streams.STREAM_SESSIONS_SQL)


def test_topic_stream_jobs_equal_batch_results(spark, data_dir):
    root = f"{data_dir}/odd"
    decoded = decode_events(read_event_messages(spark, root))
    timed = decoded.where(F.col("timestamp").isNotNull())
    wm = timed.agg(F.max("timestamp")).first()[0] - dt.timedelta(hours=1)
    closed = daily_metrics(timed).where(F.date_add("event_date", 1) <= F.lit(wm))
    assert spark_rows(streams.stream_topic_to_lake(spark, root)) == spark_rows(closed)
    assert spark_rows(streams.daily_catchup_run(spark, root)) == spark_rows(closed)
    assert spark_rows(streams.live_metrics_stream(spark, root)) == spark_rows(daily_metrics(decoded))
    assert spark_rows(topic_streams.stream_running_kpis(spark, root)) == spark_rows(kpis(daily_metrics(decoded)))
    landed = topic_streams.land_topic_events(spark, root)
    assert landed.count() == landed.select("partition", "offset").distinct().count() == read_event_messages(spark, root).count()
    assert spark_rows(topic_streams.read_event_stream(spark, root)) == spark_rows(read_event_messages(spark, root))


def _records(spark, root):
    return [r.asDict() for r in read_event_messages(spark, root).collect()]


def _expected_dedupe(records, window=600):
    last = {}
    kept = []
    for r in sorted(records, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        v = r["value"]
        if v is None:
            kept.append(r)
            continue
        prev = last.get(v)
        if prev is None or (r["timestamp"] - prev).total_seconds() > window:
            kept.append(r)
        last[v] = r["timestamp"]
    return rows((r["partition"], r["offset"], r["timestamp"], r["value"]) for r in kept)


def test_dedupe_one_batch_matches_brute_force(spark, data_dir):
    root = f"{data_dir}/odd"
    got = spark_rows(topic_streams.stream_dedupe_payloads(spark, root))
    assert got == _expected_dedupe(_records(spark, root))


@pytest.mark.parametrize("order", ["forward", "backward", "partitions"])
def test_dedupe_in_any_batching_matches_brute_force(spark, data_dir, scratch, order):
    records = read_event_messages(spark, f"{data_dir}/odd")
    median = records.agg(F.median(F.unix_micros("timestamp"))).first()[0]
    first = F.col("partition") == 0 if order == "partitions" else F.unix_micros("timestamp") < median
    write = ST.payload_slot_writer(f"{scratch}/slots")
    for batch_id, part in enumerate([~first, first] if order == "backward" else [first, ~first]):
        write(records.where(part), batch_id)
    got = spark_rows(ST.first_copies(read_batches(spark, f"{scratch}/slots", ST.SLOT_SCHEMA)))
    assert got == _expected_dedupe(_records(spark, f"{data_dir}/odd"))


def _metrics_row(spark, movie, views, day=dt.date(2025, 6, 2)):
    row = (day, movie, "US", "web", views, 1, None, 0, None, 0, None)
    return spark.createDataFrame([row], MERGEABLE_METRICS_SCHEMA).drop("written_by")


def test_closed_days_are_added_once_and_leave_other_rows(spark, scratch):
    path = f"{scratch}/lake"
    lake.write_metrics(_metrics_row(spark, "landed before", 1), path)
    write = lake_append_writer(path, "job")
    batch = _metrics_row(spark, "a", 2).union(_metrics_row(spark, "b", 3))
    write(batch.where("movie_id = 'a'"), 4)  # as if the first attempt had stopped half-way
    write(batch, 4)
    write(batch, 4)
    assert sorted((r["movie_id"], r["total_views"]) for r in lake.read_metrics(spark, path).collect()) == [("a", 2), ("b", 3), ("landed before", 1)]


def test_replay_replaces_the_lake(spark, data_dir, scratch):
    path = f"{scratch}/lake"
    lake.write_metrics(_metrics_row(spark, "lost", 1, dt.date(2020, 1, 1)), path)
    expected = spark_rows(streams.rebuild_lake_from_topic(spark, f"{data_dir}/odd"))
    for attempt in range(2):
        events = decode_events(stream_table(spark, f"{data_dir}/odd", "event_messages"))
        streams.replay_into_lake(events, path, f"{scratch}/checkpoint-{attempt}")
        assert spark_rows(lake.read_metrics(spark, path)) == expected


def test_monitors_match_brute_force(spark, data_dir):
    root = f"{data_dir}/odd"
    recs = _records(spark, root)
    quality, late, hourly = {}, {}, {}
    timed = []
    for r in recs:
        d = decode(r["value"])
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        q = quality.setdefault(hour, [0, 0, 0])
        q[0] += 1
        try:
            obj = json.loads(r["value"].decode("utf-8", "replace")) if r["value"] is not None else None
            is_object = isinstance(obj, dict)
        except ValueError:
            is_object = False
        if not is_object:
            q[1] += 1
        elif d["timestamp"] is None:
            q[2] += 1
        if d["timestamp"] is not None:
            delta = r["timestamp"] - d["timestamp"]
            micros = delta.days * 86400 * 10**6 + delta.seconds * 10**6 + delta.microseconds
            secs = micros // 10**6 if micros >= 0 else -((-micros) // 10**6)
            if secs > 3600:
                day = d["timestamp"].date()
                n, worst = late.get(day, (0, None))
                late[day] = (n + 1, secs if worst is None else max(worst, secs))
            timed.append(d)
    assert spark_rows(topic_streams.stream_decode_quality(spark, root)) == rows((h, *v) for h, v in quality.items())
    assert spark_rows(topic_streams.stream_late_event_audit(spark, root)) == rows((d, *v) for d, v in late.items())
    wm = max(d["timestamp"] for d in timed) - dt.timedelta(hours=1)
    for d in timed:
        if d["movie_id"] is None:
            continue
        h = d["timestamp"].replace(minute=0, second=0, microsecond=0)
        if h + dt.timedelta(hours=1) <= wm:
            per = hourly.setdefault(h, {})
            per[d["movie_id"]] = per.get(d["movie_id"], 0) + (d["user_id"] is not None)
    expected = []
    for h, per in hourly.items():
        ranked = sorted(per.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:3]
        expected += [(h, h + dt.timedelta(hours=1), i + 1, m, v) for i, (m, v) in enumerate(ranked)]
    assert spark_rows(topic_streams.stream_hourly_top_titles(spark, root)) == rows(expected)
    viewers = {}
    for d in timed:
        h = d["timestamp"].replace(minute=0, second=0, microsecond=0)
        if d["user_id"] is not None and h + dt.timedelta(hours=1) <= wm:
            viewers.setdefault(h, set()).add(d["user_id"])
    est = {r["window_start"]: r["viewers_estimate"] for r in topic_streams.approx_viewers_per_hour_stream(spark, root).collect()}
    assert set(est) == set(viewers)
    for h, users in viewers.items():
        assert abs(est[h] - len(users)) <= max(2, 0.05 * len(users))


def test_pipeline_resumes_and_reports_failures(spark, data_dir, scratch):
    import os
    import shutil

    root = f"{data_dir}/odd"
    landing = f"{scratch}/topic"
    os.makedirs(landing)
    shutil.copy(f"{root}/event_messages.parquet", f"{landing}/event_messages-1.parquet")
    stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(landing)
    SM.run_pipeline(stream, f"{scratch}/lake", f"{scratch}/ck", once=True)
    first = spark_rows(lake.read_metrics(spark, f"{scratch}/lake"))
    assert first
    SM.run_pipeline(stream, f"{scratch}/lake", f"{scratch}/ck", once=True)
    assert spark_rows(lake.read_metrics(spark, f"{scratch}/lake")) == first

    def broken(batch, batch_id):
        raise RuntimeError("sink down")

    failing = SM.closed_day_metrics(decode_events(stream)).writeStream.foreachBatch(broken).option(
        "checkpointLocation", f"{scratch}/ck2"
    ).trigger(availableNow=True).start()
    with pytest.raises(Exception):
        SM.run_to_completion(failing, True)


def test_events_below_the_watermark_are_dropped_while_their_day_is_open(spark, scratch):
    landing, counted = f"{scratch}/landing", []
    os.makedirs(landing)
    day = [dt.datetime(2025, 6, 1, *t, tzinfo=UTC) for t in ((12,), (10, 59, 59), (11, 0, 1), (13,), (11, 59, 59), (12, 30))]
    # In the second and third batch, the first event is over an hour behind all earlier batches.
    for i, times in enumerate([day[:1], day[1:4], day[4:], [day[0] + dt.timedelta(hours=14)]]):
        _write_events(landing, i, times)
        stream = spark.readStream.schema(EVENT_SCHEMA).parquet(landing)
        SM.run_to_completion(SM.start_closed_day_job(stream, f"{scratch}/lake", f"{scratch}/checkpoint", once=True), True)
        counted.append(_views(lake.read_metrics(spark, f"{scratch}/lake")))
    assert counted == [{}, {}, {}, {dt.date(2025, 6, 1): 4}]
