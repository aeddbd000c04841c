import datetime as dt

from tests.helpers import assert_matches_sql
from vidlake.operators import engagement
from vidlake.plans import events as event_jobs
from vidlake.sources.tables import read_view_events


def _rows(spark, data_dir):
    return [r.asDict() for r in read_view_events(spark, f"{data_dir}/odd").collect()]


def test_device_switching_matches_sql(spark, data_dir):
    root = f"{data_dir}/odd"
    assert_matches_sql(event_jobs.device_switching(spark, root), root, event_jobs.DEVICE_SWITCHING_SQL)


def test_session_gaps_match_brute_force(spark, data_dir):
    plays = {}
    for r in _rows(spark, data_dir):
        if r["action"] == "play" and r["user_id"] is not None and r["movie_id"] is not None and r["timestamp"] is not None:
            plays.setdefault((r["user_id"], r["movie_id"]), set()).add(r["timestamp"])
    counts = {}
    for times in plays.values():
        ordered = sorted(times)
        for a, b in zip(ordered, ordered[1:]):
            gap = (b - a).total_seconds()
            label = next(lbl for lim, lbl in engagement.GAP_BUCKETS if lim is None or gap < lim)
            counts[label] = counts.get(label, 0) + 1
    got = {r["gap_bucket"]: r["repeat_plays"] for r in engagement.session_gap_report(read_view_events(spark, f"{data_dir}/odd")).collect()}
    assert got == counts


def test_title_retention_matches_brute_force(spark, data_dir):
    days = {}
    for r in _rows(spark, data_dir):
        if r["user_id"] is not None and r["movie_id"] is not None and r["timestamp"] is not None:
            days.setdefault((r["user_id"], r["movie_id"]), set()).add(r["timestamp"].astimezone(dt.timezone.utc).date())
    last = dt.date(2025, 6, 21)
    expected = {}
    for (user, movie), ds in days.items():
        first = min(ds)
        if first + dt.timedelta(days=7) <= last:
            back = any(first < d <= first + dt.timedelta(days=7) for d in ds)
            n, k = expected.get(movie, (0, 0))
            expected[movie] = (n + 1, k + back)
    out = engagement.title_retention(read_view_events(spark, f"{data_dir}/odd"), last_day=last)
    got = {r["movie_id"]: (r["new_viewers"], r["returned_viewers"]) for r in out.collect()}
    assert got == expected


def test_completion_rate_matches_sql(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        assert_matches_sql(event_jobs.completion_rate(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", event_jobs.COMPLETION_RATE_SQL)
