import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.helpers import assert_matches_sql, utc
from vidlake.operators.audience import peak_concurrent_streams, similar_titles
from vidlake.plans import events
from vidlake.schemas import EVENT_SCHEMA


def play(user, start, seconds, country="US", movie="m1", action="play"):
    return user, movie, action, start, seconds, country, "web", "web", None, None


def test_streams_count_from_their_start_up_to_their_end(spark):
    day = utc(2025, 6, 1)
    rows = [
        play("u1", day + dt.timedelta(hours=23), 7200),  # runs into the next day
        play("u1", day + dt.timedelta(hours=23), 7200),  # sent again
        play(None, day + dt.timedelta(days=1), 10, country=None),
        play("u2", day + dt.timedelta(days=1, hours=1), 60),  # starts as the first one ends
        play("u3", day + dt.timedelta(days=1, hours=1, seconds=30), 60),
        play("u4", day, 0),
        play("u4", day, 50, action="Play"),
        play("u5", day - dt.timedelta(days=4), 4 * 86400 + 60, country="UK"),
        play("u6", day + dt.timedelta(hours=5), 1, country="UK"),
        play("u7", day + dt.timedelta(hours=6), 1, country="UK"),
    ]
    got = {(r["event_date"].day, r["event_date"].month, r["country"]): (r["peak_streams"], r["peak_at"].astimezone(dt.timezone.utc)) for r in peak_concurrent_streams(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert got == {
        (1, 6, "US"): (1, day + dt.timedelta(hours=23)),
        (2, 6, "US"): (2, day + dt.timedelta(days=1, hours=1, seconds=30)),
        (2, 6, None): (1, day + dt.timedelta(days=1)),
        (28, 5, "UK"): (1, day - dt.timedelta(days=4)),
        (1, 6, "UK"): (1, day),  # still running at midnight
    }


def test_peaks_equal_a_count_at_every_instant(spark):
    random.seed(6)
    start = utc(2025, 6, 1)
    rows = [play(f"u{i}", start + dt.timedelta(seconds=random.randrange(3 * 86400)), random.choice([5, 600, 90_000]), random.choice(["US", None])) for i in range(300)]
    runs = defaultdict(list)
    for r in {*rows}:
        runs[r[5]].append((r[3], r[3] + dt.timedelta(seconds=r[4])))
    expected = set()
    for country, spans in runs.items():
        for day in {s.date() for s, _ in spans}:
            midnight = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
            instants = [midnight, *(s for s, _ in spans if s.date() == day)]
            running = [(-sum(s <= t < e for s, e in spans), t) for t in instants]
            expected.add((day, country, -min(running)[0], min(running)[1]))
    got = peak_concurrent_streams(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert {(*r[:3], r[3].astimezone(dt.timezone.utc)) for r in got} == expected and len(got) == len(expected)


def test_blocks_of_a_busy_viewers_titles_give_the_same_pairs(spark):
    random.seed(7)
    day = utc(2025, 6, 1)
    seen = [(f"u{i}", f"m{random.randrange(30)}") for i in range(25) for _ in range(6)] + [("busy", f"m{m}") for m in range(30)] + [(None, "m1"), ("u1", None)]
    rows = spark.createDataFrame([play(u, day, 1, movie=m, action="seek") for u, m in seen + seen[:40]], EVENT_SCHEMA)
    viewers = defaultdict(set)
    for u, m in seen:
        if u and m:
            viewers[m].add(u)
    expected = set()
    for a in viewers:
        others = [(-len(viewers[a] & viewers[b]) / len(viewers[a] | viewers[b]), b) for b in viewers if b != a and viewers[a] & viewers[b]]
        expected |= {(a, i, b, len(viewers[a] & viewers[b]), -s) for i, (s, b) in enumerate(sorted(others)[:10], 1)}
    for block in (4, 64):
        assert {tuple(r) for r in similar_titles(rows, block=block).collect()} == expected


@pytest.mark.parametrize("size", ["odd", "sf0.001", "sf0.01"])
def test_audience_jobs_match_sql(spark, data_dir, size):
    assert_matches_sql(events.peak_concurrent_streams(spark, f"{data_dir}/{size}"), f"{data_dir}/{size}", events.PEAK_CONCURRENT_STREAMS_SQL)
    assert_matches_sql(events.similar_titles(spark, f"{data_dir}/{size}"), f"{data_dir}/{size}", events.SIMILAR_TITLES_SQL)


def test_titles_are_dealt_out_before_they_make_pairs(spark):
    plan = similar_titles(spark.createDataFrame([], EVENT_SCHEMA).union(spark.createDataFrame([play("u1", utc(2025, 6, 1), 1)], EVENT_SCHEMA)))
    assert "REPARTITION_BY_NUM" in plan._jdf.queryExecution().executedPlan().toString()
