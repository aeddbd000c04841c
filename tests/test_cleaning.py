import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.helpers import assert_matches_sql, spark_rows, utc
from vidlake.operators.audience import accounts_in_two_places, active_viewers
from vidlake.operators.cleaning import clean_events
from vidlake.plans import cleaning
from vidlake.schemas import EVENT_SCHEMA

START = utc(2025, 6, 1)


def event(user="u1", at=START, country="US", action="play", rating=None, seconds=10, device="web"):
    return user, "m1", action, at, seconds, country, device, "web", rating, None


def test_cleaning_blanks_what_is_wrong_and_keeps_one_copy(spark):
    events = [
        event(country=" us ", action="PLAY"),
        event(),
        event(country="\tUS"),  # only spaces are trimmed
        event(country="UK"),  # the Kelvin sign is no K
        event(country="uK", rating=6, seconds=-1),
        event(country="", rating=5, seconds=3600, device="Smart_TV"),
        event(at=None),
    ]
    clean = clean_events(spark.createDataFrame(events, EVENT_SCHEMA))
    got = {(r["country"], r["action"], r["rating"], r["duration_seconds"], r["device"]) for r in clean.collect()}
    assert got == {("US", "play", None, 10, "web"), (None, "play", None, 10, "web"), ("UK", "play", None, None, "web"), (None, "play", 5, 3600, "smart_tv")}
    assert clean.count() == 4
    assert spark_rows(clean_events(clean)) == spark_rows(clean)


def test_unusable_events_are_stored_apart_and_unchanged(spark, scratch):
    events = [event(at=None, country=" us "), event(at=None, country=" us "), event()]
    cleaning.store_clean_events(spark.createDataFrame(events, EVENT_SCHEMA), f"{scratch}/clean", f"{scratch}/unusable")
    assert spark_rows(spark.read.parquet(f"{scratch}/clean")) == spark_rows(spark.createDataFrame(events[2:], EVENT_SCHEMA))
    assert spark_rows(spark.read.parquet(f"{scratch}/unusable")) == spark_rows(spark.createDataFrame(events[:2], EVENT_SCHEMA))


def test_active_viewers_equal_a_count_for_every_day(spark):
    random.seed(3)
    events = [event(f"u{random.randrange(12)}", START + dt.timedelta(days=random.randrange(70), hours=23), random.choice(["US", "UK", None])) for _ in range(150)]
    events += [event("u1", utc(2999, 1, 1)), event(None), event("u2", None), event("u3", START, None)]
    seen = defaultdict(set)
    for user, _, _, at, _, country, *_ in events:
        if user and at:
            for place in {"All", country} - {None}:
                seen[at.date(), place].add(user)

    def reach(day, place, days):
        return len(set().union(*(seen.get((day - dt.timedelta(days=i), place), set()) for i in range(days))))

    expected = {(day, place, *(reach(day, place, n) for n in (1, 7, 28))) for day, place in seen}
    got = active_viewers(spark.createDataFrame(events + events[:50], EVENT_SCHEMA)).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_conflicts_reach_exactly_one_hour(spark):
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    at = utc(2999, 6, 1, 10, 30)
    events = [
        event("far", at), event("far", at + hour + tick, "UK"),
        event("near", at), event("near", at + hour, "UK"), event("near", at - tick), event("near", at + 3 * hour, "DE"),
        event("same", at), event("same", at, "UK"),
        event("home", at), event("home", at + tick), event(None, at), event(None, at, "UK"), event("lost", at), event("lost", at, None),
    ]
    got = {r["user_id"]: (r["conflict_events"], r["countries"], r["first_conflict_at"].astimezone(dt.timezone.utc)) for r in accounts_in_two_places(spark.createDataFrame(events, EVENT_SCHEMA)).collect()}
    assert got == {"near": (2, ["UK", "US"], at), "same": (2, ["UK", "US"], at)}


@pytest.mark.parametrize("size", ["odd", "sf0.001", "sf0.01"])
def test_cleaning_jobs_match_sql(spark, data_dir, size):
    assert_matches_sql(cleaning.clean_landed_events(spark, f"{data_dir}/{size}"), f"{data_dir}/{size}", cleaning.CLEAN_LANDED_EVENTS_SQL)
    assert_matches_sql(cleaning.accounts_in_two_places(spark, f"{data_dir}/{size}"), f"{data_dir}/{size}", cleaning.ACCOUNTS_IN_TWO_PLACES_SQL)


def test_copies_of_an_event_in_conflict_count_once(spark):
    events = spark.createDataFrame([event(), event(), event(country="UK")], EVENT_SCHEMA)
    assert [r["conflict_events"] for r in accounts_in_two_places(events).collect()] == [2]


def test_events_are_dealt_into_small_tasks_before_copies_are_sought(spark):
    plan = clean_events(spark.createDataFrame([event()], EVENT_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.find("REPARTITION_BY_COL")
