"""Small hand-made event sets with their expected results."""

import datetime as dt

from pyspark.sql import SparkSession

from vidlake.schemas import EVENT_SCHEMA


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


# Edge cases: ties, midnight, NULL keys and times, a play after a non-play.
# The last column is the expected session id.
EDGE_EVENTS = [
    ("u1", "m1", "pause", "2025-06-01T10:00:00", 10, "US", "web", "web", None, False, 0),
    ("u1", "m1", "play", "2025-06-01T10:01:00", 20, "US", "web", "web", 5, True, 1),
    ("u1", "m1", "stop", "2025-06-01T10:02:00", 30, "US", "web", "web", 4, False, 2),
    ("u1", "m1", "play", "2025-06-01T10:02:00", 40, "US", "web", "web", 3, True, 2),
    (None, "m2", "play", "2025-06-01T23:59:59.999999", 50, "US", "web", "web", 1, None, 1),
    ("u1", "m1", "seek", "2025-06-02T00:00:00", None, "UK", "mobile", "web", None, False, 2),
    ("u2", "m2", None, "2025-06-02T09:00:00", 3600, None, "tablet", "web", 2, True, 0),
    ("u3", "m1", "play", None, 5, "US", "web", "web", None, False, 1),
]


def edge_events(spark: SparkSession):
    data = [(*r[:3], ts(r[3]) if r[3] else None, *r[4:10]) for r in EDGE_EVENTS]
    return spark.createDataFrame(data, EVENT_SCHEMA)


EDGE_DAILY_METRICS = [
    (dt.date(2025, 6, 1), "m1", "US", "web", 4, 100, 4.0, 2),
    (dt.date(2025, 6, 1), "m2", "US", "web", 0, 50, 1.0, None),
    (dt.date(2025, 6, 2), "m1", "UK", "mobile", 1, None, None, 0),
    (dt.date(2025, 6, 2), "m2", None, "tablet", 1, 3600, 2.0, 1),
    (None, "m1", "US", "web", 1, 5, None, 0),
]
