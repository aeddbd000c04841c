import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from vidlake.functions.time import utc_date
from vidlake.operators import approx
from vidlake.sources.tables import read_view_events


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return read_view_events(spark, f"{data_dir}/sf0.1").cache()


def test_unique_viewers_within_bounds(events):
    est = approx.approx_unique_viewers(events)
    exact = (
        events.where("user_id is not null")
        .groupBy(utc_date("timestamp").alias("event_date"), "movie_id")
        .agg(F.count_distinct("user_id").alias("x"))
    )
    both = exact.join(est, [exact.event_date.eqNullSafe(est.event_date), exact.movie_id.eqNullSafe(est.movie_id)], "full")
    r = both.agg(
        F.count_if(F.col("x").isNull() | F.col("viewers_estimate").isNull()).alias("unmatched"),
        F.count_if(F.abs(F.col("viewers_estimate") - F.col("x")) > F.greatest(F.lit(2), 0.10 * F.col("x"))).alias("far"),
        F.avg((F.abs(F.col("viewers_estimate") - F.col("x")) <= F.greatest(F.lit(1), 0.05 * F.col("x"))).cast("double")).alias("close"),
    ).first()
    assert r["unmatched"] == 0 and r["far"] == 0 and r["close"] >= 0.95


def test_daily_active_viewers_within_bounds(events):
    est = {r[0]: r[1] for r in approx.approx_daily_active_viewers(events).collect()}
    exact = {
        r[0]: r[1]
        for r in events.where("user_id is not null and timestamp is not null")
        .groupBy(utc_date("timestamp")).agg(F.count_distinct("user_id")).collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[d] - x) <= max(2, 0.03 * x) for d, x in exact.items())


def test_watch_time_quantiles_rank_error(events):
    out = {r["device"]: r for r in approx.approx_watch_time_quantiles(events).collect()}
    values = {}
    for r in events.where("device is not null and duration_seconds is not null").select("device", "duration_seconds").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(out) == set(values)
    for device, vs in values.items():
        n = len(vs)
        assert out[device]["events"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = out[device][col]
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x >= v for x in vs) >= (1 - q - 0.01) * n


def test_top_titles_bounds(events):
    views = events.where("user_id is not null and movie_id is not null")
    counts = {r[0]: r[1] for r in views.groupBy("movie_id").count().collect()}
    n = sum(counts.values())
    top = approx.approx_top_titles(events).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) == min(10, len(counts))
    assert all(abs(r["views_estimate"] - counts[r["movie_id"]]) <= 0.001 * n for r in top)
    tenth = sorted(counts.values(), reverse=True)[9]
    must = {m for m, c in counts.items() if c > tenth + 0.002 * n}
    assert must <= {r["movie_id"] for r in top}


def test_sample_size_and_repeatability(events):
    n = events.count()
    a = approx.sampled_events(events)
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
    assert spark_rows(a) == spark_rows(approx.sampled_events(events))


def test_sample_does_not_depend_on_the_scan_splits(spark, data_dir):
    samples = []
    for size in ("64k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(spark_rows(approx.sampled_events(read_view_events(spark, f"{data_dir}/sf0.01"))))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and samples[0]
