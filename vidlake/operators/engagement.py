"""Viewer engagement beyond the daily metrics: how plays space out, how
often viewers switch devices on a title, and whether new viewers come back.

Each report is built from aggregates keyed by the full grouping key, so a
hot viewer/title pair is reduced map-side before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.time import utc_date
from vidlake.operators.sessions import with_running_play_count

# Gap classes between a play and the previous play of the same viewer and
# title: upper bounds in seconds and their labels.
GAP_BUCKETS = [
    (60, "under 1 minute"),
    (300, "1 to 5 minutes"),
    (1800, "5 to 30 minutes"),
    (7200, "30 minutes to 2 hours"),
    (86400, "2 hours to 1 day"),
    (None, "1 day or more"),
]


def session_gap_report(events: DataFrame) -> DataFrame:
    """How long viewers wait before playing a title again.

    The distinct play times of each viewer and title are numbered 1, 2, ...
    with the time-bounded running count used for sessions; play n is then
    compared with play n - 1.  Both sides are one row per (viewer, title,
    play time), so the join is keyed by (viewer, title, number) and carries
    no hot key.
    """
    times = (
        events.where(
            (F.col("action") == "play")
            & F.col("user_id").isNotNull()
            & F.col("movie_id").isNotNull()
            & F.col("timestamp").isNotNull()
        )
        .select("user_id", "movie_id", "action", "timestamp")
        .distinct()
    )
    starts = with_running_play_count(times, output="session_id").select(
        "user_id", "movie_id", "session_id", F.col("timestamp").alias("start")
    )
    previous = starts.select(
        "user_id", "movie_id", (F.col("session_id") + 1).alias("session_id"), F.col("start").alias("previous_start")
    )
    gaps = starts.join(previous, ["user_id", "movie_id", "session_id"]).select(
        ((F.unix_micros("start") - F.unix_micros("previous_start")) / F.lit(1_000_000)).alias("gap")
    )
    bucket, order = F.lit(GAP_BUCKETS[-1][1]), F.lit(len(GAP_BUCKETS))
    for i, (limit, label) in reversed(list(enumerate(GAP_BUCKETS[:-1], start=1))):
        bucket = F.when(F.col("gap") < limit, F.lit(label)).otherwise(bucket)
        order = F.when(F.col("gap") < limit, F.lit(i)).otherwise(order)
    counted = gaps.groupBy(order.alias("bucket_order"), bucket.alias("gap_bucket")).agg(
        F.count(F.lit(1)).alias("repeat_plays"), F.percentile_approx("gap", 0.5).alias("median_gap_seconds")
    )
    return counted.orderBy("bucket_order")


def device_switching(events: DataFrame) -> DataFrame:
    """Per UTC day: viewer/title pairs active, pairs seen on more than one
    device, and the viewers behind those pairs."""
    e = events.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("device").isNotNull() & F.col("timestamp").isNotNull()
    )
    pairs = e.groupBy(utc_date("timestamp").alias("event_date"), "user_id", "movie_id").agg(
        F.count_distinct("device").alias("devices")
    )
    return pairs.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_pairs"),
        F.count_if(F.col("devices") > 1).alias("switching_pairs"),
        F.count_distinct(F.when(F.col("devices") > 1, F.col("user_id"))).alias("switching_viewers"),
    )


def title_retention(events: DataFrame, days: int = 7, last_day=None, since=None) -> DataFrame:
    """Per title: viewers who first watched it on a day whose return window
    of ``days`` days is fully observed, and how many came back to it within
    that window.

    ``last_day`` is the newest observed day (a date or a date column); by
    default the newest day in the events.  Events stamped before ``since`` are
    left out: a client whose clock is years behind is no early viewer.
    """
    active = (
        events.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("user_id", "movie_id", utc_date("timestamp").alias("day"))
        .distinct()
    )
    if since is not None:
        active = active.where(F.col("day") >= since)
    if last_day is None:
        last_day = active.agg(F.max("day")).scalar()
    first = active.groupBy("user_id", "movie_id").agg(F.min("day").alias("first_day"))
    cohort = first.where(F.date_add("first_day", days) <= last_day)
    returned = (
        active.join(cohort, ["user_id", "movie_id"])
        .where((F.col("day") > F.col("first_day")) & (F.col("day") <= F.date_add("first_day", days)))
        .select("user_id", "movie_id")
        .distinct()
        .withColumn("returned", F.lit(1))
    )
    per_title = (
        cohort.join(returned, ["user_id", "movie_id"], "left")
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("new_viewers"), F.count("returned").alias("returned_viewers"))
    )
    return per_title.withColumn("retention", F.col("returned_viewers") / F.col("new_viewers"))


def completion_rate(events: DataFrame, titles: DataFrame) -> DataFrame:
    """Per title: plays, and how many of them the viewer stops within its running time.

    Time is cut into slots as long as the title.  A play is completed if its own
    slot has a later stop, or if the next slot's first stop is near enough, so
    each play meets two aggregated rows instead of all stops of its viewer.
    Titles of unknown length have no completed plays and no rate (NULL).
    """
    known = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("timestamp").isNotNull()
    marks = events.where(F.col("action").isin("play", "stop") & known)
    lengths = titles.where("length_seconds >= 1").select("movie_id", (F.col("length_seconds").cast("long") * 1_000_000).alias("length"))
    marks = marks.select("user_id", "movie_id", "action", F.unix_micros("timestamp").alias("at")).join(lengths, "movie_id", "left")
    marks = marks.withColumn("slot", F.floor(F.col("at") / F.col("length")))
    key = ["user_id", "movie_id", "slot"]
    plays = marks.where("action = 'play'").groupBy(*key, "at", "length").agg(F.count("*").alias("n"))
    stops = marks.where("action = 'stop' AND length IS NOT NULL").groupBy(*key).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    following = stops.select("user_id", "movie_id", (F.col("slot") - 1).alias("slot"), F.col("first").alias("next"))
    met = plays.join(stops.drop("first"), key, "left").join(following, key, "left")
    done = F.coalesce(F.col("last") > F.col("at"), F.lit(False)) | F.coalesce(F.col("next") <= F.col("at") + F.col("length"), F.lit(False))
    completed = F.sum(F.when(F.col("length").isNotNull(), F.when(done, F.col("n")).otherwise(0)))
    per_title = met.groupBy("movie_id").agg(F.sum("n").alias("plays"), completed.alias("completed"))
    return per_title.withColumn("completion_rate", F.col("completed") / F.col("plays"))
