"""Audience reports: streams running at once, titles that share viewers, active viewers, and accounts in two places."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlake.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from vidlake.operators.reports import ALL
from vidlake.schemas import EVENT_COLUMNS

MICROS_PER_MINUTE = 60_000_000
TITLES_PER_BLOCK = 64


def peak_concurrent_streams(events: DataFrame) -> DataFrame:
    """Per day and country, the most streams running at one instant, and the first such instant.

    A stream runs from a play event's time up to, but not including, that time
    plus its seconds.  An event sent again in the same words counts once.  Days
    (UTC) and countries, NULL included, are those in which a stream starts;
    streams begun on earlier days count as long as they run.

    Starts and ends are summed up within a minute, then over the minutes of a
    day, then over days.  Each level hands on its net change and its highest
    running sum, so no task ever sees more of a country than one minute's
    instants, one day's minutes or its days.
    """
    plays = events.where("action = 'play' AND duration_seconds > 0 AND timestamp IS NOT NULL").select(*EVENT_COLUMNS).distinct()
    start = F.unix_micros("timestamp")
    midnight = start - F.pmod(start, F.lit(MICROS_PER_DAY))
    # Midnight is an instant of the day even if nothing starts or ends then.
    end = start + F.col("duration_seconds").cast("long") * 1_000_000
    changes = F.array(*(F.struct(at.alias("at"), F.lit(by).alias("change")) for at, by in ((start, 1), (end, -1), (midnight, 0))))
    instants = plays.select("country", F.inline(changes)).groupBy("country", "at").agg(F.sum("change").alias("net"), F.max(F.col("change") >= 0).alias("begins"))
    level = instants.select(
        "country",
        F.floor(F.col("at") / MICROS_PER_DAY).alias("day"),
        F.floor(F.col("at") / MICROS_PER_MINUTE).alias("minute"),
        "at",
        "net",
        "begins",
        F.struct(F.col("net").alias("streams"), (-F.col("at")).alias("earliest")).alias("peak"),
    )
    for keys, order in ((["country", "day", "minute"], "at"), (["country", "day"], "minute")):
        level = _after_earlier(level, keys, order).groupBy(*keys).agg(F.sum("net").alias("net"), F.max("begins").alias("begins"), F.max("peak").alias("peak"))
    return _after_earlier(level, ["country"], "day").where("begins").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("event_date"),
        "country",
        F.col("peak.streams").alias("peak_streams"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"),
    )


def _after_earlier(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The rows with their peaks raised by the net change of the earlier rows of their keys."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    raised = F.col("peak.streams") + F.coalesce(F.sum("net").over(earlier), F.lit(0))
    return rows.withColumn("peak", F.struct(raised.alias("streams"), F.col("peak.earliest").alias("earliest")))


def similar_titles(events: DataFrame, top: int = 10, block: int = TITLES_PER_BLOCK) -> DataFrame:
    """For each title the ``top`` others whose viewers overlap most with its own.

    Similarity is the share of viewers of both among viewers of either; ties go
    to the smaller id.  Any event makes a viewer; NULL ids take no part.

    Each viewer's titles are cut into blocks.  Pairs within a block are counted
    where it lies; the blocks of a viewer with several meet two by two, dealt
    over all tasks.  Pairs are summed in every task before they are shuffled.
    Titles are far smaller than the pairs they make, so they are dealt into a
    fixed number of tasks: merged by their size, a few tasks would hold all sums.
    """
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    viewers = events.where("user_id IS NOT NULL AND movie_id IS NOT NULL").select("user_id", "movie_id").distinct()
    audiences = viewers.groupBy("movie_id").agg(F.count("*").alias("viewers"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("movie_id")) - 1
    blocks = viewers.repartition(tasks, "user_id").select("user_id", "movie_id", F.floor(place / block).alias("block")).groupBy("user_id", "block").agg(F.sort_array(F.collect_list("movie_id")).alias("titles"))
    blocks = blocks.withColumn("blocks", F.count("*").over(Window.partitionBy("user_id")))

    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    met = blocks.where("blocks > 1").select("user_id", "block", "titles", other).where("block != other")
    met = met.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).repartition(tasks, "user_id", "i", "j").groupBy("user_id", "i", "j")
    met = met.agg(F.min(F.struct("block", "titles")).alias("low"), F.max(F.struct("block", "titles")).alias("high"))
    across = met.select(F.explode("low.titles").alias("a"), "high.titles").select("a", F.explode("titles").alias("b"))
    within = blocks.select(F.posexplode("titles").alias("place", "a"), "titles").select("a", F.explode(F.expr("slice(titles, place + 2, size(titles))")).alias("b"))

    shared = within.union(across).groupBy("a", "b").agg(F.count("*").alias("shared_viewers"))
    of_a, of_b = (audiences.select(F.col("movie_id").alias(side), F.col("viewers").alias(f"{side}_viewers")) for side in "ab")
    similarity = F.col("shared_viewers") / (F.col("a_viewers") + F.col("b_viewers") - F.col("shared_viewers"))
    pairs = shared.join(of_a, "a").join(of_b, "b").select("a", "b", "shared_viewers", similarity.alias("similarity"))
    sides = F.array(*(F.struct(F.col(x).alias("movie_id"), F.col(y).alias("similar_movie_id")) for x, y in ("ab", "ba")))
    both = pairs.select(F.inline(sides), "shared_viewers", "similarity")
    rank = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_movie_id"))
    return both.withColumn("rank", rank).where(F.col("rank") <= top).select("movie_id", "rank", "similar_movie_id", "shared_viewers", "similarity")


def active_viewers(events: DataFrame) -> DataFrame:
    """Distinct viewers of each day, of the 7 and of the 28 days that end with it, per country and overall.

    Days (UTC) are those with an event of the country, or of any under ``All``.
    Events without a viewer or a time don't count; those without a country count
    under ``All`` only.

    A viewer's day counts for the following days too, until their next active day
    takes over.  So each active day adds one viewer at its start and takes one
    away at its end, and running sums of these changes are exact distinct counts:
    no day's viewers are ever gathered or copied to other days.
    """
    places = F.explode(F.array_compact(F.array(F.lit(ALL), F.col("country")))).alias("country")
    active = events.where("user_id IS NOT NULL AND timestamp IS NOT NULL").select("user_id", utc_date("timestamp").alias("day"), places).distinct()
    later = F.lead("day").over(Window.partitionBy("user_id", "country").orderBy("day"))
    spans = {"daily_viewers": 1, "weekly_viewers": 7, "monthly_viewers": 28}

    def change(at, seen: bool, by: dict):
        return F.struct(at.alias("event_date"), F.lit(seen).alias("seen"), *(F.lit(by.get(name, 0)).alias(name) for name in spans))

    start = change(F.col("day"), True, dict.fromkeys(spans, 1))
    ends = [change(F.least(F.date_add("day", days), "later"), False, {name: -1}) for name, days in spans.items()]
    changes = active.withColumn("later", later).select("country", F.inline(F.array(start, *ends)))
    days = changes.groupBy("country", "event_date").agg(F.max("seen").alias("seen"), *(F.sum(name).alias(name) for name in spans))
    so_far = Window.partitionBy("country").orderBy("event_date")
    return days.select("event_date", "country", "seen", *(F.sum(name).over(so_far).alias(name) for name in spans)).where("seen").drop("seen")


def accounts_in_two_places(events: DataFrame) -> DataFrame:
    """Viewers with events in two countries at most one hour apart, and how many events that concerns.

    Takes standardised events, as it relies on few countries.  Copies of an event
    count once; they are only looked for among the events in conflict, which are few.

    Within one clock hour any two countries are in conflict.  Across the hour's
    borders an event is in conflict if it isn't later than an hour after the
    previous hour's last event elsewhere, or not earlier than an hour before the
    next hour's first.  So the events are only compared with their hour's limits,
    and a viewer's window holds one row for each of their hours.
    """
    at = F.unix_micros("timestamp")
    seen = events.where("user_id IS NOT NULL AND country IS NOT NULL AND timestamp IS NOT NULL")
    seen = seen.select("*", at.alias("at"), (at - F.pmod(at, F.lit(MICROS_PER_HOUR))).alias("hour"))
    visits = seen.groupBy("user_id", "hour", "country").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    hours = visits.groupBy("user_id", "hour").agg(F.collect_list(F.struct("country", "first", "last")).alias("visits"))

    in_order = Window.partitionBy("user_id").orderBy("hour")
    before = F.when(F.lag("hour").over(in_order) == F.col("hour") - MICROS_PER_HOUR, F.lag("visits").over(in_order))
    after = F.when(F.lead("hour").over(in_order) == F.col("hour") + MICROS_PER_HOUR, F.lead("visits").over(in_order))
    hours = hours.select("user_id", "hour", before.alias("before"), after.alias("after"), (F.size("visits") > 1).alias("together"), F.inline("visits"))

    def elsewhere(visits: str, bound: str):
        return F.transform(F.filter(visits, lambda v: v["country"] != F.col("country")), lambda v: v[bound])

    limits = hours.select(
        "user_id",
        "hour",
        "country",
        "together",
        "first",
        "last",
        (F.array_max(elsewhere("before", "last")) + MICROS_PER_HOUR).alias("until"),
        (F.array_min(elsewhere("after", "first")) - MICROS_PER_HOUR).alias("since"),
    )
    limits = limits.where("together OR first <= until OR last >= since").drop("first", "last")
    conflicts = seen.join(limits, ["user_id", "hour", "country"]).where("together OR at <= until OR at >= since").select(*events.columns, "at").distinct()
    return conflicts.groupBy("user_id").agg(
        F.count("*").alias("conflict_events"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.timestamp_micros(F.min("at")).alias("first_conflict_at"),
        F.timestamp_micros(F.max("at")).alias("last_conflict_at"),
    )
