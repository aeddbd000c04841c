"""Play-session numbering.

A viewer's sessions on a title are counted by play events: the session id of
an event is the number of ``play`` events of the same (user_id, movie_id)
whose timestamp is at or before its own.  Ties share an id, events before the
first play get 0, NULL keys form their own groups and NULL timestamps count
as earlier than every other time.

The count is a running sum per (user, title), which a plain window over that
key gives in one exchange.  But that puts a whole key into one task, which fails
when one viewer/title pair (for example the logged-out viewer on the hit title)
holds a large share of all events.  Keys are therefore dealt into buckets whose
events are counted first.  The keys of busy buckets are summed in three levels
whose window partitions are bounded by time, not by row count:

1. plays per key and day, prefixed over the days of the key (one row per
   day the key was active),
2. plays per key and slot of ten minutes, prefixed over the slots of one day
   (at most 144 rows per window partition),
3. the events of one key and slot, ranged over their exact timestamps.

The first two levels are windows over already aggregated rows, and no window
partition holds more than ten minutes of one busy key.  All other keys have a
single slot with no count before it, so their events are moved once and nothing
else is moved for them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlake.functions.time import MICROS_PER_DAY
from vidlake.operators.events import is_play
from vidlake.schemas import EVENT_COLUMNS

SESSION_KEYS = ("user_id", "movie_id")
MICROS_PER_SLOT = 600_000_000
BUCKETS = 1 << 16
BUSY_EVENTS = 100_000  # of one bucket, beyond which its keys are cut into slots


def with_running_play_count(
    events: DataFrame,
    keys=SESSION_KEYS,
    output: str = "session_id",
    coarse_micros: int = MICROS_PER_DAY,
    fine_micros: int = MICROS_PER_SLOT,
    busy_events: int = BUSY_EVENTS,
) -> DataFrame:
    """Append ``output`` = plays of the same key at or before each row's time.

    The count before a window partition is handed to the level below by a
    union rather than a join: one marker row per partition carries it, sorts
    first, is summed like the others and dropped afterwards.  Each level is
    then a single exchange and sort.  Grouping and windows take NULL keys and
    times as equal and sort them first, so rows travel with no columns but
    their own, their slot, their count and the marker.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))
    busy = events.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_events")).where(F.col("_events") > busy_events)
    dealt = events.join(F.broadcast(busy), bucket == F.col("_bucket"), "left")
    # A slot belongs to the day in which it begins, so that it has only one.
    slot = F.when(F.col("_bucket").isNotNull(), F.floor(F.unix_micros("timestamp") / F.lit(fine_micros)))
    day = F.floor(F.col("_g2") * F.lit(fine_micros) / F.lit(coarse_micros))
    added = [slot.alias("_g2"), is_play("action").cast("bigint").alias("_plays"), F.lit(False).alias("_marker")]
    base = dealt.select(*events.columns, *added)
    slots = dealt.where("_bucket IS NOT NULL").select(*keys, *added).groupBy(*keys, day.alias("_day"), "_g2").agg(F.sum("_plays").alias("_plays"))
    days = slots.groupBy(*keys, "_day").agg(F.sum("_plays").alias("_plays"))

    def earlier(window):
        """The plays of the rows before each row; none before the first."""
        return F.coalesce(F.sum("_plays").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    marker = F.lit(True).alias("_marker")
    before_day = days.select(*keys, "_day", earlier(Window.partitionBy(*keys).orderBy("_day")).alias("_plays"), marker)

    in_day = Window.partitionBy(*keys, "_day").orderBy(F.desc("_marker"), "_g2")
    level2 = slots.withColumn("_marker", F.lit(False)).unionByName(before_day, allowMissingColumns=True)
    before_slot = level2.select(*keys, "_g2", earlier(in_day).alias("_plays"), "_marker").where("NOT _marker").withColumn("_marker", marker)

    in_slot = Window.partitionBy(*keys, "_g2").orderBy(F.desc("_marker"), "timestamp")
    level3 = base.unionByName(before_slot, allowMissingColumns=True)
    counted = F.sum("_plays").over(in_slot.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return level3.withColumn("_within", counted).where("NOT _marker").select(*events.columns, F.col("_within").alias(output))


def assign_sessions(events: DataFrame, **grains) -> DataFrame:
    """The ten event columns plus ``session_id`` for every event row."""
    return with_running_play_count(events.select(*EVENT_COLUMNS), **grains)


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id, session_id) with its span and totals.

    Sessions are numbered over all events first; events without a user, a
    title or a timestamp are then left out of the summary.
    """
    sessions = assign_sessions(events).where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    return sessions.groupBy("user_id", "movie_id", "session_id").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.sum(is_play("action")).cast("bigint").alias("plays"),
        F.sum("duration_seconds").cast("bigint").alias("watch_seconds"),
    )
