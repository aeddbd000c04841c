"""Fixed schemas of the event stream, the topic records and the metrics lake.

Nothing in the package infers a schema: sources read with these, sinks write
these, and the column order here is the order every job returns.
"""

from pyspark.sql import types as T

EVENT_FIELDS = (
    ("user_id", T.StringType()),
    ("movie_id", T.StringType()),
    ("action", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("duration_seconds", T.IntegerType()),
    ("country", T.StringType()),
    ("device", T.StringType()),
    ("platform", T.StringType()),
    ("rating", T.IntegerType()),
    ("watchlist_added", T.BooleanType()),
)

# The ten-field viewing event, every field nullable.
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]

# Records as a topic source delivers them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]

METRIC_KEYS = ["event_date", "movie_id", "country", "device"]
METRIC_MEASURES = ["total_views", "total_duration", "avg_rating", "watchlist_count"]

# One row per (event_date, movie_id, country, device).
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType(), True),
        T.StructField("movie_id", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("total_views", T.LongType(), True),
        T.StructField("total_duration", T.LongType(), True),
        T.StructField("avg_rating", T.DoubleType(), True),
        T.StructField("watchlist_count", T.LongType(), True),
    ]
)
METRICS_COLUMNS = [f.name for f in METRICS_SCHEMA.fields]

# Lake directory levels, outermost first.
LAKE_PARTITIONS = ["event_date", "country", "device"]

# Mergeable form of a metrics row: the mean rating is carried as its sum and
# count so that two partial aggregates of one key combine exactly.  Rows of a
# streaming job also name the batch that wrote them.
MERGEABLE_METRICS_SCHEMA = T.StructType(
    METRICS_SCHEMA.fields
    + [
        T.StructField("rating_sum", T.LongType(), True),
        T.StructField("rating_count", T.LongType(), True),
        T.StructField("written_by", T.StringType(), True),
    ]
)

# Values the producer is allowed to send, as listed in the event schema.
ACTIONS = ["play", "pause", "stop", "seek", "like", "comment", "rate", "add_to_watchlist"]
COUNTRIES = ["US", "UK", "CA", "AU", "IN", "BR", "DE", "FR", "ES", "IT"]
DEVICES = ["web", "mobile", "smart_tv", "tablet"]
PLATFORMS = ["android", "ios", "web", "tv"]
RATING_RANGE = (1, 5)
DURATION_RANGE = (0, 3600)
