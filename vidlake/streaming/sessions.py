"""Play-session numbering on an event stream.

Events of one (user, title) may arrive out of order, so rows are held per key
until the watermark passes them and are then numbered in time order.  The
play count already emitted is kept in the key's state for good: dropping it
would renumber later sessions.  A key with rows still waiting sets an
event-time timeout at its earliest row, so idle keys flush as soon as the
watermark moves past them.  Late rows (at or below the watermark when they
arrive) are dropped because the ids around them are already out.
"""

import json
import math

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.schemas import EVENT_COLUMNS, EVENT_SCHEMA

SESSION_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("session_id", T.LongType(), True)])
_STATE_SCHEMA = T.StructType(
    [T.StructField("plays", T.LongType(), False), T.StructField("pending", T.StringType(), False)]
)
# The watermark runs on event time moved forward by a fixed offset.  Spark
# starts a query with a watermark of 0 (the epoch) and, with event-time
# timeouts, drops rows at or below it as late, which would lose genuine
# clock-skew rows stamped 1970-01-01T00:00:00 in the first batch.  Shifting
# the watermark column keeps every comparison identical while moving that
# initial boundary a century before any real event.
SHIFT_MS = 100 * 365 * 24 * 3600 * 1000

# Fields of a waiting row, in state order; the key is not repeated.
_HELD = ["action", "_t", "duration_seconds", "country", "device", "platform", "rating", "watchlist_added"]


def _column(pdf: pd.DataFrame, name: str) -> list:
    """A column as Python values, missing values as None."""
    col = pdf[name]
    values = col.tolist()
    if col.dtype.kind == "f":
        return [None if math.isnan(v) else int(v) for v in values]
    if col.dtype == object:
        return [None if (isinstance(v, float) and math.isnan(v)) else v for v in values]
    return values


def _number(key, frames, state):
    user_id, movie_id = key
    if state.exists:
        plays, pending = state.get
        held = json.loads(pending)
    else:
        plays, held = 0, []
    shifted_ms = state.getCurrentWatermarkMs()
    watermark_us = (shifted_ms - SHIFT_MS) * 1000
    for pdf in frames:
        columns = [_column(pdf, c) for c in _HELD]
        held.extend(row for row in zip(*columns) if row[1] > watermark_us)
    if not held:
        state.update((plays, "[]"))
        return
    held.sort(key=lambda r: r[1])
    cut = 0
    while cut < len(held) and held[cut][1] <= watermark_us:
        cut += 1
    ready, waiting = held[:cut], held[cut:]
    if waiting:
        first_ms = -(-int(waiting[0][1]) // 1000) - 1
        state.setTimeoutTimestamp(max(first_ms + SHIFT_MS, shifted_ms))
    if ready:
        ids, i = [0] * len(ready), 0
        while i < len(ready):
            j = i
            while j < len(ready) and ready[j][1] == ready[i][1]:
                plays += ready[j][0] == "play"
                j += 1
            ids[i:j] = [plays] * (j - i)
            i = j
        cols = list(zip(*ready))
        out = pd.DataFrame(
            {
                "user_id": [user_id] * len(ready),
                "movie_id": [movie_id] * len(ready),
                "action": list(cols[0]),
                "timestamp": pd.to_datetime(list(cols[1]), unit="us", utc=True),
                "duration_seconds": pd.array(cols[2], dtype="Int32"),
                "country": list(cols[3]),
                "device": list(cols[4]),
                "platform": list(cols[5]),
                "rating": pd.array(cols[6], dtype="Int32"),
                "watchlist_added": pd.array(cols[7], dtype="boolean"),
                "session_id": ids,
            }
        )
        yield out
    state.update((plays, json.dumps(waiting)))


# The state function is shipped to the Python workers by value, so executors
# need pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def session_stream(events: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Stream of numbered rows, appended once the watermark passes them."""
    micros = F.unix_micros("timestamp")
    timed = (
        events.where(F.col("timestamp").isNotNull())
        .select(*EVENT_COLUMNS, micros.alias("_t"), F.timestamp_micros(micros + F.lit(SHIFT_MS * 1000)).alias("_wt"))
        .withWatermark("_wt", lateness)
    )
    return timed.groupBy("user_id", "movie_id").applyInPandasWithState(
        _number, SESSION_SCHEMA, _STATE_SCHEMA, "append", "EventTimeTimeout"
    )
