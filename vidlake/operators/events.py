"""Event codec and per-event enrichment.

``decode_events`` and ``encode_events`` are the two directions of the topic
payload; ``enrich_events`` adds the calendar day, the play flag and the
per-event duration that the metrics and session jobs build on.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.payloads import encode_payload, event_fields, is_json_object, parse_payload, payload_text
from vidlake.functions.time import utc_date
from vidlake.schemas import EVENT_COLUMNS


def decode_events(records: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode topic payloads into the ten typed event columns.

    One output row per input record.  ``keep`` names record columns (for
    example ``partition`` and ``offset``) carried in front of the event fields.
    The JSON is parsed once per record: the parse and the object test are
    materialised in one projection and the fields are read from it in the next.
    """
    staged = records.select(
        *[F.col(c) for c in keep], payload_text(column).alias("_text")
    ).select(*[F.col(c) for c in keep], "_text", parse_payload("_text").alias("_payload"))
    typed = staged.select(*[F.col(c) for c in keep], "_payload", is_json_object("_text", "_payload").alias("_is_object"))
    return typed.select(*[F.col(c) for c in keep], *event_fields("_payload", "_is_object"))


def encode_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode each event as the binary JSON payload ``value`` of a topic record."""
    return events.select(*[F.col(c) for c in keep], encode_payload().alias("value"))


def enrich_events(events: DataFrame) -> DataFrame:
    """Add ``event_date`` (UTC day), ``is_play`` and ``session_duration``.

    ``is_play`` is 1 only for the exact action ``play``; ``session_duration``
    is the event's own ``duration_seconds``, not a session total.
    """
    return events.select(
        *EVENT_COLUMNS,
        utc_date("timestamp").alias("event_date"),
        is_play("action").alias("is_play"),
        F.col("duration_seconds").alias("session_duration"),
    )


def is_play(action="action"):
    """1 when the action is exactly ``play`` (case-sensitive), else 0."""
    a = F.col(action) if isinstance(action, str) else action
    return F.when(a == F.lit("play"), F.lit(1)).otherwise(F.lit(0))
