"""Data-quality reports on landed events and topic records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.payloads import event_fields, is_json_object, parse_payload, payload_text
from vidlake.operators.events import decode_events
from vidlake.functions.time import utc_date, utc_hour
from vidlake.schemas import ACTIONS, COUNTRIES, DEVICES, DURATION_RANGE, EVENT_COLUMNS, PLATFORMS, RATING_RANGE

# Columns checked against their allowed labels, compared exactly.
LABELLED = {"action": ACTIONS, "country": COUNTRIES, "device": DEVICES, "platform": PLATFORMS}
RANGED = {"rating": RATING_RANGE, "duration_seconds": DURATION_RANGE}


def event_quality_report(events: DataFrame) -> DataFrame:
    """Counts of NULLs, out-of-range values and unknown labels per column.

    One aggregation pass computes all sixteen counters; ``stack`` then turns
    the single result row into one row per (column_name, issue), so every
    issue is reported even when its count is 0.
    """
    counters = []
    for c in EVENT_COLUMNS:
        counters.append((c, "null", F.col(c).isNull()))
    for c, (lo, hi) in RANGED.items():
        counters.append((c, "out_of_range", F.col(c).isNotNull() & ~F.col(c).between(lo, hi)))
    for c, allowed in LABELLED.items():
        counters.append((c, "unknown_value", F.col(c).isNotNull() & ~F.col(c).isin(allowed)))
    aggs = [F.count_if(cond).alias(f"n{i}") for i, (_, _, cond) in enumerate(counters)]
    stack_args = ", ".join(f"'{c}', '{issue}', n{i}" for i, (c, issue, _) in enumerate(counters))
    return events.agg(*aggs).selectExpr(f"stack({len(counters)}, {stack_args}) as (column_name, issue, rows)")


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Per event day: all rows, distinct rows and the extra copies.

    Rows are equal when all ten columns are (NULL equal to NULL).  Copies are
    first collapsed by grouping on the full row, a partial aggregation that
    also absorbs a row repeated very many times, then counted per day.
    """
    per_row = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = per_row.groupBy(utc_date("timestamp").alias("event_date")).agg(
        F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_day.select("event_date", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"))


def classify_records(records: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Decode topic records and tag each with ``reason``.

    ``reason`` is ``not_json`` when the value is NULL or not one JSON object,
    ``no_timestamp`` when the object has no usable event time, else NULL.
    The decoded event fields are returned next to it, so good records flow on
    without parsing the payload again.
    """
    staged = records.select(*keep, "value", payload_text("value").alias("_text")).select(
        *keep, "value", "_text", parse_payload("_text").alias("_payload")
    )
    typed = staged.select(*keep, "value", "_payload", is_json_object("_text", "_payload").alias("_is_object"))
    decoded = typed.select(*keep, "value", "_is_object", *event_fields("_payload", "_is_object"))
    reason = (
        F.when(~F.col("_is_object"), F.lit("not_json"))
        .when(F.col("timestamp").isNull(), F.lit("no_timestamp"))
    )
    return decoded.select(*keep, "value", reason.alias("reason"), *EVENT_COLUMNS)


def payload_quarantine(records: DataFrame) -> DataFrame:
    """Quarantined records only: partition, offset, reason and the raw value."""
    tagged = classify_records(records)
    return tagged.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")


def decode_quality_by_hour(records: DataFrame) -> DataFrame:
    """Per UTC hour of broker time: records, not-JSON and no-timestamp counts."""
    tagged = classify_records(records.withColumnRenamed("timestamp", "broker_time"), keep=("broker_time",))
    return tagged.groupBy(utc_hour("broker_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason") == "not_json").alias("not_json"),
        F.count_if(F.col("reason") == "no_timestamp").alias("no_timestamp"),
    )


def late_event_counts(records: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event day: records that reached the broker more than
    ``late_after_seconds`` after their event time, and the worst delay in
    whole seconds (truncated toward zero; negative for future-dated events)."""
    decoded = decode_events(records.withColumnRenamed("timestamp", "broker_time"), keep=("broker_time",))
    delay = F.expr("(unix_micros(broker_time) - unix_micros(timestamp)) div 1000000")
    late = decoded.where(F.col("timestamp").isNotNull()).select(
        utc_date("timestamp").alias("event_date"), delay.alias("delay")
    )
    return (
        late.where(F.col("delay") > late_after_seconds)
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("late_events"), F.max("delay").alias("max_delay_seconds"))
    )
