"""Trusted events: labels in one spelling, impossible values blanked, repeats removed."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.operators.quality import LABELLED, RANGED
from vidlake.schemas import EVENT_COLUMNS

# Tasks over which the copies of one event are spread.
COPY_SHARES = 32


def standard_label(column: str, allowed: list[str]) -> Column:
    """The allowed label that a value equals without outer spaces and ASCII case, else NULL."""

    def folded(value: Column) -> Column:
        return F.translate(F.trim(value), ascii_uppercase, ascii_lowercase)

    spellings = F.create_map(*(F.lit(v) for label in allowed for v in (label.lower(), label)))
    return spellings[folded(F.col(column))]


def standardised(events: DataFrame) -> DataFrame:
    """The events that have a time, row by row.

    Unknown labels and numbers out of range become NULL; ids and odd dates stay.
    """
    cleaned = {c: standard_label(c, allowed) for c, allowed in LABELLED.items()}
    cleaned |= {c: F.when(F.col(c).between(*limits), F.col(c)) for c, limits in RANGED.items()}
    return events.where("timestamp IS NOT NULL").select(*(cleaned.get(c, F.col(c)).alias(c) for c in EVENT_COLUMNS))


def clean_events(events: DataFrame) -> DataFrame:
    """The standardised events, each once.

    Cleaning clean events changes nothing.  Events without a time are set aside
    by ``unusable_events``.

    Few events are copies, so a task that looks for them keeps nearly all its rows
    in memory.  Events are therefore dealt into small tasks first, and copies of
    one event into several of them, where they collapse before they meet.
    """
    share = F.monotonically_increasing_id() % COPY_SHARES
    return standardised(events).repartition("user_id", "movie_id", "timestamp", share).distinct()


def unusable_events(events: DataFrame) -> DataFrame:
    """Events without a time, unchanged and with their repeats."""
    return events.where("timestamp IS NULL").select(*EVENT_COLUMNS)
