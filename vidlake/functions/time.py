"""Time expressions that do not depend on the session time zone.

Event days and hours are UTC by definition.  ``to_date`` and ``date_trunc``
follow ``spark.sql.session.timeZone``, so the day is derived from the epoch
microseconds instead; the result is the same on any cluster setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC; NULL stays NULL."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


# ISO-8601 local date-time with an optional offset: date, 'T', hours and
# minutes, optional seconds and fraction, then 'Z', '+HH:MM', '+HHMM' or '+HH'.
_ISO = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$"
)
_ZONE = r"(Z|[+-]\d{2}(?::?\d{2})?)$"


def parse_iso_timestamp(text) -> Column:
    """Strict ISO-8601 text to a timestamp instant.

    Text without an offset is read as UTC, an offset or ``Z`` is applied, and
    microseconds are kept (longer fractions are cut to microseconds).  Anything
    else -- other layouts, epoch numbers, impossible dates -- gives NULL.

    One regular expression checks the layout and one finds the zone; the
    date-time part is then brought to ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` with
    plain string functions and cast with an explicit offset appended, so the
    result does not depend on the session time zone.  Impossible dates and
    times (month 13, June 31, hour 24) fail the cast and give NULL.
    """
    t = _col(text)
    zone = F.regexp_extract(t, _ZONE, 1)
    body = F.substring(t, F.lit(1), F.length(t) - F.length(zone))
    body = F.when(F.length(body) == 16, F.concat(body, F.lit(":00"))).otherwise(F.substring(body, 1, 26))
    offset = (
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    parsed = F.concat(body, offset).try_cast("timestamp")
    return F.when(t.rlike(_ISO), parsed)
