"""Column expressions shared by batch and streaming jobs.

Each function returns a ``Column`` built from Spark built-ins only, so the
expressions stay inside whole-stage code generation and behave identically
on a batch or a streaming DataFrame.
"""

from vidlake.functions.payloads import decode_payload, encode_payload, is_json_object, payload_text
from vidlake.functions.rounding import round_half_even
from vidlake.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, parse_iso_timestamp, utc_date, utc_hour

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "decode_payload",
    "encode_payload",
    "is_json_object",
    "parse_iso_timestamp",
    "payload_text",
    "round_half_even",
    "utc_date",
    "utc_hour",
]
