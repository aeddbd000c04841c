"""Topic payload codec: the JSON text of one viewing event.

Decoding is lenient per field and strict per payload: a value that does not
fit its field's type nulls only that field, while a payload that is not one
JSON object nulls every field.  Encoding writes every field, NULLs included,
with a six-digit UTC timestamp, so decoding an encoded row gives it back.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.functions.time import parse_iso_timestamp
from vidlake.schemas import EVENT_COLUMNS, EVENT_FIELDS

# The event fields as JSON carries them: the timestamp stays text here and is
# parsed by the strict ISO-8601 rule afterwards, so epoch numbers or other
# layouts that Spark's lenient timestamp reader accepts still give NULL.
# The parser also reports, in ``_UNPARSED``, the text of any record it could
# not take whole (malformed JSON or a field of the wrong type).
_UNPARSED = "__vidlake_unparsed"
_JSON_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType() if n == "timestamp" else t, True) for n, t in EVENT_FIELDS]
    + [T.StructField(_UNPARSED, T.StringType(), True)]
)

# Plain JSON only: no single quotes, no NaN/Infinity, no comments.
_PLAIN_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowUnquotedFieldNames": "false"}
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _UNPARSED} | _PLAIN_JSON

# Payload timestamps are UTC text with exactly six fraction digits.
_ENCODE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def payload_text(value) -> Column:
    """Payload bytes as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_json_object(text, parsed=None) -> Column:
    """True when the text is exactly one JSON object (NULL text gives false).

    Parsers stop at the end of the first object.  Text after it shows when the
    payload is read as the only element of an array and as a field of another
    object; a map of strings rejects single quotes.  With ``parsed`` (the
    struct of ``parse_payload`` on the same text) this full check runs only for
    the few records that the parser flagged or that hold more than one ``}``.
    """
    t = _col(text)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    inside = F.json_object_keys(F.concat(F.lit('{"r":'), t, F.lit("}"))).isNotNull()
    whole_object = alone & inside & F.json_object_keys(t).isNotNull() & F.from_json(t, "map<string,string>", _PLAIN_JSON).isNotNull()
    if parsed is not None:
        p = _col(parsed)
        one_brace = F.instr(t, "}") == F.length(F.rtrim(t, F.lit(" \t\n\r")))
        whole_object = p.isNotNull() & ((p[_UNPARSED].isNull() & one_brace) | whole_object)
    ends_with_brace = F.endswith(F.rtrim(t, F.lit(" \t\n\r")), F.lit("}"))
    return F.coalesce(ends_with_brace & whole_object, F.lit(False))


def parse_payload(text) -> Column:
    """The JSON struct of a payload text, field types as in ``_JSON_SCHEMA``."""
    return F.from_json(_col(text), _JSON_SCHEMA, _JSON_OPTIONS)


def event_fields(parsed, is_object) -> list[Column]:
    """The ten typed event columns from a parsed payload struct."""
    p, ok = _col(parsed), _col(is_object)
    out = []
    for name in EVENT_COLUMNS:
        value = parse_iso_timestamp(p[name]) if name == "timestamp" else p[name]
        out.append(F.when(ok, value).alias(name))
    return out


def decode_payload(value) -> Column:
    """One struct column with the ten decoded event fields of a payload."""
    text = payload_text(value)
    parsed = parse_payload(text)
    return F.struct(*event_fields(parsed, is_json_object(text, parsed)))


def encode_payload(*columns) -> Column:
    """UTF-8 JSON bytes of the ten event columns (or the given columns)."""
    cols = [_col(c) for c in (columns or EVENT_COLUMNS)]
    return F.to_json(F.struct(*cols), _ENCODE_OPTIONS).cast("binary")
