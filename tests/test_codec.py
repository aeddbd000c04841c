import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows, spark_rows
from tests.python_decoder import FIELDS, decode
from vidlake.operators.events import decode_events, encode_events, enrich_events
from vidlake.operators.quality import payload_quarantine
from vidlake.schemas import EVENT_COLUMNS
from vidlake.sources.tables import read_event_messages, read_view_events


def _decode_one(spark, payload):
    df = spark.createDataFrame([(payload,)], "value binary")
    return decode_events(df).first().asDict()


@pytest.mark.parametrize(
    "payload, field, expected",
    [
        (b'{"timestamp": "2025-06-01T07:14:46.963123"}', "timestamp", dt.datetime(2025, 6, 1, 7, 14, 46, 963123)),
        (b'{"timestamp": "2025-06-01T07:14:46"}', "timestamp", dt.datetime(2025, 6, 1, 7, 14, 46)),
        (b'{"timestamp": "2025-06-01T23:30:00-02:00"}', "timestamp", dt.datetime(2025, 6, 2, 1, 30)),
        (b'{"timestamp": "2025-06-01T10:00:00Z"}', "timestamp", dt.datetime(2025, 6, 1, 10, 0)),
        (b'{"timestamp": "bad"}', "timestamp", None),
        (b'{"timestamp": "1750000000"}', "timestamp", None),
        (b'{"timestamp": 1750000000}', "timestamp", None),
        (b'{"timestamp": "2025-13-01T00:00:00"}', "timestamp", None),
        (b'{"timestamp": "22/06/2025 10:00"}', "timestamp", None),
        (b'{"duration_seconds": "3"}', "duration_seconds", None),
        (b'{"duration_seconds": "x"}', "duration_seconds", None),
        (b'{"duration_seconds": 1.5}', "duration_seconds", None),
        (b'{"duration_seconds": 7}', "duration_seconds", 7),
        (b'{"watchlist_added": "true"}', "watchlist_added", None),
        (b'{"user_id": 12}', "user_id", "12"),
        (b'{"user_id": "a", "extra": {"nested": [1, 2]}}', "user_id", "a"),
        (b'{"User_id": "x"}', "user_id", None),
    ],
)
def test_field_rules(spark, payload, field, expected):
    assert _decode_one(spark, payload)[field] == expected


@pytest.mark.parametrize("payload", [None, b"", b"not json", b"[1, 2]", b'"text"', b'{"user_id": "u", "movie_id": "mov', b'\xff\xfe{"action": "play"}'])
def test_unreadable_payloads_give_all_null_rows(spark, payload):
    row = _decode_one(spark, payload)
    assert all(v is None for v in row.values())


def test_bad_field_keeps_the_others(spark):
    row = _decode_one(spark, b'{"user_id": "u1", "timestamp": "bad", "rating": 4}')
    assert (row["user_id"], row["timestamp"], row["rating"]) == ("u1", None, 4)


def test_invalid_utf8_inside_text_is_replaced(spark):
    row = _decode_one(spark, b'{"user_id": "a\xffb"}')
    assert row["user_id"] == "a�b"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_decoder_matches_plain_python_rules(spark, data_dir, sf):
    records = read_event_messages(spark, f"{data_dir}/{sf}")
    got = spark_rows(decode_events(records, keep=("partition", "offset")))
    expected = []
    for r in records.select("partition", "offset", "value").collect():
        d = decode(r["value"])
        expected.append((r["partition"], r["offset"], *[d[f] for f in FIELDS]))
    assert got == rows(expected)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_encode_then_decode_gives_the_rows_back(spark, data_dir, sf):
    events = read_view_events(spark, f"{data_dir}/{sf}")
    back = decode_events(encode_events(events))
    assert spark_rows(back) == spark_rows(events)


def test_encoded_payload_layout(spark):
    df = spark.createDataFrame(
        [("u1", None, "play", dt.datetime(2025, 6, 1, 10, 1, 0, 250000, tzinfo=dt.timezone.utc), None, " US ", "web", "ios", None, None)],
        "user_id string, movie_id string, action string, timestamp timestamp, duration_seconds int, country string, device string, platform string, rating int, watchlist_added boolean",
    )
    text = encode_events(df).first()["value"].decode("utf-8")
    assert '"timestamp":"2025-06-01T10:01:00.250000"' in text
    assert '"movie_id":null' in text and '"rating":null' in text and '"country":" US "' in text


def test_enrich_day_boundaries_and_play_flag(spark):
    df = spark.createDataFrame(
        [
            ("play", dt.datetime(2025, 6, 1, 23, 59, 59, 999999, tzinfo=dt.timezone.utc), 5),
            ("Play", dt.datetime(2025, 6, 2, 0, 0, tzinfo=dt.timezone.utc), None),
            (None, None, 3),
        ],
        "action string, timestamp timestamp, duration_seconds int",
    )
    for c in EVENT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    out = enrich_events(df.select(*[F.col(c).cast(t) for c, t in [
        ("user_id", "string"), ("movie_id", "string"), ("action", "string"), ("timestamp", "timestamp"),
        ("duration_seconds", "int"), ("country", "string"), ("device", "string"), ("platform", "string"),
        ("rating", "int"), ("watchlist_added", "boolean")]]))
    got = [(r["event_date"], r["is_play"], r["session_duration"]) for r in out.collect()]
    assert got == [(dt.date(2025, 6, 1), 1, 5), (dt.date(2025, 6, 2), 0, None), (None, 0, 3)]


def test_day_does_not_follow_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 6, 2, 1, 0, tzinfo=dt.timezone.utc),)], "timestamp timestamp")
        from vidlake.functions.time import utc_date

        assert df.select(utc_date("timestamp")).first()[0] == dt.date(2025, 6, 2)
        payload = spark.createDataFrame([(b'{"timestamp": "2025-06-02T01:00:00"}',)], "value binary")
        assert decode_events(payload).select(utc_date("timestamp")).first()[0] == dt.date(2025, 6, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_quarantine_reasons_and_counts(spark, data_dir):
    records = read_event_messages(spark, f"{data_dir}/odd")
    bad = payload_quarantine(records)
    expected = {}
    for r in records.select("partition", "offset", "value").collect():
        v = r["value"]
        import json

        reason = None
        try:
            obj = json.loads(v.decode("utf-8", "replace")) if v is not None else None
            if not isinstance(obj, dict):
                reason = "not_json"
        except ValueError:
            reason = "not_json"
        if reason is None and decode(v)["timestamp"] is None:
            reason = "no_timestamp"
        if reason:
            expected[(r["partition"], r["offset"])] = reason
    got = {(r["partition"], r["offset"]): r["reason"] for r in bad.collect()}
    assert got == expected


def test_only_a_payload_of_one_object_decodes(spark):
    # Deliberately malformed payloads, made up for this test.
    bad = [b'{"user_id":"a"}{"user_id":"b"}', b'{"user_id":"a"} junk}', b'{"user_id":"a"}] [{"b":2}', b"{'user_id':'a'}", b'[{"user_id":"a"}]']
    good = [b'{"user_id":"a"}', b' {"user_id":"a","x":{"y":1}} \n', b'{"user_id":"a","x":"}{"}']
    rows = decode_events(spark.createDataFrame([(v,) for v in bad + good], "value binary")).select("user_id").collect()
    assert [r[0] for r in rows] == [None] * len(bad) + ["a"] * len(good)
