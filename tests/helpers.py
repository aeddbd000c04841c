"""Shared test helpers: row normalisation and a DuckDB runner for the SQL
statements kept next to the jobs."""

import datetime as dt
import math

import duckdb

TABLES = ["view_events", "event_messages", "metrics_archive", "events", "titles"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(items) -> list[tuple]:
    return sorted([tuple(norm(x) for x in r) for r in items], key=_key)


def spark_rows(df) -> list[tuple]:
    return rows(tuple(r) for r in df.collect())


def duckdb_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], rows(cur.fetchall())


def assert_matches_sql(df, sf_dir: str, sql: str):
    columns, expected = duckdb_rows(sf_dir, sql)
    assert df.columns == columns
    got = spark_rows(df)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a == b, (a, b)


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)
