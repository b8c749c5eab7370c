"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

import datetime as dt
import decimal
import math

import duckdb


def duckdb_rows(sql: str, root: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}") if v != v.to_integral_value() or abs(v) > 2**53 else int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(type(x).__name__), x) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, sql: str, root: str, tables: list[str]):
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(duckdb_rows(sql, root, tables))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for a, b in zip(got, want):
        assert a == b, f"Spark {a} != DuckDB {b}"
