"""Comparing Spark results with the same query stated in SQL and run by
DuckDB over the Parquet tables."""

import datetime as dt
import glob
import os
from collections import Counter

import duckdb


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches(df, tables_dir: str, sql: str, ordered: bool = False):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    if ordered:
        assert s_rows == d_rows
    else:
        diff = (Counter(s_rows) - Counter(d_rows)) + (Counter(d_rows) - Counter(s_rows))
        assert not diff, list(diff.items())[:5]
