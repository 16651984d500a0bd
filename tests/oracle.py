"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

TOLERANCE_DIGITS = 6


def duck(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return round(v, TOLERANCE_DIGITS) + 0.0
    return v


def rows_of(values) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def assert_matches(df, base: str, sql: str, ordered: bool = False) -> None:
    """Same columns, same rows (as a multiset unless ``ordered``), floats to 6 places."""
    cols, expected = duck(base, sql)
    got = df.collect()
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    if ordered:
        assert [tuple(norm(x) for x in r) for r in got] == [tuple(norm(x) for x in r) for r in expected]
    else:
        g, e = rows_of(got), rows_of(expected)
        if g != e:
            gs, es = set(g), set(e)
            missing = [r for r in e if r not in gs][:3]
            extra = [r for r in g if r not in es][:3]
            raise AssertionError(f"{len(g)} vs {len(e)} rows; missing {missing}; extra {extra}")
