"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("mission_records", "mission_export_lines", "anomaly_reviews", "name_rules", "aircraft_types")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6) + 0.0
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, data_dir: str, sql: str) -> tuple[bool, str]:
    """True when the DataFrame and the statement hold the same rows (any order)."""
    names, expected = duck_rows(data_dir, sql)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != names:
        return False, f"columns differ: {df.columns} vs {names}"
    a, b = multiset(got), multiset(expected)
    if a == b:
        return True, f"{len(got)} rows match"
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    return False, (f"spark {len(got)} rows, duckdb {len(expected)} rows; "
                   f"only in spark: {only_spark}; only in duckdb: {only_duck}")
