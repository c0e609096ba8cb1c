"""Comparison of Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("passages", "location_file", "name_file", "prior_state", "events", "nation")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    cols, expected = duck_rows(tables_dir, sql)
    got = spark_df.select(*cols).collect()
    a, b = multiset(got), multiset(expected)
    if a == b:
        return True, f"{len(got)} rows match"
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return False, (
        f"spark {len(got)} rows, sql {len(expected)} rows; only in spark {only_spark}; only in sql {only_sql}"
    )
