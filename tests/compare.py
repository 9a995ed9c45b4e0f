"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ["ecosystem", "users", "users_ecosystems", "users_stakeholder_groups_profile", "track_visitors",
          "user_actions", "platform_entities", "resources", "resources_ecosystems", "bookmarks",
          "track_search_results", "notification_user", "page_views", "notification_events"]

_SPARK_TO_DUCK = {
    "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR", "date": "DATE",
    "timestamp_ntz": "TIMESTAMP", "timestamp": "TIMESTAMP", "int": "INTEGER", "boolean": "BOOLEAN",
    "array<bigint>": "BIGINT[]", "array<string>": "VARCHAR[]",
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> tuple[list[str], list[str], Counter]:
    names = df.columns
    types = [f.dataType.simpleString() for f in df.schema.fields]
    data = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    return names, types, data


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[str], Counter]:
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    types = [str(d[1]) for d in res.description]
    data = Counter(tuple(_norm(v) for v in r) for r in res.fetchall())
    return names, types, data


def assert_same(df: DataFrame, folder: str, sql: str) -> None:
    n1, t1, d1 = rows_of(df)
    n2, t2, d2 = sql_rows(folder, sql)
    assert n1 == n2, f"columns differ: {n1} vs {n2}"
    mapped = [_SPARK_TO_DUCK.get(t, t) for t in t1]
    assert mapped == t2, f"types differ: {t1} vs {t2}"
    if d1 != d2:
        only_spark = list((d1 - d2).elements())[:8]
        only_sql = list((d2 - d1).elements())[:8]
        raise AssertionError(f"{sum(d1.values())} vs {sum(d2.values())} rows; "
                             f"only in Spark: {only_spark}; only in SQL: {only_sql}")
