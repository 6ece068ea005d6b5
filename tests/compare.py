"""Order-insensitive comparison of a Spark result with rows from DuckDB or a brute-force replay."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("customer_ops", "table_log", "file_log", "storage_files", "landing_files", "memberships",
          "access_rules", "alert_rules", "customer", "orders", "supplier", "nation")


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, rows_of(cur.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    collected = df.collect()
    return df.columns, rows_of(collected)
