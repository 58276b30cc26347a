"""Compare a Spark result with DuckDB SQL over the same parquet tables, as multisets of rounded rows."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("quote_assets", "tokens", "pools", "pool_events", "lp_transfers", "token_transfers", "contract_flags", "subgraph_records", "asset_prices", "native_transfers", "known_addresses")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, t + ".parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 10 ** (-places):
            return 0.0
        return float(f"{v:.{places + 3}g}")
    if isinstance(v, int):
        return float(f"{float(v):.{places + 3}g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(row[i] for i in idx) for row in rel.fetchall()]


def compare(spark_rows, duck_rows, places: int = 6):
    a = Counter(tuple(_norm(v, places) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, places) for v in r) for r in duck_rows)
    only_spark = a - b
    only_duck = b - a
    return only_spark, only_duck


def assert_same(df, con, sql, columns=None, places: int = 6):
    columns = columns or df.columns
    s = rows_of_spark(df, columns)
    d = rows_of_duck(con, sql, columns)
    only_spark, only_duck = compare(s, d, places)
    assert not only_spark and not only_duck, (
        f"{len(s)} spark rows vs {len(d)} duckdb rows; only spark: {list(only_spark.items())[:5]}; "
        f"only duckdb: {list(only_duck.items())[:5]}"
    )
    return len(s)
