"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from crmstar.sources.schemas import CORE_TABLES


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*CORE_TABLES, "record_type", "solution"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return format(f, ".12g")
    if isinstance(v, int):
        return format(float(v), ".12g") if abs(v) < 2**53 else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(canon(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(canon(x) for x in r) for r in rel.fetchall())


def assert_same(spark_df, con, sql: str, label: str = "") -> None:
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    assert s_cols == d_cols, f"{label}: columns differ\n{s_cols}\n{d_cols}"
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).items())[:5]
        only_d = list((d_rows - s_rows).items())[:5]
        lines = [f"{label}: {sum(s_rows.values())} spark rows vs {sum(d_rows.values())} reference rows"]
        for row, n in only_s:
            lines.append(f"  spark only x{n}: {dict(zip(s_cols, row))}")
        for row, n in only_d:
            lines.append(f"  reference only x{n}: {dict(zip(d_cols, row))}")
        raise AssertionError("\n".join(lines))
