"""Helpers to compare a Spark result with DuckDB reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

RAW_TABLES = ("receipts", "users", "brands", "brand_parents")


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in records)


def spark_result(df):
    return list(df.columns), rows_of(df.collect())


def duck_result(con, sql: str):
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall())


def differences(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    s_cols, s_rows = spark_result(spark_df)
    d_cols, d_rows = duck_result(con, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
    only_s = s_rows - d_rows
    only_d = d_rows - s_rows
    if only_s or only_d:
        problems.append(
            f"rows differ: spark={sum(s_rows.values())} duckdb={sum(d_rows.values())}; "
            f"only in spark: {list(only_s.elements())[:limit]}; only in duckdb: {list(only_d.elements())[:limit]}"
        )
    return problems
