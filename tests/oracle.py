"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> list:
    return sorted((norm(r) for r in df.collect()), key=repr)


def sql_rows(root: str, sql: str) -> tuple[list[str], list]:
    con = duck(root)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((norm(r) for r in rel.fetchall()), key=repr)


def assert_same(df: DataFrame, root: str, sql: str) -> None:
    cols, expected = sql_rows(root, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of(df)
    missing = [r for r in expected if r not in got]
    extra = [r for r in got if r not in expected]
    assert len(got) == len(expected) and not missing and not extra, (
        f"{len(got)} rows vs {len(expected)}; missing {missing[:3]}; extra {extra[:3]}"
    )
