"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from carestar.schemas import SOURCE_SCHEMAS


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')"
        )
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, source_dir: str) -> None:
    cols, expected = duckdb_rows(sql, source_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns, cols)
    got = as_multiset(r for r in spark_df.collect())
    want = as_multiset(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}"
    )
