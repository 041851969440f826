"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Both sides are read into plain Python values (timestamps as naive UTC datetimes, dates,
floats rounded, arrays as tuples) and compared as bags of rows, so row order and
partitioning never matter.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per Parquet table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def bag_diff(left: list[tuple], right: list[tuple]) -> tuple[Counter, Counter]:
    a, b = Counter(left), Counter(right)
    return a - b, b - a


def assert_same(df: DataFrame, con, sql: str, show: int = 5) -> None:
    """The Spark frame equals the statement's result: same column names in order and the
    same rows as a bag."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    got = spark_rows(df)
    extra, missing = bag_diff(got, expected)
    if extra or missing:
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; "
            f"only in Spark ({sum(extra.values())}): {list(extra.elements())[:show]}; "
            f"only in SQL ({sum(missing.values())}): {list(missing.elements())[:show]}"
        )
