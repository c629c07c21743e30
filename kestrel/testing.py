"""Comparison of a Spark result with a SQL statement run by DuckDB over the same tables.

Used by the test suite; importing it needs ``duckdb``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.000001")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    return v


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x if not hasattr(x, "asDict") else tuple(x)) for x in r))
    return out


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def compare_large(df, con, sql: str, folder: str) -> str | None:
    """Bag comparison inside DuckDB, for results too large to collect: the Spark
    result is written to Parquet and both differences are counted."""
    df.write.mode("overwrite").parquet(folder)
    con.execute(f"CREATE OR REPLACE TEMP VIEW spark_result AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    cols = ", ".join(f'"{c}"' for c in df.columns)
    missing = con.execute(f"SELECT count(*) FROM (({sql}) EXCEPT ALL SELECT {cols} FROM spark_result)").fetchone()[0]
    extra = con.execute(f"SELECT count(*) FROM (SELECT {cols} FROM spark_result EXCEPT ALL ({sql}))").fetchone()[0]
    if missing or extra:
        return f"rows differ: {missing} expected rows missing, {extra} unexpected rows"
    return None


def compare(df, con, sql: str, large_folder: str | None = None) -> str | None:
    """None when ``df`` and ``sql`` give the same columns and the same bag of rows."""
    rel = con.execute(f"SELECT * FROM ({sql}) LIMIT 0")
    cols = [d[0] for d in rel.description]
    if list(df.columns) != cols:
        return f"columns differ: spark={df.columns} sql={cols}"
    if large_folder is not None:
        return compare_large(df, con, sql, large_folder)
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    ce, cg = Counter(expected), Counter(got)
    if ce == cg:
        return None
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    return (f"rows differ: spark={len(got)} sql={len(expected)}; "
            f"missing={missing} extra={extra}")
