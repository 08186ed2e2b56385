"""Row comparison between Spark results and DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("invoice_lines", "ingest_log", "wh_fact_sales", "wh_dim_date", "wh_dim_product", "wh_dim_customer")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the stored tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(spark_rows, spark_cols, duck_rows, duck_cols, ordered=False) -> list[str]:
    """Problems found; empty when the rows agree (as multisets unless ordered)."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return [f"columns differ: {spark_cols} vs {duck_cols}"]
    a = [tuple(norm(v) for v in r) for r in spark_rows]
    b = [tuple(norm(v) for v in r) for r in duck_rows]
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if x == y:
            continue
        close = all(
            p == q or (isinstance(p, float) and isinstance(q, float) and abs(p - q) <= 1e-6 * max(1.0, abs(q)))
            for p, q in zip(x, y)
        )
        if not close:
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) > 5:
                break
    return problems


def check_against_sql(spark, job, statement: str, tables_dir: str, ordered: bool = False) -> list[str]:
    df = job(spark, tables_dir)
    rows = df.collect()
    res = duck(tables_dir).execute(statement)
    return compare(rows, df.columns, res.fetchall(), [d[0] for d in res.description], ordered)
