"""Compare a Spark result with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "catalog_categories", "attribute_options", "catalog_products", "shop_customers", "shop_orders",
    "shop_invoices", "shop_payments", "dest_categories", "dest_products", "dest_customers", "dest_orders",
    "dead_letters",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("n", str(Decimal(repr(round(v, 6))).normalize()))
    if isinstance(v, int):
        return ("n", str(Decimal(v)))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return (f"spark rows {len(spark_rows)}, sql rows {len(sql_rows)}\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}")
