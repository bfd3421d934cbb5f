"""The library's queries, found by convention: a public function
``name(spark, base)`` in a job module, and its reference SQL where the module
defines ``NAME_SQL`` as a whole query."""

from __future__ import annotations

import inspect

from shopshift.plans import (billing, categories, consistency, custom, customers, deadletters, first_load, incremental, order_documents, orders,
                             products, quality, run, sync, target_tables)
from shopshift.streaming import orders as order_streams

JOB_MODULES = (categories, products, customers, orders, order_documents, billing, deadletters, run, quality, incremental,
               order_streams, sync, target_tables, first_load, consistency, custom)


def _is_query(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    sig = inspect.signature(fn)
    if sig.return_annotation not in ("DataFrame", "pyspark.sql.DataFrame"):
        return False
    params = list(sig.parameters.values())
    if len(params) < 2 or [p.name for p in params[:2]] != ["spark", "base"]:
        return False
    return all(p.default is not inspect.Parameter.empty for p in params[2:])


def queries() -> dict[str, object]:
    found = {}
    for m in JOB_MODULES:
        for name, fn in vars(m).items():
            if _is_query(fn) and fn.__module__ == m.__name__:
                found[name] = fn
    return found


def reference_sql() -> dict[str, str]:
    qs = queries()
    found = {}
    for m in JOB_MODULES:
        for name, sql in vars(m).items():
            if not name.endswith("_SQL") or name.startswith("_") or not isinstance(sql, str):
                continue
            query = name[:-4].lower()
            if query in qs and sql.strip().upper().startswith(("SELECT", "WITH")):
                found[query] = sql
    return found
