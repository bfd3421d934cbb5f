"""Every query with reference SQL returns the same rows as that SQL run by
DuckDB over the same Parquet files: at scale 0.01 and on the odd tables
(nulls, repeated rows, repeated keys)."""

import os

import pytest

from library import queries, reference_sql
from oracle import diff, duck, rows_of_sql, rows_of_spark

QUERIES = queries()
SQL = reference_sql()


def _check(spark, base, name):
    got = rows_of_spark(QUERIES[name](spark, base))
    want = rows_of_sql(duck(base), SQL[name])
    problem = diff(got, want)
    assert not problem, f"{name} on {os.path.basename(base)}: {problem}"


def test_most_queries_have_reference_sql():
    assert len(SQL) >= 70


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_odd_tables(spark, odd, name):
    _check(spark, odd, name)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(SQL)))
def test_runs_without_sql(spark, odd, name):
    df = QUERIES[name](spark, odd)
    assert df.count() >= 0
    assert df.columns
