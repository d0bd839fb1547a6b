"""Every job with reference SQL returns what DuckDB computes from the same tables."""

import datetime
import decimal

import duckdb
import pytest

from linkrank.plans import over_tables
from linkrank.sql import reference_sql

TABLES = ["dump_lines", "page_events", "adjacency_lines", "rank_state", "wiki_corpora", "rank_runs", "report_lines"]


def normalized(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalized(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows):
    return sorted((tuple(normalized(v) for v in row) for row in rows), key=repr)


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, tables, duck, name):
    got = as_multiset(getattr(over_tables, name)(spark, tables).collect())
    want = as_multiset(duck.execute(reference_sql()[name]).fetchall())
    assert got == want
