"""Every query with a SQL twin returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from genrecast.plans import requests, songs
from genrecast.plans.sql import all_queries
from tests.compare import duckdb_rows, spark_rows

TABLES = ["songs", "scoring_requests", "genres"]
TWINS = all_queries()
MODULES = (songs, requests)


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise AssertionError(f"no query function named {name}")


@pytest.mark.parametrize("name", sorted(TWINS))
def test_query_matches_sql_twin(spark, sf_small, name):
    df = _query(name)(spark, sf_small)
    cols, got = spark_rows(df)
    twin_cols, want = duckdb_rows(TWINS[name], sf_small, TABLES)
    assert cols == twin_cols
    assert got == want, (
        f"{name}: {sum((got - want).values())} rows only in Spark, {sum((want - got).values())} only in DuckDB; "
        f"e.g. {list((got - want))[:2]} vs {list((want - got))[:2]}"
    )
