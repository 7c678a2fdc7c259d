"""Each query with a DuckDB statement of its result is compared with it at sf0.01."""
import math

import duckdb
import pytest

from conftest import data_dir
from factorlane.plans import jobs
from factorlane.sql import ORACLE_SQL

TABLES = ["universe", "prices", "volumes", "price_feed", "signals"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9) + 0.0
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_oracle(spark, name):
    d = data_dir("sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    got_df = getattr(jobs, name)(spark, d)
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(expected)
    e, g = _rows(expected), _rows(got)
    mismatches = [(a, b) for a, b in zip(e, g) if a != b]
    assert not mismatches, mismatches[:5]
