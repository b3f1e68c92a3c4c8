"""Each query that has reference SQL gives the same rows as that SQL run on DuckDB,
over the sf0.01 tables and over the small tables full of NULLs and repeats."""

import pytest

from roadstats import runs
from roadstats.reference_sql import all_reference_sql

from .oracle import assert_same, duck

CHECKED = sorted(name for name in all_reference_sql() if hasattr(runs, name))


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, sf001, duck_sf, name):
    sql = all_reference_sql()[name]
    assert_same(getattr(runs, name)(spark, sf001), duck_sf, sql)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    sql = all_reference_sql()[name]
    assert_same(getattr(runs, name)(spark, odd_dir), duck_odd, sql)
