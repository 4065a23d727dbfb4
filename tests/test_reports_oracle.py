"""Each batch report equals the DuckDB SQL that states it, on the test tables."""

from __future__ import annotations

import pytest

from conftest import canon_rows, duck
from rechargewatch.plans import oracle
from rechargewatch.plans import queries as q

REPORTS = sorted(oracle.REPORT_SQL)


@pytest.fixture(scope="module")
def duck_sf01(sf01):
    return duck(sf01)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_sf01(spark, sf01, duck_sf01, name):
    expected = duck_sf01.execute(oracle.REPORT_SQL[name]).fetchall()
    actual = getattr(q, name)(spark, sf01).collect()
    assert canon_rows(actual) == canon_rows(expected)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_odd(spark, odd, duck_odd, name):
    expected = duck_odd.execute(oracle.REPORT_SQL[name]).fetchall()
    actual = getattr(q, name)(spark, odd).collect()
    assert canon_rows(actual) == canon_rows(expected)
