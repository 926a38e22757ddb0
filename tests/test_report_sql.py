"""Every report with SQL restating it returns what the SQL says, on the smallest
stored set and on the copy with extra NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, data_dir, data_root, duck_for

from shopflow.plans import (
    approx_reports,
    basket_reports,
    customer_reports,
    erasure,
    event_reports,
    ingest_reports,
    order_reports,
    publish,
    replay,
)
from shopflow.plans.oracle import ORACLE_SQL

MODULES = (
    ingest_reports,
    order_reports,
    event_reports,
    approx_reports,
    customer_reports,
    basket_reports,
    publish,
    replay,
    erasure,
)


def report(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _locations():
    locs = [data_dir("sf0.001")]
    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        locs.append(odd)
    return locs


@pytest.fixture(scope="module", params=_locations(), ids=os.path.basename)
def location(request):
    return request.param


@pytest.fixture(scope="module")
def duck(location):
    con = duck_for(location)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_matches_sql(spark, location, duck, name):
    df = report(name)(spark, location)
    assert_same_rows(df, duck, ORACLE_SQL[name])
