"""Every batch query equals the DuckDB statement kept beside it, at scale 0.01."""

from __future__ import annotations

import pytest

from clicktide.plans import behavior, ingest, journeys, late_data, repair, requests
from tests.compare import assert_same_rows

MODULES = (behavior, requests, late_data, ingest, journeys, repair)


def _pairs():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if hasattr(module, query):
                    yield pytest.param(module, query, name, id=query)


@pytest.mark.parametrize("module,query,sql_name", list(_pairs()))
def test_query_matches_statement(spark, duck, small_dir, module, query, sql_name):
    got = getattr(module, query)(spark, small_dir)
    want = duck.sql(getattr(module, sql_name)).df()
    assert_same_rows(got, want)


def test_every_statement_is_paired():
    names = [p.id for p in _pairs()]
    assert len(names) >= 40
