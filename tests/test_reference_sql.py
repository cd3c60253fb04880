"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from creditmart.plans import layers, loans, servicing
from creditmart.plans.reference_sql import ORACLES

from .compare import assert_same_rows
from .conftest import data_dir, duck


def plan(name):
    for module in (layers, loans, servicing):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, scale):
    source = data_dir(scale)
    df = plan(name)(spark, source)
    actual = [tuple(r) for r in df.collect()]
    con = duck(source)
    rel = con.sql(ORACLES[name])
    expected_cols = rel.columns
    assert expected_cols == df.columns, f"columns {df.columns} != {expected_cols}"
    expected = rel.fetchall()
    assert_same_rows(actual, expected, df.columns)
