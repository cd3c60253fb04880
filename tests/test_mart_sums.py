"""Marts made from sums: equal to those made from loans, also after loans were added or taken away."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditmart.operators import mart_sums, marts
from creditmart.operators.silver import imputation_from_counts, imputation_values, numeric_columns

from .test_marts import silver  # noqa: F401


def same(got, want):
    assert got.columns == want.columns and [f.dataType for f in got.schema] == [f.dataType for f in want.schema]
    a, b = got.collect(), want.collect()
    assert len(a) == len(b)
    for left, right in zip(a, b):
        assert list(left) == [pytest.approx(x) if isinstance(x, float) else x for x in right]


@pytest.fixture(scope="module")
def loans(silver):  # noqa: F811
    """The loans of the mart tests, with gaps and odd groups."""
    more = silver.where("id = 'p2'")
    gaps = more.withColumns({c: F.lit(None).cast(t) for c, t in more.dtypes if c in ("recoveries", "dti", "purpose", "risk_band", "id")})
    lone = more.withColumns({"sub_grade": F.lit("G9"), "addr_state": F.lit("ZZ"), "risk_band": F.lit(None).cast("string"), "dti": F.lit(None).cast("float")})
    return silver.unionByName(gaps).unionByName(lone).unionByName(silver.where("id = 'p7'").withColumn("grade", F.lit(None).cast("string")))


def test_sums_give_the_same_marts(loans):
    got = mart_sums.marts_from_sums(mart_sums.loan_sums(loans))
    for name, build in marts.MART_BUILDERS.items():
        same(got[name], build(loans))


def test_absent_columns(loans):
    less = loans.drop("recoveries", "risk_band", "purpose", "issue_quarter")
    got = mart_sums.marts_from_sums(mart_sums.loan_sums(less))
    for name, build in marts.MART_BUILDERS.items():
        same(got[name], build(less))


def test_loans_taken_away_leave_no_trace(loans):
    kept = loans.where("sub_grade <> 'G9' AND id <> 'p3'")
    gone = loans.where("NOT (sub_grade <> 'G9' AND id <> 'p3') OR id IS NULL").withColumn("times", F.lit(-1))
    sums = mart_sums.loan_sums(loans).unionByName(mart_sums.loan_sums(gone, weight="times"))
    got = mart_sums.marts_from_sums(sums)
    for name, build in marts.MART_BUILDERS.items():
        same(got[name], build(kept))


def test_gaps_are_filled_by_counts_of_values(loans):
    parts = [loans.where("addr_state = 'OR'"), loans.where("addr_state <> 'OR'")]
    numbers = numeric_columns(loans)
    counts = mart_sums.value_counts(parts[0], numbers).unionByName(mart_sums.value_counts(parts[1], numbers))
    fills = {r["column"]: r["median"] for r in imputation_from_counts(counts, max_share=0.3).collect()}
    assert fills == {r["column"]: r["median"] for r in imputation_values(loans, max_share=0.3).collect()} and len(fills) == 3
    types = dict(loans.dtypes)
    filled = loans.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in fills.items()})
    sums = mart_sums.loan_sums(parts[0]).unionByName(mart_sums.loan_sums(parts[1]))
    for name, mart in mart_sums.marts_from_sums(sums, fills).items():
        same(mart, marts.MART_BUILDERS[name](filled))
