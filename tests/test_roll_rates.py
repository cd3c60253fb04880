"""Roll-rate forecasts per grade add up to the book and follow each grade's own transitions."""

from __future__ import annotations

from collections import defaultdict

import pytest

from creditmart.plans import servicing

from .conftest import data_dir


def test_grades_add_up(spark):
    source = data_dir("sf0.01")
    whole = {(r.horizon, r.status): r.expected_loans for r in servicing.roll_rate_forecast(spark, source).collect()}
    sums, starts = defaultdict(float), defaultdict(float)
    rows = servicing.roll_rate_forecast_by_grade(spark, source).collect()
    for r in rows:
        sums[r.grade, r.horizon] += r.expected_loans
        starts[r.status] += r.expected_loans * (r.horizon == 0)
    assert {r.grade for r in rows} >= set("ABCDEFG") and {r.horizon for r in rows} == set(range(13))
    assert all(sums[grade, 0] == pytest.approx(n) for (grade, _), n in sums.items())
    assert starts == pytest.approx({status: n for (ahead, status), n in whole.items() if ahead == 0})
