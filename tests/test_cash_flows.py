"""Payment schedules and investors' returns against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from creditmart.operators import cash_flows

SCHEMA = ("grade string, issue_d date, issue_year short, last_pymnt_d date, term_months short, int_rate float, funded_amnt float, "
          "total_pymnt float, recoveries float, is_default byte")


def month(index: int) -> dt.date:
    return dt.date(index // 12, index % 12 + 1, 1)


@pytest.fixture(scope="module")
def loans(spark):
    """Made-up loans, active and settled, with missing and unusable cells."""
    rng = random.Random(4)
    rows = []
    for i in range(900):
        issued = rng.randrange(2015 * 12, 2019 * 12 + 2)
        amount = float(rng.choice([1000, 5000, 12000, 0]))
        last = None if i % 11 == 0 else month(issued + rng.randrange(-1, 30))
        paid = None if i % 13 == 0 else amount * rng.random() * 1.6
        rows.append((rng.choice(["A", "B", None]), None if i % 50 == 0 else month(issued), None if i % 50 == 0 else issued // 12, last, rng.choice([36, 60, 1, 0, None]),
                     rng.choice([0.0, 7.5, 13.99, None]), amount, paid, rng.choice([None, 0.0, 50.0, -1.0]), rng.choice([None, 0, 1])))
    start = month(2010 * 12)
    rows += [("even", start, 2010, month(2010 * 12 + 5), 36, 5.0, 100.0, 100.0, None, 0), ("lost", start, 2010, None, 36, 5.0, 100.0, None, 0.0, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_schedule_equals_paying_month_by_month(loans):
    today = dt.date(2018, 12, 1)
    want = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for r in loans.collect():
        if r.is_default is not None or not r.issue_d or r.issue_d > today or not r.funded_amnt or r.int_rate is None or not r.term_months:
            continue
        rate, balance, n = r.int_rate / 1200, r.funded_amnt, r.term_months
        payment = balance / n if rate == 0 else balance * rate / (1 - (1 + rate) ** -n)
        for k in range(1, n + 1):
            interest = balance * rate
            principal = balance if k == n else payment - interest
            balance -= principal
            at = month(r.issue_d.year * 12 + r.issue_d.month - 1 + k)
            if at > today:
                want[at] = [a + b for a, b in zip(want[at], (1, principal, interest, balance))]
    got = {r.month: list(r)[1:] for r in cash_flows.cash_flow_projection(loans).collect()}
    assert set(got) == set(want) and all(got[at] == pytest.approx(want[at], abs=0.011) for at in want)
    assert got[max(got)][3] == 0 and cash_flows.cash_flow_projection(loans.limit(0)).count() == 0


def test_returns_discount_payments_to_what_was_lent(loans):
    sums, cash = defaultdict(lambda: [0, 0.0, 0.0]), defaultdict(lambda: defaultdict(float))
    for r in loans.collect():
        paid, recovered = r.total_pymnt or 0.0, r.recoveries or 0.0
        if r.is_default is None or not r.issue_d or r.grade is None or not r.funded_amnt or min(paid, recovered) < 0:
            continue
        key = (r.issue_year, r.grade)
        apart = (r.last_pymnt_d.year - r.issue_d.year) * 12 + r.last_pymnt_d.month - r.issue_d.month if r.last_pymnt_d else 1
        sums[key] = [a + b for a, b in zip(sums[key], (1, r.funded_amnt, paid + recovered))]
        for k in range(1, max(apart, 1) + 1):
            cash[key][k] += (paid + recovered) / max(apart, 1)
    got = {(r.issue_year, r.grade): r for r in cash_flows.investor_return(loans).collect()}
    assert set(got) == set(sums)
    for key, r in got.items():
        assert [r.loans, r.funded, r.received] == pytest.approx(sums[key])
        if r.received:
            monthly = (1 + r.annual_return / 100) ** (1 / 12)
            assert sum(c / monthly**k for k, c in cash[key].items()) == pytest.approx(r.funded, rel=1e-9)
            assert (r.annual_return > 0) == (r.received > r.funded)
    assert got[2010, "even"].annual_return == 0 and got[2010, "lost"].annual_return == -100
    assert cash_flows.investor_return(loans.limit(0)).count() == 0
