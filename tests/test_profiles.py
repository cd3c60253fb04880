"""Loan profiles, risk drivers, the yearly backtest and status histories against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from creditmart.operators import feed, profiles
from creditmart.schema import FEED_STATUSES


@pytest.fixture(scope="module")
def loans(spark):
    """Made-up loans whose grade, term and FICO score drive default; some cells are missing."""
    rng = random.Random(8)
    rows = []
    for i in range(6000):
        grade, term, fico = rng.choice("ABC"), rng.choice([36, 60]), float(rng.randrange(620, 800))
        risk = 0.1 + 0.15 * "ABC".index(grade) + (0.1 if term == 60 else 0) + (0.15 if fico < 680 else 0)
        default = None if i % 9 == 0 else int(rng.random() < risk)
        some = lambda x: None if rng.random() < 0.05 else x
        rows.append((str(i), some(grade), f"{grade}{i % 2}", some("low" if fico < 690 else "high"), term, some(rng.choice(["car", "", "home"])),
                     rng.choice(["RENT", "OWN"]), "Verified", default, fico, some(float(i % 30)), 5.0 + i % 11, 5e4, i % 11, 2008 + i % 5))
    return spark.createDataFrame(rows, "id string, grade string, sub_grade string, risk_band string, term_months short, purpose string, "
                                 "home_ownership string, verification_status string, is_default byte, fico_mid float, dti float, int_rate float, "
                                 "annual_inc float, emp_length_num byte, issue_year short")


def test_profiles_equal_a_search_over_all_combinations(loans):
    names = profiles.PROFILE_ATTRIBUTES
    groups = defaultdict(list)
    for r in loans.where("is_default IS NOT NULL").collect():
        for k in range(1, 7):
            for chosen in combinations(names, k):
                if all(r[c] is not None for c in chosen):
                    groups[tuple(r[c] if c in chosen else None for c in names)].append(r.is_default)
    large = {profile: (len(found), sum(found)) for profile, found in groups.items() if len(found) >= 100}
    got = profiles.riskiest_profiles(loans).collect()
    assert {tuple(r[c] for c in names): (r.loans, r.defaults) for r in got} == large and len(got) == len(large)
    rates = [d / n for n, d in large.values()]
    for r in got:
        assert r["rank"] == 1 + sum(rate > r.defaults / r.loans for rate in rates)
    assert profiles.riskiest_profiles(loans.limit(0)).count() == 0


def auc(pairs):
    bad, good = [v for v, d in pairs if d], [v for v, d in pairs if not d]
    return sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))


def test_risk_drivers_count_every_pair(loans):
    rows = loans.where("is_default IS NOT NULL").collect()
    got = profiles.risk_driver_ranking(loans, ["dti", "fico_mid", "term_months", "annual_inc"]).collect()
    for r in got:
        pairs = [(x[r.attribute], x.is_default) for x in rows if x[r.attribute] is not None]
        assert (r.loans, r.defaults) == (len(pairs), sum(d for _, d in pairs)) and r.auc == pytest.approx(auc(pairs))
    assert [r["rank"] for r in got] == [1, 2, 3, 4] and got[0].attribute == "fico_mid" and got[-1].strength == 0
    nothing = profiles.risk_driver_ranking(loans.limit(0), ["dti", "fico_mid"]).collect()
    assert [(r.attribute, r.loans, r.auc) for r in nothing] == [("dti", 0, None), ("fico_mid", 0, None)]


def test_backtest_learns_from_earlier_years_only(spark, loans):
    got = {r.test_year: r for r in profiles.default_model_backtest(loans).collect()}
    sizes = {r.issue_year: r["count"] for r in loans.where("is_default IS NOT NULL").groupBy("issue_year").count().collect()}
    assert sorted(got) == [2009, 2010, 2011, 2012]
    for year, r in got.items():
        assert r.loans == sizes[year] and r.training_loans == sum(n for y, n in sizes.items() if y < year)
        assert r.auc > 0.6 and abs(r.avg_pd - r.defaults / r.loans) < 0.06
    # Other outcomes in the last year leave the scores of earlier years as they are, and its own too.
    other = loans.selectExpr(*(c for c in loans.columns if c != "is_default"), "cast(if(issue_year = 2012, 1 - is_default, is_default) as byte) is_default")
    turned = {r.test_year: r for r in profiles.default_model_backtest(other).collect()}
    assert [turned[y] for y in (2009, 2010, 2011)] == [got[y] for y in (2009, 2010, 2011)]
    assert turned[2012].avg_pd == pytest.approx(got[2012].avg_pd) and turned[2012].auc == pytest.approx(1 - got[2012].auc)


def test_status_history(spark):
    rng = random.Random(3)
    start = dt.datetime(2019, 1, 1)
    rows = []
    for loan, n in [("busy", 900), *((f"l{i}", rng.randint(1, 12)) for i in range(40))]:
        for _ in range(n):
            at = start + dt.timedelta(hours=rng.randrange(3000))
            status = rng.choice([*FEED_STATUSES[:3], " current ", "", None, "nonsense"])
            rows.append((len(rows), loan, at, at + dt.timedelta(hours=rng.randrange(5)), status, None, None, None))
    schema = "event_id long, loan_id string, reported_at timestamp, received_at timestamp, loan_status string, total_pymnt double, recoveries double, last_pymnt_d string"
    sent = rows + rows[:50]
    rng.shuffle(sent)
    messages = feed.feed_dedup(spark.createDataFrame(sent, schema).repartition(3))
    last = {}
    for r in sorted(messages.where("status IS NOT NULL").collect(), key=lambda r: (r.reported_at, r.received_at, r.event_id)):
        last[r.loan_id, r.reported_at] = r.status
    want = []
    for loan in {loan for loan, _ in last}:
        periods = []
        for at, status in sorted((at, status) for (own, at), status in last.items() if own == loan):
            if periods and periods[-1][1] == status:
                periods[-1][4] += 1
            else:
                if periods:
                    periods[-1][3] = at
                periods.append([loan, status, at, None, 1])
        want += map(tuple, periods)
    assert sorted(map(tuple, feed.status_history(messages).collect()), key=str) == sorted(want, key=str)
