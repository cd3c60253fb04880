"""The four marts on a small Silver table with known answers, and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditmart.operators import marts, reports

BANDS = {"Good": "Good (690–719)", "Fair": "Fair (630–689)", "Excellent": "Excellent (720+)", "Poor": "Poor (<630)"}
# Loans made up for the tests: ties between purposes and between bands, one active loan.
ROWS = [
    ("p1", 4000, 6.0, 10, 730, "Excellent", "A4", 0, "2012-05-01", 0, "wedding", "OR"),
    ("p2", 6000, 8.0, 20, 725, "Excellent", "A4", 1, "2012-05-01", 1500, "wedding", "OR"),
    ("p3", 2000, 10.0, 30, 700, "Good", "B5", 0, "2012-05-01", 0, "medical", "OR"),
    ("p4", 3000, 12.0, 12, 695, "Good", "B5", 1, "2012-06-01", 300, "medical", "OR"),
    ("p5", 8000, 20.0, 25, 600, "Poor", "F1", 1, "2013-11-01", 0, "moving", "UT"),
    ("p6", 1000, 20.0, 5, 640, "Fair", "F1", 0, "2013-11-01", 0, "car", "UT"),
    ("p7", 5000, 7.0, 8, 735, "Excellent", "A4", None, "2012-05-01", 0, "car", "OR"),
    ("p8", 9000, 15.0, 18, 650, "Fair", "D1", 0, "2013-11-01", 0, "house", "NV"),
]


@pytest.fixture(scope="module")
def silver(spark):
    data = []
    for i, amt, rate, dti, fico, band, sub, flag, issue, rec, purpose, state in ROWS:
        d = dt.date.fromisoformat(issue)
        data.append((i, float(amt), float(amt), rate, float(dti), float(fico), BANDS[band], sub[0], sub, flag, d,
                     d.year, (d.month - 1) // 3 + 1, d.month, float(rec), purpose, state))
    schema = ("id string, loan_amnt float, funded_amnt float, int_rate float, dti float, fico_mid float, "
              "risk_band string, grade string, sub_grade string, is_default byte, issue_d date, issue_year short, "
              "issue_quarter byte, issue_month byte, recoveries float, purpose string, addr_state string")
    return spark.createDataFrame(data, schema)


def test_credit_summary(silver):
    rows = marts.credit_summary(silver).collect()
    got = [(r.issue_year, r.issue_month, r.total_loans, r.total_funded, r.total_defaults, r.default_rate,
            round(r.avg_recovery_rate, 4), round(r.avg_loan_amnt, 4), round(r.avg_fico_mid, 4)) for r in rows]
    assert got == [
        (2012, 5, 3, 12000.0, 1, 33.33, 25.0, 4000.0, 718.3333),
        (2012, 6, 1, 3000.0, 1, 100.0, 10.0, 3000.0, 695.0),
        (2013, 11, 3, 18000.0, 1, 33.33, 0.0, 6000.0, 630.0),
    ]


def test_vintage_analysis(silver):
    rows = [(r.vintage_quarter, r.grade, r.cohort_size, r.total_defaults, r.total_exposure, r.default_rate)
            for r in marts.vintage_analysis(silver).collect()]
    assert rows == [
        ("2012-Q2", "A", 2, 1, 10000.0, 50.0), ("2012-Q2", "B", 2, 1, 5000.0, 50.0),
        ("2013-Q4", "D", 1, 0, 9000.0, 0.0), ("2013-Q4", "F", 2, 1, 9000.0, 50.0),
    ]


def test_grade_performance(silver):
    rows = [(r.sub_grade, r.loan_count, r.total_defaults, r.avg_int_rate, r.risk_band_dominant)
            for r in marts.grade_performance(silver).collect()]
    assert rows == [
        ("A4", 2, 1, 7.0, BANDS["Excellent"]), ("B5", 2, 1, 11.0, BANDS["Good"]),
        ("D1", 1, 0, 15.0, BANDS["Fair"]), ("F1", 2, 1, 20.0, BANDS["Poor"]),
    ]


def test_geo_distribution_order_and_purpose(silver):
    rows = [(r.addr_state, r.loan_count, r.total_funded, r.total_defaults, r.default_rate, r.dominant_purpose)
            for r in marts.geo_distribution(silver).collect()]
    assert rows == [
        ("OR", 4, 15000.0, 2, 50.0, "medical"), ("UT", 2, 9000.0, 1, 50.0, "car"), ("NV", 1, 9000.0, 0, 0.0, "house"),
    ]


def test_marts_agree_on_totals(silver):
    totals = set()
    for name, build in marts.MART_BUILDERS.items():
        loans, defaults, funded = marts.MART_TOTALS[name]
        r = build(silver).agg(F.sum(loans), F.sum(defaults), F.sum(funded)).first()
        totals.add(tuple(r))
    assert totals == {(7, 3, 33000.0)}
    k = reports.portfolio_kpis(silver).first()
    assert (k.total_loans, k.total_defaults, k.total_funded) == (7, 3, 33000.0)


def test_mode_ties_go_to_lower_band_and_first_purpose(spark):
    # Made-up loans: one Poor and one Excellent in a sub-grade; one car and one wedding in a state.
    df = spark.createDataFrame(
        [("a", "X1", BANDS["Excellent"], "wedding", "ZZ", 0), ("b", "X1", BANDS["Poor"], "car", "ZZ", 1)],
        "id string, sub_grade string, risk_band string, purpose string, addr_state string, is_default byte")
    assert marts.dominant_risk_band(df).first()["risk_band_dominant"] == BANDS["Poor"]
    assert marts.dominant_purpose(df).first()["dominant_purpose"] == "car"


def test_null_keys_ids_and_funding(spark):
    # Made-up rows: a null state, a null id and all-null funding.
    df = spark.createDataFrame(
        [(None, "AA", None, 0, 1.0, 1.0), ("b", None, None, 1, 1.0, 1.0), ("c", "AA", None, 1, 1.0, 1.0)],
        "id string, addr_state string, funded_amnt float, is_default byte, int_rate float, loan_amnt float")
    rows = marts.geo_distribution(df.withColumn("purpose", F.lit("car"))).collect()
    assert [(r.addr_state, r.loan_count, r.total_funded, r.total_defaults) for r in rows] == [("AA", 1, 0.0, 1)]


def test_recovery_rate_outcomes(spark):
    df = spark.createDataFrame(
        [(2015, 1, 1, 0, 100.0, 5.0), (2015, 1, 2, 1, 0.0, 5.0), (2015, 1, 3, 1, 100.0, None),
         (2015, 1, 3, 1, 300.0, 30.0)],
        "issue_year short, issue_quarter byte, issue_month byte, is_default byte, funded_amnt float, recoveries float")
    got = {r.issue_month: r.recovery_rate for r in marts.recovery_rate_by_month(df).collect()}
    assert got == {1: None, 2: 0.0, 3: 7.5}


def test_missing_key_column_gives_empty_mart_with_schema(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0, 1.0, 0)],
                               "id string, funded_amnt float, loan_amnt float, int_rate float, is_default byte")
    out = marts.geo_distribution(df)
    assert out.count() == 0 and out.columns[0] == "addr_state" and "dominant_purpose" in out.columns


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([("CA", 0)], "addr_state string, is_default byte")
    with pytest.raises(ValueError, match="funded_amnt"):
        marts.geo_distribution(df)


def test_credit_summary_without_recoveries_omits_rate(silver):
    assert "avg_recovery_rate" not in marts.credit_summary(silver.drop("recoveries")).columns
