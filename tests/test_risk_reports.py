"""Expected loss and the default-rate trend, with answers worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler

from creditmart.operators import reports, risk_model


def test_each_listing_keeps_its_own_score(spark):
    # A model made up for the test: the probability of default is int_rate itself.
    stages = [VectorAssembler(inputCols=["dti", "int_rate"], outputCol="probability")]
    model = risk_model.DefaultModel(PipelineModel(stages), None, ("grade",), ("dti", "int_rate"))
    rows = [
        ("1", None, "A", 0.5, 100.0),
        ("1", 1, "A", 0.9, 100.0),  # an older listing of the loan, settled since
        ("2", None, "A", 0.1, 300.0),
        ("3", None, None, 0.3, 50.0),
    ]
    silver = spark.createDataFrame(rows, "id string, is_default int, grade string, int_rate double, funded_amnt double")
    silver = silver.selectExpr("*", "1.0D dti", "date'2015-01-01' issue_d")
    (row,) = risk_model.expected_loss_by_grade(silver, model).collect()
    assert (row.grade, row.loans, row.funded) == ("A", 2, 400.0)
    assert (row.avg_pd, row.expected_loss) == pytest.approx((0.3, 80.0))


def test_forecast_follows_all_months(spark):
    # Defaults of ten loans a month: none for 40 months, then ten in each of 40 months.
    months = [date(2008 + i // 12, i % 12 + 1, 1) for i in range(80)]
    rows = [(m, int(i >= 40)) for i, m in enumerate(months) for _ in range(10)]
    silver = spark.createDataFrame(rows, "issue_d date, is_default int")
    got = {r.issue_month: r.default_rate for r in risk_model.default_rate_forecast(silver, 2).where("kind = 'forecast'").collect()}
    slope = 100 * 40 * 20 / (80 * (80**2 - 1) / 12)  # of the least-squares line, whose middle is 50
    assert got == pytest.approx({date(2014, 9, 1): 50 + slope * 40.5, date(2014, 10, 1): 50 + slope * 41.5})
    assert risk_model.default_rate_forecast(silver.limit(0)).count() == 0


def test_vintages_whose_defaulted_loans_never_paid(spark):
    rows = [(date(2015, 1, 1), None), (date(2015, 4, 1), date(2015, 7, 1)), (date(2015, 5, 1), None)]
    silver = spark.createDataFrame([(*r, 1) for r in rows], "issue_d date, last_pymnt_d date, is_default int")
    got = {tuple(r) for r in reports.months_to_default(silver).collect()}
    assert got == {("2015-Q1", 0, None, None, None, None, 1), ("2015-Q2", 1, 3.0, 3.0, 3.0, 3.0, 1)}
