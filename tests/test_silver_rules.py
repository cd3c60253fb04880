"""Silver derivations and cleaning rules on small hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import warnings

import pytest
from pyspark.sql import functions as F

from creditmart.functions import half_even, month_start, percent_value, plain_decimal_float, strip_text
from creditmart.operators import bronze as bronze_ops
from creditmart.operators import silver as silver_ops
from creditmart.plans.loans import silver_frame

from .conftest import data_dir

# Loans made up for the tests, in Bronze shape: an unreadable rate, missing cells, every outcome.
BRONZE_ROWS = [
    ("k1", 2400.0, 2400.0, "7.9%", None, "n/a", " 60 months", "Charged Off", "Feb-2011", "Feb-2010",
     660.0, 664.0, "C", "OWN", 0.0),
    ("k2", 35000.0, 34975.0, " 23.1 %", "101.2%", "< 1 year", " 36 months", "Default", "Dec-2016", "Jan-1990",
     720.0, 724.0, "F", "RENT", 39.9),
    ("k3", None, 900.0, "bad", "0%", "10+ years", " 36 months", "Fully Paid", "Jun-2018", "Jun-2008",
     845.0, 849.0, "A", "OWN", None),
    ("k4", 1000.0, 1000.0, "5%", "9.5%", "1 year", " 36 months", "In Grace Period", "Oct-2013", "Oct-2013",
     600.0, 604.0, "G", "ANY", 1.5),
]
BRONZE_SCHEMA = (
    "id string, loan_amnt float, funded_amnt float, int_rate string, revol_util string, emp_length string, "
    "term string, loan_status string, issue_d string, earliest_cr_line string, fico_range_low float, "
    "fico_range_high float, grade string, home_ownership string, dti float"
)


@pytest.fixture(scope="module")
def features(spark):
    bronze = spark.createDataFrame(BRONZE_ROWS, BRONZE_SCHEMA)
    return {r["id"]: r for r in silver_ops.loan_features(bronze).collect()}


def test_derivations(features):
    loans = [features[k] for k in ("k1", "k2", "k3", "k4")]

    def column(name):
        return [r[name] for r in loans]

    assert [r and round(r, 4) for r in column("int_rate")] == [7.9, 23.1, None, 5.0]
    assert column("revol_util")[0] is None
    assert column("issue_d")[1] == dt.date(2016, 12, 1)
    assert [(r["issue_year"], r["issue_quarter"], r["issue_month"]) for r in loans[:2]] == [(2011, 1, 2), (2016, 4, 12)]
    # Days between the months over 30: 365, 9831, 3652 and 0 days.
    assert column("credit_history_months") == [12, 328, 122, 0]
    assert column("emp_length_num") == [None, 0, 10, 1]
    assert column("term_months") == [60, 36, 36, 36]
    assert column("is_default") == [1, 1, 0, None]
    assert column("fico_mid") == [662, 722, 847, 602]
    assert [r.split()[0] for r in column("risk_band")] == ["Fair", "Excellent", "Excellent", "Poor"]


def test_unusable_rows_dropped(spark):
    bronze = spark.createDataFrame(BRONZE_ROWS, BRONZE_SCHEMA)
    kept = [r["id"] for r in silver_ops.drop_unusable(silver_ops.loan_features(bronze)).collect()]
    assert sorted(kept) == ["k1", "k2", "k4"]


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"c {typ}").select(expr(F.col("c")).alias("v")).first()["v"]


@pytest.mark.parametrize("cell,expected", [
    ("10.5%", 10.5), (" 10.5 % ", 10.5), ("10.5f", None), ("nan", None), ("unknown", None), ("1d", None),
    ("12,500", None), ("-3", -3.0), (".5%", 0.5), ("1e2%", 100.0),
])
def test_percent_parsing(spark, cell, expected):
    got = _one(spark, percent_value, cell)
    assert got == (pytest.approx(expected) if expected is not None else None)


@pytest.mark.parametrize("cell,expected", [
    ("Jan-2015", dt.date(2015, 1, 1)), ("jan-2015", dt.date(2015, 1, 1)), ("SEP-2099", dt.date(2099, 9, 1)),
    ("January-2015", None), ("Jan-15", None), ("Jan-1500", None), ("bad-date", None), ("Sep-1677", None),
    ("Oct-1677", dt.date(1677, 10, 1)), ("Apr-2262", dt.date(2262, 4, 1)), ("May-2262", None), (None, None),
])
def test_month_parsing(spark, cell, expected):
    assert _one(spark, month_start, cell) == expected


def test_strip_removes_unicode_whitespace(spark):
    # Padding made up for the test: tab, newline, no-break space, ideographic space.
    assert _one(spark, strip_text, "\t\n Fully Paid　 ") == "Fully Paid"
    assert _one(spark, strip_text, "   ") == ""
    assert _one(spark, strip_text, "a b") == "a b"


@pytest.mark.parametrize("cell,expected", [
    ("13.99", 13.989999771118164), ("NA", None), ("NONE", None), (" 100", None), ("1e3", 1000.0), ("+.5", 0.5),
    ("5.", 5.0), ("100\n", None), ("inf", None),
])
def test_plain_decimal(spark, cell, expected):
    got = _one(spark, plain_decimal_float, cell)
    assert got == (pytest.approx(expected, rel=1e-12) if expected is not None else None)


def test_missing_tokens_become_null_but_none_upper_stays(spark):
    tokens = ["NA", "n/a", "None", "NONE", "", "#N/A N/A", "x"]
    df = spark.createDataFrame([(t,) for t in tokens], "grade string")
    got = [r["grade"] for r in bronze_ops.type_cells(df).collect()]
    assert got == [None, None, None, "NONE", None, None, "x"]


def test_credit_history_rounds_half_to_even(spark):
    df = spark.createDataFrame([("Jan-2015", "May-2012")], "issue_d string, earliest_cr_line string")
    assert silver_ops.loan_features(df).first()["credit_history_months"] == 32


@pytest.mark.parametrize("fico,band", [
    (0.0, None), (629.0, "Poor (<630)"), (629.5, "Fair (630–689)"), (689.0, "Fair (630–689)"),
    (719.0, "Good (690–719)"), (850.0, "Excellent (720+)"), (850.5, None),
])
def test_risk_band_edges(spark, fico, band):
    df = spark.createDataFrame([(fico, fico)], "fico_range_low float, fico_range_high float")
    assert silver_ops.loan_features(df).first()["risk_band"] == band


def test_term_and_blank_status(spark):
    df = spark.createDataFrame([("none", " "), (" 360 months", "FULLY PAID")], "term string, loan_status string")
    rows = silver_ops.loan_features(df).collect()
    assert [r["term_months"] for r in rows] == [None, 360]
    assert [r["loan_status"] for r in rows] == ["", "FULLY PAID"]
    assert [r["is_default"] for r in rows] == [None, None]


def test_half_even_rate(spark):
    df = spark.createDataFrame([(1, 32), (23, 4000)], "d long, n long")
    got = [r["v"] for r in df.select(half_even(F.col("d") / F.col("n") * 100).alias("v")).collect()]
    assert got == [3.12, 0.57]


def _impute_frame(spark, values, typ="float"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_imputation_share_bounds(spark):
    # 1 null in 20 rows is 5%, filled; 1 in 19 is above 5%, left alone.
    twenty = _impute_frame(spark, [None] + [float(i) for i in range(19)])
    nineteen = _impute_frame(spark, [None] + [float(i) for i in range(18)])
    filled, fills = silver_ops.impute_medians(twenty)
    assert fills == {"x": 9.0}
    assert filled.where(F.col("x").isNull()).count() == 0
    _, fills19 = silver_ops.impute_medians(nineteen)
    assert fills19 == {}


def test_imputation_of_integer_median_rounds_half_even(spark):
    df = spark.createDataFrame([(None,)] + [(v,) for v in [1, 2, 3, 4] * 5], "term_months short")
    _, fills = silver_ops.impute_medians(df)
    assert fills == {"term_months": 2.0}


def test_imputation_of_default_flag_warns_and_can_be_excluded(spark):
    df = spark.createDataFrame([(0,)] * 19 + [(None,)], "is_default byte")
    with pytest.warns(UserWarning, match="is_default"):
        filled, fills = silver_ops.impute_medians(df)
    assert fills == {"is_default": 0.0}
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        kept, none = silver_ops.impute_medians(df, exclude=("is_default",))
    assert none == {} and kept.where(F.col("is_default").isNull()).count() == 1


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(None,)] + [(float(v),) for v in [1, 2, 3, 4] * 5], "x double")
    _, fills = silver_ops.impute_medians(df)
    assert fills == {"x": 2.5}


def test_operators_do_not_change_their_input(spark):
    bronze = spark.createDataFrame(BRONZE_ROWS, BRONZE_SCHEMA)
    before = bronze.collect()
    silver_ops.silver_rows(bronze).collect()
    assert bronze.collect() == before


def test_chosen_columns_equal_those_of_the_whole_table(spark):
    source = data_dir("sf0.001")
    chosen = ["id", "dti", "fico_mid", "issue_year", "term_months", "is_default", "credit_history_months"]
    narrow, whole = silver_frame(spark, source, *chosen), silver_frame(spark, source).select(*chosen)
    assert narrow.columns == chosen
    assert narrow.exceptAll(whole).isEmpty() and whole.exceptAll(narrow).isEmpty()
