"""Gold marts over settled loans: monthly summary, vintages, grades and states.

Each mart is one grouped aggregate with a map-side combine, so the shuffle carries one
partial row per group and input partition, however skewed the keys are. The dominant
purpose per state is a ``mode`` inside the same aggregate; the dominant risk band is
keyed by sub-grade alone, so it is a second small aggregate joined on that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.functions import rate_pct, recovery_rate, risk_band_label, risk_band_ordinal, vintage_label
from creditmart.operators.silver import require_columns

CREDIT_SUMMARY_SCHEMA = (
    "issue_year short, issue_quarter byte, issue_month byte, total_loans long, total_funded double, "
    "avg_loan_amnt double, avg_int_rate double, avg_dti double, avg_fico_mid double, "
    "total_defaults long, default_rate double, avg_recovery_rate double"
)
VINTAGE_ANALYSIS_SCHEMA = (
    "vintage_quarter string, grade string, cohort_size long, total_defaults long, avg_int_rate double, "
    "avg_loan_amnt double, total_exposure double, default_rate double"
)
GRADE_PERFORMANCE_SCHEMA = (
    "grade string, sub_grade string, loan_count long, total_defaults long, avg_int_rate double, "
    "avg_dti double, avg_fico_mid double, avg_loan_amnt double, total_exposure double, "
    "default_rate double, risk_band_dominant string"
)
GEO_DISTRIBUTION_SCHEMA = (
    "addr_state string, loan_count long, total_funded double, avg_int_rate double, avg_loan_amnt double, "
    "total_defaults long, default_rate double, dominant_purpose string"
)

MONTH_KEYS = ("issue_year", "issue_quarter", "issue_month")


def settled_loans(silver: DataFrame) -> DataFrame:
    """Loans with a known outcome (``is_default`` not null)."""
    return silver.where(F.col("is_default").isNotNull())


def defaulted_loans(silver: DataFrame) -> DataFrame:
    """Loans flagged as defaulted."""
    return silver.where(F.col("is_default") == 1)


def loan_count(name: str) -> Column:
    """Count of non-null loan ids."""
    return F.count("id").alias(name)


def total(column: str, name: str) -> Column:
    """Sum of a measure, 0 when every value is null."""
    return F.coalesce(F.sum(column), F.lit(0.0)).cast("double").alias(name)


def mean(column: str, name: str) -> Column:
    """Plain mean of the non-null values; null when there are none."""
    return F.avg(column).cast("double").alias(name)


def defaults(name: str) -> Column:
    """Number of defaulted loans, 0 when there are none."""
    return F.coalesce(F.sum("is_default"), F.lit(0)).cast("long").alias(name)


def recovery_parts() -> list[Column]:
    """Partial sums behind a recovery rate: defaulted loans, their funding and recoveries."""
    is_def = F.col("is_default") == 1
    return [
        F.count_if(is_def).alias("_defaulted"),
        F.sum(F.when(is_def, F.col("funded_amnt"))).alias("_defaulted_funded"),
        F.sum(F.when(is_def, F.col("recoveries"))).alias("_recovered"),
    ]


def recovery_from_parts() -> Column:
    return recovery_rate(F.col("_defaulted"), F.col("_defaulted_funded"), F.col("_recovered"))


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


def _keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def credit_summary(silver: DataFrame) -> DataFrame:
    """Monthly mart of settled loans, sorted by issue year, quarter and month.

    Volume, funding, mean amount, rate, debt-to-income and FICO, defaults, default rate,
    and the recovery rate of the month's defaulted loans. The recovery rate is left out
    when the table has no ``recoveries`` column.
    """
    if not set(MONTH_KEYS) <= set(silver.columns):
        return _empty(silver, CREDIT_SUMMARY_SCHEMA)
    require_columns(silver, ("id", "funded_amnt", "loan_amnt", "int_rate", "dti", "fico_mid", "is_default"),
                    "credit_summary")
    with_recovery = "recoveries" in silver.columns
    rows = _keyed(settled_loans(silver), MONTH_KEYS)
    agg = rows.groupBy(*MONTH_KEYS).agg(
        loan_count("total_loans"),
        total("funded_amnt", "total_funded"),
        mean("loan_amnt", "avg_loan_amnt"),
        mean("int_rate", "avg_int_rate"),
        mean("dti", "avg_dti"),
        mean("fico_mid", "avg_fico_mid"),
        defaults("total_defaults"),
        *(recovery_parts() if with_recovery else []),
    )
    out = [
        *MONTH_KEYS, "total_loans", "total_funded", "avg_loan_amnt", "avg_int_rate", "avg_dti",
        "avg_fico_mid", "total_defaults",
        rate_pct(F.col("total_defaults"), F.col("total_loans")).alias("default_rate"),
    ]
    if with_recovery:
        out.append(recovery_from_parts().alias("avg_recovery_rate"))
    return agg.select(*out).orderBy(*MONTH_KEYS)


def vintage_analysis(silver: DataFrame) -> DataFrame:
    """Cohort mart: settled loans per issue quarter (``2015-Q1``) and grade, sorted by both."""
    if not {"issue_year", "issue_quarter", "grade"} <= set(silver.columns):
        return _empty(silver, VINTAGE_ANALYSIS_SCHEMA)
    require_columns(silver, ("id", "funded_amnt", "loan_amnt", "int_rate", "is_default"), "vintage_analysis")
    rows = _keyed(settled_loans(silver), ("issue_year", "issue_quarter", "grade")).withColumn(
        "vintage_quarter", vintage_label(F.col("issue_year"), F.col("issue_quarter"))
    )
    agg = rows.groupBy("vintage_quarter", "grade").agg(
        loan_count("cohort_size"),
        defaults("total_defaults"),
        mean("int_rate", "avg_int_rate"),
        mean("loan_amnt", "avg_loan_amnt"),
        total("funded_amnt", "total_exposure"),
    )
    return agg.select(
        "*", rate_pct(F.col("total_defaults"), F.col("cohort_size")).alias("default_rate")
    ).orderBy("vintage_quarter", "grade")


def dominant_risk_band(silver: DataFrame) -> DataFrame:
    """Most frequent risk band of settled loans per sub-grade (grouped by sub-grade alone).

    ``band_loans`` counts the loans with a band; ties go to the lower band in the order
    Poor, Fair, Good, Excellent, taken as the smallest band ordinal among the modes.
    """
    rows = settled_loans(silver).where(F.col("sub_grade").isNotNull())
    agg = rows.groupBy("sub_grade").agg(
        F.count("risk_band").alias("band_loans"),
        F.mode(risk_band_ordinal(F.col("risk_band")), deterministic=True).alias("_band"),
    )
    return agg.select("sub_grade", "band_loans", risk_band_label(F.col("_band")).alias("risk_band_dominant"))


def grade_performance(silver: DataFrame) -> DataFrame:
    """Grade mart: settled loans per grade and sub-grade, with the dominant risk band of
    the sub-grade, sorted by grade then sub-grade."""
    if not {"grade", "sub_grade"} <= set(silver.columns):
        return _empty(silver, GRADE_PERFORMANCE_SCHEMA)
    require_columns(silver, ("id", "funded_amnt", "loan_amnt", "int_rate", "dti", "fico_mid", "is_default"),
                    "grade_performance")
    rows = _keyed(settled_loans(silver), ("grade", "sub_grade"))
    agg = rows.groupBy("grade", "sub_grade").agg(
        loan_count("loan_count"),
        defaults("total_defaults"),
        mean("int_rate", "avg_int_rate"),
        mean("dti", "avg_dti"),
        mean("fico_mid", "avg_fico_mid"),
        mean("loan_amnt", "avg_loan_amnt"),
        total("funded_amnt", "total_exposure"),
    ).withColumn("default_rate", rate_pct(F.col("total_defaults"), F.col("loan_count")))
    if "risk_band" not in silver.columns:
        return agg.orderBy("grade", "sub_grade")
    # Both sides hold one row per sub-grade or grade pair: small, so the join is cheap.
    bands = dominant_risk_band(silver).select("sub_grade", "risk_band_dominant")
    return agg.join(bands, "sub_grade", "left").select(
        "grade", "sub_grade", "loan_count", "total_defaults", "avg_int_rate", "avg_dti", "avg_fico_mid",
        "avg_loan_amnt", "total_exposure", "default_rate", "risk_band_dominant",
    ).orderBy("grade", "sub_grade")


def dominant_purpose(silver: DataFrame) -> DataFrame:
    """Most frequent purpose of settled loans per state; ties go to the first by code point."""
    rows = settled_loans(silver).where(F.col("addr_state").isNotNull())
    return rows.groupBy("addr_state").agg(
        F.count("purpose").alias("purpose_loans"),
        F.mode("purpose", deterministic=True).alias("dominant_purpose"),
    )


def geo_distribution(silver: DataFrame) -> DataFrame:
    """State mart: settled loans per state with the dominant purpose, largest state first
    (ties by state code ascending)."""
    if "addr_state" not in silver.columns:
        return _empty(silver, GEO_DISTRIBUTION_SCHEMA)
    require_columns(silver, ("id", "funded_amnt", "loan_amnt", "int_rate", "is_default"), "geo_distribution")
    with_purpose = "purpose" in silver.columns
    rows = _keyed(settled_loans(silver), ("addr_state",))
    agg = rows.groupBy("addr_state").agg(
        loan_count("loan_count"),
        total("funded_amnt", "total_funded"),
        mean("int_rate", "avg_int_rate"),
        mean("loan_amnt", "avg_loan_amnt"),
        defaults("total_defaults"),
        *([F.mode("purpose", deterministic=True).alias("dominant_purpose")] if with_purpose else []),
    )
    out = [
        "addr_state", "loan_count", "total_funded", "avg_int_rate", "avg_loan_amnt", "total_defaults",
        rate_pct(F.col("total_defaults"), F.col("loan_count")).alias("default_rate"),
    ]
    if with_purpose:
        out.append("dominant_purpose")
    return agg.select(*out).orderBy(F.desc("loan_count"), F.asc("addr_state"))


def recovery_rate_by_month(silver: DataFrame) -> DataFrame:
    """Per issue month with settled loans: defaulted loans and the recovered share of their funding."""
    rows = _keyed(settled_loans(silver), MONTH_KEYS)
    agg = rows.groupBy(*MONTH_KEYS).agg(*recovery_parts())
    return agg.select(
        *MONTH_KEYS,
        F.col("_defaulted").cast("long").alias("defaulted_loans"),
        recovery_from_parts().alias("recovery_rate"),
    )


MART_BUILDERS = {
    "credit_summary": credit_summary,
    "vintage_analysis": vintage_analysis,
    "grade_performance": grade_performance,
    "geo_distribution": geo_distribution,
}

# Sort keys each mart is stored in: (column, ascending).
MART_ORDER: dict[str, list[tuple[str, bool]]] = {
    "credit_summary": [(k, True) for k in MONTH_KEYS],
    "vintage_analysis": [("vintage_quarter", True), ("grade", True)],
    "grade_performance": [("grade", True), ("sub_grade", True)],
    "geo_distribution": [("loan_count", False), ("addr_state", True)],
}


def mart_sort(name: str) -> list[Column]:
    """Sort expressions of a mart's stored order."""
    return [F.asc(c) if up else F.desc(c) for c, up in MART_ORDER[name]]

# Columns a mart's report sums: loans, defaults and funding.
MART_TOTALS: dict[str, tuple[str, str, str]] = {
    "credit_summary": ("total_loans", "total_defaults", "total_funded"),
    "vintage_analysis": ("cohort_size", "total_defaults", "total_exposure"),
    "grade_performance": ("loan_count", "total_defaults", "total_exposure"),
    "geo_distribution": ("loan_count", "total_defaults", "total_funded"),
}
