"""Sums from which all four marts follow, and to which loans can be added or taken away.

One pass over the loans fills every group that a mart needs: months, vintages, grades and states,
and the counts of risk bands and purposes behind the dominant ones. Each group is split by default
flag and keeps sums and counts of its measures, so the tables of several files just add up, a
changed loan is its old state taken away and its new one added, and gaps can still be filled with
medians that are only known later. The table has a row per group, whatever the number of loans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.functions import rate_pct, recovery_rate, risk_band_label, risk_band_ordinal, vintage_label
from creditmart.operators import marts
from creditmart.operators.silver import require_columns
from creditmart.schema import silver_type

#: Groups by name, with the columns whose values make a group.
GROUPS: dict[str, tuple[str, ...]] = {
    "month": marts.MONTH_KEYS,
    "vintage": ("issue_year", "issue_quarter", "grade"),
    "grade": ("grade", "sub_grade"),
    "band": ("sub_grade", "risk_band"),
    "state": ("addr_state",),
    "purpose": ("addr_state", "purpose"),
}
#: Measures that every mart needs, and one that only the recovery rate does.
MEASURES, RECOVERIES = ("loan_amnt", "funded_amnt", "int_rate", "dti", "fico_mid"), "recoveries"

#: Loan columns behind the sums, where the loan table has them.
SUMMED_COLUMNS: tuple[str, ...] = (
    "id", "is_default", *dict.fromkeys(key for keys in GROUPS.values() for key in keys), *MEASURES, RECOVERIES)


def loan_sums(loans: DataFrame, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """The sums of a loan table, split by the columns ``by`` too. With ``weight``, each row counts that
    many times; -1 takes it away. Groups whose columns the table lacks are left out."""
    require_columns(loans, ("id", "is_default", *MEASURES), "the marts")
    groups = {name: keys for name, keys in GROUPS.items() if set(keys) <= set(loans.columns)}
    keys = list(dict.fromkeys(key for own in groups.values() for key in own))
    times = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    columns = [*by, "is_default", *keys]
    # Spark numbers a grouping by the columns that it leaves out, the last one in the lowest bit.
    number = {sum((c not in own) << (len(keys) - 1 - i) for i, c in enumerate(keys)): name for name, own in groups.items()}
    names = F.create_map(*(F.lit(x) for pair in number.items() for x in pair))
    measures = [m for m in (*MEASURES, RECOVERIES) if m in loans.columns]
    sums = loans.groupingSets([[*by, "is_default", *own] for own in groups.values()], *columns).agg(
        F.grouping_id().cast("int").alias("_number"),
        F.sum(times).alias("rows"),
        F.sum(F.when(F.col("id").isNotNull(), times).otherwise(0)).alias("loans"),
        *(F.sum(times * F.col(m).cast("double")).alias(f"sum_{m}") for m in measures),
        *(F.sum(F.when(F.col(m).isNotNull(), times).otherwise(0)).alias(f"n_{m}") for m in measures),
    )
    return sums.withColumn("group", names[F.col("_number")]).drop("_number")


def _filled(sums: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    """The sums as if every gap of the columns in ``fills`` had held that value."""
    changed: dict[str, Column] = {}
    for column, value in fills.items():
        filler = F.lit(value).cast(silver_type(column))
        if column == "is_default":
            changed[column] = F.coalesce(F.col(column), filler)
        elif f"sum_{column}" in sums.columns:
            gaps = F.col("rows") - F.col(f"n_{column}")
            changed[f"sum_{column}"] = F.coalesce(F.col(f"sum_{column}"), F.lit(0.0)) + gaps * filler.cast("double")
            changed[f"n_{column}"] = F.col("rows")
    return sums.withColumns(changed) if changed else sums


def _total(measure: str, name: str) -> Column:
    return F.coalesce(F.sum(f"sum_{measure}"), F.lit(0.0)).alias(name)


def _mean(measure: str, name: str) -> Column:
    return F.try_divide(F.sum(f"sum_{measure}"), F.sum(f"n_{measure}").cast("double")).alias(name)


def _empty(sums: DataFrame, schema: str) -> DataFrame:
    return sums.sparkSession.createDataFrame([], schema)


def marts_from_sums(sums: DataFrame, fills: Mapping[str, float] | None = None) -> dict[str, DataFrame]:
    """The four marts, with the columns, types and order that :mod:`creditmart.operators.marts` gives
    them. ``fills`` names the values for gaps of loans that were summed up unfilled."""
    settled = _filled(sums, fills or {}).where(F.col("is_default").isNotNull())
    recovers = f"sum_{RECOVERIES}" in sums.columns
    defaulted = F.col("is_default") == 1
    loans, defaults = F.sum("loans"), F.sum(F.when(defaulted, F.col("rows")).otherwise(0)).alias("total_defaults")

    def groups(name: str, keys: Sequence[str]) -> DataFrame | None:
        if not set(keys) <= set(sums.columns):
            return None
        rows = settled.where(F.col("group") == name)
        for key in keys:
            rows = rows.where(F.col(key).isNotNull())
        return rows

    def summed(rows: DataFrame, keys: Sequence[str], *measures: Column) -> DataFrame:
        # A group whose last loan was taken away is gone.
        return rows.groupBy(*keys).agg(F.sum("rows").alias("_rows"), *measures).where("_rows > 0").drop("_rows")

    def dominant(name: str, key: str, value: Column, out: str) -> DataFrame:
        counts = summed(groups(name, GROUPS[name]).withColumn("_value", value), (key, "_value"), F.sum("rows").alias("_n"))
        return counts.groupBy(key).agg(F.min_by("_value", F.struct(-F.col("_n"), "_value")).alias(out))

    built = {}
    rows = groups("month", marts.MONTH_KEYS)
    if rows is None:
        built["credit_summary"] = _empty(sums, marts.CREDIT_SUMMARY_SCHEMA)
    else:
        parts = [
            F.sum(F.when(defaulted, F.col(c))).alias(name)
            for c, name in (("rows", "_defaulted"), ("sum_funded_amnt", "_funded"), (f"sum_{RECOVERIES}", "_recovered"))
        ] if recovers else []
        mart = summed(
            rows, marts.MONTH_KEYS, loans.alias("total_loans"), _total("funded_amnt", "total_funded"),
            _mean("loan_amnt", "avg_loan_amnt"), _mean("int_rate", "avg_int_rate"), _mean("dti", "avg_dti"),
            _mean("fico_mid", "avg_fico_mid"), defaults, *parts,
        ).withColumn("default_rate", rate_pct(F.col("total_defaults"), F.col("total_loans")))
        if recovers:
            rate = recovery_rate(F.coalesce("_defaulted", F.lit(0)), F.col("_funded"), F.col("_recovered"))
            mart = mart.withColumn("avg_recovery_rate", rate).drop("_defaulted", "_funded", "_recovered")
        built["credit_summary"] = mart
    rows = groups("vintage", GROUPS["vintage"])
    if rows is None:
        built["vintage_analysis"] = _empty(sums, marts.VINTAGE_ANALYSIS_SCHEMA)
    else:
        rows = rows.withColumn("vintage_quarter", vintage_label(F.col("issue_year"), F.col("issue_quarter")))
        built["vintage_analysis"] = summed(
            rows, ("vintage_quarter", "grade"), loans.alias("cohort_size"), defaults, _mean("int_rate", "avg_int_rate"),
            _mean("loan_amnt", "avg_loan_amnt"), _total("funded_amnt", "total_exposure"),
        ).withColumn("default_rate", rate_pct(F.col("total_defaults"), F.col("cohort_size")))
    rows = groups("grade", GROUPS["grade"])
    if rows is None:
        built["grade_performance"] = _empty(sums, marts.GRADE_PERFORMANCE_SCHEMA)
    else:
        mart = summed(
            rows, GROUPS["grade"], loans.alias("loan_count"), defaults, _mean("int_rate", "avg_int_rate"), _mean("dti", "avg_dti"),
            _mean("fico_mid", "avg_fico_mid"), _mean("loan_amnt", "avg_loan_amnt"), _total("funded_amnt", "total_exposure"),
        ).withColumn("default_rate", rate_pct(F.col("total_defaults"), F.col("loan_count")))
        if "risk_band" in sums.columns:
            bands = dominant("band", "sub_grade", risk_band_ordinal(F.col("risk_band")), "_band")
            mart = mart.join(bands, "sub_grade", "left").withColumn("risk_band_dominant", risk_band_label(F.col("_band"))).drop("_band")
            mart = mart.select("grade", "sub_grade", *(c for c in mart.columns if c not in GROUPS["grade"]))
        built["grade_performance"] = mart
    rows = groups("state", GROUPS["state"])
    if rows is None:
        built["geo_distribution"] = _empty(sums, marts.GEO_DISTRIBUTION_SCHEMA)
    else:
        mart = summed(
            rows, GROUPS["state"], loans.alias("loan_count"), _total("funded_amnt", "total_funded"), _mean("int_rate", "avg_int_rate"),
            _mean("loan_amnt", "avg_loan_amnt"), defaults,
        ).withColumn("default_rate", rate_pct(F.col("total_defaults"), F.col("loan_count")))
        if "purpose" in sums.columns:
            mart = mart.join(dominant("purpose", "addr_state", F.col("purpose"), "dominant_purpose"), "addr_state", "left")
        built["geo_distribution"] = mart
    return {name: mart.orderBy(*marts.mart_sort(name)) for name, mart in built.items()}


def value_counts(loans: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """How often each value of each numeric column occurs: ``column``, ``value`` (null for gaps) and
    ``n``, split by the columns ``by`` too. Tables of several files just add up."""
    long = loans.select(*by, *(F.col(c).cast("double").alias(c) for c in columns)).unpivot(list(by), list(columns), "column", "value")
    return long.groupBy(*by, "column", "value").agg(F.count("*").alias("n"))
