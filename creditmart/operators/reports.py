"""Dashboard measures and portfolio analytics over Silver loans.

Every report is a grouped aggregate with a map-side combine over the loan rows,
followed only by small steps over the aggregated rows (shares, running totals,
period roll-ups). No report averages mart averages: each measure is taken over loans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions import half_even, rate_pct, recovery_rate, vintage_label
from creditmart.operators.joins import join_checked
from creditmart.operators.marts import defaults, loan_count, mean, settled_loans, total

PERIOD_GRAINS = ("month", "quarter", "year")

SEGMENT_DIMENSIONS = (
    "term_months", "emp_length_num", "home_ownership", "verification_status", "purpose", "application_type",
)

# Fixed bin widths per measure for binned default rates.
BIN_WIDTHS = (("fico_mid", 20.0), ("dti", 5.0), ("annual_inc", 10000.0))


def _not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def portfolio_kpis(silver: DataFrame) -> DataFrame:
    """One row of headline figures over all settled loans, even when there are none."""
    agg = settled_loans(silver).agg(
        loan_count("total_loans"),
        total("funded_amnt", "total_funded"),
        defaults("total_defaults"),
        mean("int_rate", "avg_int_rate"),
        mean("loan_amnt", "avg_loan_amnt"),
    )
    return agg.select(
        "total_loans", "total_funded", "total_defaults",
        rate_pct(F.col("total_defaults"), F.col("total_loans")).alias("default_rate"),
        "avg_int_rate", "avg_loan_amnt",
    )


def period_trend(silver: DataFrame) -> DataFrame:
    """Loans, funding, defaults and default rate of settled loans per month, quarter and
    year of issue. The loan rows are aggregated once per month; quarters and years are
    rolled up from those monthly sums, which are exact counts and sums."""
    monthly = (
        _not_null(settled_loans(silver), "issue_d")
        .groupBy(F.trunc("issue_d", "month").alias("period_start"))
        .agg(loan_count("loans"), total("funded_amnt", "funded"), defaults("defaults"))
    )
    parts = []
    for grain in PERIOD_GRAINS:
        rolled = monthly if grain == "month" else monthly.groupBy(
            F.trunc("period_start", grain).alias("period_start")
        ).agg(F.sum("loans").alias("loans"), F.sum("funded").alias("funded"), F.sum("defaults").alias("defaults"))
        parts.append(rolled.select(F.lit(grain).alias("grain"), "period_start", "loans", "funded", "defaults"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "grain", "period_start", F.col("loans").cast("long").alias("loans"), F.col("funded").cast("double").alias("funded"),
        F.col("defaults").cast("long").alias("defaults"),
        rate_pct(F.col("defaults"), F.col("loans")).alias("default_rate"),
    )


def grade_mix(silver: DataFrame) -> DataFrame:
    """Per grade: settled loans, their share of all graded settled loans, funding, mean
    rate, defaults and default rate. The share's total is a window over the per-grade rows."""
    per_grade = _not_null(settled_loans(silver), "grade").groupBy("grade").agg(
        loan_count("loans"), total("funded_amnt", "funded"), mean("int_rate", "avg_int_rate"), defaults("defaults"),
    )
    everything = Window.partitionBy()
    return per_grade.select(
        "grade", "loans",
        rate_pct(F.col("loans"), F.sum("loans").over(everything)).alias("loan_share"),
        "funded", "avg_int_rate", "defaults",
        rate_pct(F.col("defaults"), F.col("loans")).alias("default_rate"),
    )


def region_rollup(silver: DataFrame, regions: DataFrame) -> DataFrame:
    """Settled loans per census region through an exact state-to-region lookup.

    Loans are first aggregated per state, so the join and the region roll-up handle one
    row per state; loans with a null or unmatched state are left out.
    """
    per_state = _not_null(settled_loans(silver), "addr_state").groupBy("addr_state").agg(
        loan_count("loans"), F.sum("funded_amnt").alias("funded"), F.sum("is_default").alias("defaults"),
    )
    lookup = regions.select("addr_state", "region")
    joined = join_checked(per_state, lookup, "addr_state", "inner")
    agg = joined.groupBy("region").agg(
        F.sum("loans").cast("long").alias("loans"),
        F.coalesce(F.sum("funded"), F.lit(0.0)).cast("double").alias("funded"),
        F.coalesce(F.sum("defaults"), F.lit(0)).cast("long").alias("defaults"),
        F.count_distinct("addr_state").alias("states"),
    )
    return agg.select(
        "region", "loans", "funded", "defaults",
        rate_pct(F.col("defaults"), F.col("loans")).alias("default_rate"), "states",
    )


def _rate_measures() -> list[Column]:
    return [loan_count("loans"), total("funded_amnt", "funded"), defaults("defaults")]


def segment_default_rates(silver: DataFrame) -> DataFrame:
    """Default rate of settled loans per value of each borrower and loan attribute.

    The attributes are unpivoted into (dimension, value) pairs, numbers written as
    decimal text, and aggregated together in one pass with a map-side combine.
    """
    dims = [d for d in SEGMENT_DIMENSIONS if d in silver.columns]
    rows = settled_loans(silver).select(
        "id", "funded_amnt", "is_default", *[F.col(d).cast("string").alias(d) for d in dims]
    )
    long = rows.unpivot(["id", "funded_amnt", "is_default"], dims, "dimension", "value").where(
        F.col("value").isNotNull()
    )
    agg = long.groupBy("dimension", "value").agg(*_rate_measures())
    return agg.select("*", rate_pct(F.col("defaults"), F.col("loans")).alias("default_rate"))


def binned_default_rates(silver: DataFrame) -> DataFrame:
    """Default rate and mean rate of settled loans per fixed-width bin of FICO midpoint
    (20), debt-to-income (5) and annual income (10,000); a bin starts at the value rounded
    down to a multiple of its width."""
    measures = [(m, w) for m, w in BIN_WIDTHS if m in silver.columns]
    rows = settled_loans(silver).select(
        "id", "is_default", "int_rate",
        *[(F.floor(F.col(m).cast("double") / F.lit(w)) * F.lit(w)).cast("double").alias(m) for m, w in measures],
    )
    long = rows.unpivot(["id", "is_default", "int_rate"], [m for m, _ in measures], "measure", "bin_start").where(
        F.col("bin_start").isNotNull()
    )
    agg = long.groupBy("measure", "bin_start").agg(
        loan_count("loans"), defaults("defaults"), mean("int_rate", "avg_int_rate")
    )
    return agg.select(
        "measure", "bin_start", "loans", "defaults",
        rate_pct(F.col("defaults"), F.col("loans")).alias("default_rate"), "avg_int_rate",
    )


def risk_band_grade_matrix(silver: DataFrame) -> DataFrame:
    """Settled loans per grade and risk band with the cell's default rate and its share of
    the grade; the grade totals are a window over the small cross-tab."""
    cells = _not_null(settled_loans(silver), "grade", "risk_band").groupBy("grade", "risk_band").agg(
        loan_count("loans"), defaults("defaults")
    )
    per_grade = Window.partitionBy("grade")
    return cells.select(
        "grade", "risk_band", "loans", "defaults",
        rate_pct(F.col("defaults"), F.col("loans")).alias("default_rate"),
        rate_pct(F.col("loans"), F.sum("loans").over(per_grade)).alias("share_of_grade"),
    )


def state_month_volume(silver: DataFrame) -> DataFrame:
    """Issuance per state and issue month over all clean loans, active ones included.

    A few states hold a large share of the rows; the partial aggregate before the
    shuffle sends one row per (state, month) and input partition, so no task receives a
    hot state's raw rows.
    """
    return _not_null(silver, "addr_state", "issue_d").groupBy("addr_state", "issue_d").agg(
        F.count(F.lit(1)).alias("loans"),
        total("funded_amnt", "funded"),
        mean("int_rate", "avg_int_rate"),
        F.count_if(F.col("is_default").isNull()).alias("active"),
    )


def recovery_by_grade(silver: DataFrame) -> DataFrame:
    """Per grade: defaulted settled loans, the funding they carried, what was recovered
    and the recovered share."""
    is_def = F.col("is_default") == 1
    agg = _not_null(settled_loans(silver), "grade").groupBy("grade").agg(
        F.count_if(is_def).alias("defaulted_loans"),
        F.coalesce(F.sum(F.when(is_def, F.col("funded_amnt"))), F.lit(0.0)).cast("double").alias("defaulted_funded"),
        F.coalesce(F.sum(F.when(is_def, F.col("recoveries"))), F.lit(0.0)).cast("double").alias("recovered"),
    )
    return agg.select(
        "grade", "defaulted_loans", "defaulted_funded", "recovered",
        recovery_rate(F.col("defaulted_loans"), F.col("defaulted_funded"), F.col("recovered")).alias("recovery_rate"),
    )


def cumulative_funding(silver: DataFrame, all_label: str = "ALL") -> DataFrame:
    """Monthly loans and funding with running totals since the first month, per grade and
    over all rows (grade ``all_label``; a null grade counts only there).

    Rows are aggregated once per (grade, month); the all-grade rows and the running
    totals are computed over that small table, one window partition per grade.
    """
    monthly = _not_null(silver, "issue_d").groupBy("grade", "issue_d").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("funded_amnt").alias("funded")
    )
    overall = monthly.groupBy("issue_d").agg(F.sum("loans").alias("loans"), F.sum("funded").alias("funded")).select(
        F.lit(all_label).alias("grade"), "issue_d", "loans", "funded"
    )
    both = monthly.where(F.col("grade").isNotNull()).unionByName(overall)
    running = Window.partitionBy("grade").orderBy("issue_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.select(
        "grade", "issue_d",
        F.col("loans").cast("long").alias("loans"),
        F.coalesce(F.col("funded"), F.lit(0.0)).cast("double").alias("funded"),
        F.sum("loans").over(running).cast("long").alias("cumulative_loans"),
        F.coalesce(F.sum("funded").over(running), F.lit(0.0)).cast("double").alias("cumulative_funded"),
    )


def yoy_funding_growth(silver: DataFrame) -> DataFrame:
    """Monthly funded volume against the same month a year earlier (null when that month
    has no rows), with growth in percent rounded half to even."""
    monthly = _not_null(silver, "issue_d").groupBy("issue_d").agg(total("funded_amnt", "funded"))
    prior = monthly.select(F.add_months("issue_d", 12).alias("issue_d"), F.col("funded").alias("prior_funded"))
    joined = monthly.join(prior, "issue_d", "left")
    growth = F.when(F.col("prior_funded") != 0, (F.col("funded") - F.col("prior_funded")) / F.col("prior_funded") * 100)
    return joined.select("issue_d", "funded", "prior_funded", half_even(growth).alias("growth_pct"))


def months_between_months(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later``: 12 * year difference + month difference."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def months_to_default(silver: DataFrame) -> DataFrame:
    """For defaulted loans of each issue quarter, months from issue to last payment:
    count, mean and exact quartiles (linear interpolation), plus defaulted loans never paid.

    Months on book take few distinct values, so the quartiles use ``percentile`` with a
    frequency over pre-counted (vintage, months) pairs.
    """
    defaulted = _not_null(silver.where(F.col("is_default") == 1), "issue_d").withColumn(
        "vintage_quarter", vintage_label(F.year("issue_d"), F.quarter("issue_d"))
    )
    paid = defaulted.where(F.col("last_pymnt_d").isNotNull()).withColumn(
        "months_on_book", months_between_months(F.col("last_pymnt_d"), F.col("issue_d"))
    )
    counted = paid.groupBy("vintage_quarter", "months_on_book").agg(F.count(F.lit(1)).alias("n"))
    stats = counted.groupBy("vintage_quarter").agg(
        F.sum("n").cast("long").alias("loans"),
        (F.sum(F.col("months_on_book") * F.col("n")) / F.sum("n")).cast("double").alias("mean_months"),
        F.percentile(F.col("months_on_book"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).alias("_p"),
    )
    vintages = defaulted.groupBy("vintage_quarter").agg(F.count_if(F.col("last_pymnt_d").isNull()).alias("never_paid"))
    return vintages.join(stats, "vintage_quarter", "left").select(
        "vintage_quarter", F.coalesce("loans", F.lit(0)).cast("long").alias("loans"), "mean_months",
        F.col("_p")[0].cast("double").alias("p25"),
        F.col("_p")[1].cast("double").alias("p50"),
        F.col("_p")[2].cast("double").alias("p75"),
        "never_paid",
    )


def top_states_by_default_rate(silver: DataFrame, top: int = 10, min_loans: int = 100) -> DataFrame:
    """The ``top`` states by default rate among those with at least ``min_loans`` settled
    loans; ties go to more loans, then the state code. The limit is the report itself."""
    per_state = _not_null(settled_loans(silver), "addr_state").groupBy("addr_state").agg(
        loan_count("loans"), defaults("defaults")
    ).withColumn("_rate", rate_pct(F.col("defaults"), F.col("loans"), decimals=None))
    order = [F.desc("_rate"), F.desc("loans"), F.asc("addr_state")]
    best = per_state.where(F.col("loans") >= min_loans).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "addr_state", "loans", "defaults", half_even(F.col("_rate")).alias("default_rate"),
    )


def active_book_by_status(silver: DataFrame) -> DataFrame:
    """The active book (loans with neither a paid nor a default status) per status text."""
    active = silver.where(F.col("is_default").isNull())
    return active.groupBy("loan_status").agg(
        F.count(F.lit(1)).alias("loans"),
        total("funded_amnt", "funded"),
        total("total_pymnt", "paid_to_date"),
        mean("int_rate", "avg_int_rate"),
    )


def vintage_default_curve(silver: DataFrame) -> DataFrame:
    """Cumulative share of each issue-quarter cohort that has defaulted by each month on book.

    A defaulted loan defaults at the months from issue to its last payment (at least 0;
    0 when it never paid). Defaults are counted per (cohort, month), the month range of
    each cohort is generated from its latest default month, and the running count is a
    window per cohort over that small table.
    """
    rows = _not_null(silver, "issue_d").withColumn(
        "vintage_quarter", vintage_label(F.year("issue_d"), F.quarter("issue_d"))
    )
    month = F.when(
        F.col("last_pymnt_d").isNotNull(),
        F.greatest(months_between_months(F.col("last_pymnt_d"), F.col("issue_d")), F.lit(0)),
    ).otherwise(F.lit(0))
    cohorts = rows.groupBy("vintage_quarter").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.max(F.when(F.col("is_default") == 1, month)).alias("_last"),
    )
    hits = rows.where(F.col("is_default") == 1).groupBy(
        "vintage_quarter", month.cast("int").alias("months_on_book")
    ).agg(F.count(F.lit(1)).alias("_n"))
    grid = cohorts.where(F.col("_last").isNotNull()).select(
        "vintage_quarter", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.col("_last").cast("int"))).alias("months_on_book"),
    )
    curve = grid.join(hits, ["vintage_quarter", "months_on_book"], "left")
    running = Window.partitionBy("vintage_quarter").orderBy("months_on_book").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(running)
    return curve.select(
        "vintage_quarter", F.col("months_on_book").cast("int").alias("months_on_book"),
        F.col("cohort_size").cast("long").alias("cohort_size"), cum.cast("long").alias("defaults"),
        (cum / F.col("cohort_size") * 100).cast("double").alias("cumulative_default_pct"),
    )
