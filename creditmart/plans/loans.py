"""Loan-book query plans: Bronze, Silver, the marts and the dashboard reports.

Each function reads ``raw_loans`` (and, where named, other tables) from ``source_dir``
and derives everything else with Spark, so its work grows with the delivered data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import bronze as bronze_ops
from creditmart.operators import cash_flows
from creditmart.operators import marts as mart_ops
from creditmart.operators import profiles
from creditmart.operators import quality
from creditmart.operators import reports
from creditmart.operators import risk_model
from creditmart.operators import silver as silver_ops
from creditmart.operators import sketches
from creditmart.schema import BRONZE_COLUMNS, CATEGORICAL_COLUMNS, SILVER_COLUMNS
from creditmart.session import cut_wide_lineage
from creditmart.sources.tables import POSITION_COLUMNS, raw_loans, state_regions


def bronze_frame(spark: SparkSession, source_dir: str, keep_position: bool = False) -> DataFrame:
    """Typed Bronze rows of every data line of the delivered files."""
    return bronze_ops.bronze_lines(raw_loans(spark, source_dir), keep_position=keep_position)


def features_frame(spark: SparkSession, source_dir: str, keep_position: bool = False) -> DataFrame:
    """Silver columns of every Bronze row, before rows are dropped or gaps filled."""
    return silver_ops.loan_features(bronze_frame(spark, source_dir, keep_position))


def silver_frame(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Silver rows: features of usable loans with small numeric gaps filled by exact medians.

    With ``columns``, only those are derived, from the delivered columns that they need.
    """
    raw = raw_loans(spark, source_dir)
    if columns:
        needed = {*POSITION_COLUMNS, *silver_ops.bronze_inputs(columns)}
        raw = raw.select(*[c for c in raw.columns if c in needed])
    return silver_ops.silver_rows(bronze_ops.bronze_lines(raw, keep_position=False), columns=columns)


def loan_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per Bronze loan, the 43 cleaned, parsed and derived Silver columns."""
    df = features_frame(spark, source_dir)
    return df.select(*[c for c in SILVER_COLUMNS if c in df.columns])


def credit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mart of settled loans."""
    silver = silver_frame(
        spark, source_dir,
        "id", "loan_amnt", "funded_amnt", "int_rate", "recoveries", "dti", "issue_year", "issue_quarter",
        "issue_month", "is_default", "fico_mid",
    )
    return mart_ops.credit_summary(silver)


def vintage_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort mart per issue quarter and grade."""
    silver = silver_frame(
        spark, source_dir,
        "id", "grade", "loan_amnt", "funded_amnt", "int_rate", "issue_year", "issue_quarter", "is_default",
    )
    return mart_ops.vintage_analysis(silver)


def grade_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade mart per grade and sub-grade."""
    silver = silver_frame(
        spark, source_dir,
        "id", "grade", "sub_grade", "loan_amnt", "funded_amnt", "int_rate", "dti", "is_default", "fico_mid",
        "risk_band",
    )
    return mart_ops.grade_performance(silver)


def geo_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """State mart, largest state first."""
    silver = silver_frame(
        spark, source_dir,
        "id", "loan_amnt", "funded_amnt", "int_rate", "purpose", "addr_state", "is_default",
    )
    return mart_ops.geo_distribution(silver)


def recovery_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recovered share of defaulted funding per issue month."""
    silver = silver_frame(
        spark, source_dir,
        "funded_amnt", "recoveries", "issue_year", "issue_quarter", "issue_month", "is_default",
    )
    return mart_ops.recovery_rate_by_month(silver)


def dominant_risk_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent risk band of settled loans per sub-grade."""
    return mart_ops.dominant_risk_band(silver_frame(spark, source_dir, "sub_grade", "is_default", "risk_band"))


def dominant_purpose(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent purpose of settled loans per state."""
    return mart_ops.dominant_purpose(silver_frame(spark, source_dir, "purpose", "addr_state", "is_default"))


def imputation_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric Silver columns whose gaps are filled, their null counts and exact medians."""
    usable = silver_ops.drop_unusable(features_frame(spark, source_dir))
    # Parsed once: the null shares and the medians read the stored numbers.
    return silver_ops.imputation_values(cut_wide_lineage(usable.select(*silver_ops.numeric_columns(usable))))


def silver_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Silver loan table (without writing it)."""
    df = silver_frame(spark, source_dir)
    return df.select(*[c for c in SILVER_COLUMNS if c in df.columns])


def bronze_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Bronze loan rows (without writing them)."""
    df = bronze_frame(spark, source_dir)
    return df.select(*[c for c in BRONZE_COLUMNS if c in df.columns])


def portfolio_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures of the settled portfolio."""
    silver = silver_frame(
        spark, source_dir,
        "id", "loan_amnt", "funded_amnt", "int_rate", "is_default",
    )
    return reports.portfolio_kpis(silver)


def period_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funding and default rate per month, quarter and year of issue."""
    return reports.period_trend(silver_frame(spark, source_dir, "id", "funded_amnt", "issue_d", "is_default"))


def grade_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per grade: loans, share, funding, mean rate, defaults and default rate."""
    return reports.grade_mix(silver_frame(spark, source_dir, "id", "grade", "funded_amnt", "int_rate", "is_default"))


def region_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled loans per census region through the state lookup."""
    silver = silver_frame(
        spark, source_dir,
        "id", "funded_amnt", "addr_state", "is_default",
    )
    return reports.region_rollup(silver, state_regions(spark, source_dir))


def segment_default_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default rate per value of each borrower and loan attribute."""
    silver = silver_frame(
        spark, source_dir,
        "id", "funded_amnt", "home_ownership", "verification_status", "purpose", "application_type",
        "emp_length_num", "term_months", "is_default",
    )
    return reports.segment_default_rates(silver)


def binned_default_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default rate per fixed-width bin of FICO, debt-to-income and income."""
    silver = silver_frame(
        spark, source_dir,
        "id", "int_rate", "annual_inc", "dti", "is_default", "fico_mid",
    )
    return reports.binned_default_rates(silver)


def risk_band_grade_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tab of grade and risk band."""
    return reports.risk_band_grade_matrix(silver_frame(spark, source_dir, "id", "grade", "is_default", "risk_band"))


def state_month_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issuance per state and issue month."""
    silver = silver_frame(
        spark, source_dir,
        "funded_amnt", "int_rate", "addr_state", "issue_d", "is_default",
    )
    return reports.state_month_volume(silver)


def recovery_by_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defaulted funding and its recovered share per grade."""
    silver = silver_frame(
        spark, source_dir,
        "grade", "funded_amnt", "recoveries", "is_default",
    )
    return reports.recovery_by_grade(silver)


def cumulative_funding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly funding with running totals, per grade and overall."""
    return reports.cumulative_funding(silver_frame(spark, source_dir, "grade", "funded_amnt", "issue_d"))


def yoy_funding_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly funding against the same month a year earlier."""
    return reports.yoy_funding_growth(silver_frame(spark, source_dir, "funded_amnt", "issue_d"))


def months_to_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months from issue to last payment of defaulted loans, per vintage."""
    return reports.months_to_default(silver_frame(spark, source_dir, "issue_d", "last_pymnt_d", "is_default"))


def top_states_by_default_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten states with the highest default rate among those with 100+ settled loans."""
    return reports.top_states_by_default_rate(silver_frame(spark, source_dir, "id", "addr_state", "is_default"))


def riskiest_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default rate of every loan profile with at least 100 settled loans, riskiest first."""
    return profiles.riskiest_profiles(silver_frame(spark, source_dir, *profiles.PROFILE_ATTRIBUTES, "is_default"))


def risk_driver_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each attribute alone tells which loans default."""
    return profiles.risk_driver_ranking(silver_frame(spark, source_dir, *profiles.RISK_DRIVERS, "is_default"))


def default_model_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each issue year's defaults as foretold from the years before."""
    columns = [*profiles.SCORECARD_TEXTS, *profiles.SCORECARD_STEPS, "issue_year", "is_default"]
    return profiles.default_model_backtest(silver_frame(spark, source_dir, *columns))


def active_book_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active loans and funding per status."""
    silver = silver_frame(
        spark, source_dir,
        "loan_status", "funded_amnt", "int_rate", "total_pymnt", "is_default",
    )
    return reports.active_book_by_status(silver)


def cash_flow_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Principal and interest due on the active book in every coming month."""
    silver = silver_frame(spark, source_dir, "issue_d", "term_months", "int_rate", "funded_amnt", "is_default")
    return cash_flows.cash_flow_projection(silver)


def investor_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly return that investors earned on settled loans, per issue year and grade."""
    silver = silver_frame(
        spark, source_dir,
        "grade", "funded_amnt", "total_pymnt", "recoveries", "issue_d", "last_pymnt_d", "issue_year", "is_default",
    )
    return cash_flows.investor_return(silver)


def vintage_default_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative default share of each cohort by months on book."""
    return reports.vintage_default_curve(silver_frame(spark, source_dir, "issue_d", "last_pymnt_d", "is_default"))


def default_flag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per default-flag outcome before rows are dropped."""
    return quality.default_flag_counts(features_frame(spark, source_dir))


def row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows entering and leaving cleaning, and why rows were dropped."""
    return quality.row_audit(features_frame(spark, source_dir))


def category_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted levels and codes of the categorical Silver columns."""
    return quality.category_levels(silver_frame(spark, source_dir, *CATEGORICAL_COLUMNS))


def bronze_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per Bronze column, highest share first."""
    return quality.null_profile(bronze_rows(spark, source_dir))


def silver_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per Silver column after imputation, highest share first."""
    return quality.null_profile(silver_clean(spark, source_dir))


def redelivered_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """File positions delivered more than once."""
    return quality.redelivered_lines(raw_loans(spark, source_dir))


def repeated_loan_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan ids listed on more than one data line."""
    return quality.repeated_loan_ids(bronze_frame(spark, source_dir, keep_position=True))


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines that cleaning drops, with reasons (without writing them)."""
    from creditmart.plans.jobs import quarantine_frame

    return quarantine_frame(raw_loans(spark, source_dir))


def column_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, unparseable and parsed cells per typed loan column."""
    raw = raw_loans(spark, source_dir)
    return quality.column_parse_failures(bronze_ops.data_lines(raw, list(quality.PARSED_COLUMNS)))


def whitelist_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered columns against the Bronze whitelist."""
    return quality.whitelist_conformance(raw_loans(spark, source_dir))


def file_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: data lines, copies, ids, funded total and declared total."""
    raw = raw_loans(spark, source_dir)
    return quality.file_reconciliation(raw, bronze_ops.data_lines(raw, ["id", "funded_amnt"]))


def grade_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver loans whose sub-grade is malformed or disagrees with their grade."""
    return quality.grade_consistency_check(silver_frame(spark, source_dir, "grade", "sub_grade"))


def latest_loan_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current listing per loan id, a later file replacing an earlier one."""
    bronze = bronze_frame(spark, source_dir, keep_position=True)
    order = F.struct("source_file", "line_no", "loan_status", "issue_d", "last_credit_pull_d")
    agg = bronze.groupBy("id").agg(F.max(order).alias("_last"), F.count(F.lit(1)).alias("listings"))
    return agg.select(
        "id", F.col("_last.source_file").alias("source_file"), F.col("_last.line_no").alias("line_no"),
        F.col("_last.loan_status").alias("loan_status"), F.col("_last.issue_d").alias("issue_d"),
        F.col("_last.last_credit_pull_d").alias("last_credit_pull_d"), "listings",
    )


def approx_distinct_zips_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct zip prefixes per state."""
    return sketches.approx_distinct_zips_by_state(silver_frame(spark, source_dir, "addr_state", "zip_code"))


def approx_rate_quantiles_by_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate rate quartiles and 90th percentile per grade."""
    return sketches.approx_rate_quantiles_by_grade(silver_frame(spark, source_dir, "grade", "int_rate"))


def approx_top_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent normalised loan titles from a bounded-memory summary."""
    return sketches.approx_top_titles(silver_frame(spark, source_dir, "title"))


def stratified_loan_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 1% sample of clean loans per grade."""
    silver = silver_ops.silver_rows(bronze_frame(spark, source_dir, keep_position=True))
    return sketches.stratified_loan_sample(silver)


def default_probability_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Modelled probability of default of every Silver loan (trained on pre-2016 loans).

    The fitted pipeline is stored under the lake root for later scoring, and its
    held-out area under the ROC curve is logged.
    """
    import logging

    from creditmart.plans.layers import lake_for

    silver = silver_frame(spark, source_dir)
    model = risk_model.fit_default_model(silver)
    model.model.write().overwrite().save(f"{lake_for(spark, source_dir).root}/models/default_probability")
    logging.getLogger(__name__).info("default model held-out AUC: %s", model.holdout_auc)
    return model.score(silver)


def expected_loss_by_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected loss of the active book per grade from the default model."""
    silver = silver_frame(spark, source_dir)
    return risk_model.expected_loss_by_grade(silver, risk_model.fit_default_model(silver))


def default_rate_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly default rate with a linear trend projected a year ahead."""
    return risk_model.default_rate_forecast(silver_frame(spark, source_dir, "issue_d", "is_default"))


def bronze_head_sample(spark: SparkSession, source_dir: str, n: int = 200_000) -> DataFrame:
    """The first n delivered lines in file order, typed as Bronze (without writing them)."""
    df = bronze_ops.bronze_lines(raw_loans(spark, source_dir), keep_position=False, sample_size=n)
    return df.select(*[c for c in BRONZE_COLUMNS if c in df.columns])
