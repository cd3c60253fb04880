"""Column lists, vocabularies and thresholds of the loan book.

Every value here is a business rule of the loan data: the whitelist of delivered
columns kept in Bronze, the tokens that mean "missing" in a delivered CSV cell, the
status vocabularies behind the default flag, and the FICO risk bands.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The delivered columns kept in Bronze, in their stored order, and how each is stored.
BRONZE_KINDS: dict[str, str] = {
    "id": "text",
    "loan_status": "text",
    "grade": "text",
    "sub_grade": "text",
    "loan_amnt": "number",
    "funded_amnt": "number",
    "funded_amnt_inv": "number",
    "int_rate": "text",
    "installment": "number",
    "total_pymnt": "number",
    "recoveries": "number",
    "annual_inc": "number",
    "emp_length": "text",
    "home_ownership": "text",
    "verification_status": "text",
    "purpose": "text",
    "title": "text",
    "dti": "number",
    "addr_state": "text",
    "zip_code": "text",
    "delinq_2yrs": "number",
    "fico_range_low": "number",
    "fico_range_high": "number",
    "open_acc": "number",
    "pub_rec": "number",
    "revol_bal": "number",
    "revol_util": "text",
    "total_acc": "number",
    "earliest_cr_line": "text",
    "issue_d": "text",
    "last_pymnt_d": "text",
    "last_credit_pull_d": "text",
    "term": "text",
    "application_type": "text",
}
BRONZE_COLUMNS: tuple[str, ...] = tuple(BRONZE_KINDS)

# Numbers are stored at single precision.
FLOAT_COLUMNS: tuple[str, ...] = tuple(column for column, kind in BRONZE_KINDS.items() if kind == "number")

# Text columns holding a percentage such as "13.99%", parsed to a float in Silver.
PERCENT_COLUMNS: tuple[str, ...] = ("int_rate", "revol_util")

# Text columns holding a month such as "Jan-2015", parsed to its first day in Silver.
MONTH_COLUMNS: tuple[str, ...] = ("issue_d", "last_pymnt_d", "last_credit_pull_d", "earliest_cr_line")

# Cells exactly equal to one of these 19 tokens are missing (case matters: "NONE" is a value).
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The 29 characters that count as whitespace when text is stripped: tab to carriage
# return, the four information separators, space, next line, no-break space, Ogham
# space mark, en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE: str = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Loan statuses that flag a loan as defaulted (1) or paid (0); exact, case-sensitive.
DEFAULT_STATUSES: tuple[str, ...] = (
    "Charged Off",
    "Default",
    "Does not meet the credit policy. Status:Charged Off",
)
PAID_STATUSES: tuple[str, ...] = (
    "Fully Paid",
    "Does not meet the credit policy. Status:Fully Paid",
)

# FICO risk bands: right-closed bins (low, high] over the FICO midpoint, with their labels.
RISK_BANDS: tuple[tuple[float, float, str], ...] = (
    (0, 629, "Poor (<630)"),
    (629, 689, "Fair (630–689)"),
    (689, 719, "Good (690–719)"),
    (719, 850, "Excellent (720+)"),
)

# Employment-length texts and the years they encode.
EMP_LENGTH_YEARS: dict[str, int] = {
    "< 1 year": 0, "1 year": 1, "2 years": 2, "3 years": 3,
    "4 years": 4, "5 years": 5, "6 years": 6, "7 years": 7,
    "8 years": 8, "9 years": 9, "10+ years": 10,
}

# English month abbreviations, January first.
MONTH_ABBREVIATIONS: tuple[str, ...] = (
    "jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec",
)

# Pandas timestamps cover 1677-09-21 to 2262-04-11, so month starts outside these are missing.
FIRST_VALID_MONTH = "1677-10-01"
LAST_VALID_MONTH = "2262-04-01"

# Silver columns derived from Bronze, in the order they are appended.
DERIVED_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("issue_year", T.ShortType()),
    ("issue_quarter", T.ByteType()),
    ("issue_month", T.ByteType()),
    ("credit_history_months", T.ShortType()),
    ("emp_length_num", T.ByteType()),
    ("term_months", T.ShortType()),
    ("is_default", T.ByteType()),
    ("fico_mid", T.FloatType()),
    ("risk_band", T.StringType()),
)

# Columns a loan row cannot be used without.
REQUIRED_SILVER_COLUMNS: tuple[str, ...] = ("loan_amnt", "loan_status", "issue_d")

# Integer-valued Silver columns that median imputation may fill, besides every float column.
IMPUTABLE_INTEGER_COLUMNS: tuple[str, ...] = (
    "issue_year", "issue_quarter", "issue_month", "credit_history_months",
    "emp_length_num", "term_months", "is_default",
)

# Largest null share (inclusive) that median imputation fills.
IMPUTE_MAX_NULL_SHARE = 0.05

# Low-cardinality text columns whose levels are catalogued.
CATEGORICAL_COLUMNS: tuple[str, ...] = (
    "grade", "sub_grade", "home_ownership", "verification_status",
    "purpose", "loan_status", "application_type",
)

# Canonical servicing statuses of the loan status feed.
FEED_STATUSES: tuple[str, ...] = (
    "Current", "In Grace Period", "Late (16-30 days)", "Late (31-120 days)",
    "Default", "Charged Off", "Fully Paid",
)
# Feed statuses of loans that are behind on payments.
DELINQUENT_STATUSES: tuple[str, ...] = ("In Grace Period", "Late (16-30 days)", "Late (31-120 days)")

# Default head-sample size of a development-mode ingest.
DEFAULT_SAMPLE_SIZE = 200_000

# Names of the four Gold marts.
MART_NAMES: tuple[str, ...] = ("credit_summary", "vintage_analysis", "grade_performance", "geo_distribution")


def bronze_type(column: str) -> T.DataType:
    """Stored Bronze type of a whitelisted column."""
    return T.FloatType() if column in FLOAT_COLUMNS else T.StringType()


def silver_type(column: str) -> T.DataType:
    """Stored Silver type of a Bronze or derived column."""
    derived = dict(DERIVED_COLUMNS)
    if column in derived:
        return derived[column]
    if column in PERCENT_COLUMNS:
        return T.FloatType()
    if column in MONTH_COLUMNS:
        return T.DateType()
    return bronze_type(column)


SILVER_COLUMNS: tuple[str, ...] = BRONZE_COLUMNS + tuple(name for name, _ in DERIVED_COLUMNS)
