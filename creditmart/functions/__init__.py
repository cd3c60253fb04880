"""Column expressions of the loan book, built only from Spark's built-in functions.

Each function takes and returns a ``Column``, so it runs inside whole-stage codegen
on the executors; none of them moves rows into Python.
"""

from creditmart.functions.parsing import (
    emp_length_years,
    first_digit_run,
    missing_to_null,
    month_from_index,
    month_index,
    month_start,
    percent_text,
    percent_value,
    plain_decimal_float,
    strip_text,
)
from creditmart.functions.measures import (
    default_flag,
    fico_midpoint,
    half_even,
    rate_pct,
    recovery_rate,
    risk_band,
    risk_band_label,
    risk_band_ordinal,
    utc_date,
    vintage_label,
)

__all__ = [
    "default_flag",
    "emp_length_years",
    "fico_midpoint",
    "first_digit_run",
    "half_even",
    "missing_to_null",
    "month_from_index",
    "month_index",
    "month_start",
    "percent_text",
    "percent_value",
    "plain_decimal_float",
    "rate_pct",
    "recovery_rate",
    "risk_band",
    "risk_band_label",
    "risk_band_ordinal",
    "strip_text",
    "utc_date",
    "vintage_label",
]
