"""Derived loan attributes and the rate arithmetic shared by the marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmart.schema import DEFAULT_STATUSES, PAID_STATUSES, RISK_BANDS


def default_flag(status: Column) -> Column:
    """1 for a default status, 0 for a paid status, null for any other (active) status."""
    return (
        F.when(status.isin(*DEFAULT_STATUSES), F.lit(1))
        .when(status.isin(*PAID_STATUSES), F.lit(0))
        .cast("byte")
    )


def fico_midpoint(low: Column, high: Column) -> Column:
    """Mean of the two FICO range bounds at single precision; null if either is null."""
    return F.nanvl((low + high) / 2, F.lit(None).cast("double")).cast("float")


def risk_band(fico_mid: Column) -> Column:
    """FICO risk band label of right-closed bins (low, high]; null outside every bin."""
    expr = None
    for low, high, label in RISK_BANDS:
        cond = (fico_mid > low) & (fico_mid <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def risk_band_ordinal(band: Column) -> Column:
    """Position of a band label in the order Poor, Fair, Good, Excellent (1-based)."""
    expr = None
    for i, (_, _, label) in enumerate(RISK_BANDS, start=1):
        cond = band == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def risk_band_label(ordinal: Column) -> Column:
    """Band label of an ordinal from :func:`risk_band_ordinal`."""
    expr = None
    for i, (_, _, label) in enumerate(RISK_BANDS, start=1):
        cond = ordinal == F.lit(i)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def half_even(x: Column, decimals: int = 2) -> Column:
    """Round to ``decimals`` places with halves to even, by scaling, ``rint`` and scaling back."""
    scale = 10.0 ** decimals
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def rate_pct(numerator: Column, denominator: Column, decimals: int | None = 2) -> Column:
    """``numerator / denominator * 100`` in double, rounded half to even; null for a zero denominator."""
    pct = F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)
    return pct if decimals is None else half_even(pct, decimals)


def recovery_rate(defaulted: Column, defaulted_funded: Column, recovered: Column) -> Column:
    """Recovered share of defaulted funding, in percent and unrounded.

    Null when there is no defaulted loan, 0 when the defaulted funding does not sum
    above 0, else ``recovered / defaulted_funded * 100``.
    """
    return (
        F.when(defaulted == 0, F.lit(None).cast("double"))
        .when(F.coalesce(defaulted_funded, F.lit(0.0)) <= 0, F.lit(0.0))
        .otherwise(F.coalesce(recovered, F.lit(0.0)) / defaulted_funded * F.lit(100.0))
    )


def vintage_label(year: Column, quarter: Column) -> Column:
    """Issue cohort label such as ``2015-Q1``."""
    return F.concat(year.cast("string"), F.lit("-Q"), quarter.cast("string"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
