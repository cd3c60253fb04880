"""Silver: cleaned, parsed and derived loan columns, unusable rows dropped, small gaps filled.

The derivations are one projection over Bronze. Imputation needs two table-wide
statistics, the null share and the exact median of each numeric column; both are
computed in distributed jobs and only the per-column results (one number each) reach
the driver before they are applied as literals.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditmart.functions import (
    default_flag,
    emp_length_years,
    fico_midpoint,
    first_digit_run,
    month_from_index,
    risk_band,
)
from creditmart.functions.parsing import (
    month_index_sql,
    percent_text_sql,
    plain_decimal_float_sql,
    quoted,
    strip_text_sql,
)
from creditmart.operators.ranking import exact_quantiles
from creditmart.session import cut_lineage, cut_wide_lineage
from creditmart.schema import (
    BRONZE_COLUMNS,
    IMPUTABLE_INTEGER_COLUMNS,
    IMPUTE_MAX_NULL_SHARE,
    MONTH_COLUMNS,
    PERCENT_COLUMNS,
    REQUIRED_SILVER_COLUMNS,
)

log = logging.getLogger(__name__)

#: The Bronze columns that each derived Silver column is made from.
DERIVED_FROM = {
    "issue_year": ("issue_d",),
    "issue_quarter": ("issue_d",),
    "issue_month": ("issue_d",),
    "credit_history_months": ("issue_d", "earliest_cr_line"),
    "emp_length_num": ("emp_length",),
    "term_months": ("term",),
    "is_default": ("loan_status",),
    "fico_mid": ("fico_range_low", "fico_range_high"),
    "risk_band": ("fico_range_low", "fico_range_high"),
}


def bronze_inputs(columns: Sequence[str]) -> set[str]:
    """Bronze columns needed for the given Silver columns and for telling usable rows."""
    return {source for c in [*REQUIRED_SILVER_COLUMNS, *columns] for source in DERIVED_FROM.get(c, (c,))}


def loan_features(bronze: DataFrame) -> DataFrame:
    """Cleaned, parsed and derived Silver columns of every Bronze row, before any row is
    dropped or value imputed.

    Text loses leading and trailing Unicode whitespace; percentages and months are
    parsed; year, quarter and month of issue, credit history in 30-day months, tenure,
    term, default flag, FICO midpoint and risk band are appended. Derivations whose
    inputs are absent are skipped. Columns outside the Bronze whitelist (such as file
    positions) are carried first, unchanged.
    """
    present = [c for c in BRONZE_COLUMNS if c in bronze.columns]
    carried = [c for c in bronze.columns if c not in BRONZE_COLUMNS]
    types = {f.name: f.dataType for f in bronze.schema.fields}
    months = [c for c in present if c in MONTH_COLUMNS]

    # The projection is staged so that each expensive step (strip, match, parse) runs
    # once per cell and later steps only read its result by name.
    def text(c: str) -> F.Column:
        if c in PERCENT_COLUMNS:
            return F.expr(percent_text_sql(c))
        return F.expr(strip_text_sql(quoted(c))) if isinstance(types[c], T.StringType) else F.col(c)

    stripped = bronze.select(*carried, *[text(c).alias(c) for c in present])
    indexed = stripped.select(
        *carried,
        *[F.col(c) for c in present if c not in months and c not in PERCENT_COLUMNS],
        *[F.expr(plain_decimal_float_sql(quoted(c))).alias(c) for c in present if c in PERCENT_COLUMNS],
        *[F.expr(month_index_sql(c)).alias(f"_idx_{c}") for c in months],
    )
    parsed = indexed.select(
        *carried,
        *[F.col(c) if c not in months else month_from_index(F.col(f"_idx_{c}")).alias(c) for c in present],
    )

    derived: dict[str, F.Column] = {}
    if "issue_d" in present:
        issue = F.col("issue_d")
        derived["issue_year"] = F.year(issue).cast("short")
        derived["issue_quarter"] = F.quarter(issue).cast("byte")
        derived["issue_month"] = F.month(issue).cast("byte")
        if "earliest_cr_line" in present:
            days = F.datediff(issue, F.col("earliest_cr_line"))
            derived["credit_history_months"] = F.rint(days / F.lit(30.0)).cast("short")
    if "emp_length" in present:
        derived["emp_length_num"] = emp_length_years(F.col("emp_length"))
    if "term" in present:
        derived["term_months"] = first_digit_run(F.col("term"))
    if "loan_status" in present:
        derived["is_default"] = default_flag(F.col("loan_status"))
    with_fico = "fico_range_low" in present and "fico_range_high" in present
    if with_fico:
        derived["fico_mid"] = fico_midpoint(F.col("fico_range_low"), F.col("fico_range_high"))
    features = parsed.select("*", *[expr.alias(c) for c, expr in derived.items()])
    if with_fico:
        features = features.withColumn("risk_band", risk_band(F.col("fico_mid")))
    return features


def require_columns(df: DataFrame, columns: Sequence[str], what: str) -> None:
    """Fail early, naming every required column that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} requires missing column(s): {', '.join(missing)}")


def usable_mask(df: DataFrame) -> F.Column:
    """True for rows with a loan amount, a status (empty text counts) and an issue date."""
    cond = F.lit(True)
    for c in REQUIRED_SILVER_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_unusable(features: DataFrame) -> DataFrame:
    """Drop rows missing any of loan_amnt, loan_status, issue_d."""
    require_columns(features, REQUIRED_SILVER_COLUMNS, "cleaning")
    return features.where(usable_mask(features))


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns median imputation considers: every float column and the integer derivations."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)) or f.name in IMPUTABLE_INTEGER_COLUMNS:
            out.append(f.name)
    return out


def null_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column``, ``null_count``, ``rows`` and ``null_share``, from one pass."""
    if not columns:
        schema = "column string, null_count long, rows long, null_share double"
        return df.sparkSession.createDataFrame([], schema)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c) for c in columns],
    )
    long = counts.unpivot(["_rows"], list(columns), "column", "null_count")
    return long.select(
        "column",
        F.col("null_count").cast("long").alias("null_count"),
        F.col("_rows").cast("long").alias("rows"),
        F.try_divide(F.col("null_count").cast("double"), F.col("_rows").cast("double")).alias("null_share"),
    )


def imputation_values(
    usable: DataFrame,
    exclude: Sequence[str] = (),
    max_share: float = IMPUTE_MAX_NULL_SHARE,
) -> DataFrame:
    """Numeric columns whose null share is above 0 and at most ``max_share``, with
    ``column``, ``null_count``, ``null_share`` and the exact ``median`` of the non-null
    values (rounded half to even for integer columns).

    The null shares are gathered first (one small row per column), so medians are only
    computed for the eligible columns.
    """
    candidates = [c for c in numeric_columns(usable) if c not in set(exclude)]
    shares = null_shares(usable, candidates).where(
        (F.col("null_share") > 0) & (F.col("null_share") <= F.lit(max_share))
    )
    eligible = {r["column"]: r for r in shares.collect()}
    spark = usable.sparkSession
    schema = "column string, null_count long, null_share double, median double"
    if not eligible:
        return spark.createDataFrame([], schema)
    names = list(eligible)
    values = usable.select(*[F.col(c).cast("double").alias(c) for c in names]).unpivot(
        [], names, "column", "value"
    )
    medians = exact_quantiles(values, ["column"], "value", [0.5])
    integer = [f.name for f in usable.schema.fields if f.name in names and isinstance(
        f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]
    median = F.when(F.col("column").isin(*integer) if integer else F.lit(False), F.rint("q0")).otherwise(F.col("q0"))
    stats = spark.createDataFrame(
        [(c, int(r["null_count"]), float(r["null_share"])) for c, r in eligible.items()],
        "column string, null_count long, null_share double",
    )
    return stats.join(F.broadcast(medians.select("column", median.alias("median"))), "column", "left").select(
        "column", "null_count", "null_share", "median"
    )


def imputation_from_counts(
    counts: DataFrame, exclude: Sequence[str] = (), max_share: float = IMPUTE_MAX_NULL_SHARE
) -> DataFrame:
    """The result of :func:`imputation_values`, from counts of ``column, value, n`` instead of loans."""
    gaps = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
    shares = counts.where(~F.col("column").isin(list(exclude))).groupBy("column").agg(
        gaps.alias("null_count"), (gaps / F.sum("n")).alias("null_share"))
    shares = cut_lineage(shares.where((F.col("null_share") > 0) & (F.col("null_share") <= max_share)))
    wanted = counts.join(F.broadcast(shares.select("column")), "column")  # a row per numeric column at most
    medians = exact_quantiles(wanted, ["column"], "value", [0.5], weight="n")
    whole = F.col("column").isin(list(IMPUTABLE_INTEGER_COLUMNS))
    median = F.when(whole, F.rint("q0")).otherwise(F.col("q0")).alias("median")
    return shares.join(F.broadcast(medians.select("column", median)), "column", "left")


def impute_medians(
    usable: DataFrame,
    exclude: Sequence[str] = (),
    max_share: float = IMPUTE_MAX_NULL_SHARE,
) -> tuple[DataFrame, dict[str, float]]:
    """Fill nulls of each eligible numeric column with its exact median.

    Returns the filled table and the values used. ``is_default`` is filled too when
    active loans are at most ``max_share`` of rows, which turns them into settled loans;
    a warning says so, and ``exclude=("is_default",)`` prevents it.
    """
    plan = imputation_values(usable, exclude, max_share).collect()
    fills = {r["column"]: r["median"] for r in plan}
    if missing := [column for column, median in fills.items() if median is None]:
        raise RuntimeError(f"no median found for columns that have values: {', '.join(missing)}")
    if "is_default" in fills:
        msg = f"is_default imputed with {fills['is_default']:g}: active loans are counted as settled"
        warnings.warn(msg, UserWarning, stacklevel=2)
        log.warning(msg)
    types = {f.name: f.dataType for f in usable.schema.fields}
    filled = usable.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in fills.items()}
    )
    return filled, fills


def silver_rows(bronze: DataFrame, exclude: Sequence[str] = (), columns: Sequence[str] = ()) -> DataFrame:
    """Silver rows from Bronze rows: features, unusable rows dropped, small gaps filled.

    With ``columns``, only those Silver columns are derived, stored and filled. The usable rows
    are materialised once into the shared checkpoint folder: the null shares, the medians and
    the filled table all read them, instead of parsing every delivered cell three times.
    Where no column can have gaps to fill, nothing is stored.
    """
    usable = drop_unusable(loan_features(bronze))
    if columns:
        usable = usable.select(*columns)
    if not set(numeric_columns(usable)) - set(exclude):
        return usable
    filled, _ = impute_medians(cut_wide_lineage(usable), exclude)
    return filled
