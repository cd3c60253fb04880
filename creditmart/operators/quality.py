"""Data-quality checks and validation reports of the loan pipeline.

Profiles are single-pass aggregates whose one-row results are unpivoted into one row
per column; checks over loans or file positions are grouped aggregates with a map-side
combine. None of them sends a group's rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditmart.functions import (
    emp_length_years,
    first_digit_run,
    half_even,
    month_from_index,
    month_index,
    percent_text,
    plain_decimal_float,
    strip_text,
)
from creditmart.operators.ranking import running_totals
from creditmart.operators.silver import usable_mask
from creditmart.schema import (
    BRONZE_COLUMNS,
    CATEGORICAL_COLUMNS,
    FLOAT_COLUMNS,
    MISSING_TOKENS,
    MONTH_COLUMNS,
    PERCENT_COLUMNS,
)
from creditmart.session import cut_wide_lineage
from creditmart.sources.tables import POSITION_COLUMNS, loan_columns

# A well-formed sub-grade: a grade letter A-G and a digit 1-5.
SUB_GRADE_PATTERN = r"^[A-G][1-5]\z"

# Prefix of the totals line that declares the funding of policy code 1.
POLICY1_TOTALS_PREFIX = "Total amount funded in policy code 1"


def null_counts(df: DataFrame) -> DataFrame:
    """Every column with its nulls (NaN counts as null): ``column``, ``rows`` of the table and
    ``null_count``. One pass over ``df``."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    is_null = lambda c: F.col(c).isNull() | F.isnan(F.col(c)) if c in floating else F.col(c).isNull()
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(is_null(c)).alias(c) for c in df.columns])
    return counts.unpivot(["_rows"], df.columns, "column", "null_count").select("column", F.col("_rows").alias("rows"), "null_count")


def null_pct() -> Column:
    """Share of nulls in percent (two decimals, halves to even); null for a table without rows."""
    return half_even(F.try_divide(F.col("null_count").cast("double"), F.col("rows").cast("double")) * 100)


def null_profile(df: DataFrame) -> DataFrame:
    """Columns with at least one null: ``column``, ``null_count``, ``null_pct`` and ``rank`` (highest
    share first, ties by column name). An empty input gives zero rows."""
    if not df.columns:
        return df.sparkSession.createDataFrame([], "column string, null_count long, null_pct double, rank int")
    return ranked_nulls(null_counts(df))


def ranked_nulls(counts: DataFrame) -> DataFrame:
    """The profile of a table from its :func:`null_counts`, which hold a row per column."""
    some = counts.where(F.col("null_count") > 0).select("column", "null_count", null_pct().alias("null_pct"))
    order = Window.orderBy(F.desc("null_pct"), F.asc("column"))
    return some.withColumn("rank", F.row_number().over(order).cast("int"))


def default_flag_counts(features: DataFrame) -> DataFrame:
    """Rows per default-flag value (1, 0 and null as its own row), before rows are dropped."""
    return features.groupBy("is_default").agg(F.count(F.lit(1)).alias("loans"))


def row_audit(features: DataFrame) -> DataFrame:
    """One row: rows entering cleaning, rows kept, rows dropped and how many lack each
    required column (a row can lack several)."""
    agg = features.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(usable_mask(features)).alias("rows_out"),
        F.count_if(F.col("loan_amnt").isNull()).alias("no_amount"),
        F.count_if(F.col("loan_status").isNull()).alias("no_status"),
        F.count_if(F.col("issue_d").isNull()).alias("no_issue_date"),
    )
    return agg.select(
        "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"),
        "no_amount", "no_status", "no_issue_date",
    )


def category_levels(silver: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Distinct non-null levels of each categorical column with their 0-based code in
    code-point order and their row count. Codes come from a distributed running count."""
    cols = [c for c in columns if c in silver.columns]
    long = silver.select(*cols).unpivot([], cols, "column", "level").where(F.col("level").isNotNull())
    levels = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("loans"))
    coded = running_totals(levels, ["column"], ["level"], out="_pos")
    return coded.select("column", "level", (F.col("_pos") - 1).cast("int").alias("code"), "loans")


def redelivered_lines(raw: DataFrame) -> DataFrame:
    """File positions delivered more than once, with the number of copies and the line's id."""
    agg = raw.groupBy(*POSITION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"), F.max("id").alias("id"))
    return agg.where(F.col("copies") > 1)


def repeated_loan_ids(bronze: DataFrame) -> DataFrame:
    """Loan ids on more than one Bronze line: lines, files, distinct statuses, first and last file."""
    agg = bronze.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("loan_status").alias("statuses"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    )
    return agg.where(F.col("lines") > 1)


def quarantine_rows(features: DataFrame) -> DataFrame:
    """Lines that cleaning drops, with the names of their missing required columns and
    their raw amount and issue cells (carried as ``raw_loan_amnt`` and ``raw_issue_d``)."""
    reasons = F.array_compact(
        F.array(
            *[F.when(F.col(c).isNull(), F.lit(c)) for c in ("loan_amnt", "loan_status", "issue_d")]
        )
    )
    return features.where(~usable_mask(features)).select(
        *POSITION_COLUMNS, "id", reasons.alias("reasons"), "raw_loan_amnt", "raw_issue_d"
    )


def _parse_checked(column: str, cell):
    """Parsed value of a raw cell by the rule of its column, for parse-failure counting."""
    if column in FLOAT_COLUMNS:
        return plain_decimal_float(cell)
    text = strip_text(cell)
    if column in PERCENT_COLUMNS:
        return plain_decimal_float(percent_text(cell))
    if column in MONTH_COLUMNS:
        return month_from_index(month_index(text))
    if column == "term":
        return first_digit_run(text)
    if column == "emp_length":
        return emp_length_years(text)
    raise ValueError(column)


PARSED_COLUMNS: tuple[str, ...] = (
    FLOAT_COLUMNS + PERCENT_COLUMNS + ("issue_d", "earliest_cr_line", "last_pymnt_d", "last_credit_pull_d")
    + ("term", "emp_length")
)


def column_parse_failures(lines: DataFrame) -> DataFrame:
    """Per typed loan column: cells missing (null or a missing token), cells whose text
    could not be parsed, how many distinct texts failed, and cells parsed.

    Each cell is judged once and only the outcome is stored: whether it is missing, and its text if
    that could not be parsed. Failed texts alone become rows of their own.
    """
    cols = [c for c in PARSED_COLUMNS if c in lines.columns]
    texts = lines.select(*[F.col(c).cast("string").alias(c) for c in cols])
    missing = {c: F.col(c).isNull() | F.col(c).isin(*MISSING_TOKENS) for c in cols}
    outcome = cut_wide_lineage(texts.select(
        *[missing[c].alias(f"_miss_{c}") for c in cols],
        *[F.when(~missing[c] & _parse_checked(c, F.col(c)).isNull(), F.col(c)).alias(c) for c in cols],
    ))
    counts = outcome.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(f"_miss_{c}").alias(f"_miss_{c}") for c in cols],
        *[F.count(c).alias(c) for c in cols],
    )
    per_column = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_miss_{c}").alias("missing"), F.col(c).alias("failed")) for c in cols])))
    cells = F.array(*[F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column"), F.col(c).alias("text"))) for c in cols])
    failed = outcome.where(F.coalesce(*cols).isNotNull()).select(F.inline(F.array_compact(cells)))
    distinct = failed.groupBy("column").agg(F.count_distinct("text").alias("failed_values"))
    return per_column.join(F.broadcast(distinct), "column", "left").select(  # a row per column
        "column", "missing", "failed", F.coalesce("failed_values", F.lit(0)).cast("long").alias("failed_values"),
        (F.col("_rows") - F.col("missing") - F.col("failed")).alias("parsed"),
    )


def whitelist_conformance(raw: DataFrame, whitelist: Sequence[str] = BRONZE_COLUMNS) -> DataFrame:
    """Delivered loan columns against the whitelist: one row per name in either, with
    whether it is whitelisted, whether it is present, and its 1-based whitelist position."""
    present = loan_columns(raw)
    names = list(whitelist) + [c for c in present if c not in set(whitelist)]
    position = {c: i for i, c in enumerate(whitelist, start=1)}
    rows = [(c, c in position, c in set(present), position.get(c)) for c in names]
    schema = "column string, whitelisted boolean, present boolean, whitelist_position int"
    return raw.sparkSession.createDataFrame(rows, schema)


def file_reconciliation(raw: DataFrame, data: DataFrame) -> DataFrame:
    """Per delivered file: data lines, re-sent copies, distinct ids, parsed funded total of
    the data lines, and the funding its policy-code-1 totals line declares.

    ``data`` holds the file's data lines (distinct positions without the totals lines).
    """
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("line_no").alias("_positions"),
        F.max(
            F.when(
                F.col("id").startswith(POLICY1_TOTALS_PREFIX),
                strip_text(F.regexp_extract(F.col("id"), r":([^:]*)\z", 1)),
            )
        ).alias("_declared"),
    )
    lines = data.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum(plain_decimal_float(F.col("funded_amnt").cast("string")).cast("double")).alias("funded_total"),
    )
    joined = per_file.join(lines, "source_file", "left")
    declared = F.when(F.col("_declared").rlike(r"^[+-]?[0-9]+\z"), F.col("_declared").try_cast("long"))
    return joined.select(
        "source_file",
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        (F.col("_rows") - F.col("_positions")).cast("long").alias("extra_copies"),
        F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("long").alias("distinct_ids"),
        F.coalesce(F.col("funded_total"), F.lit(0.0)).cast("double").alias("funded_total"),
        declared.alias("declared_policy1"),
    )


def grade_consistency_check(silver: DataFrame) -> DataFrame:
    """Loans per (grade, sub_grade) pair, nulls included, among rows whose sub-grade is
    missing, malformed, or does not start with their grade."""
    grade, sub = F.col("grade"), F.col("sub_grade")
    bad = (
        grade.isNull() | sub.isNull() | ~sub.rlike(SUB_GRADE_PATTERN) | (F.substring(sub, 1, 1) != grade)
    )
    return silver.where(bad).groupBy("grade", "sub_grade").agg(F.count(F.lit(1)).alias("loans"))
