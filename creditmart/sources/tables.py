"""Reading the stored source tables of the loan book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

RAW_LOANS = "raw_loans"
LOAN_STATUS_FEED = "loan_status_feed"
STATE_REGIONS = "state_regions"

# Columns of raw_loans that locate a line in its delivered file rather than describe a loan.
POSITION_COLUMNS: tuple[str, ...] = ("source_file", "line_no")


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; a missing location fails with ``FileNotFoundError`` naming it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"source not found: {path}") from exc
        raise


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where no write has finished yet: the folder is missing, or a
    stopped job left it without a table."""
    try:
        return read_parquet(spark, path)
    except FileNotFoundError:
        return None
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``source_dir``."""
    return read_parquet(spark, table_path(source_dir, name))


def raw_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the delivered loan files, every loan cell as delivered text."""
    return read_table(spark, source_dir, RAW_LOANS)


def loan_status_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status report messages of the loan servicer."""
    return read_table(spark, source_dir, LOAN_STATUS_FEED)


def state_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-to-census-region lookup."""
    return read_table(spark, source_dir, STATE_REGIONS)


def loan_columns(raw: DataFrame) -> list[str]:
    """The loan columns of a raw loan-line table, as a file header would list them."""
    return [c for c in raw.columns if c not in POSITION_COLUMNS]
