"""Query plans that run the layer jobs: they write their tables under the session's lake
root, in a folder named after the source, and return what they wrote."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import quality
from creditmart.plans import jobs, loans
from creditmart.session import lake_root
from creditmart.sources.tables import RAW_LOANS, loan_status_feed, raw_loans, read_parquet, state_regions, table_path


def lake_for(spark: SparkSession, source_dir: str) -> jobs.LakePaths:
    """Layer locations for the tables derived from ``source_dir``."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return jobs.LakePaths(f"{lake_root(spark)}/{tag}")


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest every delivered data line into Bronze; returns the stored Bronze table."""
    paths = lake_for(spark, source_dir)
    return jobs.bronze_ingest(spark, raw_loans(spark, source_dir), table_path(source_dir, RAW_LOANS), paths).bronze


def ingestion_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the Bronze ingest and return the lineage manifest it stored."""
    paths = lake_for(spark, source_dir)
    jobs.bronze_ingest(spark, raw_loans(spark, source_dir), table_path(source_dir, RAW_LOANS), paths)
    return spark.read.schema(jobs.MANIFEST_SCHEMA).json(paths.manifest)


def silver_clean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest Bronze, build and store Silver from it; returns the stored Silver table."""
    paths = lake_for(spark, source_dir)
    jobs.bronze_ingest(spark, raw_loans(spark, source_dir), table_path(source_dir, RAW_LOANS), paths)
    return jobs.silver_clean(spark, paths).silver


def gold_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh Bronze and Silver, publish the four marts; returns the per-mart report."""
    paths = lake_for(spark, source_dir)
    jobs.bronze_ingest(spark, raw_loans(spark, source_dir), table_path(source_dir, RAW_LOANS), paths)
    jobs.silver_clean(spark, paths)
    return jobs.gold_publish(spark, paths)


def raw_to_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The end-to-end run from delivered lines to the marts; returns the Gold report."""
    paths = lake_for(spark, source_dir)
    return jobs.raw_to_marts(spark, raw_loans(spark, source_dir), table_path(source_dir, RAW_LOANS), paths)


def quarantine_bad_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine table of dropped lines; returns it."""
    paths = lake_for(spark, source_dir)
    return jobs.write_quarantine(spark, raw_loans(spark, source_dir), paths.quarantine)


def bronze_head_sample_job(spark: SparkSession, source_dir: str, n: int = 200_000) -> DataFrame:
    """Development-mode ingest of the first ``n`` lines; returns the stored Bronze sample."""
    paths = jobs.LakePaths(lake_for(spark, source_dir).root + "/head_sample")
    return jobs.bronze_ingest(spark, raw_loans(spark, source_dir), table_path(source_dir, RAW_LOANS), paths,
                              sample_size=n).bronze


def incremental_file_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally ingest delivered files not yet in Bronze; returns the Bronze table."""
    root = lake_for(spark, source_dir).root + "/incremental"
    return jobs.incremental_file_ingest(
        spark, raw_loans(spark, source_dir), table_path(source_dir, RAW_LOANS),
        f"{root}/bronze", f"{root}/ingested_files", f"{root}/manifests",
    )


def incremental_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the marts with the delivered files not yet processed; returns the Gold report."""
    root = lake_for(spark, source_dir).root + "/incremental_marts"
    return jobs.incremental_mart_refresh(spark, raw_loans(spark, source_dir), table_path(source_dir, RAW_LOANS), root)


def _published(spark: SparkSession, source_dir: str, name: str, mart: DataFrame) -> DataFrame:
    """Publish one mart over its previous version; returns it as stored."""
    return jobs.publish_marts(spark, {name: mart}, lake_for(spark, source_dir).gold)[name]


def credit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the monthly mart of settled loans."""
    return _published(spark, source_dir, "credit_summary", loans.credit_summary(spark, source_dir))


def vintage_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the cohort mart per issue quarter and grade."""
    return _published(spark, source_dir, "vintage_analysis", loans.vintage_analysis(spark, source_dir))


def grade_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the mart per grade and sub-grade."""
    return _published(spark, source_dir, "grade_performance", loans.grade_performance(spark, source_dir))


def geo_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the mart per state."""
    return _published(spark, source_dir, "geo_distribution", loans.geo_distribution(spark, source_dir))


def loan_status_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh Silver, merge the servicing feed into it and store the merged loans; returns them."""
    silver_clean_job(spark, source_dir)
    return jobs.merge_feed(spark, loan_status_feed(spark, source_dir), lake_for(spark, source_dir))


def servicing_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all layers, then bring the servicer's messages into the marts; returns how each changed."""
    raw_to_marts(spark, source_dir)
    return jobs.servicing_mart_refresh(spark, loan_status_feed(spark, source_dir), lake_for(spark, source_dir))


def dashboard_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh Silver and publish the dashboard's report tables from it; returns what was written."""
    silver_clean_job(spark, source_dir)
    return jobs.dashboard_publish(spark, state_regions(spark, source_dir), lake_for(spark, source_dir))


def run_quality_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all layers and log the quality of their tables; returns this run's records."""
    raw_to_marts(spark, source_dir)
    return jobs.log_quality(spark, lake_for(spark, source_dir))


def marts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report of the marts currently stored for ``source_dir``."""
    return jobs.mart_report(spark, jobs.published_marts(spark, lake_for(spark, source_dir).gold))


def bronze_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null profile of the stored Bronze table."""
    return quality.null_profile(read_parquet(spark, lake_for(spark, source_dir).bronze))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"F", "DataFrame", "SparkSession", "hashlib"}]
