"""Layer jobs: Bronze ingest, Silver cleaning, Gold publishing, the end-to-end run and
the incremental file ingest.

Each job reads the previous layer as stored, writes its own tables and returns what it wrote, so
a rerun after a failure replaces every output and a layer can be refreshed alone. Marts are
written to a folder of their own and published together by one small record: readers never see
some new and some old ones. Jobs take their storage locations as arguments.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import bronze as bronze_ops
from creditmart.operators import feed as feed_ops
from creditmart.operators import mart_sums
from creditmart.operators import marts as mart_ops
from creditmart.operators import quality
from creditmart.operators import reports
from creditmart.operators import silver as silver_ops
from creditmart.schema import BRONZE_COLUMNS, MART_NAMES, REQUIRED_SILVER_COLUMNS, SILVER_COLUMNS
from creditmart.session import cut_lineage, cut_wide_lineage, small_methods
from creditmart.sources.csv import csv_data_lines
from creditmart.sources.tables import POSITION_COLUMNS, read_parquet, stored_table

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = (
    "ingested_at timestamp, source_file string, rows long, columns array<string>, sample_size long, "
    "bronze_parquet string"
)
REPORT_SCHEMA = "mart string, rows long, loans long, defaults long, funded double"


@dataclass
class LakePaths:
    """Storage locations of the layers under one root folder."""

    root: str
    bronze: str = field(init=False)
    manifest: str = field(init=False)
    silver: str = field(init=False)
    gold: str = field(init=False)
    quarantine: str = field(init=False)
    serviced: str = field(init=False)
    dashboard: str = field(init=False)
    feed_audit: str = field(init=False)
    quality_log: str = field(init=False)

    def __post_init__(self) -> None:
        r = self.root.rstrip("/")
        self.bronze = f"{r}/bronze/loans_raw"
        self.manifest = f"{r}/bronze/ingestion_manifest"
        self.silver = f"{r}/silver/loans_clean"
        self.gold = f"{r}/gold"
        self.quarantine = f"{r}/silver/quarantine"
        self.serviced = f"{r}/silver/loans_serviced"
        self.dashboard = f"{r}/dashboard"
        self.feed_audit = f"{r}/silver/feed_audit"
        self.quality_log = f"{r}/quality_log"

    def nulls(self, layer: str) -> str:
        """The null counts of every column of a layer's loan table."""
        return f"{self.root.rstrip('/')}/{layer}/null_counts"

    @property
    def row_audit(self) -> str:
        return f"{self.root.rstrip('/')}/silver/row_audit"

    @property
    def mart_sums(self) -> str:
        """The sums of the stored Silver table that the marts are made of."""
        return f"{self.gold}/sums"


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` (Snappy compressed)."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_manifest(spark: SparkSession, path: str, source: str, rows: int, columns: Sequence[str],
                   sample_size: int | None, bronze_path: str) -> DataFrame:
    """Write the one-record lineage manifest as JSON beside Bronze, every field present."""
    record = [(dt.datetime.now(dt.timezone.utc), source, int(rows), list(columns),
               None if sample_size is None else int(sample_size), bronze_path)]
    manifest = spark.createDataFrame(record, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return manifest


@dataclass
class BronzeResult:
    bronze: DataFrame
    manifest: DataFrame
    null_profile: DataFrame
    rows: int


def bronze_ingest(spark: SparkSession, raw: DataFrame, source: str, paths: LakePaths,
                  sample_size: int | None = None) -> BronzeResult:
    """Ingest delivered loan lines into Bronze: the whitelisted columns typed, totals lines
    and re-sent copies removed (or, with ``sample_size`` N, the first N lines in file order),
    written over the previous Bronze, with a lineage manifest and a null profile."""
    bronze_ops.warn_absent(raw.columns)
    typed = bronze_ops.bronze_lines(raw, keep_position=False, sample_size=sample_size or None)
    return _store_bronze(spark, typed, source, paths, sample_size)


def csv_ingest(spark: SparkSession, csv_path: str, paths: LakePaths) -> BronzeResult:
    """Ingest the delivered CSV files under ``csv_path`` into Bronze. Columns are found by each file's own
    header, and its totals lines are dropped as it is read."""
    lines = csv_data_lines(spark, csv_path)
    bronze_ops.warn_absent(lines.columns)
    return _store_bronze(spark, bronze_ops.type_cells(lines), csv_path, paths, None)


def _store_bronze(spark: SparkSession, typed: DataFrame, source: str, paths: LakePaths,
                  sample_size: int | None) -> BronzeResult:
    """Write typed rows over the previous Bronze, then count its nulls and rows as stored."""
    with small_methods(spark):
        write_table(typed, paths.bronze)
    stored = read_parquet(spark, paths.bronze)
    nulls = store_null_counts(spark, stored, paths.nulls("bronze"))
    rows = stored.count()
    manifest = write_manifest(spark, paths.manifest, source, rows, stored.columns,
                              sample_size or None, paths.bronze)
    return BronzeResult(stored, manifest, quality.ranked_nulls(nulls), rows)


def store_null_counts(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    """Count the nulls of every column and store the counts, a row per column."""
    write_table(quality.null_counts(table).coalesce(1), path)
    return read_parquet(spark, path)


@dataclass
class SilverResult:
    silver: DataFrame
    row_audit: DataFrame
    null_profile: DataFrame
    fills: dict


def silver_clean(spark: SparkSession, paths: LakePaths, exclude: Sequence[str] = ()) -> SilverResult:
    """Build Silver from the stored Bronze: features, unusable rows dropped, small numeric
    gaps filled with exact medians; written over the previous Silver, with a row audit
    and a null profile. ``exclude`` names columns never imputed (e.g. ``is_default``)."""
    bronze = read_parquet(spark, paths.bronze)
    features = silver_ops.loan_features(bronze)
    # Parsed once into the checkpoint folder; the statistics and the write read it.
    usable = cut_wide_lineage(silver_ops.drop_unusable(features))
    filled, fills = silver_ops.impute_medians(usable, exclude)
    with small_methods(spark):
        write_table(filled.select(*[c for c in SILVER_COLUMNS if c in filled.columns]), paths.silver)
    stored = read_parquet(spark, paths.silver)
    # The audit parses the required columns alone, not whole loans.
    required = bronze.select(*[c for c in REQUIRED_SILVER_COLUMNS if c in bronze.columns])
    write_table(quality.row_audit(silver_ops.loan_features(required)), paths.row_audit)
    nulls = store_null_counts(spark, stored, paths.nulls("silver"))
    return SilverResult(stored, read_parquet(spark, paths.row_audit), quality.ranked_nulls(nulls), fills)


def mart_report(spark: SparkSession, marts: dict[str, DataFrame]) -> DataFrame:
    """One row per mart: rows, and the sums of its loan-count, default and funding columns."""
    parts = []
    for name, df in marts.items():
        loans, defaults, funded = mart_ops.MART_TOTALS[name]
        parts.append(df.agg(
            F.lit(name).alias("mart"),
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(loans), F.lit(0)).cast("long").alias("loans"),
            F.coalesce(F.sum(defaults), F.lit(0)).cast("long").alias("defaults"),
            F.coalesce(F.sum(funded), F.lit(0.0)).cast("double").alias("funded"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_marts(silver: DataFrame) -> dict[str, DataFrame]:
    """The four marts over one Silver table, as plans (nothing is computed yet)."""
    return {name: mart_ops.MART_BUILDERS[name](silver) for name in MART_NAMES}


def write_mart(df: DataFrame, name: str, path: str) -> None:
    """Write a mart as one file in its stored order; marts hold one row per group of a
    bounded domain (months, grades, states), so a single sorted file is small. Other reports
    have no stored order."""
    single = df.repartition(1)
    write_table(single.sortWithinPartitions(*mart_ops.mart_sort(name)) if name in mart_ops.MART_ORDER else single, path)


def publish_marts(spark: SparkSession, marts: dict[str, DataFrame], gold: str) -> dict[str, DataFrame]:
    """Write marts to a new folder under ``gold``, then switch readers over to all of them with one record.

    If any of them fails, the record isn't written and the previous marts stay in place. Returns them as
    stored. Earlier versions stay on disk, as a reader may still be using them.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    written = {name: f"{gold}/versions/{version}/{name}" for name in marts}
    for name, mart in marts.items():
        write_mart(mart, name, written[name])
    record = spark.createDataFrame([(name, version, path) for name, path in written.items()], "mart string, version string, path string")
    record.coalesce(1).write.mode("append").parquet(f"{gold}/published")
    return {name: read_parquet(spark, path) for name, path in written.items()}


def published_marts(spark: SparkSession, gold: str) -> dict[str, DataFrame]:
    """The marts that were published last, by name."""
    record = stored_table(spark, f"{gold}/published")
    if record is None:
        raise FileNotFoundError(f"no marts published under {gold}")
    latest = record.groupBy("mart").agg(F.max_by("path", "version").alias("path"))  # a row per mart
    return {row["mart"]: read_parquet(spark, row["path"]) for row in latest.collect()}


def gold_publish(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Sum up the stored Silver in one pass, build the four marts from the sums, write each in its sorted
    order and publish them together; reports per mart the rows, loans, defaults and funding written."""
    write_table(mart_sums.loan_sums(read_parquet(spark, paths.silver)).coalesce(1), paths.mart_sums)
    marts = mart_sums.marts_from_sums(read_parquet(spark, paths.mart_sums))
    return mart_report(spark, publish_marts(spark, marts, paths.gold))


def csv_to_marts(spark: SparkSession, csv_path: str, paths: LakePaths) -> DataFrame:
    """The whole run from delivered CSV files through Bronze and Silver to the published marts."""
    csv_ingest(spark, csv_path, paths)
    silver_clean(spark, paths)
    return gold_publish(spark, paths)


def merge_feed(spark: SparkSession, feed: DataFrame, paths: LakePaths) -> DataFrame:
    """Bring the servicer's messages into the stored Silver loans and store the merged table, with a record
    of how many loans changed and how many reported loans aren't listed. Returns the merged table."""
    silver = read_parquet(spark, paths.silver)
    current = cut_lineage(feed_ops.current_status(feed_ops.feed_dedup(feed)))
    with small_methods(spark):
        write_table(feed_ops.loan_status_upsert(silver, current), paths.serviced)
    merged = read_parquet(spark, paths.serviced)
    known = merged.where("updated").select(F.col("id").alias("loan_id")).distinct()
    unlisted = current.join(known, "loan_id", "left_anti").count()
    counts = merged.agg(F.count("*").alias("rows"), F.count_if("updated").alias("updated_rows"))
    write_table(counts.withColumn("unlisted_loans", F.lit(unlisted)), paths.feed_audit)
    return merged


def servicing_mart_refresh(spark: SparkSession, feed: DataFrame, paths: LakePaths) -> DataFrame:
    """Publish the marts as they stand after the servicer's messages, and report how each changed.

    The sums behind the published marts lose the old state of every reported loan and gain its new one;
    loans without messages aren't summed again.
    """
    sums = read_parquet(spark, paths.mart_sums)
    before = cut_lineage(mart_report(spark, mart_sums.marts_from_sums(sums)))
    merged = merge_feed(spark, feed, paths)
    columns = [c for c in mart_sums.SUMMED_COLUMNS if c in merged.columns]
    reported = merged.where("updated").select("id").distinct()
    old = read_parquet(spark, paths.silver).join(reported, "id", "left_semi").select(*columns, F.lit(-1).alias("_times"))
    new = merged.where("updated").select(*columns, F.lit(1).alias("_times"))
    change = cut_lineage(mart_sums.loan_sums(old.unionByName(new), weight="_times"))
    marts = mart_sums.marts_from_sums(sums.unionByName(change))
    after = mart_report(spark, publish_marts(spark, marts, paths.gold))
    was = before.select("mart", F.col("loans").alias("loans_before"), F.col("defaults").alias("defaults_before"))
    return after.join(F.broadcast(was), "mart")  # four rows


def dashboard_publish(spark: SparkSession, regions: DataFrame, paths: LakePaths) -> DataFrame:
    """Build the dashboard's four reports from the stored Silver table, publish them together, and report
    per table its rows, loans, defaults and funding (the trend's months only, as it repeats them by
    quarter and year)."""
    silver = read_parquet(spark, paths.silver)
    tables = publish_marts(spark, {
        "portfolio_kpis": reports.portfolio_kpis(silver),
        "period_trend": reports.period_trend(silver),
        "grade_mix": reports.grade_mix(silver),
        "region_rollup": reports.region_rollup(silver, regions),
    }, paths.dashboard)
    kpis = tables["portfolio_kpis"].withColumnsRenamed({f"total_{c}": c for c in ("loans", "defaults", "funded")})
    once = {**tables, "portfolio_kpis": kpis, "period_trend": tables["period_trend"].where("grain = 'month'")}
    parts = [
        table.agg(
            F.lit(name).alias("report"), F.lit(tables[name].count()).cast("long").alias("rows"),
            *(F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in (("loans", "long"), ("defaults", "long"), ("funded", "double"))))
        for name, table in once.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def log_quality(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Add the quality of the Bronze and Silver tables as stored to the log, and return these records: per
    layer and column the run's instant, rows entering and leaving the layer, and the column's nulls."""
    run_at = dt.datetime.now(dt.timezone.utc)
    bronze, silver = (read_parquet(spark, paths.nulls(layer)) for layer in ("bronze", "silver"))
    entered = bronze.agg(F.max("rows")).first()[0]
    records = [
        counts.select(
            F.lit(run_at).alias("run_at"), F.lit(layer).alias("layer"), "column", F.lit(entered).cast("long").alias("rows_in"),
            F.col("rows").alias("rows_out"), "null_count", quality.null_pct().alias("null_pct"),
        )
        for layer, counts in (("bronze", bronze), ("silver", silver))
    ]
    records[0].unionByName(records[1]).coalesce(1).write.mode("append").parquet(paths.quality_log)
    return read_parquet(spark, paths.quality_log).where(F.col("run_at") == F.lit(run_at))


def raw_to_marts(spark: SparkSession, raw: DataFrame, source: str, paths: LakePaths,
                 layers: Sequence[str] = ("bronze", "silver", "gold")) -> DataFrame:
    """Run Bronze, Silver and Gold in order, each reading what the previous one wrote;
    ``layers`` refreshes a subset alone. Returns the Gold report and logs each layer's time."""
    report = None
    for layer in layers:
        start = time.perf_counter()
        if layer == "bronze":
            bronze_ingest(spark, raw, source, paths)
        elif layer == "silver":
            silver_clean(spark, paths)
        elif layer == "gold":
            report = gold_publish(spark, paths).cache()
            report.count()
        else:
            raise ValueError(f"unknown layer: {layer}")
        log.info("layer %s done in %.1f s", layer, time.perf_counter() - start)
    if report is None:
        report = mart_report(spark, published_marts(spark, paths.gold))
    return report


def write_quarantine(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write the loan lines cleaning drops, with their reasons and raw cells, over the
    previous quarantine table; returns the stored table."""
    write_table(quarantine_frame(raw), path)
    return read_parquet(spark, path)


def quarantine_frame(raw: DataFrame) -> DataFrame:
    """Data lines whose features lack a loan amount, a status or an issue date."""
    lines = bronze_ops.data_lines(raw, bronze_ops.whitelisted(raw.columns))
    lines = lines.withColumn("raw_loan_amnt", F.col("loan_amnt").cast("string")).withColumn(
        "raw_issue_d", F.col("issue_d").cast("string")
    )
    typed = bronze_ops.type_cells(lines, keep=[*POSITION_COLUMNS, "raw_loan_amnt", "raw_issue_d"])
    return quality.quarantine_rows(silver_ops.loan_features(typed))


# ---------------------------------------------------------------------------------------
# Incremental Bronze: ingest only files not yet ingested, idempotently per file.


def ingested_files(spark: SparkSession, registry: str) -> DataFrame:
    """Files recorded by completed incremental runs (one row per file)."""
    record = stored_table(spark, registry)
    if record is None:
        return spark.createDataFrame([], "source_file string")
    return record.select("source_file").distinct()


def incremental_file_ingest(spark: SparkSession, raw: DataFrame, source: str, bronze_path: str,
                            registry: str, manifest_dir: str) -> DataFrame:
    """Ingest the delivered files that no completed run has ingested.

    Bronze is partitioned by ``source_file`` and each run overwrites only the partitions
    of the files it ingests, so a run stopped midway and rerun rewrites those files
    instead of doubling them. Files are recorded in the registry after their rows are
    committed, and one manifest record is written per run. Returns the Bronze table.
    """
    done = ingested_files(spark, registry)
    new_lines = raw.join(done, "source_file", "left_anti")
    typed = bronze_ops.bronze_lines(new_lines, keep_position=True).drop("line_no")
    files = new_lines.select("source_file").distinct()
    (typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(bronze_path))
    run_at = dt.datetime.now(dt.timezone.utc)
    files.withColumn("ingested_at", F.lit(run_at)).write.mode("append").parquet(registry)
    stored = read_parquet(spark, bronze_path)
    # Rows this run wrote, counted from the Parquet footers of its files' partitions.
    rows = stored.join(F.broadcast(files), "source_file", "left_semi").count() if files.take(1) else 0
    run_id = run_at.strftime("%Y%m%dT%H%M%S%fZ")
    write_manifest(spark, f"{manifest_dir.rstrip('/')}/run={run_id}", source, rows,
                   [c for c in BRONZE_COLUMNS if c in stored.columns] + ["source_file"], None, bronze_path)
    return stored


# ---------------------------------------------------------------------------------------
# Incremental marts: new files add to sums and value counts, from which everything follows.

#: Files that are named one by one, so that only their folders are read; more are found by a join.
NAMED_FILES = 10_000


def _of_files(table: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of some source files."""
    names = [row[0] for row in files.limit(NAMED_FILES + 1).collect()]
    if len(names) > NAMED_FILES:
        return table.join(files, "source_file", "left_semi")
    return table.where(F.col("source_file").isin(names))


def _write_files(rows: DataFrame, path: str) -> None:
    """Write the rows of some source files, each over what was stored for that file."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(path))


def incremental_mart_refresh(spark: SparkSession, raw: DataFrame, source: str, root: str,
                             exclude: Sequence[str] = ()) -> DataFrame:
    """Bring Bronze, the usable Silver rows and the four marts up to date with the delivered files. Loans
    of earlier files aren't read again.

    Each new file's loans are cleaned and stored; beside them are stored how often each number occurs in
    the file, and its sums for the marts. Both kinds add up over all files: the counts to null shares and
    exact medians, the sums, with gaps filled by these medians, to the marts. Returns the Gold report.

    Files are recorded after all of this is stored for them, and what is stored for a file replaces what was
    stored before. A rerun after a stop therefore repeats the files that it lacks, and publishes the marts.
    """
    r = root.rstrip("/")
    bronze_path, done = f"{r}/bronze", f"{r}/summed_files"
    incremental_file_ingest(spark, raw, source, bronze_path, f"{r}/ingested_files", f"{r}/manifests")
    ingested = ingested_files(spark, f"{r}/ingested_files")
    new_files = cut_lineage(ingested.join(ingested_files(spark, done), "source_file", "left_anti"))
    if new_files.take(1):
        features = silver_ops.loan_features(_of_files(read_parquet(spark, bronze_path), new_files))
        fresh = cut_wide_lineage(silver_ops.drop_unusable(features))
        _write_files(fresh, f"{r}/silver_usable")
        numbers = silver_ops.numeric_columns(fresh)
        _write_files(mart_sums.value_counts(fresh, numbers, ["source_file"]), f"{r}/value_counts")
        _write_files(mart_sums.loan_sums(fresh, ["source_file"]), f"{r}/mart_sums")
        new_files.write.mode("append").parquet(done)
    counts, sums = stored_table(spark, f"{r}/value_counts"), stored_table(spark, f"{r}/mart_sums")
    if counts is None or sums is None:
        raise ValueError(f"{source} holds no usable loans yet")
    values = silver_ops.imputation_from_counts(counts, exclude).collect()  # a row per numeric column at most
    fills = {row["column"]: row["median"] for row in values}
    return mart_report(spark, publish_marts(spark, mart_sums.marts_from_sums(sums, fills), f"{r}/gold"))
