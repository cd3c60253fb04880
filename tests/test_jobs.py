"""Layer jobs: reruns replace their outputs, layers refresh alone, incremental ingest
ends equal to a full ingest."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from creditmart.operators import bronze as bronze_ops
from creditmart.operators import quality
from creditmart.plans import jobs
from creditmart.sources.tables import loan_status_feed, raw_loans, read_parquet, state_regions

from .conftest import data_dir


def test_raw_to_marts_is_idempotent_and_layers_refresh_alone(spark, scratch_dir):
    src = data_dir("sf0.001")
    raw = raw_loans(spark, src)
    paths = jobs.LakePaths(scratch_dir)
    first = sorted(tuple(r) for r in jobs.raw_to_marts(spark, raw, src, paths).collect())
    again = sorted(tuple(r) for r in jobs.raw_to_marts(spark, raw, src, paths).collect())
    gold_only = sorted(tuple(r) for r in jobs.raw_to_marts(spark, raw, src, paths, layers=("gold",)).collect())
    assert first == again == gold_only
    loans = {r[2] for r in first}
    defaults = {r[3] for r in first}
    assert len(loans) == 1 and len(defaults) == 1
    manifest = spark.read.json(paths.manifest).first()
    assert manifest["rows"] == read_parquet(spark, paths.bronze).count()
    assert manifest["sample_size"] is None and manifest["columns"][0] == "id"
    geo = jobs.published_marts(spark, paths.gold)["geo_distribution"].collect()
    counts = [r.loan_count for r in geo]
    assert counts == sorted(counts, reverse=True)


def test_incremental_ingest_matches_full_ingest(spark, scratch_dir):
    raw = raw_loans(spark, data_dir("sf0.001"))
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    bronze, registry, manifests = f"{scratch_dir}/bronze", f"{scratch_dir}/files", f"{scratch_dir}/manifests"
    first = raw.where(F.col("source_file").isin(files[: len(files) // 2]))
    jobs.incremental_file_ingest(spark, first, "raw", bronze, registry, manifests)
    # The same files again (a restart) and then the full delivery.
    jobs.incremental_file_ingest(spark, first, "raw", bronze, registry, manifests)
    jobs.incremental_file_ingest(spark, raw, "raw", bronze, registry, manifests)
    got = read_parquet(spark, bronze)
    want = bronze_ops.bronze_lines(raw, keep_position=True).drop("line_no")
    cols = sorted(want.columns)
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert spark.read.json(manifests).count() == 3


def test_incremental_mart_refresh_equals_full_rebuild(spark, scratch_dir):
    from creditmart.plans.loans import silver_frame

    src = data_dir("sf0.001")
    raw = raw_loans(spark, src)
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    root = f"{scratch_dir}/inc"
    for upto in (len(files) // 3, 2 * len(files) // 3, len(files), len(files)):
        jobs.incremental_mart_refresh(spark, raw.where(F.col("source_file").isin(files[:upto])), "raw", root)
    full = jobs.build_marts(silver_frame(spark, src))
    for name, want in full.items():
        got = jobs.published_marts(spark, f"{root}/gold")[name]
        cols = want.columns
        rows_got = sorted(map(tuple, got.select(*cols).collect()), key=str)
        rows_want = sorted(map(tuple, want.collect()), key=str)
        assert len(rows_got) == len(rows_want), name
        for a, b in zip(rows_got, rows_want):
            for x, y in zip(a, b):
                assert (x == y) or (isinstance(x, float) and abs(x - y) <= 1e-6 * max(1.0, abs(y))), (name, a, b)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


@pytest.fixture(scope="module")
def lake(spark):
    """All layers of the smallest tables."""
    paths = jobs.LakePaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    src = data_dir("sf0.001")
    jobs.raw_to_marts(spark, raw_loans(spark, src), src, paths)
    return paths


def test_a_failing_mart_leaves_all_old_ones_in_place(spark, lake):
    before = {name: rows(mart) for name, mart in jobs.published_marts(spark, lake.gold).items()}
    marts = jobs.build_marts(read_parquet(spark, lake.silver).where("grade = 'A'"))
    last = list(marts)[-1]
    marts[last] = marts[last].withColumn("loan_count", F.raise_error(F.lit("made to fail")).cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        jobs.publish_marts(spark, marts, lake.gold)
    assert {name: rows(mart) for name, mart in jobs.published_marts(spark, lake.gold).items()} == before


def test_marts_after_servicing_equal_those_of_the_merged_loans(spark, lake):
    feed = loan_status_feed(spark, data_dir("sf0.001"))
    was = {r.mart: (r.loans, r.defaults) for r in jobs.mart_report(spark, jobs.published_marts(spark, lake.gold)).collect()}
    report = jobs.servicing_mart_refresh(spark, feed, lake).collect()
    assert {r.mart: (r.loans_before, r.defaults_before) for r in report} == was
    marts = jobs.published_marts(spark, lake.gold)
    for name, want in jobs.build_marts(read_parquet(spark, lake.serviced)).items():
        for got, row in zip(marts[name].collect(), want.collect(), strict=True):
            assert list(got) == [pytest.approx(x) if isinstance(x, float) else x for x in row]
    again = jobs.servicing_mart_refresh(spark, feed, lake).collect()
    assert sorted(again) == sorted(report) and any(r.loans != r.loans_before for r in report)
    nothing = jobs.servicing_mart_refresh(spark, feed.limit(0), lake).collect()
    assert all((r.loans, r.defaults) == (r.loans_before, r.defaults_before) for r in nothing)
    audit = read_parquet(spark, lake.feed_audit).first()
    assert audit.updated_rows == 0 and audit.unlisted_loans == 0 and audit.rows == read_parquet(spark, lake.silver).count()


def test_quality_log_keeps_earlier_runs(spark, lake):
    first = rows(jobs.log_quality(spark, lake))
    second = jobs.log_quality(spark, lake)
    log = read_parquet(spark, lake.quality_log)
    assert log.count() == 2 * len(first) and log.select("run_at").distinct().count() == 2
    assert [r[1:] for r in rows(second)] == [r[1:] for r in first] and set(first) <= set(rows(log))
    audit = read_parquet(spark, lake.row_audit).first()
    silver = second.where("layer = 'silver'").first()
    assert silver.rows_in - silver.rows_out == audit.rows_dropped
    profile = quality.null_profile(read_parquet(spark, lake.silver))
    assert rows(profile, "column", "null_count", "null_pct") == rows(second.where("layer = 'silver' AND null_count > 0"), "column", "null_count", "null_pct")


def test_dashboard_tables_agree(spark, lake):
    regions = state_regions(spark, data_dir("sf0.001"))
    got = {r.report: r for r in jobs.dashboard_publish(spark, regions, lake).collect()}
    kpis, trend = got["portfolio_kpis"], got["period_trend"]
    assert kpis.rows == 1 and (kpis.loans, kpis.defaults, kpis.funded) == (trend.loans, trend.defaults, trend.funded)
    tables = jobs.published_marts(spark, lake.dashboard)
    assert {name: table.count() for name, table in tables.items()} == {name: r.rows for name, r in got.items()}


def test_folders_without_a_finished_table_count_as_absent(spark, scratch_dir):
    raw = raw_loans(spark, data_dir("sf0.001"))
    root = f"{scratch_dir}/lake"
    for name in ("bronze", "ingested_files", "summed_files", "mart_sums", "value_counts", "silver_usable", "gold/published"):
        os.makedirs(f"{root}/{name}/_temporary/0")  # what a job leaves that is stopped while it writes
    report = jobs.incremental_mart_refresh(spark, raw, "raw", root)
    assert report.count() == 4 and report.first().loans > 0


def test_csv_files_to_marts(spark, scratch_dir):
    # Deliveries made up for the test: columns in two orders, totals lines, a quoted line break.
    columns = ["id", "loan_amnt", "funded_amnt", "int_rate", "dti", "fico_range_low", "fico_range_high", "recoveries", "issue_d",
               "loan_status", "grade", "sub_grade", "addr_state", "purpose", "title", "earliest_cr_line"]
    loans = [[str(i), "1000", "1000", "10%", "5", "700", "704", "0", "Jan-2015", "Fully Paid" if i % 2 else "Charged Off", "A", "A1", "CA",
              "car", 'two\nlines, "quoted"', "Jan-2000"] for i in range(6)]
    os.makedirs(f"{scratch_dir}/csv")
    for name, order, own in (("a", 1, loans[:2]), ("b", -1, loans[2:]), ("c", 1, [])):
        with open(f"{scratch_dir}/csv/{name}.csv", "w", newline="") as out:
            totals = [["Total amount funded"] + [""] * 15] * 2
            csv.writer(out).writerows(row[::order] for row in [columns, *own, *totals])
    paths = jobs.LakePaths(f"{scratch_dir}/lake")
    with pytest.warns(UserWarning, match="installment"):
        report = jobs.csv_to_marts(spark, f"{scratch_dir}/csv", paths).collect()
    assert {(r.rows, r.loans, r.defaults, r.funded) for r in report} == {(1, 6, 3, 6000.0)}
    assert read_parquet(spark, paths.bronze).count() == 6
    with pytest.raises(FileNotFoundError, match="nowhere"):
        jobs.csv_to_marts(spark, f"{scratch_dir}/nowhere", paths)
