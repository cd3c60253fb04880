"""Wide loan tables are parsed once, by code that the JVM compiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditmart import session
from creditmart.functions import strip_text
from creditmart.functions.parsing import strip_text_sql
from creditmart.operators import quality, silver
from creditmart.plans import jobs
from creditmart.schema import WHITESPACE

LIMIT = "spark.sql.codegen.hugeMethodLimit"


def test_parse_failures_are_counted_from_stored_outcomes(spark, scratch_dir):
    rows = [("1.5", "Jan-2015"), ("x", "Jan-2015"), ("x", None), ("y", "NA"), (None, "2015")]
    spark.createDataFrame(rows, "loan_amnt string, issue_d string").write.parquet(f"{scratch_dir}/lines")
    lines = spark.read.parquet(f"{scratch_dir}/lines")
    counts = quality.column_parse_failures(lines)
    assert not set(counts.inputFiles()) & set(lines.inputFiles())
    got = {r["column"]: (r.missing, r.failed, r.failed_values, r.parsed) for r in counts.collect()}
    assert got == {"loan_amnt": (1, 3, 2, 1), "issue_d": (2, 1, 1, 2)}
    none = quality.column_parse_failures(lines.where("false")).collect()
    assert {tuple(r)[1:] for r in none} == {(0, 0, 0, 0)} and len(none) == 2


def test_silver_rows_are_stored_with_code_in_small_parts(spark, monkeypatch):
    before, seen = spark.conf.get(LIMIT), []
    monkeypatch.setattr(session, "cut_lineage", lambda df: seen.append(int(spark.conf.get(LIMIT))) or df)
    spark.conf.set(LIMIT, "65535")
    try:
        bronze = spark.createDataFrame([(1.0, "Current", "Jan-2015")], "loan_amnt float, loan_status string, issue_d string")
        assert silver.silver_rows(bronze).count() == 1
        assert seen == [8000] and spark.conf.get(LIMIT) == "65535"
    finally:
        spark.conf.set(LIMIT, before)


def test_layers_are_written_with_code_in_small_parts(spark, scratch_dir, monkeypatch):
    before, seen, write = spark.conf.get(LIMIT), {}, jobs.write_table
    monkeypatch.setattr(jobs, "write_table", lambda df, path: seen.update({path: spark.conf.get(LIMIT)}) or write(df, path))
    spark.conf.set(LIMIT, "65535")
    try:
        paths = jobs.LakePaths(scratch_dir)
        # Delivered lines made up for the test; the last two are totals.
        rows = [("a", i, str(i), "10", "Current", "jAN-2015") for i in range(2, 6)]
        raw = spark.createDataFrame(rows, "source_file string, line_no long, id string, loan_amnt string, loan_status string, issue_d string")
        jobs.bronze_ingest(spark, raw, "made up", paths)
        silver_rows = jobs.silver_clean(spark, paths).silver.collect()
        assert [(r.issue_year, r.issue_month) for r in silver_rows] == [(2015, 1)] * 2
        assert seen[paths.bronze] == seen[paths.silver] == "8000" and spark.conf.get(LIMIT) == "65535"
    finally:
        spark.conf.set(LIMIT, before)


def test_text_is_stripped_of_white_space_alone(spark):
    texts = [f"{a}b c{z}" for a in ("", "\x7f", "\x00", "é", "~", *WHITESPACE) for z in ("", "\x7f", "é", "!", *WHITESPACE)] + ["", " ", "a", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_text(F.col("t")), F.expr(strip_text_sql("t"))).collect()
    assert all(a == b == (t if t is None else t.strip(WHITESPACE)) for t, a, b in rows)
