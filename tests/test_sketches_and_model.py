"""Approximate aggregates meet their error bounds against exact answers; the sample and
the default model meet their stated properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from creditmart.operators import risk_model, sketches
from creditmart.plans import loans

from .conftest import data_dir


@pytest.fixture(scope="module")
def silver(spark):
    return loans.silver_clean(spark, data_dir("sf0.01")).cache()


def test_distinct_zips_within_five_percent(silver):
    approx = {r.addr_state: r.approx_zips for r in sketches.approx_distinct_zips_by_state(silver).collect()}
    exact = {r.addr_state: r.n for r in silver.where(F.col("addr_state").isNotNull())
             .groupBy("addr_state").agg(F.count_distinct("zip_code").alias("n")).collect()}
    for state, n in exact.items():
        assert abs(approx[state] - n) <= max(0.05 * n, 1)


def test_rate_quantiles_within_rank_error(silver):
    rows = sketches.approx_rate_quantiles_by_grade(silver).collect()
    for r in rows:
        rates = [x[0] for x in silver.where((F.col("grade") == r.grade) & F.col("int_rate").isNotNull())
                 .select(F.col("int_rate").cast("double")).collect()]
        n = len(rates)
        assert n == r.loans
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert sum(x <= v for x in rates) >= (q - 0.01) * n
            assert sum(x < v for x in rates) <= (q + 0.01) * n


def test_top_titles_within_bounds(silver):
    got = sketches.approx_top_titles(silver).collect()
    forms = silver.where(F.col("title").isNotNull() & (F.col("title") != "")).select(
        sketches.title_form(F.col("title")).alias("f"))
    total = forms.count()
    exact = {r.f: r.n for r in forms.groupBy("f").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in got:
        assert abs(r.est_count - exact[r.title_form]) <= 0.001 * total
        assert exact[r.title_form] >= 0.01 * total
    listed = {r.title_form for r in got}
    assert all(f in listed for f, n in exact.items() if n > 0.02 * total)
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_sample_fraction_and_repeatability(silver):
    lines = silver.withColumns({"source_file": F.lit("a"), "line_no": F.monotonically_increasing_id()}).cache()
    a = sketches.stratified_loan_sample(lines, 0.1, seed=3)
    b = sketches.stratified_loan_sample(lines.repartition(5), 0.1, seed=3)
    assert a.columns == silver.columns
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per = {r.grade: r.n for r in silver.groupBy("grade").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.grade: r.n for r in a.groupBy("grade").agg(F.count(F.lit(1)).alias("n")).collect()}
    for g, n in per.items():
        assert abs(kept.get(g, 0) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_equal_rows_are_drawn_apart(spark):
    lines = spark.range(100_000).selectExpr("'a' source_file", "id line_no", "'B' grade")
    assert abs(sketches.stratified_loan_sample(lines).count() - 1000) <= 4 * math.sqrt(990) + 1


def test_every_frequent_title_is_listed(spark):
    silver = spark.range(30_000).selectExpr("concat('title ', id % 30) title")
    assert sketches.approx_top_titles(silver).count() == 30


def test_default_model_beats_chance_on_later_vintages(silver):
    model = risk_model.fit_default_model(silver)
    assert model.holdout_auc is not None and model.holdout_auc >= 0.60
    scores = model.score(silver)
    assert scores.count() == silver.count()
    lo, hi = scores.agg(F.min("pd"), F.max("pd")).first()
    assert 0.0 <= lo <= hi <= 1.0
