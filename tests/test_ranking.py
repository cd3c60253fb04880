"""Running totals over sorted tables that are cut into slices."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditmart.operators.ranking import exact_quantiles, running_totals


def test_totals_are_exact_with_columns_carried_along(spark):
    n = 400_000  # more rows than the partitioner samples
    rows = spark.range(n).select((F.col("id") * 7919 % n).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("other"))
    totals = running_totals(rows, [], ["key"], slices=8)
    assert totals.count() == n and totals.where("running_total != key + 1").count() == 0


def test_quantiles_by_group(spark):
    rows = spark.range(1001).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("v"))
    got = {r.g: (r.n, r.q0) for r in exact_quantiles(rows, ["g"], "v", [0.5]).collect()}
    assert got == {0: (501, 500.0), 1: (500, 500.0)}
