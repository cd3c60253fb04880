"""Distributed running totals, ranks and exact order statistics.

A running total over a sorted table is usually written as a window without a
partition, which sends every row through one task. Here the table is range
partitioned on the sort keys instead: each slice sums its own rows, the slice totals
(one row per slice and group) become offsets, and each row adds its slice's offset to
its running total within the slice. No step holds more than one slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.operators.joins import join_checked
from creditmart.session import cut_lineage


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: str | None = None,
    out: str = "running_total",
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 per row if None) over the rows of the same
    group up to and including this one, in ``order_cols`` order.

    The order keys must be unique within a group for the total to be well defined. The
    sliced rows are stored once: range boundaries are sampled, so slicing anew for the
    offsets could cut elsewhere.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols, order_cols = list(group_cols), list(order_cols)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    sliced = cut_lineage(
        df.repartitionByRange(n, *group_cols, *order_cols)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_w", w)
    )
    within = (
        Window.partitionBy("_slice", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = sliced.withColumn("_local", F.sum("_w").over(within))
    totals = sliced.groupBy("_slice", *group_cols).agg(F.sum("_w").alias("_slice_total"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice", *group_cols, F.coalesce(F.sum("_slice_total").over(before), F.lit(0)).alias("_offset")
    )
    joined = join_checked(local, offsets, ["_slice", *group_cols])
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_slice", "_w", "_local", "_offset")


def exact_quantiles(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles of ``value_col`` per group, with linear interpolation between the
    closest ranks (position ``(n - 1) * q`` over the sorted non-null values).

    Values are first reduced to distinct (group, value, count) rows with a map-side
    combine, then ranked with :func:`running_totals`, so neither a hot group nor a
    column with many distinct values is handled by a single task. With ``weight``, each row
    stands for that many equal values. Returns one row per group: the group columns, ``n``, and ``q0, q1, ...`` in the order given.
    """
    grouped = list(group_cols)
    if not grouped:
        values = values.withColumn("_all", F.lit(0))
    group_cols = grouped or ["_all"]
    # Stored, as the ranks, the sizes and the check of their number all read it.
    counted = cut_lineage(
        values.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_cnt"))
    )
    ranked = running_totals(counted, group_cols, [value_col], weight="_cnt", out="_end")
    sizes = counted.groupBy(*group_cols).agg(F.sum("_cnt").alias("n"))
    # Two target ranks per quantile: floor and ceil of (n - 1) * q, 0-based.
    targets = sizes.select(
        *group_cols,
        "n",
        *[F.floor((F.col("n") - 1) * F.lit(q)).alias(f"_lo{i}") for i, q in enumerate(quantiles)],
        *[F.ceil((F.col("n") - 1) * F.lit(q)).alias(f"_hi{i}") for i, q in enumerate(quantiles)],
        *[((F.col("n") - 1) * F.lit(q)).alias(f"_pos{i}") for i, q in enumerate(quantiles)],
    )
    hit = join_checked(ranked, targets, group_cols)
    start = F.col("_end") - F.col("_cnt")

    def covers(rank: Column) -> Column:
        return (start <= rank) & (rank < F.col("_end"))

    aggs = []
    for i in range(len(quantiles)):
        lo = F.max(F.when(covers(F.col(f"_lo{i}")), F.col(value_col).cast("double")))
        hi = F.max(F.when(covers(F.col(f"_hi{i}")), F.col(value_col).cast("double")))
        frac = F.first(F.col(f"_pos{i}") - F.col(f"_lo{i}"))
        aggs.append(lo.alias(f"_vlo{i}"))
        aggs.append(hi.alias(f"_vhi{i}"))
        aggs.append(frac.alias(f"_f{i}"))
    keep = F.lit(False)
    for i in range(len(quantiles)):
        keep = keep | covers(F.col(f"_lo{i}")) | covers(F.col(f"_hi{i}"))
    picked = hit.where(keep).groupBy(*group_cols).agg(F.first("n").alias("n"), *aggs)
    return picked.select(
        *grouped,
        "n",
        *[
            (F.col(f"_vlo{i}") + (F.col(f"_vhi{i}") - F.col(f"_vlo{i}")) * F.col(f"_f{i}")).alias(f"q{i}")
            for i in range(len(quantiles))
        ],
    )
