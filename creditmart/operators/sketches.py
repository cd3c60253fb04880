"""Approximate aggregates and sampling over the whole loan book.

Distinct counts and quantiles use Spark's mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna summary behind ``percentile_approx``), which combine map-side. Frequent
titles use a Misra-Gries summary per partition: each partition keeps at most ``k``
counters, the summaries are summed, and every estimate undercounts by at most
``rows / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.sources.tables import POSITION_COLUMNS

from creditmart.functions import strip_text
from creditmart.functions.parsing import WHITESPACE_RUN


def approx_distinct_zips_by_state(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state: exact loan rows and an estimate of distinct zip prefixes (relative
    standard deviation ``rsd``)."""
    return silver.where(F.col("addr_state").isNotNull()).groupBy("addr_state").agg(
        F.count(F.lit(1)).alias("loans"),
        F.approx_count_distinct("zip_code", rsd).alias("approx_zips"),
    )


def approx_rate_quantiles_by_grade(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per grade: exact rows and approximate quartiles and 90th percentile of the rate,
    each an observed value whose rank error is at most ``1 / accuracy`` of the rows."""
    q = F.percentile_approx(F.col("int_rate").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = silver.where(F.col("grade").isNotNull() & F.col("int_rate").isNotNull()).groupBy("grade").agg(
        F.count(F.lit(1)).alias("loans"), q.alias("_q")
    )
    return agg.select("grade", "loans", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))])


def title_form(title) -> F.Column:
    """A title's form: stripped, inner whitespace runs collapsed to one space, lower case."""
    return F.lower(F.regexp_replace(strip_text(title), WHITESPACE_RUN, " "))


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        rows = 0
        for batch in batches:
            forms = batch["form"]
            rows += len(forms)
            for form, n in forms.value_counts().items():
                counters[form] = counters.get(form, 0) + int(n)
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from every counter and drop the rest.
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {f: n - cut for f, n in counters.items() if n > cut}
        out = pd.DataFrame({"form": list(counters), "n": list(counters.values())}, dtype=object)
        out = pd.concat([out, pd.DataFrame({"form": [None], "n": [rows]})], ignore_index=True)
        yield out.astype({"n": "int64"})

    return summarise


def approx_top_titles(silver: DataFrame, k: int = 2000, min_share: float = 0.015) -> DataFrame:
    """The most frequent title forms with estimated counts, from one bounded-memory pass.

    Each partition keeps a Misra-Gries summary of at most ``k`` counters; summing them
    gives estimates that undercount by at most ``rows / (k + 1)``. Only forms whose
    estimate reaches ``min_share`` of the rows are reported.
    """
    forms = silver.where(F.col("title").isNotNull() & (F.col("title") != "")).select(
        title_form(F.col("title")).alias("form")
    )
    summaries = forms.mapInPandas(_misra_gries(k), "form string, n long")
    merged = summaries.groupBy("form").agg(F.sum("n").alias("n"))
    total = merged.where(F.col("form").isNull()).select(F.lit(0).alias("_k"), F.col("n").alias("_rows"))
    candidates = merged.where(F.col("form").isNotNull()).withColumn("_k", F.lit(0))
    # ``total`` is exactly one row, so broadcasting it is bounded.
    scored = candidates.join(F.broadcast(total), "_k")
    kept = scored.where(F.col("n") >= F.col("_rows") * F.lit(min_share))
    order = Window.orderBy(F.desc("n"), F.asc("form"))
    return kept.select(
        F.row_number().over(order).cast("int").alias("rank"), F.col("form").alias("title_form"),
        F.col("n").alias("est_count"),
    )


def stratified_loan_sample(lines: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each row kept independently with probability ``fraction``, and so within each grade. A row's draw is a
    seeded hash of its file position, which ``lines`` carries: equal loans are drawn apart, and the same
    seed and input keep the same rows."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *POSITION_COLUMNS), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return lines.where(draw < fraction).drop(*POSITION_COLUMNS)
