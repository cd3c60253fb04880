"""Servicing-feed query plans: cleaning, current state, roll rates, audits and the merge
of the feed into Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import feed as feed_ops
from creditmart.plans.loans import bronze_frame
from creditmart.operators.silver import silver_rows
from creditmart.sources.tables import POSITION_COLUMNS, loan_status_feed


def feed_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per feed message with its canonical status."""
    return feed_ops.feed_dedup(loan_status_feed(spark, source_dir))


def current_status_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest known servicing state of every reported loan."""
    return feed_ops.current_status(feed_dedup(spark, source_dir))


def status_transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month status transitions with their shares."""
    return feed_ops.status_transition_matrix(feed_ops.monthly_status(feed_dedup(spark, source_dir)))


def cure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of late or grace-period loans back to Current the next month."""
    return feed_ops.cure_rate(feed_ops.monthly_status(feed_dedup(spark, source_dir)))


def delinquency_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans per servicing status and reporting month."""
    return feed_ops.delinquency_aging(feed_ops.monthly_status(feed_dedup(spark, source_dir)))


def late_report_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late servicing messages arrive, per reporting month."""
    return feed_ops.late_report_audit(feed_dedup(spark, source_dir))


def feed_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed loans that no delivered line lists."""
    return feed_ops.feed_orphans(feed_dedup(spark, source_dir), bronze_frame(spark, source_dir).select("id"))


def loan_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reported loan's periods of unchanged status."""
    return feed_ops.status_history(feed_dedup(spark, source_dir))


def roll_rate_forecast(spark: SparkSession, source_dir: str, horizon: int = 12) -> DataFrame:
    """The active book's status mix projected ``horizon`` months with pooled roll rates."""
    everything = feed_ops.feed_dedup(loan_status_feed(spark, source_dir)).withColumn("grade", F.lit(None).cast("string"))
    return _projected(spark, everything, horizon).drop("grade")


def roll_rate_forecast_by_grade(spark: SparkSession, source_dir: str, horizon: int = 12) -> DataFrame:
    """The same per loan grade, each with its own roll rates. A loan's grade is that of its last listing;
    reported loans that aren't listed, or without a grade, are a group of their own."""
    columns = ("id", "grade", *POSITION_COLUMNS)
    silver = silver_rows(bronze_frame(spark, source_dir, keep_position=True), columns=columns)
    last = F.max(F.struct(*POSITION_COLUMNS, "grade"))["grade"].alias("grade")
    grades = silver.where("id IS NOT NULL").groupBy(F.col("id").alias("loan_id")).agg(last)
    return _projected(spark, feed_dedup(spark, source_dir).join(grades, "loan_id", "left"), horizon)


def _projected(spark: SparkSession, messages: DataFrame, horizon: int) -> DataFrame:
    """Expected loans per grade, month ahead and status, from messages that carry their loan's grade.

    Spark aggregates the transitions and the start of each grade from the whole feed. They hold at most
    one entry per grade and pair of canonical statuses, so the matrix powers are taken on the driver.
    """
    grades = messages.groupBy("loan_id").agg(F.first("grade").alias("grade"))  # the same on all of a loan's messages
    pairs = feed_ops.month_pairs(feed_ops.monthly_status(messages)).join(grades, "loan_id")
    moves: dict[str | None, dict[tuple[str, str], int]] = {}
    for r in pairs.groupBy("grade", "from_status", "to_status").agg(F.count("*").alias("loans")).collect():
        moves.setdefault(r.grade, {})[r.from_status, r.to_status] = r.loans
    start: dict[str | None, dict[str, float]] = {}
    for r in feed_ops.current_status(messages).join(grades, "loan_id").groupBy("grade", "status").agg(F.count("*").alias("loans")).collect():
        start.setdefault(r.grade, {})[r.status] = float(r.loans)
    rows = []
    for grade, book in start.items():
        own = moves.get(grade, {})
        statuses = sorted({*book, *(status for pair in own for status in pair)})
        leaving = {a: sum(n for (source, _), n in own.items() if source == a) for a in statuses}
        for ahead in range(horizon + 1):
            rows += [(grade, ahead, status, book.get(status, 0.0)) for status in statuses]
            following = dict.fromkeys(statuses, 0.0)
            for a in statuses:
                if not leaving[a]:  # a status that no loan has left keeps its loans
                    following[a] += book.get(a, 0.0)
                for b in statuses if leaving[a] else ():
                    following[b] += book.get(a, 0.0) * own.get((a, b), 0) / leaving[a]
            book = following
    return spark.createDataFrame(rows, "grade string, horizon int, status string, expected_loans double")
