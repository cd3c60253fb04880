"""The loan servicer's status feed: cleaning, current state, monthly roll rates and audits.

Messages are re-sent, arrive late and get corrected, so every "latest" question is an
ordering over (reported_at, received_at, event_id). It is answered with ``max`` over a
struct of those keys inside a grouped aggregate, which combines map-side and never
sorts or collects a loan's messages. Month-over-month pairs are an equi-join on
(loan, month), whose keys are unique on both sides, so no pairs are multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions import (
    default_flag,
    half_even,
    month_from_index,
    month_index,
    strip_text,
    utc_date,
)
from creditmart.operators.ranking import running_totals
from creditmart.schema import DELINQUENT_STATUSES, FEED_STATUSES
from creditmart.session import cut_lineage

FEED_COLUMNS = (
    "event_id", "loan_id", "reported_at", "received_at", "loan_status", "total_pymnt", "recoveries", "last_pymnt_d",
)

# Seconds after the event beyond which a message counts as late.
LATE_AFTER_SECONDS = 30 * 24 * 3600


def canonical_status(status: Column) -> Column:
    """The canonical spelling of a stripped status matched case-insensitively; else null."""
    mapping = F.create_map(*[x for s in FEED_STATUSES for x in (F.lit(s.lower()), F.lit(s))])
    return F.try_element_at(mapping, F.lower(strip_text(status)))


def normalise_feed(feed: DataFrame) -> DataFrame:
    """Feed columns plus ``status``, the canonical status (null when unknown or blank)."""
    return feed.select(*FEED_COLUMNS).withColumn("status", canonical_status(F.col("loan_status")))


def feed_dedup(feed: DataFrame) -> DataFrame:
    """One row per distinct event id (re-sent copies are identical), with ``status``."""
    cols = ["event_id", "loan_id", "reported_at", "received_at", "loan_status", "status", "total_pymnt",
            "recoveries", "last_pymnt_d"]
    return normalise_feed(feed.dropDuplicates(["event_id"])).select(*cols)


def valid_messages(dedup: DataFrame) -> DataFrame:
    """Messages with a recognised status."""
    return dedup.where(F.col("status").isNotNull())


def message_order() -> Column:
    """Ordering key of messages: event time, then arrival, then event id."""
    return F.struct(F.col("reported_at").alias("r"), F.col("received_at").alias("a"), F.col("event_id").alias("e"))


def latest(value: str) -> Column:
    """Aggregate: ``value`` of the latest message by :func:`message_order`."""
    return F.max(F.struct(message_order().alias("k"), F.col(value).alias("v")))["v"]


def latest_known(value: str) -> Column:
    """Aggregate: latest non-null ``value`` by :func:`message_order`; null if none."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct(message_order().alias("k"), F.col(value).alias("v"))))["v"]


def status_aggregates() -> list[Column]:
    """Per-loan aggregates of the current-status table; all merge associatively."""
    return [
        latest("status").alias("status"),
        latest("reported_at").alias("reported_at"),
        latest("event_id").alias("event_id"),
        latest_known("total_pymnt").alias("total_pymnt"),
        latest_known("recoveries").alias("recoveries"),
        latest_known("last_pymnt_d").alias("last_pymnt_d"),
        F.count(F.lit(1)).alias("reports"),
    ]


CURRENT_STATUS_COLUMNS = (
    "loan_id", "status", "reported_at", "event_id", "total_pymnt", "recoveries", "last_pymnt_d", "reports",
)


def current_status(dedup: DataFrame) -> DataFrame:
    """Latest known state of every loan with a valid message: its latest status, report time
    and event, the latest non-null payment fields, and the number of valid messages."""
    return valid_messages(dedup).groupBy("loan_id").agg(*status_aggregates()).select(*CURRENT_STATUS_COLUMNS)


def status_history(dedup: DataFrame) -> DataFrame:
    """Every reported loan's periods of unchanged status: ``status``, ``valid_from``, ``valid_to`` (null while
    it lasts) and the ``reports`` in it.

    Messages are numbered within their loan by a distributed running count, so the one before is found by
    an equal number, and a loan with very many messages is spread over tasks like any other.
    """
    counting = valid_messages(dedup).groupBy("loan_id", "reported_at").agg(latest("status").alias("status"))
    placed = running_totals(counting, ["loan_id"], ["reported_at"], out="_place")
    before = placed.select("loan_id", (F.col("_place") + 1).alias("_place"), F.col("status").alias("_before"))
    marked = placed.join(before, ["loan_id", "_place"], "left")
    marked = marked.withColumn("_new", (~F.col("status").eqNullSafe(F.col("_before"))).cast("int"))
    periods = running_totals(marked, ["loan_id"], ["reported_at"], weight="_new", out="_period")
    periods = periods.groupBy("loan_id", "_period").agg(
        F.first("status").alias("status"), F.min("reported_at").alias("valid_from"), F.count("*").alias("reports"))
    periods = cut_lineage(periods)
    following = periods.select("loan_id", (F.col("_period") - 1).alias("_period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["loan_id", "_period"], "left").select("loan_id", "status", "valid_from", "valid_to", "reports")


def monthly_status(dedup: DataFrame) -> DataFrame:
    """Per loan and calendar month (UTC) of reporting, the status of its latest valid message."""
    month = F.trunc(utc_date(F.col("reported_at")), "month")
    return valid_messages(dedup).withColumn("month", month).groupBy("loan_id", "month").agg(
        latest("status").alias("status")
    )


def month_pairs(monthly: DataFrame) -> DataFrame:
    """Loans with a status in a month and in the next calendar month: (loan_id, month,
    from_status, to_status). An equi-join on unique (loan, month) keys."""
    current = monthly.select("loan_id", "month", F.col("status").alias("from_status"))
    following = monthly.select(
        "loan_id", F.add_months("month", -1).alias("month"), F.col("status").alias("to_status")
    )
    return current.join(following, ["loan_id", "month"])


def status_transition_matrix(monthly: DataFrame) -> DataFrame:
    """Loans moving from each status to each status between consecutive months, with the
    share of all loans leaving that status that month (percent, unrounded)."""
    counts = month_pairs(monthly).groupBy("month", "from_status", "to_status").agg(F.count(F.lit(1)).alias("loans"))
    leaving = Window.partitionBy("month", "from_status")
    return counts.select(
        "month", "from_status", "to_status", "loans",
        (F.col("loans") / F.sum("loans").over(leaving) * 100).cast("double").alias("share"),
    )


def cure_rate(monthly: DataFrame) -> DataFrame:
    """Per month, loans in grace or late with a status next month, how many are Current
    next month, and that share in percent (two decimals, halves to even)."""
    behind = month_pairs(monthly).where(F.col("from_status").isin(*DELINQUENT_STATUSES))
    agg = behind.groupBy("month").agg(
        F.count(F.lit(1)).alias("behind"), F.count_if(F.col("to_status") == "Current").alias("cured")
    )
    return agg.select("month", "behind", "cured", half_even(F.col("cured") / F.col("behind") * 100).alias("cure_rate"))


def delinquency_aging(monthly: DataFrame) -> DataFrame:
    """Loans per monthly status and reporting month, with their share of that month."""
    counts = monthly.groupBy("month", "status").agg(F.count(F.lit(1)).alias("loans"))
    per_month = Window.partitionBy("month")
    return counts.select(
        "month", "status", "loans", half_even(F.col("loans") / F.sum("loans").over(per_month) * 100).alias("share")
    )


def late_report_audit(dedup: DataFrame) -> DataFrame:
    """Per calendar month (UTC) of reporting: messages, those received more than 30 days
    after the event, the longest delay in hours, and messages received before the event."""
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("reported_at"))
    month = F.trunc(utc_date(F.col("reported_at")), "month")
    return dedup.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(delay > F.lit(LATE_AFTER_SECONDS * 1_000_000)).alias("late"),
        (F.max(delay) / F.lit(3_600_000_000.0)).cast("double").alias("max_delay_hours"),
        F.count_if(delay < 0).alias("early"),
    )


def feed_orphans(dedup: DataFrame, loan_ids: DataFrame) -> DataFrame:
    """Feed loans that no delivered line lists: messages and first and last report time.

    Messages are aggregated per loan first, so the anti-join sees one row per feed loan.
    """
    per_loan = dedup.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("reported_at").alias("first_reported"),
        F.max("reported_at").alias("last_reported"),
    )
    known = loan_ids.select(F.col("id").alias("loan_id")).where(F.col("loan_id").isNotNull()).distinct()
    return per_loan.join(known, "loan_id", "left_anti")


def loan_status_upsert(silver: DataFrame, current: DataFrame) -> DataFrame:
    """Silver rows with the servicer's current state applied to every row of a reported loan.

    A matched row takes the current status, its payments and last payment month when
    known, and a default flag recomputed from the new status; unmatched rows are
    unchanged. ``updated`` says whether the row was matched. Applying the same state
    twice gives the same table.
    """
    snap = current.select(
        F.col("loan_id").alias("_loan_id"),
        F.col("status").alias("_status"),
        F.col("total_pymnt").alias("_total_pymnt"),
        F.col("recoveries").alias("_recoveries"),
        F.col("last_pymnt_d").alias("_last_pymnt_d"),
    )
    staged = silver.join(snap, silver["id"] == snap["_loan_id"], "left").withColumn(
        "_idx", month_index(strip_text(F.col("_last_pymnt_d")))
    )
    matched = F.col("_loan_id").isNotNull()
    changes = {
        "loan_status": F.when(matched, F.col("_status")).otherwise(F.col("loan_status")),
        "total_pymnt": F.coalesce(F.col("_total_pymnt").cast("float"), F.col("total_pymnt")),
        "recoveries": F.coalesce(F.col("_recoveries").cast("float"), F.col("recoveries")),
        "last_pymnt_d": F.coalesce(month_from_index(F.col("_idx")), F.col("last_pymnt_d")),
        "is_default": F.when(matched, default_flag(F.col("_status"))).otherwise(F.col("is_default")),
    }
    out = [changes.get(c, F.col(c)).alias(c) for c in silver.columns]
    return staged.select(*out, matched.alias("updated"))
