"""Money that loans return: the active book's schedule, and what investors earned on settled loans.

Loans that are repaid alike are added up first, so only small tables are spread over months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.functions import half_even
from creditmart.operators.marts import settled_loans
from creditmart.operators.reports import months_between_months

#: Halvings of the range in which a monthly rate is searched; more than a double can tell apart.
HALVINGS = 100


def cash_flow_projection(silver: DataFrame, as_of: dt.date = dt.date(2018, 12, 1)) -> DataFrame:
    """Payments due on the active book in each month after ``as_of``: ``month, loans, principal,
    interest, balance``.

    Each loan is repaid in equal monthly payments, the first a month after issue, and counts as
    paid on schedule up to ``as_of``. Balances are in proportion to the amount, so loans of the same
    issue month, term and rate are one. Loans without an issue month, amount, rate or term don't count.
    """
    today = F.lit(as_of)
    active = silver.where(F.col("is_default").isNull() & (F.col("issue_d") <= today) & (F.col("funded_amnt") > 0))
    alike = (
        active.where("int_rate >= 0 AND term_months >= 1")
        .groupBy("issue_d", F.col("term_months").cast("int").alias("term"), (F.col("int_rate").cast("double") / 1200).alias("rate"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("funded_amnt").cast("double")).alias("funded"))
    )
    paid = months_between_months(F.trunc(today, "month"), F.col("issue_d")).cast("int")
    due = alike.withColumn("paid", paid).where("paid < term").withColumn("k", F.explode(F.expr("sequence(paid + 1, term)")))

    def owed(payments: str):
        """The balance after so many payments; expm1 and log1p keep low rates exact."""
        share = f"(expm1(term * log1p(rate)) - expm1(({payments}) * log1p(rate))) / expm1(term * log1p(rate))"
        return F.expr(f"funded * if(rate = 0, 1 - ({payments}) / term, {share})")

    before, after = owed("k - 1"), owed("k")
    return due.groupBy(F.expr("add_months(trunc(issue_d, 'month'), k)").alias("month")).agg(
        F.sum("n").alias("loans"),
        half_even(F.sum(before - after)).alias("principal"),
        half_even(F.sum(before * F.col("rate"))).alias("interest"),
        half_even(F.sum(after)).alias("balance"),
    )


def investor_return(silver: DataFrame) -> DataFrame:
    """Yearly return on settled loans per issue year and grade: ``issue_year, grade, loans, funded,
    received, annual_return`` in percent.

    What a loan paid and recovered comes back in equal parts from the month after issue to its last
    payment. The return is the rate at which this money is worth what was lent. As all of it comes
    after a month or later, the monthly discount factor lies between 1 and funded / received,
    where it is found by halving. Nothing received is a return of -100.
    """
    months = F.greatest(F.coalesce(months_between_months(F.col("last_pymnt_d"), F.col("issue_d")), F.lit(1)), F.lit(1))
    returned = F.expr("coalesce(cast(total_pymnt as double), 0) + coalesce(cast(recoveries as double), 0)")
    usable = settled_loans(silver).where("issue_d IS NOT NULL AND grade IS NOT NULL AND funded_amnt > 0")
    usable = usable.where("coalesce(total_pymnt, 0) >= 0 AND coalesce(recoveries, 0) >= 0")
    by_length = usable.groupBy("issue_year", "grade", months.cast("int").alias("months")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum(F.col("funded_amnt").cast("double")).alias("funded"), F.sum(returned).alias("received")
    )
    # Payments of each length, latest month first; those of length m add to months m, m - 1, ..., 1.
    groups = by_length.groupBy("issue_year", "grade").agg(
        F.sum("loans").alias("loans"), F.sum("funded").alias("funded"), F.sum("received").alias("received"),
        F.map_from_entries(F.collect_list(F.struct("months", F.col("received") / F.col("months")))).alias("part"),
    )
    monthly = """transform(sequence(array_max(map_keys(part)), 1, -1), k -> aggregate(
        map_entries(part), 0D, (total, e) -> total + if(e.key >= k, e.value, 0D)))"""
    middle = "((b.low + b.high) / 2)"
    worth = f"aggregate(monthly, 0D, (total, cash) -> (total + cash) * {middle})"
    factor = f"""aggregate(sequence(1, {HALVINGS}),
        named_struct('low', least(1D, funded / received), 'high', greatest(1D, funded / received)),
        (b, i) -> if({worth} > funded, named_struct('low', b.low, 'high', {middle}), named_struct('low', {middle}, 'high', b.high)),
        b -> {middle})"""
    return groups.withColumn("monthly", F.expr(monthly)).select(
        "issue_year", "grade", "loans", "funded", "received",
        F.expr(f"if(received = 0, -100D, (pow({factor}, -12) - 1) * 100)").alias("annual_return"),
    )
