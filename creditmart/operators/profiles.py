"""Which loans default: every combination of attributes, single attributes, and how well a score that
only knew earlier years would have told.

All three start from counts of settled loans. They are small tables next to the loans, and everything
after them is grouping and joining of counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions import half_even, rate_pct
from creditmart.operators.joins import join_checked
from creditmart.operators.marts import settled_loans
from creditmart.operators.ranking import running_totals
from creditmart.session import cut_lineage

PROFILE_ATTRIBUTES = ("grade", "risk_band", "term_months", "purpose", "home_ownership", "verification_status")

#: Numbers known when a loan is granted, or soon after, that may tell its outcome.
RISK_DRIVERS = (
    "loan_amnt", "int_rate", "installment", "annual_inc", "dti", "fico_mid", "emp_length_num", "term_months",
    "credit_history_months", "delinq_2yrs", "open_acc", "pub_rec", "revol_bal", "revol_util", "total_acc",
)


def riskiest_profiles(silver: DataFrame, attributes: Sequence[str] = PROFILE_ATTRIBUTES, min_loans: int = 100) -> DataFrame:
    """Every profile of at least ``min_loans`` settled loans with its default rate, riskiest first.

    A profile names values of some attributes and leaves the others open (null). Profiles grow by one
    attribute at a time: each is kept open or given each value. As naming a further value only makes a
    profile smaller, those with too few loans are given up at once, with all that would follow from them.
    """
    cells = settled_loans(silver).groupBy(*attributes).agg(F.count("*").alias("loans"), F.sum("is_default").alias("defaults"))
    for done, attribute in enumerate(attributes, start=1):
        named, ahead = [f"named_{a}" for a in attributes[:done]], attributes[done:]
        value = F.col(attribute)
        # A null is no value: such loans are only in profiles that leave the attribute open.
        choices = F.when(value.isNull(), F.array(value)).otherwise(F.array(F.lit(None).cast(silver.schema[attribute].dataType), value))
        grown = cells.withColumn(named[-1], F.explode(choices)).groupBy(*named, *ahead).agg(
            F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults"))
        grown = cut_lineage(grown)
        profile = F.struct(*named).alias("_profile")
        large = grown.groupBy(profile).agg(F.sum("loans").alias("_all")).where(F.col("_all") >= min_loans)
        cells = join_checked(grown.withColumn("_profile", profile), large.select("_profile"), "_profile").drop("_profile")
    found = cells.select(*(F.col(f"named_{a}").alias(a) for a in attributes), "loans", "defaults")
    found = found.where(F.coalesce(*(F.col(a).cast("string") for a in attributes)).isNotNull())
    return _ranked(found.withColumn("_down", -F.col("defaults") / F.col("loans"))).select(
        "rank", *attributes, "loans", "defaults", rate_pct(F.col("defaults"), F.col("loans")).alias("default_rate"))


def _ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank``: one more than there are rows with a smaller ``_down``. No task sorts all rows."""
    counts = rows.groupBy("_down").agg(F.count("*").alias("_same"))
    before = running_totals(counts, [], ["_down"], weight="_same", out="_upto")
    return join_checked(rows, before.select("_down", (F.col("_upto") - F.col("_same") + 1).alias("rank")), "_down")


def separation(counts: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per group, how well ``value`` tells defaulted loans from paid ones: ``auc``, the share of all pairs of
    both in which the defaulted loan has the higher value, equal values counting half; null without a pair.
    ``counts`` holds ``defaults`` and ``paid`` loans per group and value. Also returns both totals."""
    # Every value of a group has one row, so the loans paid below it are a running total.
    ranked = running_totals(counts, groups, [value], weight="paid", out="_paid_upto")
    return ranked.groupBy(*groups).agg(
        F.sum("defaults").alias("defaults"),
        F.sum("paid").alias("paid"),
        F.try_divide(
            F.sum(F.col("defaults") * (F.col("_paid_upto") - F.col("paid") / 2)),
            F.sum("defaults").cast("double") * F.sum("paid"),
        ).alias("auc"),
    )


def _outcomes() -> list[Column]:
    return [F.count_if(F.col("is_default") == 1).alias("defaults"), F.count_if(F.col("is_default") == 0).alias("paid")]


def risk_driver_ranking(silver: DataFrame, attributes: Sequence[str] = RISK_DRIVERS) -> DataFrame:
    """How well each attribute alone separates defaulted from paid loans, strongest first."""
    numbers = settled_loans(silver).select("is_default", *(F.col(a).cast("double").alias(a) for a in attributes))
    long = numbers.unpivot(["is_default"], list(attributes), "attribute", "value").where("value IS NOT NULL")
    found = separation(long.groupBy("attribute", "value").agg(*_outcomes()), ["attribute"], "value")
    every = silver.sparkSession.createDataFrame([(a,) for a in attributes], "attribute string")
    found = every.join(F.broadcast(found), "attribute", "left").withColumn("strength", F.abs(2 * F.col("auc") - 1))
    order = Window.orderBy(F.desc_nulls_last("strength"), "attribute")  # a row per attribute
    loans = F.coalesce(F.col("defaults") + F.col("paid"), F.lit(0)).alias("loans")
    return found.select(
        F.row_number().over(order).alias("rank"), "attribute", loans, F.coalesce("defaults", F.lit(0)).alias("defaults"), "auc", "strength")


#: What the yearly scorecard reads: texts as they are, numbers in steps of the given width.
SCORECARD_TEXTS = ("sub_grade", "purpose", "home_ownership", "verification_status")
SCORECARD_STEPS = {"term_months": 12, "fico_mid": 20, "dti": 5, "int_rate": 2, "annual_inc": 20_000, "emp_length_num": 2}
#: Weight of a characteristic's evidence. They tell partly the same, so all of it would count it twice.
EVIDENCE_WEIGHT = 0.4


def default_model_backtest(silver: DataFrame) -> DataFrame:
    """Per issue year, how a score learned from all earlier years does on the year's settled loans.

    The score is a scorecard: the log-odds of default overall, plus for each characteristic of a loan the
    evidence of its value, the log-odds among loans that share it less those of all. It needs counts only.
    They are taken per year in one pass and added up over the years before each, so all years are learned
    and scored together, and no year's own loans are in what scores them.
    """
    settled = settled_loans(silver).where("issue_year IS NOT NULL")
    traits = {c: F.coalesce(F.col(c), F.lit("?")) for c in SCORECARD_TEXTS}
    traits |= {c: F.coalesce(F.floor(F.col(c) / step).cast("string"), F.lit("?")) for c, step in SCORECARD_STEPS.items()}
    entries = F.array(F.lit(""), *(F.concat(F.lit(f"{c}="), text) for c, text in traits.items()))  # "" stands for all loans
    loans = cut_lineage(settled.select(F.col("issue_year").cast("int").alias("test_year"), "is_default", entries.alias("traits")))
    years = loans.groupBy("test_year").agg(*_outcomes())

    seen = loans.select("test_year", "is_default", F.explode("traits").alias("trait")).groupBy("test_year", "trait").agg(*_outcomes())
    # A row per year and trait: each year's counts go to all years after it that have loans.
    later = F.broadcast(years.select(F.col("test_year").alias("_year")))
    learned = seen.join(later, F.col("test_year") < F.col("_year")).groupBy(F.col("_year").alias("test_year"), "trait").agg(
        F.sum("defaults").alias("defaults"), F.sum("paid").alias("paid"))
    overall = learned.where("trait = ''").select("test_year", F.col("defaults").alias("_d"), F.col("paid").alias("_p"))
    testable = overall.where("_d > 0 AND _p > 0").join(years.where("defaults > 0 AND paid > 0").select("test_year"), "test_year")
    testable = cut_lineage(testable)  # a row per year
    usual = F.log(F.col("_d") / F.col("_p"))
    # Ten loans at the usual odds are added to each value, so that rare ones say little.
    share = F.col("_d") / (F.col("_d") + F.col("_p"))
    odds = F.log((F.col("defaults") + 10 * share) / (F.col("paid") + 10 * (1 - share)))
    evidence = learned.join(F.broadcast(testable), "test_year").select(
        "test_year", "trait", F.when(F.col("trait") == "", usual).otherwise((odds - usual) * EVIDENCE_WEIGHT).alias("_evidence"))

    scored = loans.join(F.broadcast(testable), "test_year").withColumn("_loan", F.monotonically_increasing_id())
    points = join_checked(scored.select("_loan", "test_year", "is_default", F.explode("traits").alias("trait")), evidence, ["test_year", "trait"])
    totals = points.groupBy("_loan", "test_year", "is_default").agg(F.round(F.sum("_evidence"), 9).alias("_score"))
    pd = (1 / (1 + F.exp(-F.col("_score")))).alias("pd")
    counts = cut_lineage(totals.select("test_year", "is_default", pd).groupBy("test_year", "pd").agg(*_outcomes()))
    mean = counts.groupBy("test_year").agg((F.sum(F.col("pd") * (F.col("defaults") + F.col("paid"))) / F.sum(F.col("defaults") + F.col("paid"))).alias("avg_pd"))
    found = separation(counts, ["test_year"], "pd").join(mean, "test_year").join(testable, "test_year")
    size = F.col("defaults") + F.col("paid")
    return found.select(
        "test_year", (F.col("_d") + F.col("_p")).alias("training_loans"), size.alias("loans"), "defaults",
        half_even(F.col("defaults") / size * 100).alias("default_rate"), "avg_pd", "auc")
