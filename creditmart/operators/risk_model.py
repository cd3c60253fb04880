"""Probability-of-default scoring, expected loss and a default-rate trend forecast.

The model is a Spark ML pipeline (index and one-hot encode the categorical
attributes, impute and assemble the numeric ones, logistic regression) trained on
settled loans issued before a cut-off date and scored on every loan. Training, scoring
and evaluation are distributed; only the fitted coefficients live on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.functions import rate_pct
from creditmart.operators.marts import settled_loans
from creditmart.operators.ranking import running_totals

# Attributes known when a loan is granted; outcome and servicing columns are never used.
CATEGORICAL_FEATURES = ("grade", "sub_grade", "home_ownership", "verification_status", "purpose", "application_type")
NUMERIC_FEATURES = (
    "int_rate", "term_months", "loan_amnt", "annual_inc", "dti", "fico_mid", "emp_length_num",
    "installment", "revol_util", "open_acc", "total_acc", "delinq_2yrs", "pub_rec", "revol_bal",
    "credit_history_months",
)
TRAIN_BEFORE = "2016-01-01"


@dataclass
class DefaultModel:
    """A fitted pipeline with its held-out area under the ROC curve."""

    model: PipelineModel
    holdout_auc: float | None
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    def score(self, silver: DataFrame, *carried: str) -> DataFrame:
        """``id`` and ``pd``, the modelled probability of default, for every row, with the
        columns ``carried`` along."""
        scored = self.model.transform(_prepared(silver, self.categorical, self.numeric, carried))
        return scored.select("id", vector_to_array("probability")[1].cast("double").alias("pd"), *[f"carried.{c}" for c in carried])


def _prepared(silver: DataFrame, categorical, numeric, carried: tuple[str, ...] = ()) -> DataFrame:
    return silver.select(
        "id", "issue_d", "is_default", *([F.struct(*carried).alias("carried")] if carried else []),
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in categorical],
        *[F.col(c).cast("double").alias(c) for c in numeric],
    )


def fit_default_model(silver: DataFrame, train_before: str = TRAIN_BEFORE, seed: int = 11,
                      max_iter: int = 50, reg_param: float = 0.01) -> DefaultModel:
    """Fit on settled loans issued before ``train_before`` and measure the area under the
    ROC curve on settled loans issued on or after it."""
    categorical = tuple(c for c in CATEGORICAL_FEATURES if c in silver.columns)
    numeric = tuple(c for c in NUMERIC_FEATURES if c in silver.columns)
    data = _prepared(settled_loans(silver), categorical, numeric).withColumn(
        "label", F.col("is_default").cast("double")
    )
    cutoff = F.lit(train_before).cast("date")
    train = data.where(F.col("issue_d") < cutoff)
    holdout = data.where(F.col("issue_d") >= cutoff)
    stages = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc"))
    if categorical:
        stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                                    outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep"))
    stages.append(Imputer(inputCols=list(numeric), outputCols=[f"{c}_im" for c in numeric], strategy="mean"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + [f"{c}_im" for c in numeric],
                                  outputCol="raw_features", handleInvalid="keep"))
    from pyspark.ml.feature import StandardScaler

    stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
                                     elasticNetParam=0.0, standardization=False))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(holdout).select(vector_to_array("probability")[1].alias("score"), "label")
    return DefaultModel(model, area_under_roc(scored), categorical, numeric)


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label") -> float | None:
    """Exact area under the ROC curve: the chance that a random positive scores above a
    random negative, ties counting half. Scores are reduced to distinct values with their
    positive and negative counts, and negatives below each score come from a distributed
    running total, so no step sorts all rows in one task. None without both classes."""
    per_score = scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    ranked = running_totals(per_score, [], [score], weight="neg", out="_neg_upto")
    parts = ranked.agg(
        F.sum(F.col("pos") * (F.col("_neg_upto") - F.col("neg") * 0.5)).alias("wins"),
        F.sum("pos").alias("p"), F.sum("neg").alias("n"),
    ).first()
    if not parts or not parts["p"] or not parts["n"]:
        return None
    return float(parts["wins"]) / (float(parts["p"]) * float(parts["n"]))


def expected_loss_by_grade(silver: DataFrame, model: DefaultModel) -> DataFrame:
    """Active book per grade: loans, funded volume, mean modelled default probability and
    expected loss (probability of default times funded amount, summed). Each listing of a
    loan has a score of its own."""
    active = silver.where(F.col("is_default").isNull() & F.col("grade").isNotNull())
    return model.score(active, "grade", "funded_amnt").groupBy("grade").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("funded_amnt"), F.lit(0.0)).cast("double").alias("funded"),
        F.avg("pd").alias("avg_pd"),
        F.coalesce(F.sum(F.col("pd") * F.col("funded_amnt")), F.lit(0.0)).cast("double").alias("expected_loss"),
    )


def default_rate_forecast(silver: DataFrame, horizon: int = 12) -> DataFrame:
    """Monthly default rate of settled loans per issue month, with a least-squares linear
    trend over all months projected ``horizon`` months ahead. A single month is projected as it
    is, and without any there is no forecast.

    Returns ``issue_month``, ``kind`` ('actual' or 'forecast'), ``loans`` (actual only) and
    ``default_rate``.
    """
    monthly = settled_loans(silver).where(F.col("issue_d").isNotNull()).groupBy(
        F.trunc("issue_d", "month").alias("issue_month")
    ).agg(F.count(F.lit(1)).alias("loans"), F.sum("is_default").alias("defaults"))
    monthly = monthly.withColumn("default_rate", rate_pct(F.col("defaults"), F.col("loans"), decimals=None)).withColumn(
        "x", (F.year("issue_month") * 12 + F.month("issue_month")).cast("double")
    )
    line = monthly.agg(
        F.max("issue_month").alias("last"),
        F.coalesce(F.regr_slope("default_rate", "x"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("default_rate", "x"), F.avg("default_rate")).alias("intercept"),
    ).where("last is not null")
    future = line.select(
        "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "last"
    ).select(F.add_months("last", F.col("h")).alias("issue_month"), "slope", "intercept")
    forecast = future.select(
        "issue_month", F.lit("forecast").alias("kind"), F.lit(None).cast("long").alias("loans"),
        F.greatest(
            F.lit(0.0),
            F.col("intercept") + F.col("slope") * (F.year("issue_month") * 12 + F.month("issue_month")),
        ).alias("default_rate"),
    )
    actual = monthly.select("issue_month", F.lit("actual").alias("kind"), "loans", "default_rate")
    return actual.unionByName(forecast)
