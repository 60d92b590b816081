"""Churn risk: a logistic regression of subscribers who left, scored on held-out ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.functions.expressions import parse_number, split_side
from clientscope.operators.features import FeatureSpec, fit_features
from clientscope.operators.models import fit_logistic, persisted, positive_probability, stable_layout
from clientscope.plans.tables import read_table
from clientscope.session import materialize

CATEGORIES = ["gender", "SeniorCitizen", "Contract"]
NUMBERS = ["tenure", "MonthlyCharges", "TotalCharges"]
#: A number that is missing counts as 0 and sets a flag of its own, which takes up the difference.
CHURN_FEATURES = FeatureSpec(one_hot=CATEGORIES, numeric=[*NUMBERS, *(f"no_{c}" for c in NUMBERS)])


def labelled_subscribers(subscribers: DataFrame) -> DataFrame:
    """One row for each subscriber of known churn, with ``churned``, ``side`` and the model's inputs."""
    flag = F.lower(F.trim("Churn"))
    known = subscribers.where(flag.isin("yes", "no")).select(
        "customerID", (flag == "yes").cast("int").alias("churned"), *(F.lower(F.trim(c)).alias(c) for c in CATEGORIES), *(parse_number(c, "double").alias(c) for c in NUMBERS)
    )
    # Repeated rows are copies; the smallest is as good as any and doesn't depend on their order.
    rest = [c for c in known.columns if c != "customerID"]
    single = known.groupBy("customerID").agg(F.min(F.struct(*rest)).alias("row")).select("customerID", "row.*")
    filled = {c: F.coalesce(c, F.lit(0.0)) for c in NUMBERS} | {f"no_{c}": F.col(c).isNull().cast("double") for c in NUMBERS}
    return single.withColumns(filled).withColumn("side", split_side(["customerID"]))


def subscriber_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each held-out subscriber leaves, by a model of the training subscribers."""
    rows = materialize(labelled_subscribers(read_table(spark, data_dir, "subscribers")), "churn_rows")
    train = rows.where("side = 'train'")
    features = fit_features(train, CHURN_FEATURES)
    binary = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}
    vectors = features.transform(train).withColumn("label", F.col("churned").cast("double")).withMetadata("label", binary)
    with persisted(stable_layout(vectors, ["customerID"])) as layout:
        model = fit_logistic(layout)
    p = positive_probability("probability")
    scored = model.transform(features.transform(rows.where("side = 'test'")))
    return scored.select("customerID", "churned", p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))
