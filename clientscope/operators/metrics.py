"""Evaluation metrics over scored frames.

Both metrics are computed by MLlib's distributed evaluators; only their
scalar results reach the driver.

* ROC area: ``BinaryClassificationEvaluator`` with ``numBins=0`` sorts the
  distinct scores across the cluster and integrates the exact curve, which
  equals the share of (positive, negative) pairs ranked correctly, ties
  counting half.
* Silhouette: ``ClusteringEvaluator`` under squared Euclidean distance uses
  per-cluster sums, so its cost is linear in the rows while the value is
  the exact mean over all point pairs.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientscope.operators.models import persisted


def roc_auc(df: DataFrame, score: str, label: str) -> tuple[int, int, float | None]:
    """``(n_pos, n_neg, auc)``; a label above 0.5 is positive.

    The area is None when either class has no row.  Rows with a NULL score
    or label are ignored.
    """
    rows = df.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label"))
    rows = rows.where(F.col("score").isNotNull() & F.col("label").isNotNull())
    with persisted(rows):
        counts = rows.agg(
            F.count_if(F.col("label") > 0.5).alias("pos"), F.count_if(F.col("label") <= 0.5).alias("neg")
        ).first()
        n_pos, n_neg = int(counts["pos"]), int(counts["neg"])
        if n_pos == 0 or n_neg == 0:
            return n_pos, n_neg, None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0
        )
        return n_pos, n_neg, float(evaluator.evaluate(rows))


def silhouette(
    df: DataFrame, features: str, cluster: str
) -> tuple[int, int, float | None]:
    """``(n_points, n_clusters, mean silhouette)`` under squared Euclidean distance.

    ``cluster`` must be numeric.  The mean is None below two clusters.  A
    point alone in its cluster scores 0.
    """
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.col(cluster)).alias("k")).first()
    n, k = int(stats["n"]), int(stats["k"])
    if k < 2:
        return n, k, None
    evaluator = ClusteringEvaluator(
        featuresCol=features,
        predictionCol=cluster,
        metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    )
    return n, k, float(evaluator.evaluate(df.withColumn(cluster, F.col(cluster).cast("double"))))


def confusion(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n_rows"))
