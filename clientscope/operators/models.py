"""Model fitting and scoring with MLlib.

Fits are made reproducible by giving the training rows a fixed layout
first: hash-partitioned by a key into a number of partitions that follows from
the row count alone, and sorted within them by all columns.  MLlib's random sampling (forest bootstraps, k-means||
seeding) then sees the same rows in the same places on every run, whatever
layout the input arrived in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from clientscope.functions.expressions import col


# Training rows per partition of a fit.  Every iteration of an MLlib fit is a
# job with one task per partition, so small training sets fit faster in few
# partitions while large ones still spread over the whole cluster.  A
# classifier iteration costs little per row; a k-means iteration compares
# every row with every centre, so it is worth spreading sooner.
CLASSIFIER_ROWS_PER_PARTITION = 100_000
KMEANS_ROWS_PER_PARTITION = 10_000
# Every task of every iteration reports to the driver, so beyond this many
# partitions those of k-means grow to the size of a classifier's.
KMEANS_SMALL_PARTITIONS = 64


def fit_partitions(rows: int, rows_per_partition: int = CLASSIFIER_ROWS_PER_PARTITION) -> int:
    """Partitions for fitting ``rows`` rows; no session setting changes them."""
    return max(1, math.ceil(rows / rows_per_partition))


def kmeans_partitions(rows: int) -> int:
    """Partitions for a k-means fit of ``rows`` rows: small ones first, then as for a classifier."""
    small = min(fit_partitions(rows, KMEANS_ROWS_PER_PARTITION), KMEANS_SMALL_PARTITIONS)
    return max(small, fit_partitions(rows))


def stable_layout(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Repartition by ``keys`` into a fixed count and sort within partitions.

    The same rows then always land in the same partitions in the same order:
    rows of equal keys are sorted by their other plain columns.  Without
    ``partitions`` the count follows the row count.
    """
    n = partitions or fit_partitions(df.count())
    plain = [f.name for f in df.schema.fields if isinstance(f.dataType, AtomicType) and f.name not in keys]
    return df.repartition(n, *[col(k) for k in keys]).sortWithinPartitions(
        *[col(k) for k in [*keys, *plain]]
    )


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` in executor memory (spilling to disk) while fits iterate over it.

    A lost executor's blocks are recomputed from the frame's lineage.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def fit_logistic(
    train: DataFrame, features: str = "features", label: str = "label", max_iter: int = 100
) -> LogisticRegressionModel:
    """Unregularised logistic regression with intercept and standardisation."""
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
    ).fit(train)


def fit_forest(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    trees: int = 10,
    depth: int = 6,
    seed: int = 42,
    leaf_col: str = "leaf_ids",
) -> RandomForestClassificationModel:
    """Random forest: Gini impurity, 32 bins, bootstrap samples, leaf ids kept."""
    return RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
        leafCol=leaf_col,
    ).fit(train)


def fit_kmeans(
    train: DataFrame,
    features: str = "features",
    k: int = 5,
    seed: int = 1,
    max_iter: int = 20,
    prediction: str = "segment",
) -> KMeansModel:
    """k-means under Euclidean distance with k-means|| initialisation."""
    return KMeans(
        featuresCol=features,
        predictionCol=prediction,
        k=k,
        seed=seed,
        maxIter=max_iter,
        distanceMeasure="euclidean",
    ).fit(train)


def positive_probability(probability: str = "probability", positive: int = 1):
    """The probability of class ``positive`` from an MLlib probability vector."""
    return vector_to_array(F.col(probability)).getItem(positive)


def leaf_rows(scored: DataFrame, keys: Sequence[str], leaf_col: str = "leaf_ids") -> DataFrame:
    """One row per scored row and tree: ``(keys..., tree, leaf)``."""
    return scored.select(
        *[col(k) for k in keys],
        F.posexplode(vector_to_array(F.col(leaf_col))).alias("tree", "leaf"),
    ).withColumn("tree", F.col("tree").cast("int"))


def centre_rows(model: KMeansModel, slot_names: Sequence[str]) -> list[tuple[int, int, str, float]]:
    """The fitted centres as ``(segment, slot, feature, value)`` tuples."""
    rows = []
    for segment, centre in enumerate(model.clusterCenters()):
        for slot, value in enumerate(centre.tolist()):
            name = slot_names[slot] if slot < len(slot_names) else str(slot)
            rows.append((segment, slot, name, float(value)))
    return rows
