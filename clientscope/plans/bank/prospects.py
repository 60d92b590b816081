"""Prospect segmentation: k-means over accounts without a graded loan.

Rows are the complete account features of accounts whose grade is
'No se presto'.  The split, vocabularies and the scale of every numeric
feature (its training sample standard deviation) come from training rows;
k-means is fitted on them and held-out accounts are assigned to their
nearest centre.  The held-out mean silhouette is the segmentation score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.operators.features import FeatureSpec, FittedFeatures, fit_features, learn_vocabulary
from clientscope.operators.metrics import silhouette
from clientscope.operators.models import (
    centre_rows,
    fit_kmeans,
    kmeans_partitions,
    persisted,
    stable_layout,
)
from clientscope.plans.bank.credit import with_split
from clientscope.plans.bank.summary import (
    NUMERIC_FEATURES,
    BankTables,
    account_features_frame,
    complete_features,
    prospects,
)
from clientscope.plans.segments import silhouette_view
from clientscope.session import materialize

# One-hot frequency and region, then the eight numeric facts, each divided
# by its training standard deviation.
PROSPECT_FEATURES = FeatureSpec(
    one_hot=["usage_frequency", "region"], numeric=NUMERIC_FEATURES, scale_numeric=True
)
# The same facts as they are, and the account id among them: ids and turnover outweigh the rest.
UNSCALED_FEATURES = FeatureSpec(one_hot=["usage_frequency", "region"], numeric=["account_id", *NUMERIC_FEATURES])


@dataclass
class Segmentation:
    features: FittedFeatures
    model: KMeansModel
    held_out: DataFrame  # held-out rows with ``features`` and ``segment``


def segment_prospects(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1, spec: FeatureSpec = PROSPECT_FEATURES) -> Segmentation:
    """Split and encode prospect accounts, fit k-means on training rows, assign the rest."""
    rows = materialize(
        with_split(prospects(complete_features(account_features_frame(BankTables.load(spark, data_dir))))),
        "prospect_rows",
    )
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    features = fit_features(train, spec)
    parts = kmeans_partitions(train.count())
    with persisted(stable_layout(features.transform(train), ["account_id"], parts)) as layout:
        model = fit_kmeans(layout, k=k, seed=seed)
    assigned = model.transform(features.transform(test)).withColumn("segment", F.col("segment").cast("int"))
    held_out = materialize(assigned.select("account_id", *NUMERIC_FEATURES, "features", "segment"), "prospect_held_out")
    return Segmentation(features, model, held_out)


def prospect_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment of each held-out prospect account.

    Their mean silhouette is published as the view ``prospect_segments_silhouette``.
    """
    held_out = segment_prospects(spark, data_dir).held_out
    silhouette_view(held_out, "prospect_segments_silhouette")
    return held_out.select("account_id", "segment")


def prospect_segments_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment of each held-out prospect account over unscaled features, the account id included.

    Kept for comparison with segments computed that way.  Their mean silhouette is published
    as the view ``prospect_segments_parity_silhouette``.
    """
    held_out = segment_prospects(spark, data_dir, spec=UNSCALED_FEATURES).held_out
    silhouette_view(held_out, "prospect_segments_parity_silhouette")
    return held_out.select("account_id", "segment")


def prospect_kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted centres, one row per segment and feature slot."""
    seg = segment_prospects(spark, data_dir)
    rows = centre_rows(seg.model, seg.features.slot_names())
    return spark.createDataFrame(rows, "segment int, slot int, feature string, value double")


def prospect_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the held-out prospects under their segments."""
    return silhouette_view(segment_prospects(spark, data_dir).held_out, "prospect_segments_silhouette")


def region_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact silhouette of complete accounts grouped by region over
    (unemployment, urban ratio), under squared Euclidean distance."""
    rows = materialize(
        complete_features(account_features_frame(BankTables.load(spark, data_dir))), "region_rows"
    )
    regions = learn_vocabulary(rows, "region")
    points = FittedFeatures(
        FeatureSpec(numeric=["unemployment", "urban_ratio"], output="point"), {}
    ).transform(regions.index_of(rows, "cluster"))
    n, k, score = silhouette(points, "point", "cluster")
    return spark.createDataFrame([(n, k, score)], "n_points bigint, n_clusters bigint, silhouette double")


def prospect_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean unscaled facts of each prospect segment over held-out accounts.

    One row per segment and numeric feature: the segment's held-out
    accounts and the feature's mean among them, the usual read-out of a
    segmentation.
    """
    seg = segment_prospects(spark, data_dir)
    assigned = seg.held_out
    stats = assigned.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        *[F.avg(F.col(c)).alias(c) for c in NUMERIC_FEATURES],
    )
    return stats.select(
        "segment",
        "n_accounts",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("mean")) for c in NUMERIC_FEATURES])
        ),
    )
