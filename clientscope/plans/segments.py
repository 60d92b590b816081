"""What the segmentation jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clientscope.operators.metrics import silhouette
from clientscope.sources.catalog import replace_view


def silhouette_view(assigned: DataFrame, name: str) -> DataFrame:
    """Publish the mean silhouette of assigned rows (``features``, ``segment``) as a one-row view."""
    score = assigned.sparkSession.createDataFrame(
        [silhouette(assigned, "features", "segment")], "n_points bigint, n_segments bigint, silhouette double"
    )
    return replace_view(assigned.sparkSession, name, score)
