"""Versioned rows: reduce a load log to the current version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame, keys: str | Sequence[str], version: str
) -> DataFrame:
    """Keep, per key, the row with the greatest ``version`` value.

    Rows that repeat a key with the same version must be copies of each
    other (a load delivered twice); one of them is kept.  Other columns are
    unchanged.  Spark keeps only the first row per key on the map side
    before shuffling (a partial group limit), then shuffles once, by key,
    which spreads evenly even when a few accounts own most rows.  Select only
    the columns you need before calling so the shuffle carries nothing else.
    """
    key_cols = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*key_cols).orderBy(F.col(version).desc())
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
