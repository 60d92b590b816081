"""Totals of each key that stay up to date as rows arrive.

A stream's aggregation keeps one small summary for each key in its state.  After each batch the
changed summaries are written with the batch's number, and a reader takes the latest of each
key.  A batch that is repeated after a failure writes the same rows again, so nothing is lost
or counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientscope.functions.expressions import col


def summarise_arrivals(arrivals: DataFrame, keys: Mapping[str, Column], totals: Mapping[str, Column], summary_dir: str, checkpoint_dir: str) -> DataFrame:
    """Add all rows that have arrived to the summaries in ``summary_dir``; return the latest ones.

    ``arrivals`` is a streaming frame, ``keys`` names the grouping columns and ``totals`` the
    aggregates.  The query stops once everything there is has been read.  Started again with
    the same folders, it goes on with what came since.  No row is ever too late; the state
    therefore keeps every key.
    """
    spark = arrivals.sparkSession
    summaries = arrivals.groupBy(*(c.alias(name) for name, c in keys.items())).agg(*(c.alias(name) for name, c in totals.items()))

    def save(changed: DataFrame, batch: int) -> None:
        changed.withColumn("_batch", F.lit(batch).cast("long")).write.mode("append").parquet(summary_dir)

    query = summaries.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint_dir)
    query.trigger(availableNow=True).start().awaitTermination()
    saved = spark.read.schema(summaries.schema.add("_batch", "long")).parquet(summary_dir)
    return latest_summaries(saved, list(keys))


def latest_summaries(saved: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The summary of each key from the latest batch that changed it."""
    values = [c for c in saved.columns if c not in (*keys, "_batch")]
    latest = saved.groupBy(*map(col, keys)).agg(F.max_by(F.struct(*map(col, values)), "_batch").alias("_latest"))
    return latest.select(*map(col, keys), "_latest.*")
