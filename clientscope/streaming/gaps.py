"""Sessions and silences, from summaries that a stream keeps for each key and span of time.

Moments of one key in one span that is no longer than the allowed gap can't be further apart
than that gap.  Their first and last moment and their totals therefore say all that counts, and
gaps can only lie between spans.  A stream needs to keep one small row for each key and span,
rows may arrive in any order, and a busy key is spread over its spans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientscope.functions.expressions import col
from clientscope.streaming.summaries import summarise_arrivals


def sessions_from_arrivals(
    arrivals: DataFrame, key: str, time: str, gap: str, totals: Mapping[str, Column], summary_dir: str, checkpoint_dir: str
) -> DataFrame:
    """(key, session_start, session_end, *totals) of all rows that have arrived so far.

    A session ends where ``gap``, for instance ``30 minutes``, or more passes before the key's
    next row.  Equal rows are one row that was delivered again.  ``totals`` are sums.  Late rows
    join, extend or merge the sessions that they belong to.
    """
    rows = arrivals.where(col(key).isNotNull() & col(time).isNotNull()).dropDuplicates()
    spans = summarise_arrivals(
        rows, {key: col(key), "_span": F.window(time, gap)["start"]},
        {"_first": F.min(time), "_last": F.max(time)} | {name: F.sum(value) for name, value in totals.items()}, summary_dir, checkpoint_dir,
    )
    line = Window.partitionBy(key).orderBy("_span")
    starts = F.coalesce(F.col("_first") >= F.lag("_last").over(line) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = spans.withColumn("_starts", starts.cast("long")).withColumn("_session", F.sum("_starts").over(line))
    found = numbered.groupBy(key, "_session").agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), *(F.sum(name).alias(name) for name in totals))
    return found.drop("_session")


def silences_from_arrivals(arrivals: DataFrame, key: str, day: Column, days: int, summary_dir: str, checkpoint_dir: str) -> DataFrame:
    """(key, last_date, resumed_date) wherever more than ``days`` days pass without a row of the key.

    ``day`` is a row's date; rows without one are left out.  A silence that still lasts has no
    ``resumed_date``.  It is reported as soon as any key has a row more than ``days`` days
    later, without waiting for this one's next row.  Late rows shorten, split or end silences.
    """
    rows = arrivals.select(key, day.alias("_day")).where(F.col("_day").isNotNull())
    span = F.floor(F.unix_date("_day") / (days + 1))
    spans = summarise_arrivals(rows, {key: col(key), "_span": span}, {"_first": F.min("_day"), "_last": F.max("_day")}, summary_dir, checkpoint_dir)
    today = spans.agg(F.max("_last")).first()[0]
    line = Window.partitionBy(key).orderBy("_span")
    ends = spans.withColumn("resumed_date", F.lead("_first").over(line))
    silent = F.date_diff(F.coalesce("resumed_date", F.lit(today).cast("date")), "_last") > days
    return ends.where(silent).select(key, F.col("_last").alias("last_date"), "resumed_date")
