"""Joining rows of a moment to the periods that hold it.

A join on a range alone compares all pairs.  Here time is cut into buckets: a period is
listed once in each bucket that it touches and a moment lies in one, so that an equi-join
on key and bucket finds every pair exactly once, and a busy key is spread over its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientscope.functions.expressions import col


def interval_join(periods: DataFrame, moments: DataFrame, keys: Sequence[str], first: str, last: str, at: str, days: int = 32) -> DataFrame:
    """Pairs of a period and a moment of equal ``keys`` with ``first <= at <= last``, all dates.

    The result has the columns of ``periods``, then those of ``moments`` without the keys.
    Buckets of ``days`` days suit periods of about that length.  Periods that end before they
    start, and rows with a NULL key or date, have no partner.
    """
    bucket = lambda c: F.floor(F.unix_date(col(c)) / days)
    touched = periods.where(col(first) <= col(last)).withColumn("_bucket", F.explode(F.sequence(bucket(first), bucket(last))))
    # Spark estimates the listed periods by the size of the unlisted ones and would broadcast far too many.
    pairs = touched.hint("merge").join(moments.withColumn("_bucket", bucket(at)), [*keys, "_bucket"])
    return pairs.where(col(at).between(col(first), col(last))).select(
        *map(col, periods.columns), *(col(c) for c in moments.columns if c not in keys)
    )
