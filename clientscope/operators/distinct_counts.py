"""Distinct values in periods of any length, from one small sketch stored for each day.

The sketches (HyperLogLog) can be merged, so a period needs no look at the rows again.  Days are
merged in advance into aligned blocks of 2, 4, 8, ... days.  A period of n days is then the union of
at most two blocks of each size, instead of n days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Registers of a sketch, as a power of two.  The standard error is 0.8 %, six of which are 5 %.
PRECISION = 14


def daily_sketches(df: DataFrame, day: str, value: str, precision: int = PRECISION) -> DataFrame:
    """(day, sketch) of the different non-NULL values of each day; rows without a date are left out."""
    return df.where(F.col(day).isNotNull()).groupBy(F.col(day).alias("day")).agg(F.hll_sketch_agg(value, precision).alias("sketch"))


def distinct_in_periods(sketches: DataFrame, periods: Sequence[int], name: str = "distinct") -> DataFrame:
    """For each stored day, ``<name>_<n>``: about how many values the ``n`` days up to it hold.

    Days that aren't stored count as days without values.
    """
    sizes = range(max(periods).bit_length())
    blocks = sketches.select("sketch", F.posexplode(F.array(*(F.shiftright(F.unix_date("day"), k) for k in sizes))).alias("size", "block"))
    blocks = blocks.groupBy("size", "block").agg(F.hll_union_agg("sketch").alias("sketch"))

    def cover(n: int) -> list:
        """The blocks of an n-day period: at each size, what sticks out of the next larger blocks."""
        parts = []
        for k in sizes:
            first = F.shiftright(F.unix_date("day") - n + 2**k, k)  # the first block that starts within the period
            after = F.shiftright(F.unix_date("day") + 1, k)  # the first that doesn't end within it
            block = lambda b: F.struct(F.lit(n).alias("period"), F.lit(k).alias("size"), b.alias("block"))
            parts += [F.when((first < after) & (first % 2 != 0), block(first)), F.when((first < after) & (after % 2 != 0), block(after - 1))]
        return parts

    needed = sketches.select("day", F.explode(F.array(*(p for n in periods for p in cover(n)))).alias("part")).where("part IS NOT NULL").select("day", "part.*")
    merged = needed.join(blocks, ["size", "block"]).groupBy("day", "period").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
    return merged.groupBy("day").agg(*(F.max(F.when(F.col("period") == n, F.col("n"))).cast("double").alias(f"{name}_{n}") for n in periods))
