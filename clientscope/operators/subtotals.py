"""Sums at every level of detail in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientscope.functions.expressions import col


def subtotals(df: DataFrame, by: Sequence[str], sums: Mapping[str, Column], distinct: Mapping[str, str] | None = None) -> DataFrame:
    """Sums for each combination of the columns ``by``, with all subtotals and the grand total.

    ``by_<column>`` tells whether a row breaks that column down; if not, the column is NULL
    because it is totalled, and if so, a NULL is a value of its own.  ``distinct`` names counts
    of different non-NULL values, which don't add up across rows.  Rows are summed at the
    finest level first, so only their sums are repeated for the other levels.  An empty table
    gives no rows but the grand total.
    """
    distinct = dict(distinct or {})
    finest = df.groupBy(*map(col, by), *(col(c).alias(f"_distinct_{name}") for name, c in distinct.items())).agg(*(F.sum(c).alias(f"_sum_{name}") for name, c in sums.items()))
    levels = finest.cube(*map(col, by)).agg(
        *((F.grouping(c) == 0).alias(f"by_{c}") for c in by),
        *(F.sum(f"_sum_{name}").alias(name) for name in sums),
        *(F.count_distinct(f"_distinct_{name}").alias(name) for name in distinct),
    )
    return levels.select(*(f"by_{c}" for c in by), *map(col, by), *sums, *distinct)
