"""Comparing two tables that have no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientscope.functions.expressions import col


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that one table holds more often than the other, with ``n_old`` and ``n_new``.

    Whole rows are compared, column by column as named in ``old``; NULL equals NULL.  Both
    tables are counted in one aggregation, which sums copies of a row before the shuffle.
    """
    names = old.columns
    if sorted(names) != sorted(new.columns):
        raise ValueError(f"the tables differ in their columns: {names} and {new.columns}")
    count = lambda df, n_old, n_new: df.select(*map(col, names), F.lit(n_old).alias("_old"), F.lit(n_new).alias("_new"))
    both = count(old, 1, 0).unionByName(count(new, 0, 1))
    counted = both.groupBy(*map(col, names)).agg(F.sum("_old").alias("n_old"), F.sum("_new").alias("n_new"))
    return counted.where("n_old <> n_new")
