"""Profiling: counts, frequencies, numeric summaries, histograms, null audits.

Each profile is one aggregation over one scan of its input, with partial
(map-side) aggregation before the shuffle, so a value held by a third of the
rows costs one partial row per task rather than a hot reduce task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from clientscope.functions.expressions import col
from clientscope.operators.ranking import ordered_index


def complete_row(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True when the row has no NULL, and no NaN in a floating column."""
    names = list(subset) if subset is not None else df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    checks = []
    for name in names:
        check = col(name).isNotNull()
        if isinstance(types[name], (DoubleType, FloatType)):
            check = check & ~F.isnan(col(name))
        checks.append(check)
    out = F.lit(True)
    for check in checks:
        out = out & check
    return out


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "n_rows") -> DataFrame:
    """Rows per key combination; NULL is a group of its own."""
    return df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def value_counts(
    df: DataFrame, column: str, name: str = "n_rows", rank: str = "rank"
) -> DataFrame:
    """Frequencies of the non-NULL values of ``column``, largest first.

    ``rank`` numbers the values from 1 by count descending, ties by value
    ascending, so the order is total and repeatable.
    """
    counts = group_counts(df.where(col(column).isNotNull()), [column], name)
    ranked = ordered_index(counts, [F.col(name).desc(), col(column).asc()], rank, start=1)
    return ranked.select(F.col(rank).cast("int").alias(rank), col(column), F.col(name))


def category_profile(
    df: DataFrame, columns: Sequence[str], name: str = "n_rows"
) -> DataFrame:
    """Frequency of every value of each listed column, in one scan.

    The columns are unpivoted to ``(column_name, value)`` pairs, values as
    text, and counted together; NULL values form their own group.
    """
    narrow = df.select(*[col(c).cast("string").alias(c) for c in columns])
    long = narrow.unpivot([], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(name))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column.

    One aggregation computes every statistic of every column in double
    precision; the single result row is then unpivoted to one row per
    column.  The standard deviation is NULL below two values.
    """
    stats = []
    for i, c in enumerate(columns):
        x = col(c).cast("double")
        stats += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*stats)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("n_values"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows))


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of the non-NULL values of ``column``.

    ``lo`` and ``hi`` are the minimum and maximum; value ``v`` falls in bin
    ``floor((v - lo) / width) + 1`` with ``width = (hi - lo) / bins``, the
    maximum in the last bin, and every value in bin 1 when ``lo = hi``.  The
    bounds come from a scalar subquery, so no join is needed.  Only bins
    holding a value get a row.
    """
    values = df.select(col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col("v") - lo) / width).cast("int") + F.lit(1)
    bin_no = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    counts = values.groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n_values"))
    return counts.select(
        F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - F.lit(1)) * width).alias("bin_lo"),
        (lo + F.col("bin") * width).alias("bin_hi"),
        F.col("n_values"),
    )


def null_audit(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows before and after dropping incomplete rows, from one scan."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(complete_row(df, subset)).alias("n_complete"),
    )
