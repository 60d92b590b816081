"""Ranking and ordering: top k, positions in a global order.

A row number over a window without ``partitionBy`` moves every row into one
task.  :func:`ordered_index` numbers rows of any size instead: it sorts them
by range partitioning, saves the sorted rows in the shared work folder so
every later read sees the same numbering, counts each partition and adds
the counts of the partitions before it.  Only one number per partition
reaches a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientscope.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def ordered_index(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "index",
    start: int = 0,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the given total order.

    ``order`` must decide every tie, or tied rows get an arbitrary (but
    stable) numbering.  The result keeps all columns and adds ``name``
    as a bigint.
    """
    sorted_rows = materialize(
        df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()), "ordered"
    )
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    offsets = (
        sorted_rows.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_rows")
    )
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_offset") + local + F.lit(start)).cast("bigint"))
        .drop("_row_id", "_part", "_offset")
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, with ``rank`` 1..k.

    Planned as a per-partition top k merged on one task, so only k rows per
    partition move; the ranking window then sees at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank),
        *[F.col(f"`{c}`") for c in df.columns],
    )
