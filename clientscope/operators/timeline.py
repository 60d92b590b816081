"""Running totals and as-of lookups along each key's time line.

A window over a key moves all its rows into one task, which fails for a key that holds a
third of the data.  Here the rows are range-partitioned by key and time instead, so that a
large key is cut into several chunks of about equal size.  Each chunk is totalled on its own,
and what the earlier chunks of its key add is a table of at most one row for each chunk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientscope.functions.expressions import col
from clientscope.session import materialize


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add to each row totals over the rows of its key up to and including it.

    The columns ``order`` put a key's rows in order, ascending and NULL first; they must
    decide every tie.  ``sums`` names running sums, which skip NULL and are NULL while there
    is nothing to add; ``lasts`` names the latest values that aren't NULL.  A NULL key is a
    key like any other.
    """
    sums, lasts = dict(sums or {}), dict(lasts or {})
    inputs = {f"_of_{name}": value for name, value in {**sums, **lasts}.items()}
    by = [col(c) for c in (*keys, *order)]
    rows = materialize(df.withColumns(inputs).repartitionByRange(*by).withColumn("_chunk", F.spark_partition_id()), "time_line")

    upto = Window.partitionBy("_chunk", *map(col, keys)).orderBy(*map(col, order)).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumns(
        {name: F.sum(f"_of_{name}").over(upto) for name in sums} | {name: F.last(f"_of_{name}", ignorenulls=True).over(upto) for name in lasts}
    ).drop(*inputs)

    # Every chunk starts within at most one key, so only that many rows are carried over.
    latest = F.struct(*map(col, order))
    chunks = rows.groupBy("_chunk", *map(col, keys)).agg(
        F.count(F.lit(1)).alias("_n"),
        *(F.sum(f"_of_{name}").alias(f"_of_{name}") for name in sums),
        *(F.max_by(f"_of_{name}", F.when(F.col(f"_of_{name}").isNotNull(), latest)).alias(f"_of_{name}") for name in lasts),
    )
    line = Window.partitionBy(*map(col, keys)).orderBy("_chunk")
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(
        F.col("_chunk").alias("_to"),
        *(col(k).alias(f"_key_{i}") for i, k in enumerate(keys)),
        F.lag("_n").over(line).alias("_n"),
        *(F.sum(f"_of_{name}").over(before).alias(f"_of_{name}") for name in sums),
        *(F.last(f"_of_{name}", ignorenulls=True).over(before).alias(f"_of_{name}") for name in lasts),
    ).where(F.col("_n").isNotNull())
    same = F.col("_chunk") == F.col("_to")
    for i, k in enumerate(keys):
        same &= col(k).eqNullSafe(F.col(f"_key_{i}"))
    joined = local.join(F.broadcast(carried), same, "left")

    own, earlier = (lambda name: F.col(name)), (lambda name: F.col(f"_of_{name}"))
    return joined.select(
        *map(col, df.columns),
        *(F.coalesce((own(n) + earlier(n)).cast(local.schema[n].dataType), own(n), earlier(n)).alias(n) for n in sums),
        *(F.coalesce(own(n), earlier(n)).alias(n) for n in lasts),
    )


def as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    ties: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Add to each ``left`` row what ``right`` held for its key just before the row's time.

    ``sums`` and ``lasts`` are over the ``right`` rows of the same key whose time is smaller
    (or equal, if ``inclusive``); rows of one time are ordered by their columns ``ties``.
    Both tables run past each other once in time order, so no pairs are formed.  Every
    ``left`` row stays, with NULL where nothing precedes it.
    """
    sums, lasts = dict(sums or {}), dict(lasts or {})
    values = {f"_value_{name}": value for name, value in {**sums, **lasts}.items()}
    on = [col(k).alias(f"_on_{i}") for i, k in enumerate(keys)]
    late = [f"_tie_{i}" for i in range(len(ties))]
    row = F.struct(*map(col, left.columns))
    events = right.select(*on, col(right_time).alias("_time"), F.lit(1).alias("_side"), *(col(t).alias(n) for t, n in zip(ties, late)), *(v.alias(n) for n, v in values.items()))
    # Rows of the left table come before those of the same time, or after them.
    asked = left.select(*on, col(left_time).alias("_time"), F.lit(2 if inclusive else 0).alias("_side"), row.alias("_row"))
    line = running(
        events.unionByName(asked, allowMissingColumns=True), [f"_on_{i}" for i in range(len(keys))], ["_time", "_side", *late],
        {n: F.col(f"_value_{n}") for n in sums}, {n: F.col(f"_value_{n}") for n in lasts},
    )
    return line.where(F.col("_side") != 1).select(*(F.col("_row")[c].alias(c) for c in left.columns), *sums, *lasts)
