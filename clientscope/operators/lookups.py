"""Lookup joins that stay safe when the lookup grows or a key is hot.

``lookup_join`` attaches the columns of a keyed lookup table (one row per
key).  A lookup whose row count is known to be small is broadcast; a larger
one is joined by shuffle, and the hottest keys are split off and joined by
broadcast, so no reduce task receives the rows of a key that holds a third
of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientscope.functions.expressions import col

# Lookups at or below this many rows are broadcast to every task.
BROADCAST_ROWS = 100_000
# How many of the most frequent keys are split off a shuffled join.
HOT_KEYS = 1000
# Over how many shuffle keys the rows of hot and NULL keys are spread.
SALTS = 10_000


def frequent_keys(df: DataFrame, key: str, top: int = HOT_KEYS) -> DataFrame:
    """The ``top`` keys of ``df`` with the most rows (a bounded frame).

    Counted with partial aggregation and picked by a per-partition top k,
    so neither step gathers a hot key's rows in one place.
    """
    counts = df.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), col(key).asc()).limit(top).select(key)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_rows: int | None = None,
    hot_keys: DataFrame | None = None,
    how: str = "left",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join ``lookup`` (unique on ``key``) to ``df`` on ``key``.

    ``lookup_rows`` is the lookup's row count when the caller knows it; at or
    under ``broadcast_rows`` the lookup is broadcast.  Otherwise
    ``hot_keys``, a frame of at most ``broadcast_rows`` keys expected to be
    frequent in ``df``, gives the rows of those keys their facts by broadcast
    and the others by shuffle, in one pass over ``df``.  ``how`` is ``left`` or
    ``inner``.
    """
    if lookup_rows is not None and lookup_rows <= broadcast_rows:
        return df.join(F.broadcast(lookup), key, how)
    if hot_keys is None:
        return df.join(lookup, key, how)
    facts = F.struct(*[col(c) for c in lookup.columns if c != key], F.lit(True).alias("_known"))
    known = lookup.select(key, facts.alias("_facts"))
    hot = hot_keys.select(key).distinct().join(known, key, "left").select(key, F.lit(True).alias("_hot"), F.col("_facts").alias("_hot_facts"))
    # Hot and NULL keys have their facts or can have none: a salt spreads them
    # over the shuffle, where only rows of salt 0 find a match.
    settled = F.col("_hot").isNotNull() | col(key).isNull()
    salt = F.when(settled, 1 + F.pmod(F.monotonically_increasing_id(), F.lit(SALTS))).otherwise(0).cast("long")
    rows = df.join(F.broadcast(hot), key, "left").withColumn("_salt", salt)
    found = rows.join(known.withColumn("_salt", F.lit(0).cast("long")), [key, "_salt"], "left")
    found = found.withColumn("_facts", F.coalesce("_hot_facts", "_facts"))
    if how == "inner":
        found = found.where(F.col("_facts").isNotNull())
    return found.select(*[col(c) for c in df.columns], *[F.col("_facts")[c].alias(c) for c in lookup.columns if c != key])
