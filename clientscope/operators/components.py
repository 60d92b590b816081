"""Connected components of a link table, by alternating star contraction.

Each round replaces links by links to the smallest neighbour, first among larger
neighbours and then among smaller ones, until every node points at the smallest
node of its component.  A round is two group-bys with partial aggregation and two
joins, so no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientscope.session import materialize


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node reachable.

    A root has a row of its own.  Links with a null end are ignored; no links give no rows.
    """
    own = links.where("a = b").select("a")
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = _smallest(both).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _smallest(large)
        joined = large.join(low, "a")
        small = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(small.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    rooted = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    alone = own.join(edges, "a", "left_anti").select(F.col("a").alias("node"), F.col("a").alias("root"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root"))
    return rooted.union(roots).union(alone).distinct()
