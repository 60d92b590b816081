"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree is a sorted array of long hash strings, one bit for each random hyperplane.  A query
descends to its longest matching prefix in every tree, then ascends in all trees at once,
one bit at a time, until the rows that share a prefix with it are enough to score exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TREES, BITS = 16, 32
#: Share of the rows that a query scores.  Vectors without clear clusters need this many for a
#: recall above 0.9; clustered ones could do with less.
REACH = 0.65
SHARD_ROWS, QUERY_ROWS = 16_384, 1_024


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that can be compared: no null, non-finite or zero vector."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(False)) & F.exists("embedding", lambda x: x != 0)
    )


def _hashes(rows: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """For each tree and row, a string of BITS signs as a number."""
    signs = (rows @ planes > 0).reshape(len(rows), TREES, BITS)
    return (signs @ (1 << np.arange(BITS, dtype=np.int64)[::-1])).T


def _candidates(strings: np.ndarray, asked: np.ndarray, least: int) -> np.ndarray:
    """Which rows share a prefix with each query, at the longest length that gives ``least`` rows."""
    order = np.argsort(strings, axis=1, kind="stable")
    trees = np.take_along_axis(strings, order, axis=1)
    near = np.zeros((asked.shape[1], strings.shape[1]), bool)
    open_ = np.arange(asked.shape[1])
    for cut in range(BITS + 1):  # bits left out, the same in every tree
        lo = np.stack([np.searchsorted(t >> cut, a >> cut, "left") for t, a in zip(trees, asked[:, open_])])
        hi = np.stack([np.searchsorted(t >> cut, a >> cut, "right") for t, a in zip(trees, asked[:, open_])])
        enough = (hi - lo).sum(0) >= least
        for i in np.flatnonzero(enough):
            row = near[open_[i]]
            for t in range(TREES):
                row[order[t, lo[t, i] : hi[t, i]]] = True
            enough[i] = np.count_nonzero(row) >= least
        open_ = open_[~enough]
        if not len(open_):
            break
    return near


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, reach: float = REACH) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows found with the largest inner product, ties to the smaller id.

    Both inputs hold ``vec_id`` and ``embedding`` of one length.  A row isn't its own
    neighbour.  Rows that can't be compared take no part; without any, the result is empty.
    """
    rows, asked = usable(vectors), usable(queries)
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))
    n, longest, width = rows.agg(F.count("*"), F.max(length(F.col("embedding"))), F.max(F.size("embedding"))).first()
    shards, blocks = 1 + (n or 0) // SHARD_ROWS, 1 + asked.count() // QUERY_ROWS
    spread = lambda by, size: F.pmod(F.xxhash64("vec_id", F.lit(by)), F.lit(size))
    every = lambda size: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(size - 1).cast("long")))
    left = rows.select("vec_id", "embedding", spread("shard", shards).alias("shard"), every(blocks).alias("block"))
    right = asked.select("vec_id", "embedding", every(shards).alias("shard"), spread("block", blocks).alias("block"))

    def search(part: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if part.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        part = part.sort_values("vec_id")
        ids, own = part["vec_id"].to_numpy(), wanted["vec_id"].to_numpy()
        v, q = np.stack(part["embedding"].to_list()), np.stack(wanted["embedding"].to_list())
        # One more coordinate gives all rows the same length, so that angles rank inner products.
        rest = np.sqrt(np.maximum(0, longest**2 - (v * v).sum(1)))
        planes = np.random.default_rng(7).standard_normal((width + 1, TREES * BITS))
        near = _candidates(_hashes(np.column_stack([v, rest]), planes), _hashes(np.column_stack([q, np.zeros(len(q))]), planes), min(len(v), max(k + 1, int(reach * len(v)))))
        score = np.where(near & (own[:, None] != ids), q @ v.T, -np.inf)
        bound = np.partition(score, -k, axis=1)[:, -k] if len(v) > k else np.full(len(q), -np.inf)
        found = []
        for i, row in enumerate(score):
            at = np.flatnonzero((row >= bound[i] - 1e-9) & (row > -np.inf))
            exact = (v[at] * q[i]).sum(1)
            best = np.lexsort((ids[at], -exact))[:k]
            found.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[at][best], "score": exact[best]}))
        return pd.concat(found)

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
