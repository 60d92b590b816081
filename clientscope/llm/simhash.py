"""Near-duplicate documents by exact comparison of SimHash fingerprints.

Two fingerprints are linked when they differ in at most ``radius`` bits.  Distinct
fingerprints are laid out in tiles by the population counts of their four 16-bit
quarters: a pair within the radius cannot have counts further apart than the radius,
so only tiles that near are compared, with numpy's exclusive-or and bit counts.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from clientscope.llm.components import components, forest
from clientscope.session import materialize

TILE_ROWS = 4096
GROUP_ROWS = 200_000
_PAIRS_AT_ONCE = 1 << 21


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles, repeats included.

    A-Z count as a-z and ASCII white space parts words.  A text of fewer words than a
    shingle is one shingle; null and wordless texts give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(p), 42) for p in parts], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``; other columns are left out."""

    @pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", hashed("text").alias("fp"))


def _near(radius: int) -> list[int]:
    """Steps from a cell to half of the cells within the radius; the other half steps here."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    return [code for s in steps if (code := sum(x << (8 * i) for i, x in enumerate(s))) > 0]


def _links(fps: np.ndarray, others: np.ndarray, radius: int):
    """Unequal pairs within the radius, in runs of bounded size."""
    for i in range(0, len(fps), step := max(1, _PAIRS_AT_ONCE // max(1, len(others)))):
        x, y = np.nonzero(np.bitwise_count(fps[i : i + step, None] ^ others[None, :]) <= radius)
        x, y = fps[i + x], others[y]
        if (unequal := x != y).any():
            yield x[unequal], y[unequal]


def near_links(fps: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` within the radius.

    Each task returns a spanning forest of the links it finds, so that a large group of
    near copies costs one link for each member and not one for each pair.
    """
    steps = _near(radius)
    count = lambda i: F.bit_count(F.shiftrightunsigned("fp", 16 * i).bitwiseAND(0xFFFF)).cast("long")
    cells = fps.select("fp", sum(count(i) * (1 << (8 * i)) for i in range(4)).alias("cell"))
    # A cell is four counts from 0 to 16: 83,521 cells at most, whatever the input.
    sizes = cells.groupBy("cell").count().select("cell", F.ceil(F.col("count") / TILE_ROWS).alias("tiles"))
    # Each fingerprint stays in its own cell once, and visits that cell and half of those near it.
    to = [(0, False), (0, True), *((s, True) for s in steps)]
    spots = cells.select("fp", "cell", F.explode(F.array(*(F.struct(F.lit(s).cast("long").alias("step"), F.lit(v).alias("visits")) for s, v in to))).alias("to"))
    spots = spots.select("fp", "to.visits", (F.col("cell") + F.col("to.step")).alias("cell")).join(F.broadcast(sizes), "cell")
    # A cell of many rows is a square of tiles: who stays fixes the row, who visits the column.
    every = F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)
    tiles = spots.select("fp", "visits", "cell", F.pmod(F.xxhash64("fp"), "tiles").alias("own"), F.explode(every).alias("other"))
    key = F.when(F.col("visits"), F.xxhash64("cell", "other", "own")).otherwise(F.xxhash64("cell", "own", "other"))
    groups = 1 + fps.count() * len(to) // GROUP_ROWS

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("tile", kind="stable")
        fp, visits = part["fp"].to_numpy().view(np.uint64), part["visits"].to_numpy()
        cuts = np.flatnonzero(np.diff(part["tile"].to_numpy())) + 1
        found, n = [(np.empty(0, np.uint64),) * 2], 0
        for lo, hi in zip([0, *cuts], [*cuts, len(fp)]):
            comes = visits[lo:hi]
            for link in _links(fp[lo:hi][comes], fp[lo:hi][~comes], radius):
                found.append(link)
                n += len(link[0])
                if n > _PAIRS_AT_ONCE:
                    found, n = [forest(*map(np.concatenate, zip(*found)))], 0
        a, b = forest(*map(np.concatenate, zip(*found)))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return tiles.select("fp", "visits", key.alias("tile")).groupBy(F.pmod("tile", F.lit(groups))).applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most ``radius``
    differing bits, the row's own included.  Rows with a null doc_id take part in no
    component's number; an empty table gives no rows.
    """
    hashed = materialize(fingerprints(docs, shingle), "fingerprints")
    firsts = hashed.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(firsts.select("fp"), radius)).withColumnRenamed("node", "fp")
    rooted = firsts.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return hashed.join(rooted.join(lowest, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint over three-word shingles and its near-duplicate component."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
