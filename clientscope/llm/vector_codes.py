"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by slicing and intersecting.  A codebook of at most 64 entries keeps
its coordinates sorted in every dimension, each with a 64-bit mask of the entries up to it.
The distance to an entry beside the row gives an initial radius; within it, two masks of each
dimension select a slice of entries, and only entries in all slices can be as near.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from clientscope.operators.lookups import HOT_KEYS, lookup_join
from clientscope.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: A larger scaled component counts as this, so that distances are exact in 64 bits.
LIMIT = 1 << 23
_ROWS_AT_ONCE = 8192


class Codebook:
    """The entries of one part of the vectors: 1 to 64 rows of integers."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable").T
        self.coordinates = np.take_along_axis(entries.T, self.order, axis=1)
        upto = np.bitwise_or.accumulate(np.uint64(1) << self.order.astype(np.uint64), axis=1)
        self.masks = np.column_stack([np.zeros(len(upto), np.uint64), upto])

    def _squares(self, rows: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((rows - self.entries[entry]) ** 2).sum(1)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest entry, ties to the smaller number, and its squared distance."""
        near = self._squares(rows, np.zeros(len(rows), np.int64))
        for x, sorted_, order in zip(rows.T, self.coordinates, self.order):
            beside = order[np.minimum(np.searchsorted(sorted_, x), len(order) - 1)]
            near = np.minimum(near, self._squares(rows, beside))
        radius = np.sqrt(near).astype(np.int64) + 1
        left = np.full(len(rows), (1 << len(self.entries)) - 1, np.uint64)
        for x, sorted_, mask in zip(rows.T, self.coordinates, self.masks):
            left &= mask[np.searchsorted(sorted_, x + radius, "right")] ^ mask[np.searchsorted(sorted_, x - radius)]
        best, error, open_ = np.zeros(len(rows), np.int64), np.full(len(rows), np.iinfo(np.int64).max), np.arange(len(rows))
        while len(open_):
            lowest = left[open_] & -left[open_]
            entry = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
            square = self._squares(rows[open_], entry)
            better = square < error[open_]
            best[open_[better]], error[open_[better]] = entry[better], square[better]
            left[open_] ^= lowest
            open_ = open_[left[open_] != 0]
        return best, error


def whole_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """``vectors`` with the column ``whole``: the components times 256, rounded down.

    Rows whose vector is null or holds null or non-finite components are left out.  Vectors
    that are shorter than the longest, or can't be cut into ``parts``, are filled with zeros.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(False)))
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))))
    missing = F.lit(-(-longest // parts) * parts) - F.size("embedding")
    return kept.withColumn("whole", F.when(missing > 0, F.concat(scaled, F.array_repeat(F.lit(0).cast("long"), missing))).otherwise(scaled))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column.flatten()) else 0)


@dataclass
class VectorCodes:
    """A codebook for each part of the vectors, as an array of parts, entries and components."""

    entries: np.ndarray

    def assign(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part, the rows' components, their nearest entries and squared distances."""
        for book, part in zip(map(Codebook, self.entries), np.split(rows, len(self.entries), axis=1)):
            yield part, *book.nearest(part)

    def encode(self, whole: Column) -> Column:
        """Struct of ``code``, two hex digits for each part, and ``error``, the squared distance to what it stands for."""

        @arrow_udf("code string, error long")
        def coded(column: pa.Array) -> pa.Array:
            codes, errors = [], [np.empty(0, np.int64)]
            rows = _rows(column)
            for i in range(0, len(rows), _ROWS_AT_ONCE):
                _, entry, error = zip(*self.assign(rows[i : i + _ROWS_AT_ONCE]))
                codes += [c.tobytes().hex() for c in np.column_stack(entry).astype(np.uint8)]
                errors.append(np.sum(error, axis=0))
            return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate(errors))], ["code", "error"])

        return coded(whole)

    def digest(self) -> str:
        """SHA-256 of all components in order, as comma-joined decimals."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _improved(codes: VectorCodes, whole: DataFrame) -> VectorCodes:
    """Each entry replaced by the mean, rounded down, of the rows it is nearest to.

    Every task adds up its own rows, so one row for each entry and task is shuffled.
    """
    parts, entries, width = codes.entries.shape
    cells = parts * entries

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, cells), np.int64)
        for batch in batches:
            rows = _rows(batch.column(0))
            for i in range(0, len(rows), _ROWS_AT_ONCE):
                for k, (part, entry, _) in enumerate(codes.assign(rows[i : i + _ROWS_AT_ONCE])):
                    # Sums of so few rows are exact as doubles.
                    for to, values in zip(total, [*part.T, np.ones(len(part))]):
                        to += np.bincount(k * entries + entry, values, cells).astype(np.int64)
        used = np.flatnonzero(total[-1])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, *total[:, used])], ["cell", *names])

    names = [*(f"x{i}" for i in range(width)), "n"]
    partial = whole.select("whole").mapInArrow(sums, ", ".join(f"{c} long" for c in ("cell", *names)))
    found = partial.groupBy("cell").agg(*(F.sum(c).alias(c) for c in names)).collect()  # at most one row for each entry
    better = codes.entries.reshape(cells, width).copy()
    for cell, *total, n in found:
        better[cell] = [x // n for x in total]
    return VectorCodes(better.reshape(parts, entries, width))


def learn_codes(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> VectorCodes | None:
    """Codebooks that start as the vectors of the smallest ids and are improved on all rows; None without rows."""
    if not 1 <= entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    first = [r.whole for r in whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").select("whole").limit(entries).collect()]
    if not first:
        return None
    codes = VectorCodes(np.stack(np.split(np.array(first, np.int64), parts, axis=1)))
    for _ in range(rounds):
        codes = _improved(codes, whole)
    return codes


def vector_code_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code and error, the error of its label's vectors together, and a digest of the codebooks."""
    whole = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    codes = learn_codes(whole)
    if codes is None:
        return whole.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    label = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    coded = materialize(whole.select("vec_id", label.alias("of"), codes.encode(F.col("whole")).alias("c")).select("vec_id", "of", "c.*"), "vector_codes")
    labels = materialize(coded.groupBy("of").agg(F.try_sum("error").alias("label_error"), F.count(F.lit(1)).alias("rows")), "label_errors")
    hot = labels.orderBy(F.desc("rows"), "of").limit(HOT_KEYS).select("of")
    found = lookup_join(coded, labels.drop("rows"), "of", labels.count(), hot)
    return found.select("vec_id", "code", "error", "label_error", F.lit(codes.digest()).alias("codebooks_sha256"))
