"""Exact removal of repeated substrings by prefix doubling.

Ranks of 2, 4, ... 64 bytes are built from pairs of shorter ones at growing offsets, and two
overlapping ranks give that of any longer string.  Ranks are hashes, so equal strings agree
across tasks.  Spark sorts ranks of growing strings and drops positions once they are unique:

1. Neighbouring windows whose smallest 32-byte rank lies at the same place form a block.  Equal
   windows have it at the same distance from their start, so they lie in blocks that match.
2. Blocks are sorted by the rank of their core, the bytes that all windows of a block share.  If
   no other block has the core, none of the windows is repeated.  A block that equals an earlier
   one is repeated as a whole.
3. What is left is cut into smaller blocks, whose cores are longer, until a block is one window.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientscope.session import materialize

GRAM, CHUNK = 32, 1 << 20
#: Each round cuts a block into so many.
PARTS = 8
#: Two independent tables: cores are ranked by one and whole blocks by the other, so that equal blocks have both ranks equal.
_BYTE_RANKS, _CHECK_RANKS = np.random.default_rng(1).integers(0, 1 << 64, (2, 256), dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One rank for each pair of ranks."""
    x = a * _ODD[0] + b
    x ^= x >> np.uint64(31)
    x *= _ODD[1]
    x ^= x >> np.uint64(29)
    return x


class _Ranks:
    """Ranks of all strings of some power-of-two lengths in one text, and from them that of any string."""

    def __init__(self, data: np.ndarray, byte_ranks: np.ndarray, *lengths: int):
        self.sizes = {1 << n.bit_length() - 1 for n in lengths}
        self.by_size, rank, size = {}, byte_ranks[data], 1
        while True:
            if size in self.sizes:
                self.by_size[size] = rank
            if size >= max(self.sizes):
                break
            rank, size = _paired(rank[:-size], rank[size:]), 2 * size

    def at(self, places: np.ndarray, length: int) -> np.ndarray:
        size = 1 << length.bit_length() - 1
        rank = self.by_size[size]
        return _paired(rank[places], rank[places + (length - size)])


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours, by doubling."""
    out, done = values, 1
    while 2 * done <= size:
        out = np.minimum(out[:-done], out[done:])
        done *= 2
    return np.minimum(out[: len(values) - size + 1], out[size - done :])


def _first_blocks(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, windows, place of their smallest rank) for each block of a text."""
    span = width - GRAM + 1
    gram = _Ranks(data, _BYTE_RANKS, GRAM).by_size[GRAM]
    # The place in the low bits makes the first of equal ranks the smallest.
    bits = np.uint64(CHUNK.bit_length())
    placed = gram >> bits << bits | np.arange(len(gram), dtype=np.uint64)
    anchor = (_smallest(placed, span) & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    return first, np.diff(np.append(first, len(anchor))), anchor[first]


def _cut(first: np.ndarray, n: np.ndarray, anchor: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The blocks cut where the distance to the anchor is a multiple of ``size``."""
    high, low = (anchor - first) // size, (anchor - first - n + 1) // size
    parts = high - low + 1
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin, end, anchor, part = np.repeat(first, parts), np.repeat(first + n, parts), np.repeat(anchor, parts), np.repeat(high, parts) - nth
    start = np.maximum(begin, anchor - (part + 1) * size + 1)
    return start, np.minimum(end, anchor - part * size + 1) - start, anchor


def _ranked(data: np.ndarray, width: int, size: int, first: np.ndarray, n: np.ndarray, anchor: np.ndarray) -> dict[str, np.ndarray]:
    """Blocks of at most ``size`` windows with the ranks of their cores and of all their bytes."""
    part, length = (anchor - first) // size, width - size + 1
    core = _Ranks(data, _BYTE_RANKS, length).at(anchor - part * size, length)
    check = _Ranks(data, _CHECK_RANKS, width)
    ends = _paired(check.at(first, width), check.at(first + n - 1, width))
    shape = ((anchor - first) * (width + 1) + n).astype(np.uint64)
    return {"core": _paired(core, part.astype(np.uint64)).view(np.int64), "whole": _paired(ends, shape).view(np.int64), "first": first, "n": n, "anchor": anchor}


def _pieces(text: bytes, width: int):
    """(offset, bytes) of parts that together have every window once."""
    for at in range(0, max(0, len(text) - width + 1), CHUNK):
        yield at, np.frombuffer(text[at : at + CHUNK + width - 1], np.uint8)


def _frame(parts: list[dict]) -> pd.DataFrame:
    """One frame of the blocks of many texts.

    Blocks equal to an earlier one of the frame are marked as repeated.  They need no
    comparison, so they get a core of their own, which spreads them over all tasks.
    """
    size = [len(p["first"]) for p in parts]
    ids = np.repeat(np.array([p.pop("doc_id") for p in parts], np.int64), size)
    rows = {c: np.concatenate([p[c] for p in parts]) for c in parts[0]} | {"doc_id": ids}
    order = np.lexsort([rows[c] for c in ("first", "doc_id", "whole", "core")])
    core, whole = rows["core"][order], rows["whole"][order]
    again = order[1:][(core[1:] == core[:-1]) & (whole[1:] == whole[:-1])]
    rows["again"] = np.zeros(len(ids), bool)
    rows["again"][again] = True
    rows["core"][again] = _paired(ids[again].view(np.uint64), rows["first"][again].astype(np.uint64)).view(np.int64)
    return pd.DataFrame(rows)


_BLOCK = "core long, whole long, first int, n int, anchor int, doc_id long, again boolean"


def _compared(blocks: DataFrame) -> DataFrame:
    """(doc_id, first, n, anchor, again): blocks equal to an earlier one, and those that share only their core with others."""
    equal = Window.partitionBy("core").orderBy("whole", "doc_id", "first")
    group = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    again = F.col("again") | F.coalesce(F.lag("whole").over(equal) == F.col("whole"), F.lit(False))
    mixed = F.first("whole").over(group) != F.last("whole").over(group)
    found = blocks.select("doc_id", "first", "n", "anchor", again.alias("again"), mixed.alias("mixed"))
    return found.where("again or mixed").drop("mixed")


def _with_blocks(docs: DataFrame, blocks: DataFrame, how: str) -> DataFrame:
    """Documents with their blocks as arrays; a document has no more blocks than bytes."""
    listed = blocks.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n", "anchor")).alias("blocks"))
    return docs.join(listed, "doc_id", how).select("doc_id", "text", *(F.col(f"blocks.{c}").alias(c) for c in ("first", "n", "anchor")))


def _repeated_blocks(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, first, n): blocks of windows that all start earlier too."""

    def begin(batches):
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for at, data in _pieces(text.encode(), width):
                    rows = _ranked(data, width, width - GRAM + 1, *_first_blocks(data, width))
                    found.append(rows | {"doc_id": doc_id, "first": rows["first"] + at, "anchor": rows["anchor"] + at})
            if found:
                yield _frame(found)

    def refine(size, batches):
        for batch in batches:
            found = []
            for doc_id, text, *blocks in zip(*(batch[c] for c in ("doc_id", "text", "first", "n", "anchor"))):
                first, n, anchor = (b.astype(np.int64) for b in blocks)
                for at, data in _pieces(text.encode(), width):
                    here = first // CHUNK == at // CHUNK
                    if here.any():
                        rows = _ranked(data, width, size, *_cut(first[here] - at, n[here], anchor[here] - at, size))
                        found.append(rows | {"doc_id": doc_id, "first": rows["first"] + at, "anchor": rows["anchor"] + at})
            if found:
                yield _frame(found)

    size = width - GRAM + 1
    state = materialize(_compared(docs.mapInPandas(begin, _BLOCK)), "blocks")
    repeated = state.where("again")
    while size > 1:
        size = max(1, size // PARTS)
        smaller = _with_blocks(docs, state.where("not again"), "inner").mapInPandas(partial(refine, size), _BLOCK)
        state = materialize(_compared(smaller), "blocks")
        repeated = repeated.union(state.where("again"))
    return repeated.select("doc_id", "first", "n", "anchor")


def remove_repeats(docs: DataFrame, width: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document.

    Removes each byte covered by a ``width``-byte string that starts earlier too, in the same
    document or one of a smaller id.  ``width`` is at least 32; doc_id is unique.  Null texts
    are empty.  ``kept`` holds the remaining bytes, which may part a character.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    removed = _repeated_blocks(texts, width)

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text, first, n in zip(*(batch[c] for c in ("doc_id", "text", "first", "n"))):
                data = np.frombuffer(text.encode(), np.uint8)
                cover = np.zeros(len(data) + 1, np.int32)
                if first is not None:
                    np.add.at(cover, first, 1)
                    np.add.at(cover, first + n + width - 1, -1)
                gone = np.cumsum(cover[:-1]) > 0
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
                rows.append((doc_id, len(data), np.count_nonzero(gone), spans, data[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return _with_blocks(texts, removed, "left").mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps when every repeated 100-byte string is removed."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
