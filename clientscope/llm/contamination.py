"""Benchmark contamination by a distributed positional inverted index.

``build_index`` stores, for each segment of about a million words, every term with the
sorted positions where it stands.  ``search`` looks windows of test words up in it: it
starts from the rarest term of a window, shifts each list by the term's place in the
window and intersects them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.session import materialize

SEGMENT_WORDS = 1 << 20
WINDOWS_AT_ONCE = 1_000_000
#: Digits, a-z and every byte of a non-ASCII letter are part of a word; the rest parts words.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)
_INDEX = "segment long, doc_ids array<long>, n_words array<int>, terms binary, sizes binary, positions binary"


def words(text: str | None) -> list[bytes]:
    """The words of a text in lower case (A-Z only), as UTF-8; none for null."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _segment(number: int, ids: list, lengths: list[int], tokens: list[bytes]) -> dict:
    codes, terms = pd.factorize(np.array(tokens, dtype=object))
    return {
        "segment": [number], "doc_ids": [ids], "n_words": [lengths], "terms": [b" ".join(terms)],
        "sizes": [np.bincount(codes, minlength=len(terms)).astype("<i4").tobytes()],
        "positions": [np.argsort(codes, kind="stable").astype("<i4").tobytes()],
    }


def build_index(docs: DataFrame) -> DataFrame:
    """Store the postings of all words of ``docs`` (doc_id, text), one row for each segment.

    A document is never parted; wordless and null texts are listed with no words.
    """

    def postings(batches):
        number = TaskContext.get().partitionId() << 32
        ids, lengths, tokens = [], [], []
        schema = pa.schema([("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())),
                            ("terms", pa.binary()), ("sizes", pa.binary()), ("positions", pa.binary())])
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = words(text.as_py())
                ids.append(doc_id)
                lengths.append(len(found))
                tokens += found
                if len(tokens) >= SEGMENT_WORDS:
                    yield pa.RecordBatch.from_pydict(_segment(number, ids, lengths, tokens), schema)
                    number, ids, lengths, tokens = number + 1, [], [], []
        if ids:
            yield pa.RecordBatch.from_pydict(_segment(number, ids, lengths, tokens), schema)

    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(postings, _INDEX), "postings")


def _windows(items: DataFrame, size: int) -> DataFrame:
    """(item_id, words): every run of ``size`` words, or all words of a shorter item."""

    def cut(batches):
        for batch in batches:
            rows = [(i, b" ".join(w[k : k + size])) for i, t in zip(batch["item_id"], batch["text"]) if (w := words(t)) for k in range(max(1, len(w) - size + 1))]
            yield pd.DataFrame(rows, columns=["item_id", "words"])

    return items.select(F.col("item_id").cast("string"), "text").mapInPandas(cut, "item_id string, words binary")


def _starts(terms: list[bytes], lists: dict[bytes, np.ndarray], slop: int) -> np.ndarray:
    """Where the window begins: lists are met from the rarest on, each moved back by its term's place."""
    if any(t not in lists for t in terms):
        return np.empty(0, np.int64)
    order = sorted(range(len(terms)), key=lambda k: len(lists[terms[k]]))
    starts = lists[terms[order[0]]].astype(np.int64) - order[0]
    for k in order[1:]:
        if not len(starts):
            break
        there = lists[terms[k]]
        at = np.searchsorted(there, starts + k - slop)
        starts = starts[(at < len(there)) & (there[np.minimum(at, len(there) - 1)] <= starts + k + slop)]
    return starts


def _merged(found: np.ndarray) -> np.ndarray:
    """Rows (item, doc, start, end) with overlapping or touching runs of an item made one."""
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(found[:, 0]) != 0) | (np.diff(found[:, 1]) != 0) | (found[1:, 2] > found[:-1, 3])
    first = np.flatnonzero(new)
    out = found[first]
    out[:, 3] = np.maximum.reduceat(found[:, 3], first)
    return out


def search(index: DataFrame, items: DataFrame, size: int = 10, slop: int = 0) -> DataFrame:
    """Spans of documents in which windows of the test ``items`` (item_id, text) stand.

    Gives (segment, doc, item_id, start, end, exact): ``doc`` is the place of the document
    in its segment, start and end count its words.  With ``slop``, windows whose words each
    stand within that many places of where the phrase has them are found too, as rows with
    ``exact`` false.  Windows are searched in blocks of bounded size, so a large test set
    costs more passes and not more memory.
    """
    windows = materialize(_windows(items, size), "windows")
    blocks = 1 + windows.count() // WINDOWS_AT_ONCE
    spans = None
    for k in range(blocks):
        block = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k).groupBy("words").agg(F.collect_set("item_id").alias("items"))
        wanted = index.sparkSession.sparkContext.broadcast([(bytes(r.words).split(), r["items"]) for r in block.collect()])
        found = index.select("segment", "n_words", "terms", "sizes", "positions").mapInArrow(_searcher(wanted, slop), "segment long, doc int, item_id string, start int, end int, exact boolean")
        spans = found if spans is None else spans.union(found)
    return spans


def _searcher(wanted, slop: int):
    def look(batches):
        known = {t for terms, _ in wanted.value for t in terms}
        names = sorted({i for _, items in wanted.value for i in items})
        code = {i: k for k, i in enumerate(names)}
        for batch in batches:
            for k in range(batch.num_rows):
                row = {n: batch[n][k] for n in batch.schema.names}
                ends = np.cumsum(row["n_words"].values.to_numpy(), dtype=np.int64)
                stops = np.cumsum(np.frombuffer(row["sizes"].as_buffer(), "<i4"), dtype=np.int64)
                positions = np.frombuffer(row["positions"].as_buffer(), "<i4")
                lists = {t: positions[stops[i - 1] if i else 0 : stops[i]] for i, t in enumerate(row["terms"].as_py().split()) if t in known}
                for exact in (True, False) if slop else (True,):
                    found = [np.empty((0, 4), np.int64)]
                    for terms, items in wanted.value:
                        starts = _starts(terms, lists, 0 if exact else slop)
                        if not len(starts):
                            continue
                        doc = np.searchsorted(ends, starts, side="right")
                        inside = (starts >= 0) & (starts + len(terms) <= ends[np.minimum(doc, len(ends) - 1)])
                        starts, doc = starts[inside], doc[inside]
                        found += [np.column_stack([np.full(len(starts), code[i]), doc, starts, starts + len(terms)]) for i in items]
                    if len(spans := np.concatenate(found)):
                        item, doc, start, end = _merged(spans).T
                        before = np.concatenate([[0], ends])[doc]
                        yield pa.RecordBatch.from_pydict({
                            "segment": pa.array(np.full(len(doc), row["segment"].as_py())), "doc": pa.array(doc.astype(np.int32)),
                            "item_id": pa.array([names[i] for i in item], pa.string()), "start": pa.array((start - before).astype(np.int32)),
                            "end": pa.array((end - before).astype(np.int32)), "exact": pa.array(np.full(len(doc), exact))})

    return look


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window, each once; ``item_ids``
    are the items with such windows, as sorted strings.  Items without an id or words find nothing.
    """
    index = build_index(docs)
    listed = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("doc", "of"))
    spans = search(index, items.where("item_id is not null"), size)
    # The fold keeps how far the sorted spans reach and adds what each adds beyond that.
    reach = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", "end"))), F.struct(F.lit(0).alias("to"), F.lit(0).alias("hit")),
        lambda a, s: F.struct(F.greatest(a["to"], s["end"]).alias("to"), (a["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["to"], s["start"]))).alias("hit")),
    )["hit"]
    hits = spans.groupBy("segment", "doc").agg(reach.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return listed.join(hits, ["segment", "doc"], "left").select(
        F.col("of.doc_ids").alias("doc_id"), F.col("of.n_words").cast("long").alias("n_words"),
        F.coalesce(F.col("n_hit").cast("long"), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat ten-word windows of benchmark items, and of which."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
