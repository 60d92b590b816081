"""Fill-in-the-middle examples: a text cut into prefix, middle and suffix and put in another order.

Texts are cut as the UTF-8 bytes that Arrow holds, and a :class:`ByteIndex` converts between
bytes and code points.  It lists only the characters of several bytes, so plain ASCII texts
cost no index at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What starts the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
#: Texts of about this many bytes are returned at once.
_BYTES_AT_ONCE = 1 << 25
EXAMPLE = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class ByteIndex:
    """Converts between code points and bytes of a UTF-8 text.

    ``chars`` holds the positions of characters of several bytes, in code points, and
    ``excess`` how many bytes more than code points lie before each of them, then in the
    whole text.  Between two such characters both positions grow alike.
    """

    def __init__(self, data: np.ndarray) -> None:
        starts = np.flatnonzero(data >= 0xC0)
        lead = data[starts]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)])
        self.starts = starts
        self.chars = starts - self.excess[:-1]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        return chars + self.excess[np.searchsorted(self.chars, chars)]

    def to_chars(self, at: np.ndarray) -> np.ndarray:
        return at - self.excess[np.searchsorted(self.starts, at)]


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four reproducible 32-bit numbers of a document: two for the cuts, one each for rate and form."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _cuts(data: np.ndarray, index: ByteIndex, unit: str, first: int, second: int) -> tuple[int, np.ndarray]:
    """The number of units, and the bytes after which prefix and middle end."""
    if unit == "char":
        n = len(data) - int(index.excess[-1])
        return n, index.to_bytes(np.sort([first % (n + 1), second % (n + 1)]))
    ends = np.flatnonzero(data == 0x0A) + 1
    if len(data) and (not len(ends) or ends[-1] < len(data)):
        ends = np.append(ends, len(data))
    n = len(ends)
    return n, np.concatenate([[0], ends])[np.sort([first % (n + 1), second % (n + 1)])]


def infill(docs: DataFrame, unit: str = "line", rate: int = 100, suffix_first: int = 50, seed: int = 7, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    Texts are cut between units, ``line`` or ``char``, of which they have ``n``.  ``rate`` per
    cent of them become examples; of these, ``suffix_first`` per cent take the form ``spm``
    (suffix, prefix, middle) and the others ``psm``.  The rest, empty and null texts, and
    texts that hold a sentinel are ``plain``: unchanged, without lengths.  Other columns are
    left out.
    """
    if unit not in ("line", "char"):
        raise ValueError(f"unit {unit!r} is neither 'line' nor 'char'")
    marks = [s.encode() for s in sentinels]

    def example(doc_id: int | None, text: pa.Scalar) -> tuple:
        raw = text.as_buffer() if text.is_valid else pa.py_buffer(b"")
        data, whole = np.frombuffer(raw, np.uint8), raw.to_pybytes()
        index, (first, second, used, form) = ByteIndex(data), draws(seed, doc_id)
        n, (a, b) = _cuts(data, index, unit, first, second)
        if not whole or any(m in whole for m in marks) or used % 100 >= rate:
            return doc_id, n, "plain", None, None, whole
        before, until = index.to_chars(np.array([a, b])).tolist()
        prefix, middle, suffix = marks[0] + whole[:a], marks[2] + whole[a:b], marks[1] + whole[b:]
        name, start = ("spm", suffix + prefix) if form % 100 < suffix_first else ("psm", prefix + suffix)
        return doc_id, n, name, before, until - before, start + middle

    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in EXAMPLE.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].cast(pa.string())], names)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append(example(doc_id, text))
                size += len(rows[-1][-1])
                if size > _BYTES_AT_ONCE:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(examples, EXAMPLE)


def restore(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, "|".join(rf"\Q{s}\E" for s in sentinels))
    at = lambda i: F.get(parts, F.lit(i))
    return F.when(form == "plain", output).when(form == "psm", F.concat(at(1), at(3), at(2))).otherwise(F.concat(at(2), at(3), at(1)))


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's example, cut between lines, and of the text restored from it."""
    made = infill(spark.read.parquet(f"{data_dir}/documents.parquet"))
    restored = restore(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
