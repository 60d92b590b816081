"""Fill-in-the-middle examples against a plain version on decoded texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientscope.llm import infilling
from conftest import data_dir

UNITS = {"line": r"[^\n]*\n|[^\n]+", "char": r"(?s:.)"}
# Made up: empty, wordless and multibyte texts, a very long one, and one that holds a sentinel.
TEXTS = [None, "", "\n", "\n\nend", "one line", "é\nß😀\n中文 text\nlast\n", "a <P> b\nc", "<\nS>\n<\nM", "zeile ü\n" * 90_000]


def plain(doc_id, text, unit, rate, suffix_first):
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return doc_id, len(units), "plain", None, None, text
    spm = h[3] % 100 < suffix_first
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 4)] + [(None, "no id\nat all", "x"), (3, TEXTS[3], "x")]
    return spark.createDataFrame(rows, "doc_id int, text string, output string")


@pytest.mark.parametrize(("unit", "rate", "suffix_first"), [("line", 100, 50), ("char", 100, 50), ("char", 60, 0)])
def test_examples(docs, unit, rate, suffix_first):
    made = infilling.infill(docs, unit, rate, suffix_first)
    got = made.withColumn("restored", infilling.restore(F.col("output"), F.col("form"))).collect()
    want = [(*plain(r.doc_id, r.text, unit, rate, suffix_first), r.text or "") for r in docs.collect()]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table_and_unknown_unit(docs):
    assert infilling.infill(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        infilling.infill(docs, "page")


def test_byte_index():
    text = "aé中😀b"
    index = infilling.ByteIndex(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    at = [len(text[:i].encode()) for i in chars]
    assert index.to_bytes(chars).tolist() == at and index.to_chars(np.array(at)).tolist() == chars.tolist()


def test_digests_of_all_documents(spark):
    folder = data_dir("odd")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        *facts, output = plain(r.doc_id, r.text, "line", 100, 50)
        want.add((*facts, digest(output), digest(r.text or "")))
    assert {tuple(r) for r in infilling.document_infills(spark, folder).collect()} == want
