"""Vector codes against a search of every codebook entry."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from clientscope.llm import vector_codes
from conftest import data_dir


def by_search(whole: np.ndarray, entries: np.ndarray, rounds: int):
    """Codebooks, codes and errors of rows cut into parts, comparing each with all entries."""
    books = entries.copy()
    for step in range(rounds + 1):
        squares = ((whole[:, :, None, :] - books[None]) ** 2).sum(-1)
        codes = squares.argmin(-1)
        if step < rounds:
            for part, book in enumerate(books):
                for k in set(codes[:, part]):
                    own = whole[codes[:, part] == k, part]
                    book[k] = own.sum(0) // len(own)
    return books, codes, squares.min(-1).sum(1)


def test_nearest_entries_with_ties():
    rng = np.random.default_rng(3)
    for width in (1, 2, 5):
        for size in (1, 7, 64):
            entries, rows = rng.integers(-4, 4, (size, width)), rng.integers(-9, 9, (500, width))
            squares = ((rows[:, None] - entries) ** 2).sum(-1)
            best, error = vector_codes.Codebook(entries).nearest(rows)
            assert (best == squares.argmin(1)).all() and (error == squares.min(1)).all()


def test_codes_of_odd_vectors(spark):
    # Made up: repeated and negative vectors, a short one, one of huge components, and some that can't be used.
    vectors = [[0.5, -0.5, 1.0, 2.0, 0.1], [0.5, -0.5, 1.0, 2.0, 0.1], [3.0, 1.0], [1e30, -1e30, 0.0, 0.0, 0.0], [], None, [float("nan")] * 5, [None] * 5, [float("inf")] * 5]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id int, embedding array<double>, code string")
    whole = vector_codes.whole_vectors(df, 2)
    codes = vector_codes.learn_codes(whole, 2, 3)
    rows = np.zeros((5, 6), np.int64)
    for i, v in enumerate(vectors[:5]):
        rows[i, : len(v)] = np.clip(np.floor(256 * np.array(v)), -vector_codes.LIMIT, vector_codes.LIMIT)
    parts = rows.reshape(5, 2, 3)
    books, want, error = by_search(parts, parts[:3].transpose(1, 0, 2), 2)
    got = whole.select("vec_id", codes.encode(F.col("whole")).alias("c")).orderBy("vec_id").collect()
    assert (codes.entries == books).all()
    assert [(r.vec_id, r.c.code, r.c.error) for r in got] == [(i, bytes(c.tolist()).hex(), e) for i, (c, e) in enumerate(zip(want, error))]
    assert vector_codes.learn_codes(whole.limit(0)) is None
    assert vector_codes.whole_vectors(df.limit(0)).count() == 0


def test_errors_of_all_vectors(spark):
    folder = data_dir("odd")
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect() if r.embedding is not None and np.isfinite(np.array(r.embedding, float)).all()]
    parts = np.floor(256 * np.array([r.embedding for r in rows])).astype(np.int64).reshape(len(rows), 16, -1)
    books, codes, errors = by_search(parts, parts[:64].transpose(1, 0, 2), 2)
    of_label = {}
    for r, e in zip(rows, errors):
        of_label[r.label] = of_label.get(r.label, 0) + e
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = [(r.vec_id, bytes(c.tolist()).hex(), e, of_label[r.label], digest) for r, c, e in zip(rows, codes, errors)]
    assert sorted(map(tuple, vector_codes.vector_code_errors(spark, folder).collect())) == sorted(want)
