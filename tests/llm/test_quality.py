"""Quality scores: held-out accuracy, the kernel that the features stand for, and odd texts."""

from __future__ import annotations

import random
import zlib

import numpy as np

from clientscope.llm import quality
from conftest import data_dir


def test_held_out_accuracy(spark, medium):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium}/labels.parquet").dropna().collect()}
    rows = quality.document_quality(spark, medium).collect()
    assert len(rows) == spark.read.parquet(f"{medium}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert len(held) > 50 and np.mean(held) >= 0.95


def test_features_stand_for_a_gaussian_kernel():
    rows = np.random.default_rng(1).standard_normal((30, len(quality.STATISTICS)))
    model = quality.QualityModel(np.zeros(rows.shape[1]), np.ones(rows.shape[1]))
    x = model.features(rows)[:, :-1]
    squares = ((rows[:, None] - rows) ** 2).sum(-1)
    assert np.abs(x @ x.T - np.exp(-squares / (2 * rows.shape[1]))).max() < 0.3


def test_summed_equations_equal_those_of_all_rows(spark):
    rng = np.random.default_rng(2)
    stats, y, fold = rng.standard_normal((90, len(quality.STATISTICS))), rng.integers(0, 2, 90), np.arange(90) % quality.FOLDS
    model = quality.QualityModel(np.zeros(stats.shape[1]), np.ones(stats.shape[1]))
    rows = spark.createDataFrame([(s.tolist(), float(q), int(k)) for s, q, k in zip(stats, y, fold)], "stats array<double>, quality double, fold int").repartition(5)
    products, targets = quality._equations(model, rows)
    x = model.features(stats)
    for k in range(quality.FOLDS):
        own = x[fold == k]
        assert np.allclose(products[k], own.T @ own) and np.allclose(targets[k], own.T @ y[fold == k])


def test_odd_texts_and_tables(spark):
    pick = random.Random(5)
    good = lambda: " ".join(pick.choice(["river", "stone", "cloud", "table"]) + pick.choice("abcdef") for _ in range(60)).capitalize() + "."
    texts = [good() if i % 2 else good().upper().replace(" ", "!! ") for i in range(120)] + [None, "", " \n", "퟿\U0001f600", "long" * 500_000]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(1, None), (None, 1), (3, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    got = {r.doc_id: r.score for r in model.score(docs).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] > 0.5) == bool(i % 2) for i in range(100, 120))
    assert quality.fit_quality(docs, labels.limit(0)) is None and quality.fit_quality(docs.limit(0), labels) is None
    assert model.score(docs.limit(0)).count() == 0
