"""Vocabularies, encoders and metrics, checked against brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from clientscope.operators.features import (
    FeatureSpec,
    explode_vector,
    fit_features,
    learn_vocabulary,
)
from clientscope.operators.metrics import confusion, roc_auc, silhouette


def test_vocabulary_by_count_then_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c"]], "v string")
    vocab = learn_vocabulary(df, "v")
    assert vocab.size == 3
    assert sorted((r["value"], r["index"]) for r in vocab.table.collect()) == [("a", 1), ("b", 2), ("c", 0)]


def test_one_hot_unseen_and_null_are_zeros(spark):
    train = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c"]], "v string")
    fitted = fit_features(train, FeatureSpec(one_hot=["v"]))
    rows = spark.createDataFrame([(v,) for v in ["c", "a", "b", "zz", None]], "v string")
    got = {r.v: r.features.toArray().tolist() for r in fitted.transform(rows).collect()}
    assert got == {"c": [1.0, 0.0, 0.0], "a": [0.0, 1.0, 0.0], "b": [0.0, 0.0, 1.0],
                   "zz": [0.0, 0.0, 0.0], None: [0.0, 0.0, 0.0]}


def test_capped_vocabulary_shares_one_slot(spark):
    train = spark.createDataFrame([(v,) for v in "aaabbc"], "v string")
    fitted = fit_features(train, FeatureSpec(one_hot=["v"], max_values=2))
    rows = spark.createDataFrame([(v,) for v in ["a", "b", "c", "new"]], "v string")
    got = {r.v: r.features.toArray().tolist() for r in fitted.transform(rows).collect()}
    assert got == {"a": [1.0, 0.0, 0.0], "b": [0.0, 1.0, 0.0], "c": [0.0, 0.0, 1.0], "new": [0.0, 0.0, 1.0]}
    assert fitted.slot_names() == ["v[0]", "v[1]", "v[other]"]


def test_ordinal_and_scaled_numeric(spark):
    train = spark.createDataFrame([("x", 1.0), ("x", 3.0), ("y", 5.0)], "c string, n double")
    fitted = fit_features(train, FeatureSpec(ordinal=["c"], numeric=["n"], scale_numeric=True))
    rows = spark.createDataFrame([("y", 4.0), ("unseen", 2.0)], "c string, n double")
    got = {r.c: r.features.toArray().tolist() for r in fitted.transform(rows).collect()}
    assert got["y"] == [1.0, pytest.approx(2.0)]
    assert got["unseen"] == [2.0, pytest.approx(1.0)]


def test_explode_vector(spark):
    df = spark.createDataFrame([(1, Vectors.dense([0.5, 2.0]))], ["k", "v"])
    assert [tuple(r) for r in explode_vector(df, "v", ["k"]).collect()] == [(1, 0, 0.5), (1, 1, 2.0)]


def _pairwise_auc(pairs):
    pos = [s for lab, s in pairs if lab > 0.5]
    neg = [s for lab, s in pairs if lab <= 0.5]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_small_case(spark):
    pairs = [(0, 0.0), (0, 0.0), (0, 1.0), (1, 1.0), (2, 0.0), (2, 2.0), (3, 1.0)]
    df = spark.createDataFrame(pairs, "label int, score double")
    n_pos, n_neg, auc = roc_auc(df, "score", "label")
    assert (n_pos, n_neg) == (4, 3)
    assert auc == pytest.approx(0.75) and auc == pytest.approx(_pairwise_auc(pairs))


def test_roc_auc_matches_pairwise_with_ties(spark):
    rnd = random.Random(11)
    pairs = [(rnd.random() < 0.3, float(rnd.randint(0, 20))) for _ in range(400)]
    pairs = [(int(a), b) for a, b in pairs]
    df = spark.createDataFrame(pairs, "label int, score double").repartition(4)
    assert roc_auc(df, "score", "label")[2] == pytest.approx(_pairwise_auc(pairs), rel=1e-12)


def test_roc_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "label int, score double")
    assert roc_auc(df, "score", "label") == (2, 0, None)


def _sq_dist(x, y):
    return sum((a - b) ** 2 for a, b in zip(x, y))


def _pairwise_silhouette(points):
    clusters = {}
    for x, c in points:
        clusters.setdefault(c, []).append(x)
    scores = []
    for i, (x, c) in enumerate(points):
        own = [y for j, (y, d) in enumerate(points) if d == c and j != i]
        if not own:
            scores.append(0.0)
            continue
        a = sum(_sq_dist(x, y) for y in own) / len(own)
        b = min(sum(_sq_dist(x, y) for y in ys) / len(ys) for d, ys in clusters.items() if d != c)
        scores.append(0.0 if a == b else (b - a) / max(a, b))
    return sum(scores) / len(scores)


def test_silhouette_small_case(spark):
    pts = [((0.0,), 0), ((1.0,), 0), ((3.0,), 0), ((10.0,), 1), ((12.0,), 1), ((30.0,), 2)]
    df = spark.createDataFrame([(Vectors.dense(list(x)), c) for x, c in pts], ["f", "c"])
    n, k, score = silhouette(df, "f", "c")
    assert (n, k) == (6, 3)
    assert score == pytest.approx(0.791234654037794, rel=1e-12)
    assert score == pytest.approx(_pairwise_silhouette(pts), rel=1e-12)


def test_silhouette_matches_pairwise_2d(spark):
    rnd = random.Random(2)
    pts = [((rnd.gauss(c * 3, 1), rnd.gauss(0, 1)), c) for c, _ in itertools.product(range(3), range(40))]
    df = spark.createDataFrame([(Vectors.dense(list(x)), c) for x, c in pts], ["f", "c"])
    assert silhouette(df, "f", "c")[2] == pytest.approx(_pairwise_silhouette(pts), rel=1e-9)


def test_silhouette_one_cluster_is_null(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0]), 0), (Vectors.dense([2.0]), 0)], ["f", "c"])
    assert silhouette(df, "f", "c") == (2, 1, None)


def test_confusion(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (1, 1), (0, 0)], "label int, prediction int")
    got = sorted(tuple(r) for r in confusion(df, "label", "prediction").collect())
    assert got == [(0, 0, 1), (1, 0, 1), (1, 1, 2)]
    assert confusion(df, "label", "prediction").agg(F.sum("n_rows")).first()[0] == 4
