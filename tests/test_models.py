"""Invariants of the trained models, which have no exact reference."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from clientscope.operators.models import fit_kmeans, stable_layout
from clientscope.plans.bank import credit, prospects
from clientscope.plans.retail import jobs as retail
from conftest import data_dir
from helpers import collect_sorted


@pytest.fixture(scope="module")
def medium_credit(spark):
    return credit.prepare_credit(spark, data_dir("sf0.01"))


def test_scores_cover_each_held_out_row_once(spark, medium_credit):
    n_test = medium_credit.test.count()
    for scores in (credit.logistic_scores(medium_credit), credit.forest_scores(medium_credit)):
        rows = scores.select("account_id", "credit_grade", "probability", "prediction", "label").collect()
        assert len(rows) == n_test == len({(r.account_id, r.credit_grade) for r in rows})
        assert all(0.0 <= r.probability <= 1.0 for r in rows)
        assert all(r.prediction == int(r.probability > 0.5) for r in rows)


def test_forest_has_ten_leaves_per_row(spark, medium_credit):
    leaves = credit.leaf_rows(credit.forest_scores(medium_credit), credit.KEYS)
    per_row = leaves.groupBy(*credit.KEYS).agg(F.count("*").alias("n"), F.countDistinct("tree").alias("t"))
    assert per_row.where("n != 10 OR t != 10").count() == 0
    assert leaves.where("leaf < 0 OR leaf != floor(leaf)").count() == 0


def test_confusion_sums_to_held_out_rows(spark):
    folder = data_dir("sf0.01")
    table = credit.credit_confusion(spark, folder)
    n_test = credit.account_split(spark, folder)
    totals = {r.model: r.n for r in table.groupBy("model").agg(F.sum("n_rows").alias("n")).collect()}
    borrowers_test = credit.prepare_credit(spark, folder).test.count()
    assert totals == {"logistic_regression": borrowers_test, "random_forest": borrowers_test}
    assert n_test.count() >= borrowers_test


def test_model_comparison_reaches_the_planted_signal(spark):
    rows = {r.model: r for r in credit.credit_model_comparison(spark, data_dir("sf0.1")).collect()}
    assert set(rows) == {"logistic_regression", "random_forest"}
    for r in rows.values():
        assert r.auc >= 0.7
        assert r.n_train > r.n_test > 0


def test_same_inputs_give_same_forest(spark, medium_credit):
    a = collect_sorted(credit.forest_scores(medium_credit).select(*credit.KEYS, "probability"))
    b = collect_sorted(credit.forest_scores(medium_credit).select(*credit.KEYS, "probability"))
    assert a == b


def test_kmeans_recovers_separated_blobs_and_assigns_nearest(spark):
    rng = np.random.default_rng(4)
    centres = np.array([[0, 0], [20, 0], [0, 20], [20, 20], [40, 40]], dtype=float)
    rows = [
        (int(i), int(c), Vectors.dense((centres[c] + rng.normal(0, 0.5, 2)).tolist()))
        for i, c in enumerate(np.repeat(np.arange(5), 60))
    ]
    df = spark.createDataFrame(rows, ["id", "truth", "features"])
    model = fit_kmeans(stable_layout(df, ["id"]), k=5, seed=1)
    scored = model.transform(df).collect()
    found = np.array(model.clusterCenters())
    for r in scored:
        x = r.features.toArray()
        assert r.segment == int(np.argmin(((found - x) ** 2).sum(axis=1)))
    pairs = {(r.truth, r.segment) for r in scored}
    assert len(pairs) == 5 and len({s for _, s in pairs}) == 5


def test_prospect_segments_assign_held_out_accounts(spark):
    folder = data_dir("sf0.01")
    seg = prospects.segment_prospects(spark, folder)
    rows = seg.held_out.select("account_id", "segment", "features").collect()
    assert len({r.account_id for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= set(range(5))
    centres = np.array(seg.model.clusterCenters())
    for r in rows:
        x = r.features.toArray()
        d = ((centres - x) ** 2).sum(axis=1)
        assert d[r.segment] <= d.min() + 1e-9
    same = {}
    for r in rows:
        same.setdefault(tuple(r.features.toArray()), set()).add(r.segment)
    assert all(len(s) == 1 for s in same.values())
    n, k, score = prospects.prospect_silhouette(spark, folder).first()
    assert n == len(rows) and k >= 2 and -1.0 <= score <= 1.0


def test_sales_segments_assign_nearest_centres(spark):
    folder = data_dir("sf0.001")
    seg = retail.segment_lines(retail._split_lines(spark, folder), retail.SEGMENT_FEATURES)
    rows = seg.held_out.collect()
    x, segment = np.array([r.features.toArray() for r in rows]), np.array([r.segment for r in rows])
    centres = np.array(seg.model.clusterCenters())
    squares = ((x[:, None] - centres) ** 2).sum(-1)
    assert (squares[np.arange(len(x)), segment] <= squares.min(1) + 1e-9).all()
    assert retail.sales_segments(spark, folder).groupBy("segment").count().count() == len(set(segment))
    # The mean silhouette, from all pairs of lines.
    apart = (x**2).sum(1)[:, None] + (x**2).sum(1) - 2 * x @ x.T
    own = segment[:, None] == np.arange(len(centres))
    sizes = own.sum(0)
    to = apart @ own / np.maximum(sizes, 1)
    within = to[np.arange(len(x)), segment] * sizes[segment] / np.maximum(sizes[segment] - 1, 1)
    others = np.where(own | (sizes == 0), np.inf, to).min(1)
    score = np.where(sizes[segment] > 1, (others - within) / np.maximum(others, within), 0)
    assert retail.sales_silhouette(spark, folder).first()[2] == pytest.approx(score.mean(), abs=1e-6)


def test_sales_segments_shape(spark):
    folder = data_dir("sf0.001")
    lines = retail.sales_segments(spark, folder)
    assert lines.columns == retail.CLEAN_COLUMNS + ["segment"]
    held_out = retail._split_lines(spark, folder).where("side = 'test'").count()
    assert lines.count() == held_out
    assert {r.segment for r in lines.select("segment").distinct().collect()} <= set(range(5))
    ordinal = retail.sales_segments_ordinal_client(spark, folder)
    assert ordinal.count() == held_out
    n, k, score = retail.sales_silhouette(spark, folder).first()
    assert n == held_out and (score is None or -1.0 <= score <= 1.0)


def test_kmeans_centres_report(spark):
    centres = prospects.prospect_kmeans_centres(spark, data_dir("sf0.001"))
    per_segment = centres.groupBy("segment").count().collect()
    assert len(per_segment) >= 2 and len({r["count"] for r in per_segment}) == 1


def test_prospect_segment_profile_matches_assignments(spark):
    folder = data_dir("sf0.001")
    seg = prospects.segment_prospects(spark, folder)
    rows = seg.held_out.select("segment", "total_amount").collect()
    profile = prospects.prospect_segment_profile(spark, folder)
    sizes = {r.segment: r.n_accounts for r in profile.where("feature = 'total_amount'").collect()}
    means = {r.segment: r.mean for r in profile.where("feature = 'total_amount'").collect()}
    want = {}
    for r in rows:
        want.setdefault(r.segment, []).append(r.total_amount)
    assert sizes == {s: len(v) for s, v in want.items()}
    for s, v in want.items():
        assert means[s] == pytest.approx(sum(v) / len(v), rel=1e-9)


def test_sales_segment_profile_matches_assignments(spark):
    folder = data_dir("sf0.001")
    held_out = retail.segment_lines(retail._split_lines(spark, folder), retail.SEGMENT_FEATURES).held_out
    rows = held_out.select("segment", "marca", "pago").collect()
    profile = {r.segment: r for r in retail.sales_segment_profile(spark, folder).collect()}
    by_segment = {}
    for r in rows:
        by_segment.setdefault(r.segment, []).append(r)
    assert set(profile) == set(by_segment)
    for s, lines in by_segment.items():
        p = profile[s]
        assert p.n_lines == len(lines)
        assert p.mean_pago == pytest.approx(sum(float(x.pago) for x in lines) / len(lines), rel=1e-9)
        counts = {}
        for x in lines:
            counts[x.marca] = counts.get(x.marca, 0) + 1
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0]
        assert (p.top_marca, p.top_marca_lines) == best


def test_one_class_training_still_scores_both_classes(spark):
    from helpers import district, write_tables
    import datetime as dt

    # Made-up bank with only good loans among borrowers.
    t0 = dt.datetime(2024, 1, 1)
    accounts = [(i, 1, "POPLATEK MESICNE", "190101") for i in range(1, 41)]
    loans = [(i, i, "200101", "1000", "12", "90", "A") for i in range(1, 41)]
    trans = [(i * 10 + j, i, "240101", "CREDIT", None, str(10 + j + i), "0", " ", None, None, t0)
             for i in range(1, 41) for j in range(3)]
    folder = write_tables(spark, {"districts": [district(1)], "bank_accounts": accounts,
                                  "loans": loans, "bank_trans": trans})
    data = credit.prepare_credit(spark, folder)
    models = credit.fit_credit_models(data)
    for name, model in models.items():
        rows = credit.score_held_out(model, data, name).collect()
        assert len(rows) == data.n_test
        assert all(r.label == 0 and 0.0 <= r.probability <= 1.0 for r in rows)
    auc = {r.model: r.auc for r in credit.credit_model_comparison(spark, folder).collect()}
    assert auc == {"logistic_regression": None, "random_forest": None}


def test_score_deciles_match_brute_force(spark):
    import math
    import random

    rnd = random.Random(8)
    rows = [("m1" if i % 2 else "m2", i, "g", int(rnd.random() < 0.3), round(rnd.random(), 2), 0) for i in range(137)]
    scores = spark.createDataFrame(
        rows, "model string, account_id long, credit_grade string, label int, probability double, prediction int"
    )
    got = {(r.model, r.decile): (r.n_rows, r.n_bad) for r in credit.score_deciles(scores).collect()}
    want = {}
    for model in ("m1", "m2"):
        ranked = sorted((r for r in rows if r[0] == model), key=lambda r: (-r[4], r[1], r[2]))
        n = len(ranked)
        for p, r in enumerate(ranked):
            band = 1 + math.floor(10 * p / n)
            a, b = want.get((model, band), (0, 0))
            want[(model, band)] = (a + 1, b + r[3])
    assert got == want


def test_class_probabilities_sum_to_one(spark, medium_credit):
    from pyspark.ml.functions import vector_to_array

    models = credit.fit_credit_models(medium_credit)
    held_out = medium_credit.features.transform(medium_credit.test)
    for model in models.values():
        sums = model.transform(held_out).select(
            F.aggregate(vector_to_array("probability"), F.lit(0.0), lambda acc, x: acc + x).alias("s")
        )
        assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_kmeans_centres_name_every_slot(spark):
    from clientscope.plans.bank.summary import NUMERIC_FEATURES

    centres = prospects.prospect_kmeans_centres(spark, data_dir("sf0.001"))
    first = [r.feature for r in centres.where("segment = 0").orderBy("slot").collect()]
    assert first[-len(NUMERIC_FEATURES):] == NUMERIC_FEATURES
    assert first[0].startswith("usage_frequency[") and any(f.startswith("region[") for f in first)
