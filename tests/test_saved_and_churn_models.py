"""The saved credit model, the churn model and the unscaled prospect segments."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from clientscope.operators.metrics import roc_auc
from clientscope.plans.bank import credit, prospects, summary
from clientscope.plans.telecom import churn


def test_saved_model_scores_like_the_fitted_one(spark, medium):
    got = {(r.account_id, r.credit_grade): r for r in credit.saved_credit_model_scores(spark, medium).collect()}
    held_out = {(r.account_id, r.credit_grade): r.probability for r in credit.credit_logistic_scores(spark, medium).collect()}
    assert held_out and all(got[k].probability == pytest.approx(p, abs=1e-3) for k, p in held_out.items())
    others = {tuple(r) for r in summary.account_features_complete(spark, medium).where("credit_grade = 'No se presto'").select(*credit.KEYS).collect()}
    assert set(got) == others | set(held_out)
    assert all(r.prediction == (r.probability > 0.5) for r in got.values())


def test_churn_scores(spark, medium):
    scores = churn.subscriber_churn_scores(spark, medium)
    rows = churn.labelled_subscribers(spark.read.parquet(f"{medium}/subscribers.parquet"))
    assert {(r.customerID, r.churned) for r in scores.collect()} == {(r.customerID, r.churned) for r in rows.where("side = 'test'").collect()}
    assert roc_auc(scores, "probability", "churned")[2] > 0.65


def test_churn_rows_keep_gaps_and_drop_copies(spark):
    # Made-up subscribers: a copy, an unknown flag, and missing values.
    columns = "customerID string, gender string, SeniorCitizen string, tenure string, Contract string, MonthlyCharges string, TotalCharges string, Churn string"
    rows = [("a", None, "0", "0", "One year", "?", " ", " YES ")] * 2 + [("b", "Male", "1", "3", None, "2.5", "7.5", "maybe")]
    (only,) = churn.labelled_subscribers(spark.createDataFrame(rows, columns)).collect()
    assert (only.churned, only.gender, only.tenure, only.MonthlyCharges, only.no_MonthlyCharges, only.no_tenure) == (1, None, 0.0, 0.0, 1.0, 0.0)


def test_unscaled_segments_are_the_nearest_centres(spark, small):
    found = prospects.segment_prospects(spark, small, spec=prospects.UNSCALED_FEATURES)
    centres = np.array(found.model.clusterCenters())
    rows = found.held_out.select("segment", vector_to_array("features").alias("x")).collect()
    assert rows and found.features.slot_names()[-9] == "account_id"
    for r in rows:
        distance = ((centres - np.array(r.x)) ** 2).sum(1)
        assert distance[r.segment] == pytest.approx(distance.min())
