"""Profiles of the account features: top accounts, frequencies, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.operators.profile import category_profile, null_audit, numeric_summary
from clientscope.operators.ranking import top_k
from clientscope.plans.bank.summary import (
    NUMERIC_FEATURES,
    BankTables,
    account_features_frame,
    complete_features,
)

# Categorical account columns profiled by value frequency.
PROFILED_CATEGORIES = ["account_id", "credit_grade", "usage_frequency", "region"]


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_features_frame(BankTables.load(spark, data_dir))


def top_accounts_by_amount(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k accounts with the largest turnover (NULL last), ties by id and grade."""
    order = [
        F.col("total_amount").desc_nulls_last(),
        F.col("account_id").asc(),
        F.col("credit_grade").asc(),
    ]
    return top_k(_features(spark, data_dir), k, order)


def account_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value frequencies of id, grade, frequency and region over complete rows."""
    return category_profile(complete_features(_features(spark, data_dir)), PROFILED_CATEGORIES)


def account_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric feature over complete rows."""
    return numeric_summary(complete_features(_features(spark, data_dir)), NUMERIC_FEATURES)


def account_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account feature rows before and after dropping incomplete rows."""
    return null_audit(_features(spark, data_dir))
