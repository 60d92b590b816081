"""Per-account activity, credit grade and district facts.

The account summary aggregates the transaction log *before* joining it, so
each join sees one row per account instead of one per transaction:

1. ``current_transactions``: the load log reduced to the latest version of
   each transaction (one shuffle by transaction id, which is never skewed).
2. ``account_activity``: count and exact decimal turnover per account, with
   partial aggregation before the shuffle, so the busy corporate account
   costs one partial row per task.
3. ``loan_grades``: one row per account and distinct credit grade, counted
   in a single aggregation keyed by account.
4. The accounts take their district facts from the small district table
   (a lookup Spark broadcasts by its size), then the three per-account
   frames are joined on ``account_id``; Spark keeps them hash-partitioned
   on that key, so no join re-shuffles another's output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.functions.expressions import (
    CREDIT_GRADES,
    NO_LOAN_GRADE,
    credit_grade,
    parse_money,
    parse_number,
    usage_frequency,
)
from clientscope.operators.profile import complete_row
from clientscope.operators.versions import latest_versions
from clientscope.plans.tables import read_table
from clientscope.sources.catalog import replace_view

# District facts of the account summary: output name -> district column.
SUMMARY_DISTRICT_FACTS = {"region": "A3", "avg_salary": "A11", "entrepreneurs": "A14"}
# Further numeric district facts of the modelling features.
EXTRA_DISTRICT_FACTS = {"inhabitants": "A4", "urban_ratio": "A10", "unemployment": "A13", "crimes": "A16"}

SUMMARY_COLUMNS = [
    "account_id", "n_transactions", "total_amount", "credit_grade",
    "usage_frequency", "region", "avg_salary", "entrepreneurs",
]
FEATURE_COLUMNS = SUMMARY_COLUMNS + list(EXTRA_DISTRICT_FACTS)
NUMERIC_FEATURES = [
    "n_transactions", "total_amount", "avg_salary", "entrepreneurs",
    "inhabitants", "urban_ratio", "unemployment", "crimes",
]


@dataclass(frozen=True)
class BankTables:
    trans: DataFrame
    accounts: DataFrame
    loans: DataFrame
    districts: DataFrame

    @staticmethod
    def load(spark: SparkSession, data_dir: str) -> "BankTables":
        return BankTables(
            trans=read_table(spark, data_dir, "bank_trans"),
            accounts=read_table(spark, data_dir, "bank_accounts"),
            loans=read_table(spark, data_dir, "loans"),
            districts=read_table(spark, data_dir, "districts"),
        )


def current_transactions(trans: DataFrame) -> DataFrame:
    """The latest-loaded version of every transaction, all columns kept.

    Without a ``loaded_at`` column the rows are taken as current.
    """
    if "loaded_at" not in trans.columns:
        return trans
    return latest_versions(trans, "trans_id", "loaded_at")


def account_activity(trans: DataFrame) -> DataFrame:
    """Current transaction count and exact decimal turnover per account.

    Amounts that are not '.'-separated numbers ('?', empty, NULL, decimal
    comma) are left out of the sum; the turnover is NULL if none parse.
    """
    version = [c for c in trans.columns if c == "loaded_at"]
    current = current_transactions(trans.select("trans_id", "account_id", "amount", *version))
    return current.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum(parse_money("amount")).alias("turnover"),
    )


def loan_grades(loans: DataFrame) -> DataFrame:
    """``(account_id, credit_grade, n_loans)`` for every grade an account holds.

    A loan whose status is not a known code counts toward the no-loan
    grade.  The grades are a fixed set, so one aggregation keyed by account
    counts them all and stays partitioned by ``account_id``.
    """
    grade = credit_grade("status")
    labels = list(CREDIT_GRADES.values()) + [NO_LOAN_GRADE]
    per_account = loans.groupBy("account_id").agg(
        *[F.count_if(grade == F.lit(label)).alias(f"g{i}") for i, label in enumerate(labels)]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(label).alias("credit_grade"), F.col(f"g{i}").alias("n_loans"))
            for i, label in enumerate(labels)
        ]
    )
    return per_account.select("account_id", F.inline(pairs)).where(F.col("n_loans") > 0)


def _district_facts(districts: DataFrame, facts: dict[str, str], typed: bool) -> DataFrame:
    cols = [F.col("A1").alias("_district")]
    for name, source in facts.items():
        c = F.col(source)
        if typed and name != "region":
            c = parse_number(c, "double")
        cols.append(c.alias(name))
    return districts.select(*cols)


def _summary(tables: BankTables, facts: dict[str, str], typed: bool, parity: bool) -> DataFrame:
    activity = account_activity(tables.trans)
    accounts = tables.accounts.select(
        "account_id", "district_id", usage_frequency("frequency").alias("usage_frequency")
    )
    located = accounts.join(
        _district_facts(tables.districts, facts, typed),
        F.col("district_id") == F.col("_district"),
        "left",
    ).drop("_district", "district_id")
    joined = activity.join(located, "account_id", "inner").join(
        loan_grades(tables.loans), "account_id", "left"
    )
    grade = F.coalesce(F.col("credit_grade"), F.lit(NO_LOAN_GRADE))
    turnover = F.col("turnover").cast("double")
    n = F.col("n_transactions")
    if parity:
        times = F.coalesce(F.col("n_loans"), F.lit(1))
        n = n * times
        turnover = turnover * times
    if typed:
        n = n.cast("double")
    out: list[Column] = [
        F.col("account_id"),
        n.alias("n_transactions"),
        turnover.alias("total_amount"),
        grade.alias("credit_grade"),
        F.col("usage_frequency"),
    ]
    out += [F.col(name) for name in facts]
    return joined.select(*out)


def account_summary_frame(tables: BankTables, parity: bool = False) -> DataFrame:
    """Per account and credit grade: activity, frequency label, district texts.

    With ``parity`` each loan of an account repeats its transactions, as a
    plain join of transactions to loans would: counts and turnover are
    multiplied by the account's number of loans of that grade.
    """
    return _summary(tables, SUMMARY_DISTRICT_FACTS, typed=False, parity=parity)


def account_features_frame(tables: BankTables) -> DataFrame:
    """The account summary with seven numeric district facts, typed for models."""
    facts = {**SUMMARY_DISTRICT_FACTS, **EXTRA_DISTRICT_FACTS}
    return _summary(tables, facts, typed=True, parity=False)


def complete_features(features: DataFrame) -> DataFrame:
    """Account features with no NULL and no NaN in any column."""
    return features.where(complete_row(features))


def borrowers(features: DataFrame) -> DataFrame:
    """Rows of accounts holding a graded loan."""
    return features.where(F.col("credit_grade") != F.lit(NO_LOAN_GRADE))


def prospects(features: DataFrame) -> DataFrame:
    """Rows of accounts without a graded loan."""
    return features.where(F.col("credit_grade") == F.lit(NO_LOAN_GRADE))


# Names of the session views the account jobs publish.
SUMMARY_VIEW = "account_summary"
FEATURES_VIEW = "account_features"
ACCOUNT_VIEW = "account_view"


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account summary, published as the ``account_summary`` view."""
    return replace_view(spark, SUMMARY_VIEW, account_summary_frame(BankTables.load(spark, data_dir)))


def account_summary_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account summary with transactions repeated once per loan."""
    return account_summary_frame(BankTables.load(spark, data_dir), parity=True)


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed account features, published as the ``account_features`` view."""
    return replace_view(spark, FEATURES_VIEW, account_features_frame(BankTables.load(spark, data_dir)))


def borrower_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account features of borrowers."""
    return borrowers(account_features_frame(BankTables.load(spark, data_dir)))


def prospect_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account features of accounts without a graded loan."""
    return prospects(account_features_frame(BankTables.load(spark, data_dir)))


def account_features_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account features with no NULL and no NaN in any column."""
    return complete_features(account_features_frame(BankTables.load(spark, data_dir)))


def account_view_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define ``account_view`` from the summary, then redefine it from the features."""
    tables = BankTables.load(spark, data_dir)
    replace_view(spark, ACCOUNT_VIEW, account_summary_frame(tables))
    return replace_view(spark, ACCOUNT_VIEW, account_features_frame(tables))
