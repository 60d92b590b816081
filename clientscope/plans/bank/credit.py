"""Credit scoring: split, encode, train two classifiers, score and evaluate.

Rows are the complete account features of borrowers (accounts holding a
graded loan).  A loan that went bad (grade 'Inconfiable' or 'Dudoso') is
label 1.  Each account is assigned to training or held-out rows by a
seeded hash of its id, so the split never depends on partitioning or on
the other rows.  Vocabularies are learned from training rows only; held-out
values outside them encode as all zeros.

The labelled rows are saved once per job in the shared work folder:
vocabulary learning, the two fits and scoring all read that copy instead of
recomputing the four-table account summary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.functions.expressions import BAD_LOAN_GRADES, NO_LOAN_GRADE, parse_number, split_side
from clientscope.operators.features import (
    FeatureSpec,
    FittedFeatures,
    explode_vector,
    fit_features,
    learn_vocabulary,
    load_features,
)
from clientscope.operators.metrics import roc_auc
from clientscope.operators.models import (
    fit_forest,
    fit_logistic,
    fit_partitions,
    leaf_rows,
    persisted,
    positive_probability,
    stable_layout,
)
from clientscope.plans.bank.catalog_jobs import register_bank_tables
from clientscope.plans.bank.summary import (
    FEATURES_VIEW,
    NUMERIC_FEATURES,
    BankTables,
    account_features_frame,
    borrowers,
    complete_features,
)
from clientscope.plans.tables import read_table
from clientscope.operators.ranking import ordered_index
from clientscope.session import fresh_database, materialize, run_folder
from clientscope.sources.catalog import replace_view

KEYS = ["account_id", "credit_grade"]
# Feature vector of the credit models: one-hot frequency and region, then
# the eight numeric account and district facts.  The account id is not a feature.
CREDIT_FEATURES = FeatureSpec(one_hot=["usage_frequency", "region"], numeric=NUMERIC_FEATURES)
MODELS = ("logistic_regression", "random_forest")


def with_split(df: DataFrame) -> DataFrame:
    """Add ``side``: 'train' for about 70% of accounts by a seeded id hash."""
    return df.withColumn("side", split_side(["account_id"]))


def labelled_borrowers(features: DataFrame) -> DataFrame:
    """Complete borrower rows with ``label`` (1 for a bad loan) and ``side``."""
    rows = borrowers(complete_features(features))
    labelled = rows.withColumn(
        "label", F.col("credit_grade").isin(*BAD_LOAN_GRADES).cast("int")
    )
    return with_split(labelled)


@dataclass
class CreditData:
    rows: DataFrame
    train: DataFrame
    test: DataFrame
    features: FittedFeatures
    n_train: int
    n_test: int


def prepare_credit(spark: SparkSession, data_dir: str) -> CreditData:
    """Prepare the account features of a data folder for the credit models."""
    return prepare_features(account_features_frame(BankTables.load(spark, data_dir)))


def prepare_features(account_features: DataFrame) -> CreditData:
    """Save the labelled rows and fit the feature encoders on training rows."""
    rows = materialize(labelled_borrowers(account_features), "credit_rows")
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    sizes = rows.agg(
        F.count_if(F.col("side") == "train").alias("train"), F.count_if(F.col("side") == "test").alias("test")
    ).first()
    features = fit_features(train, CREDIT_FEATURES)
    return CreditData(rows, train, test, features, int(sizes["train"]), int(sizes["test"]))


def fit_credit_models(data: CreditData, names=MODELS) -> dict:
    """Fit the named models on one persisted, stably laid-out copy of the training vectors."""
    # The label is declared binary, so a training split that happens to hold
    # one class still yields two-class models and two-slot probabilities.
    binary = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}
    vectors = (
        data.features.transform(data.train)
        .withColumn("label", F.col("label").cast("double"))
        .withMetadata("label", binary)
    )
    layout = stable_layout(vectors, KEYS, fit_partitions(data.n_train))
    fitters = {MODELS[0]: fit_logistic, MODELS[1]: fit_forest}
    with persisted(layout):
        return {name: fitters[name](layout) for name in names}


def score_held_out(model, data: CreditData, name: str) -> DataFrame:
    """Held-out rows with the probability of a bad loan and the predicted class."""
    scored = model.transform(data.features.transform(data.test))
    p = positive_probability("probability")
    return scored.select(
        F.lit(name).alias("model"),
        *KEYS,
        F.col("label").cast("int").alias("label"),
        p.alias("probability"),
        (p > 0.5).cast("int").alias("prediction"),
        *([F.col("leaf_ids")] if "leaf_ids" in scored.columns else []),
    )


def logistic_scores(data: CreditData) -> DataFrame:
    """Held-out scores of a logistic regression fitted on the training rows."""
    return score_held_out(fit_credit_models(data, [MODELS[0]])[MODELS[0]], data, MODELS[0])


def save_credit_model(data: CreditData, path: str) -> None:
    """Fit the logistic regression and save it with its encodings below ``path``."""
    fit_credit_models(data, [MODELS[0]])[MODELS[0]].save(f"{path}/model")
    data.features.save(f"{path}/features")


def score_with_saved(account_features: DataFrame, path: str) -> DataFrame:
    """Score complete account features with the model saved below ``path``; nothing is fitted."""
    features = load_features(account_features.sparkSession, f"{path}/features")
    scored = LogisticRegressionModel.load(f"{path}/model").transform(features.transform(account_features))
    p = positive_probability("probability")
    return scored.select(*KEYS, p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))


def forest_scores(data: CreditData) -> DataFrame:
    """Held-out scores (and leaf ids) of a random forest fitted on the training rows."""
    return score_held_out(fit_credit_models(data, [MODELS[1]])[MODELS[1]], data, MODELS[1])


# ---------------------------------------------------------------- jobs


def account_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or held-out side of every complete account feature row."""
    rows = complete_features(account_features_frame(BankTables.load(spark, data_dir)))
    return with_split(rows).select(*KEYS, "side")


def region_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credit model's region vocabulary: training borrower rows, most frequent first."""
    data = prepare_credit(spark, data_dir)
    vocab = data.features.vocabularies["region"]
    return vocab.table.select(F.col("value").alias("region"), "n_rows", "index")


def grade_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit grades of all complete rows, most frequent first (class 0)."""
    rows = complete_features(account_features_frame(BankTables.load(spark, data_dir)))
    vocab = learn_vocabulary(rows, "credit_grade")
    return vocab.table.select(F.col("value").alias("credit_grade"), "n_rows", "index")


def region_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region encoding: every vocabulary region and one unseen entry."""
    data = prepare_credit(spark, data_dir)
    vocab = data.features.vocabularies["region"]
    entries = vocab.table.select(F.col("value").alias("region")).unionByName(
        spark.range(1).select(F.lit(None).cast("string").alias("region"))
    )
    spec = FeatureSpec(one_hot=["region"], output="encoded")
    encoded = FittedFeatures(spec, {"region": vocab}).transform(entries)
    return explode_vector(encoded, "encoded", ["region"])


def credit_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every borrower row's feature vector, one row per slot."""
    data = prepare_credit(spark, data_dir)
    return explode_vector(data.features.transform(data.rows), "features", KEYS)


def holdout_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out borrower rows indexed with the training vocabularies."""
    data = prepare_credit(spark, data_dir)
    voc = data.features.vocabularies
    out = voc["usage_frequency"].index_of(data.test, "frequency_index")
    out = voc["region"].index_of(out, "region_index")
    return out.select(*KEYS, "frequency_index", "region_index")


def credit_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC area of both classifiers trained on one split.

    Registers the bank files as tables, publishes the account features over them as a
    view and trains from that view.
    """
    database = fresh_database(spark, "bank")
    names = register_bank_tables(spark, data_dir, database, ("trans", "account", "loan", "district"))
    tables = BankTables(*map(spark.table, names))
    data = prepare_features(replace_view(spark, FEATURES_VIEW, account_features_frame(tables)))
    rows = []
    for name, model in fit_credit_models(data).items():
        _, _, auc = roc_auc(score_held_out(model, data, name), "probability", "label")
        rows.append((name, data.n_train, data.n_test, auc))
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, auc double")


_SCORE_COLUMNS = [*KEYS, "label", "probability", "prediction"]
_SCORE_COLUMNS_WITH_MODEL = ["model", *_SCORE_COLUMNS]


def credit_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out borrowers scored by the logistic regression."""
    return logistic_scores(prepare_credit(spark, data_dir)).select(*_SCORE_COLUMNS)


def saved_credit_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the credit model, reload it, and score every complete account row it wasn't fitted on."""
    rows = materialize(with_split(complete_features(account_features_frame(BankTables.load(spark, data_dir)))), "account_rows")
    path = run_folder(spark, "credit_model")
    save_credit_model(prepare_features(rows.drop("side")), path)
    fitted_on = (F.col("side") == "train") & (F.col("credit_grade") != NO_LOAN_GRADE)
    return score_with_saved(rows.where(~fitted_on), path)


def credit_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out borrowers scored by the random forest."""
    return forest_scores(prepare_credit(spark, data_dir)).select(*_SCORE_COLUMNS)


def forest_leaf_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaf each held-out borrower reaches in each tree of the forest."""
    return leaf_rows(forest_scores(prepare_credit(spark, data_dir)), KEYS)


def credit_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows per true label and predicted class, for both models."""
    data = prepare_credit(spark, data_dir)
    models = fit_credit_models(data)
    first, second = (
        score_held_out(model, data, name).select("model", "label", "prediction")
        for name, model in models.items()
    )
    return first.unionByName(second).groupBy("model", "label", "prediction").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def _grade_predictions(spark: SparkSession, data_dir: str):
    """Models of all five grades: (training rows, held-out rows, grade vocabulary, scored held-out rows by model).

    All complete accounts are used, borrowers or not.  The label is the grade's
    frequency index over all rows and the account id is a feature.
    """
    rows = materialize(
        with_split(complete_features(account_features_frame(BankTables.load(spark, data_dir)))),
        "grade_rows",
    )
    grades = learn_vocabulary(rows, "credit_grade")
    labelled = grades.index_of(rows, "label").withMetadata("label", {})
    train = labelled.where(F.col("side") == "train")
    test = labelled.where(F.col("side") == "test")
    spec = FeatureSpec(one_hot=["usage_frequency", "region"], numeric=["account_id", *NUMERIC_FEATURES])
    features = fit_features(train, spec)
    n_train, n_test = train.count(), test.count()
    layout = stable_layout(features.transform(train), KEYS, fit_partitions(n_train))
    with persisted(layout):
        models = ((MODELS[0], fit_logistic(layout)), (MODELS[1], fit_forest(layout)))
    vectors = features.transform(test)
    return n_train, n_test, grades, {name: model.transform(vectors) for name, model in models}


def credit_grade_auc_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-class grade model's ROC area, scored on the predicted class index.

    The area treats every class above 0 as positive and the predicted class index as
    the score.  This measures "the most frequent grade against the rest"; it is kept for
    comparison with figures computed that way, not as a model-quality measure.
    """
    n_train, n_test, _, scored = _grade_predictions(spark, data_dir)
    out = [(name, n_train, n_test, roc_auc(rows, "prediction", "label")[2]) for name, rows in scored.items()]
    return spark.createDataFrame(out, "model string, n_train bigint, n_test bigint, auc double")


def credit_grade_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accounts per true and predicted credit grade, for models of all five grades."""
    _, _, grades, scored = _grade_predictions(spark, data_dir)
    names = grades.table.select(F.col("index").cast("double").alias("prediction"), F.col("value").alias("predicted_grade"))
    first, second = (rows.select(F.lit(name).alias("model"), "credit_grade", "prediction") for name, rows in scored.items())
    counts = first.unionByName(second).groupBy("model", "credit_grade", "prediction").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(F.broadcast(names), "prediction").select("model", "credit_grade", "predicted_grade", "n_rows")


def unemployment_default_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well district unemployment alone ranks bad loans above good ones."""
    loans = read_table(spark, data_dir, "loans").where(F.col("status").isin("A", "B", "C", "D"))
    accounts = read_table(spark, data_dir, "bank_accounts").select("account_id", "district_id")
    districts = read_table(spark, data_dir, "districts").select(
        F.col("A1").alias("district_id"), parse_number("A13", "double").alias("score")
    )
    items = (
        loans.join(accounts, "account_id", "inner")
        .join(districts, "district_id", "inner")
        .where(F.col("score").isNotNull())
        .select(F.col("status").isin("B", "D").cast("int").alias("label"), "score")
    )
    n_pos, n_neg, auc = roc_auc(items, "score", "label")
    return spark.createDataFrame([(n_pos, n_neg, auc)], "n_pos bigint, n_neg bigint, auc double")


def score_deciles(scores: DataFrame) -> DataFrame:
    """Ten score bands per model with their bad-loan rate, the lift read-out.

    Rows are ranked within each model by probability, highest first (ties
    by account and grade); the row at position p of n falls in band
    ``1 + floor(10 * (p - 1) / n)``.  Positions come from one distributed
    sort of all models' rows and the small per-model row counts.
    """
    order = [F.col("model").asc(), F.col("probability").desc(), *[F.col(k).asc() for k in KEYS]]
    numbered = ordered_index(scores.select("model", *KEYS, "label", "probability"), order, "_position")
    per_model = numbered.groupBy("model").agg(
        F.min("_position").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    banded = numbered.join(F.broadcast(per_model), "model").withColumn(
        "decile",
        (F.floor(F.lit(10) * (F.col("_position") - F.col("_first")) / F.col("_n")) + F.lit(1)).cast("int"),
    )
    return banded.groupBy("model", "decile").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("label").cast("bigint").alias("n_bad"),
        (F.sum("label") / F.count(F.lit(1))).alias("bad_rate"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
    )


def credit_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out borrowers in ten score bands per model, with each band's bad-loan rate."""
    data = prepare_credit(spark, data_dir)
    first, second = (
        score_held_out(model, data, name).select(*_SCORE_COLUMNS_WITH_MODEL)
        for name, model in fit_credit_models(data).items()
    )
    return score_deciles(first.unionByName(second))
