"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before it kept and is written before the next
one reads it, so a lost executor costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.llm import contamination, pieces, pseudonyms, simhash, toxicity
from clientscope.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier chain, fitted on the labelled ones, finds not toxic.

    Null and empty texts stay, and so does everything where there are no labels.
    """
    labelled, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    try:
        chain = toxicity.fit_chain(labelled, labels, ["quality", "toxic"])
    except toxicity.NoLabels:
        return docs
    return docs.where(chain.probabilities(F.col("text"))["p_toxic"] < toxicity.TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near copies, and all without an id.

    Null and empty texts are copies of each other.
    """
    found = simhash.near_duplicates(docs)
    return docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that repeat no ten-word window of a benchmark item; null and empty texts stay."""
    found = contamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format; null and empty texts stay as they are."""
    replaced = pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark), count=None)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's SentencePiece ids and the text decoded from them; null and empty texts have no ids."""
    return pieces.tokenise(docs, pieces.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
