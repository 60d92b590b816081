"""Toxicity by a classifier chain.

The categories are predicted one after the other by linear models, and each model also
sees the probabilities of the categories before it.  It is trained on probabilities that
models of the other folds gave, since a model is too sure of the rows it was fitted on.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Labelled documents that a fit uses at most, taken by the hash of their id.
FIT_ROWS = 20_000
FOLDS = 3
#: Slots that terms are hashed into.  A slot of fewer labelled documents, or whose log odds
#: between the classes are smaller, gets no weight.
SLOTS, LEAST_ROWS, LEAST_ODDS = 1 << 18, 5, 1.5
STEM = 5
_AT_ONCE = 1 << 20
#: From this probability on, a document counts as toxic.
TOXIC = 0.5
_WORD = re.compile(r"[^\W_]+")


def term_slots(text: str | None) -> np.ndarray:
    """Slots of the distinct words of a text and of the stems of longer ones, which join inflected forms."""
    words = set(_WORD.findall((text or "").lower()))
    terms = words | {w[:STEM] + "*" for w in words if len(w) > STEM}
    return np.unique(np.fromiter((zlib.crc32(t.encode()) % SLOTS for t in terms), np.int32, len(terms)))


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _fit(row: np.ndarray, slot: np.ndarray, before: np.ndarray, y: np.ndarray, used: np.ndarray, steps: int = 80, rate: float = 0.1, shrink: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model of the ``used`` rows: one for each slot, then for each probability before it, then the constant.

    ``row`` and ``slot`` list the slots of all rows.  A slot enters scaled by its log odds
    between the classes, and only where these tell them apart, so that the many neutral
    words of a long text don't add up.
    """
    parts = [slice(i, i + _AT_ONCE) for i in range(0, len(slot), _AT_ONCE)]
    count = lambda rows: sum((np.bincount(slot[p][rows[row[p]]], minlength=SLOTS) for p in parts), np.zeros(SLOTS, np.int64))
    one, zero = used & (y == 1), used & (y != 1)
    of_one, of_zero = count(one), count(zero)
    odds = np.log((of_one + 1) / (one.sum() + 2)) - np.log((of_zero + 1) / (zero.sum() + 2))
    odds[(of_one + of_zero < LEAST_ROWS) | (np.abs(odds) < LEAST_ODDS)] = 0
    telling = (odds != 0)[slot] & used[row]
    row, slot = row[telling], slot[telling]
    dense = np.column_stack([before, np.ones(len(y))])
    w, m, v = (np.zeros(SLOTS + dense.shape[1]) for _ in range(3))
    for t in range(1, steps + 1):  # Adam over all rows
        z = np.bincount(row, weights=(odds * w[:SLOTS])[slot], minlength=len(y)) + dense @ w[SLOTS:]
        off = (_sigmoid(z) - y) * used / used.sum()
        g = np.concatenate([odds * np.bincount(slot, weights=off[row], minlength=SLOTS), off @ dense]) + shrink * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    w[:SLOTS] *= odds
    return w


def _predict(w: np.ndarray, row: np.ndarray, slot: np.ndarray, before: np.ndarray) -> np.ndarray:
    weighed = (w[:SLOTS] != 0)[slot]
    return _sigmoid(np.bincount(row[weighed], weights=w[slot[weighed]], minlength=len(before)) + before @ w[SLOTS:-1] + w[-1])


def _listed(slots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The row number and the slot of each slot of each row."""
    return np.repeat(np.arange(len(slots), dtype=np.int32), [len(s) for s in slots]), np.concatenate([np.empty(0, np.int32), *slots]).astype(np.int32, copy=False)


@dataclass
class ToxicityChain:
    """A fitted chain: the weights of one model for each category, in the order of ``categories``."""

    categories: list[str]
    weights: list[np.ndarray]

    def probabilities(self, text: Column) -> Column:
        """Struct with ``p_<category>`` for each category; a null text counts as empty."""
        names = [f"p_{c}" for c in self.categories]
        weights = SparkSession.active().sparkContext.broadcast(self.weights)

        @pandas_udf(", ".join(f"{n} double" for n in names))
        def chained(texts: pd.Series) -> pd.DataFrame:
            row, slot = _listed([term_slots(t) for t in texts])
            seen = np.empty((len(texts), 0))
            for w in weights.value:
                seen = np.column_stack([seen, _predict(w, row, slot, seen)])
            return pd.DataFrame(seen, columns=names)

        return chained(text)


class NoLabels(ValueError):
    """No document has all the labels that a fit needs."""


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], fit_rows: int = FIT_ROWS) -> ToxicityChain:
    """Fit a chain on ``labels`` (doc_id and a 0/1 column for each category).

    At most ``fit_rows`` labelled documents are used; rows with a null label or id are not.
    Raises NoLabels when no labelled document is left.
    """

    @pandas_udf("binary")
    def slotted(texts: pd.Series) -> pd.Series:
        return pd.Series([term_slots(t).astype("<i4").tobytes() for t in texts], dtype=object)

    labelled = labels.select("doc_id", *(F.col(c).cast("double").alias(c) for c in categories)).dropna().dropDuplicates(["doc_id"])
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", *categories, slotted("text").alias("slots"))
    rows = rows.toPandas().sort_values("doc_id", ignore_index=True)
    if rows.empty:
        raise NoLabels("no document has all the labels " + ", ".join(categories))
    slots, times = [np.frombuffer(s, "<i4") for s in rows.pop("slots")], np.zeros(SLOTS, np.int32)
    for own in slots:
        times[own] += 1
    slots = [own[times[own] >= LEAST_ROWS] for own in slots]
    row, slot = _listed(slots)
    del slots
    fold, seen, weights = np.arange(len(rows)) % FOLDS, np.empty((len(rows), 0)), []
    for c in categories:
        y, held = rows[c].to_numpy(), np.full(len(rows), rows[c].mean())
        weights.append(_fit(row, slot, seen, y, np.ones(len(y), bool)))
        for k in range(FOLDS if c != categories[-1] else 0):
            if (fold != k).any():
                held[fold == k] = _predict(_fit(row, slot, seen, y, fold != k), row, slot, seen)[fold == k]
        seen = np.column_stack([seen, held])
    return ToxicityChain(list(categories), weights)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probabilities of the labelled categories, and whether it is toxic.

    Without labelled documents nothing is known: no probabilities, and none counts as toxic.
    """
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    try:
        chain = fit_chain(docs, labels, ["quality", "toxic"])
    except NoLabels:
        return docs.select("doc_id", *(F.lit(None).cast("double").alias(f"p_{c}") for c in ("quality", "toxic")), F.lit(False).alias("toxic"))
    scored = docs.select("doc_id", chain.probabilities(F.col("text")).alias("p")).select("doc_id", "p.*")
    return scored.withColumn("toxic", F.col("p_toxic") >= TOXIC)
