"""Text quality by kernel regression on document statistics.

A document becomes a few statistics of its characters, words and lines.  Random Fourier features
approximate a Gaussian kernel between such rows, so that ridge regression on them needs one
small system of equations, which tasks sum up.  Its scores are then calibrated by an isotonic
regression on scores that equations without the document's own fold gave.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from clientscope.session import materialize

#: About as many labelled documents are used by a fit, chosen by the hash of their id.
FIT_ROWS = 50_000
#: Random features, folds of the calibration, and the penalty for each labelled document.
FEATURES, FOLDS, RIDGE = 256, 4, 1e-4
#: From this score on, a document counts as good.
GOOD = 0.7
#: Statistics further from the mean, in standard deviations, count as this far.
FARTHEST = 5
_TASK_ROWS = 10_000
_CODES_AT_ONCE = 1 << 20
_KINDS = ("Lu", "Ll", "L", "N", "P", "S", "Z")  # as Unicode names the kinds of characters
_LONG, _WORDLESS, _ODD_END = re.compile(r"\S{21,}"), re.compile(r"(?<!\S)[^\w\s]+(?!\S)"), re.compile(r"[^\w\s.,;:?](?!\S)")
STATISTICS = ("length", "uppercase", "lowercase", "letters", "digits", "punctuation", "symbols", "spaces", "word_length", "long_words",
              "distinct_words", "commonest_word", "repeated_words", "words_without_letters", "words_ending_oddly", "line_length", "distinct_lines", "finished_lines")


@cache
def _kinds() -> np.ndarray:
    """For each code point of the basic plane, the number of its kind of character; unlisted ones count as letters."""

    def kind(c: str) -> int:
        category = "Z" if c.isspace() else unicodedata.category(c)
        return next((i for i, k in enumerate(_KINDS) if category.startswith(k)), 2)

    return np.array([kind(chr(i)) for i in range(1 << 16)], np.uint8)


def _characters(text: str) -> np.ndarray:
    """How many characters of each kind the text has."""
    counts = np.zeros(len(_KINDS), np.int64)
    for i in range(0, len(text), _CODES_AT_ONCE):
        codes = np.frombuffer(text[i : i + _CODES_AT_ONCE].encode("utf-32-le", "replace"), "<u4")
        counts += np.bincount(_kinds()[np.where(codes < 1 << 16, codes, ord("\u4e00"))], minlength=len(_KINDS))
    return counts


def statistics(text: str | None) -> list[float]:
    """The numbers that STATISTICS names, over the whole text; most are shares.  Null counts as empty."""
    text = text or ""
    kinds, words, lines = _characters(text), text.split(), [line.rstrip() for line in text.split("\n") if line.strip()]
    n, n_words, n_lines, letters = max(1, len(text)), max(1, len(words)), max(1, len(lines)), max(1, int(kinds[:3].sum()))
    times = Counter(words)
    return [
        np.log1p(len(text)), *(kinds[:2] / letters), kinds[:3].sum() / n, *(kinds[3:] / n),
        np.log1p((len(text) - kinds[6]) / n_words), len(_LONG.findall(text)) / n_words,
        np.log1p(len(times)) / np.log1p(n_words), max(times.values(), default=0) / n_words, sum(map(str.__eq__, words, words[1:])) / n_words,
        len(_WORDLESS.findall(text)) / n_words, len(_ODD_END.findall(text)) / n_words,
        np.log1p(len(text) / n_lines), len(set(lines)) / n_lines, sum(line[-1] in ".?!:;" for line in lines) / n_lines,
    ]


@dataclass
class QualityModel:
    """Random features of the standardised statistics, their weights, and the calibration of the scores."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    calibration: IsotonicRegressionModel | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Products of two such rows are near the Gaussian kernel of the statistics; the last column is 1."""
        draw = np.random.default_rng(11)
        directions = draw.standard_normal((len(self.mean), FEATURES)) / np.sqrt(len(self.mean))
        turned = np.clip((rows - self.mean) / self.spread, -FARTHEST, FARTHEST) @ directions + draw.uniform(0, 2 * np.pi, FEATURES)
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(turned), np.ones(len(rows))])

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score) for every row of ``docs``: how likely the text is good, from 0 to 1."""
        plain = QualityModel(self.mean, self.spread, self.weights)

        @pandas_udf("double")
        def raw(texts: pd.Series) -> pd.Series:
            return pd.Series(plain.features(np.array([statistics(t) for t in texts]).reshape(len(texts), -1)) @ plain.weights)

        return self.calibration.transform(docs.select("doc_id", raw("text").alias("raw"))).select("doc_id", "score")


def _equations(model: QualityModel, rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The normal equations of each fold: products of the features, and of features and labels.

    Each task adds up its rows, and only these sums leave it.
    """
    size = FEATURES + 1

    def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FOLDS, size, size + 1))
        for part in parts:
            x = model.features(np.stack(part["stats"].to_list()))
            xy = np.column_stack([x, part["quality"]])
            for k in range(FOLDS):
                own = (part["fold"] == k).to_numpy()
                total[k] += x[own].T @ xy[own]
        yield pd.DataFrame({"sums": [total.tobytes()]})

    total = sum(np.frombuffer(r.sums).reshape(FOLDS, size, size + 1) for r in rows.mapInPandas(sums, "sums binary").toLocalIterator())
    return total[:, :, :-1], total[:, :, -1]


def _solve(products: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge weights; the last product is the number of rows."""
    return np.linalg.lstsq(products + RIDGE * max(1.0, products[-1, -1]) * np.eye(len(labels)), labels)[0]


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel | None:
    """Fit on ``labels`` (doc_id, quality 0 or 1); None if no labelled document is found.

    Rows with a null label or id aren't used; of several labels of one document the largest counts.
    """

    @pandas_udf("array<double>")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    labelled = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).dropna().groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = fit_rows / max(1, labelled.count())
    chosen = labelled.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 < share)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS))
    rows = materialize(rows.select("doc_id", "quality", fold.alias("fold"), counted("text").alias("stats")), "quality_statistics")
    each = [F.col("stats")[i] for i in range(len(STATISTICS))]
    n, means, spreads = rows.agg(F.count(F.lit(1)), F.array(*map(F.avg, each)), F.array(*map(F.stddev_pop, each))).first()
    if not n:
        return None
    model = QualityModel(np.array(means), np.maximum(spreads, 1e-6))
    products, targets = _equations(model, rows.repartition(1 + n // _TASK_ROWS, "doc_id"))
    without = np.stack([_solve(products.sum(0) - p, targets.sum(0) - t) for p, t in zip(products, targets)])

    @pandas_udf("double")
    def raw(stats: pd.Series, folds: pd.Series) -> pd.Series:
        return pd.Series((model.features(np.stack(stats.to_list())) * without[folds]).sum(1)) if len(stats) else pd.Series(dtype=float)

    held = rows.select("quality", raw("stats", "fold").alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="quality", predictionCol="score").fit(held)
    return QualityModel(model.mean, model.spread, _solve(products.sum(0), targets.sum(0)), calibration)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score and whether it counts as good; a quarter of the documents is never learned from.

    Without any label all scores are 0.5.
    """
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_quality(docs, labels.where(~held_out))
    scored = model.score(docs) if model else docs.select("doc_id", F.lit(0.5).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
