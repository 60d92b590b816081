"""Feature preparation: vocabularies, encoders, scaling and assembled vectors.

Everything a model learns from its input is learned from the training rows
only and then applied unchanged to any other rows:

* a vocabulary per categorical column, ranked by descending training count
  (ties by value, byte order), kept as a distributed table, never as a
  driver-side list, and optionally capped to its most frequent values;
* one sample standard deviation per scaled numeric column.

Vectors are built with MLlib's ``OneHotEncoder`` and ``VectorAssembler`` on
JVM-side index columns, so no Python runs per row.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientscope.functions.expressions import col
from clientscope.operators.lookups import lookup_join
from clientscope.operators.ranking import ordered_index
from clientscope.session import materialize

# Hot keys split off a shuffled vocabulary join: the most frequent values.
HOT_VALUES = 1000


@dataclass
class Vocabulary:
    """Values of one column with their training counts and indices.

    ``table`` has columns ``value``, ``n_rows`` and ``index`` (0..size-1).
    With ``other_slot`` every value outside the table maps to index
    ``size``, a shared slot of its own; without it such values are unknown
    and encode as all zeros (their index is still ``size``).
    """

    column: str
    table: DataFrame
    size: int
    other_slot: bool

    def index_of(self, df: DataFrame, out: str) -> DataFrame:
        """Add ``out``: the vocabulary index of ``column``, or ``size`` if absent."""
        keyed = self.table.select(
            F.col("value").alias("_vocab_value"), F.col("index").alias("_vocab_index")
        )
        joined = lookup_join(
            df.withColumn("_vocab_value", col(self.column).cast("string")),
            keyed,
            "_vocab_value",
            lookup_rows=self.size,
            hot_keys=keyed.where(F.col("_vocab_index") < F.lit(HOT_VALUES)),
        )
        slots = self.size + 1
        meta = {"ml_attr": {"type": "nominal", "num_vals": slots, "name": out}}
        return (
            joined.withColumn(out, F.coalesce(F.col("_vocab_index"), F.lit(self.size)).cast("double"))
            .withMetadata(out, meta)
            .drop("_vocab_value", "_vocab_index")
        )

    @property
    def n_slots(self) -> int:
        return self.size + 1 if self.other_slot else self.size


def rank_values(
    train: DataFrame, columns: Sequence[str], max_values: int | None = None
) -> DataFrame:
    """``(_column, value, n_rows, index)`` for the values of each column, lazily.

    ``_column`` is ``c<i>`` for the i-th column.  The columns are unpivoted to
    ``(column, value)`` pairs and counted together in one aggregation.  With
    ``max_values`` only that many of the most frequent values of each column
    are kept: the row-number filter lets Spark keep a per-task top list
    before shuffling by column, so no task ever sees all values of a
    column.  Without a cap the values are numbered by a distributed sort.
    """
    long = (
        train.select(*[col(c).cast("string").alias(f"c{i}") for i, c in enumerate(columns)])
        .unpivot([], [f"c{i}" for i in range(len(columns))], "_column", "value")
        .where(F.col("value").isNotNull())
    )
    counts = long.groupBy("_column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    order = [F.col("n_rows").desc(), F.col("value").asc()]
    if max_values is not None:
        rank = F.row_number().over(Window.partitionBy("_column").orderBy(*order))
        ranked = (
            counts.withColumn("_rank", rank)
            .where(F.col("_rank") <= F.lit(max_values))
            .withColumn("index", F.col("_rank") - F.lit(1))
        )
    else:
        numbered = ordered_index(counts, [F.col("_column").asc(), *order], "_position")
        firsts = numbered.groupBy("_column").agg(F.min("_position").alias("_first"))
        ranked = numbered.join(F.broadcast(firsts), "_column").withColumn(
            "index", F.col("_position") - F.col("_first")
        )
    return ranked.select("_column", "value", "n_rows", F.col("index").cast("int").alias("index"))


def learn_vocabularies(
    train: DataFrame, columns: Sequence[str], max_values: int | None = None
) -> dict[str, Vocabulary]:
    """Rank the values of each column among training rows, in one pass.

    Values are compared exactly as text; NULL is not a value.  With
    ``max_values`` every value outside a column's top list shares one extra
    slot.  The ranked table is saved once, so every later encoding reads the
    same numbering.
    """
    columns = list(columns)
    if not columns:
        return {}
    ranked = materialize(rank_values(train, columns, max_values), "vocabulary")
    sizes = {
        r["_column"]: int(r["n"])
        for r in ranked.groupBy("_column").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    return {
        c: Vocabulary(
            c,
            ranked.where(F.col("_column") == F.lit(f"c{i}")).select("value", "n_rows", "index"),
            sizes.get(f"c{i}", 0),
            other_slot=max_values is not None,
        )
        for i, c in enumerate(columns)
    }


def learn_vocabulary(
    train: DataFrame, column: str, max_values: int | None = None
) -> Vocabulary:
    """The vocabulary of one column; see :func:`learn_vocabularies`."""
    return learn_vocabularies(train, [column], max_values)[column]


@dataclass
class FeatureSpec:
    """Which columns feed the feature vector, and how, in vector order.

    one_hot    categorical columns, one slot per vocabulary value
    ordinal    categorical columns fed as their vocabulary index
    numeric    numeric columns, optionally divided by their training
               sample standard deviation
    max_values cap on one-hot vocabularies (None keeps every value; values
               outside the vocabulary are then all zeros)
    """

    one_hot: Sequence[str] = ()
    ordinal: Sequence[str] = ()
    numeric: Sequence[str] = ()
    scale_numeric: bool = False
    max_values: int | None = None
    output: str = "features"


@dataclass
class FittedFeatures:
    """A :class:`FeatureSpec` fitted on training rows."""

    spec: FeatureSpec
    vocabularies: dict[str, Vocabulary]
    scales: dict[str, float] = field(default_factory=dict)

    def slot_names(self) -> list[str]:
        """A readable name for every vector slot, in order."""
        names: list[str] = []
        for c in self.spec.one_hot:
            v = self.vocabularies[c]
            names += [f"{c}[{i}]" for i in range(v.size)]
            if v.other_slot:
                names.append(f"{c}[other]")
        names += list(self.spec.ordinal)
        names += list(self.spec.numeric)
        return names

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the assembled feature vector to any rows with the spec's columns."""
        spec = self.spec
        out = df
        index_cols, vec_cols = [], []
        for c in spec.one_hot:
            out = self.vocabularies[c].index_of(out, f"_idx_{c}")
            index_cols.append(f"_idx_{c}")
            vec_cols.append(f"_vec_{c}")
        for c in spec.ordinal:
            out = self.vocabularies[c].index_of(out, f"_ord_{c}")
        for c in spec.numeric:
            x = col(c).cast("double")
            if spec.scale_numeric:
                x = x * F.lit(self.scales[c])
            out = out.withColumn(f"_num_{c}", x)
        if index_cols:
            encoders = {}
            for c in spec.one_hot:
                encoders.setdefault(self.vocabularies[c].other_slot, []).append(c)
            for other_slot, cols in encoders.items():
                out = (
                    OneHotEncoder(
                        inputCols=[f"_idx_{c}" for c in cols],
                        outputCols=[f"_vec_{c}" for c in cols],
                        dropLast=not other_slot,
                        handleInvalid="error",
                    )
                    .fit(out)
                    .transform(out)
                )
        inputs = vec_cols + [f"_ord_{c}" for c in spec.ordinal] + [f"_num_{c}" for c in spec.numeric]
        assembled = VectorAssembler(inputCols=inputs, outputCol=spec.output).transform(out)
        helpers = index_cols + inputs
        return assembled.drop(*helpers)

    def save(self, path: str) -> None:
        """Write the spec, scales and vocabularies below ``path``, for :func:`load_features`."""
        known = list(self.vocabularies.items())
        fitted = {"spec": asdict(self.spec), "scales": self.scales, "vocabularies": [(c, v.size, v.other_slot) for c, v in known]}
        spark = SparkSession.active()
        spark.createDataFrame([(json.dumps(fitted),)], "fitted string").coalesce(1).write.text(f"{path}/fitted")
        for i, (_, vocabulary) in enumerate(known):
            vocabulary.table.write.parquet(f"{path}/vocabulary-{i}")


def load_features(spark: SparkSession, path: str) -> FittedFeatures:
    """The encodings that :meth:`FittedFeatures.save` wrote, in this or another session."""
    fitted = json.loads(spark.read.text(f"{path}/fitted").first().value)
    vocabularies = {
        column: Vocabulary(column, spark.read.parquet(f"{path}/vocabulary-{i}"), size, other_slot)
        for i, (column, size, other_slot) in enumerate(fitted["vocabularies"])
    }
    return FittedFeatures(FeatureSpec(**fitted["spec"]), vocabularies, fitted["scales"])


def _scale_factor(sd: float | None) -> float:
    # A constant or single-valued column carries no spread; it scales to 0.
    return 0.0 if sd is None or sd == 0.0 else 1.0 / sd


def fit_features(train: DataFrame, spec: FeatureSpec) -> FittedFeatures:
    """Learn vocabularies and scale factors from ``train``."""
    vocabularies = learn_vocabularies(train, spec.one_hot, spec.max_values)
    vocabularies.update(learn_vocabularies(train, spec.ordinal, None))
    scales: dict[str, float] = {}
    if spec.scale_numeric and spec.numeric:
        row = train.agg(
            *[F.stddev_samp(col(c).cast("double")).alias(f"sd{i}") for i, c in enumerate(spec.numeric)]
        ).first()
        scales = {c: _scale_factor(row[f"sd{i}"]) for i, c in enumerate(spec.numeric)}
    return FittedFeatures(spec, vocabularies, scales)


def explode_vector(df: DataFrame, vector: str, keys: Sequence[str], slot: str = "slot", value: str = "value") -> DataFrame:
    """One row per key and vector slot: ``(keys..., slot, value)``."""
    from pyspark.ml.functions import vector_to_array

    return df.select(
        *[col(k) for k in keys],
        F.posexplode(vector_to_array(F.col(vector))).alias(slot, value),
    ).withColumn(slot, F.col(slot).cast("int"))

