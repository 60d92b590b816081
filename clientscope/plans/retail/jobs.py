"""Retail case: clean receipt lines, profile them and segment them.

Receipt lines come from a comma-delimited export read by its header, every
column a string; the stored receipt table keeps the same text columns and is
read directly wherever no export file is involved.  Cleaning, in order: rename awkward export headers, read
the quantities and amounts as 32-bit floats (a text that is not a number
becomes NULL), drop the columns the analysis does not use, and drop lines
with a NULL or NaN left in any remaining column.

Segmentation fits k-means (k = 5) on training lines.  A line's side comes
from a seeded hash of its receipt and product code, so the lines of one
product on one receipt stay together.  Each categorical column is one-hot
encoded over its 100 most frequent training values plus one shared slot for
every other value, which keeps the vector's width fixed however many
receipts and products the data holds; the three numeric columns are divided
by their training standard deviations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientscope.functions.expressions import cast_columns, split_side
from clientscope.operators.features import FeatureSpec, FittedFeatures, fit_features, learn_vocabulary
from clientscope.plans.segments import silhouette_view
from clientscope.operators.models import (
    fit_kmeans,
    kmeans_partitions,
    persisted,
    stable_layout,
)
from clientscope.operators.profile import (
    category_profile,
    complete_row,
    null_audit,
    numeric_summary,
)
from clientscope.operators.ranking import top_k
from clientscope.plans.tables import land_delimited, read_table
from clientscope.session import materialize
from clientscope.sources.catalog import describe_schema
from clientscope.sources.files import read_delimited

# Export headers that are awkward to address, and the names the jobs use.
HEADER_RENAMES = {"FECHA DE INGRESO": "fecha_ingreso", "T.cajas": "total_cajas", "Total($)": "total", "Desc($)": "descuento", "Pago($)": "pago"}
# Quantities and amounts read as 32-bit floats.
FLOAT_COLUMNS = ["total_cajas", "pares", "total", "descuento", "pago"]
# Columns the analysis does not use.
DROPPED_COLUMNS = ["fecha_ingreso", "factura", "fecha", "hora", "total", "descuento", "vendedor"]
CLEAN_COLUMNS = [
    "codigo", "material", "color", "item", "almacen", "boleta", "marca", "cliente",
    "total_cajas", "pares", "pago",
]
# Categorical columns profiled by value frequency.
PROFILED_CATEGORIES = ["codigo", "material", "color", "almacen", "boleta", "marca", "cliente"]
NUMERIC_COLUMNS = ["total_cajas", "pares", "pago"]

_ONE_HOT = ["codigo", "material", "color", "item", "boleta", "marca"]
# Segmentation features: one-hot product, receipt, brand and customer
# columns (100 values each plus a shared slot), then the scaled numerics.
SEGMENT_FEATURES = FeatureSpec(
    one_hot=[*_ONE_HOT, "cliente"],
    numeric=["pares", "total_cajas", "pago"],
    scale_numeric=True,
    max_values=100,
)
# The same with the customer fed as its ordinal index, unscaled.
ORDINAL_CLIENT_FEATURES = FeatureSpec(
    one_hot=_ONE_HOT,
    ordinal=["cliente"],
    numeric=["pares", "total_cajas", "pago"],
    scale_numeric=True,
    max_values=100,
)


def receipts_from_file(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The raw receipt export read by its header, all columns strings."""
    return read_delimited(spark, path, sep=",", multi_line=multi_line)


def typed_receipts(raw: DataFrame) -> DataFrame:
    """Renamed headers and float quantities; unused columns dropped."""
    renamed = raw.withColumnsRenamed(HEADER_RENAMES)
    return cast_columns(renamed, {c: "float" for c in FLOAT_COLUMNS})


def clean_receipts(raw: DataFrame) -> DataFrame:
    """Typed receipt lines without unused columns and without incomplete lines."""
    kept = typed_receipts(raw).drop(*DROPPED_COLUMNS).select(*CLEAN_COLUMNS)
    return kept.where(complete_row(kept))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    # The stored receipt table holds the export's columns as text, so the
    # profiling and segmentation jobs read it directly: a columnar scan that
    # reads only the columns each job uses.
    return read_table(spark, data_dir, "receipt_lines")


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines from the delimited export: typed, unused columns dropped, incomplete lines removed.

    The stored table is landed as a comma-delimited export and read back by
    its header, the way the export arrives; :func:`clean_receipts` does the
    rest.  With a real export, call ``clean_receipts(receipts_from_file(...))``.
    """
    export = land_delimited(spark, data_dir, "receipt_lines")
    return clean_receipts(receipts_from_file(spark, export, multi_line=True))


def sales_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column positions, names and types of the raw receipt table."""
    return describe_schema(_raw(spark, data_dir))


def sales_top_lines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k lines with the largest total, reported without the total."""
    typed = typed_receipts(_raw(spark, data_dir))
    order = [F.col("total").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in CLEAN_COLUMNS]
    ranked = top_k(typed.select(*CLEAN_COLUMNS, "total"), k, order)
    return ranked.drop("total")


def sales_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines before and after removing incomplete lines."""
    kept = typed_receipts(_raw(spark, data_dir)).drop(*DROPPED_COLUMNS)
    return null_audit(kept)


def sales_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value frequencies of seven categorical columns over clean lines."""
    return category_profile(clean_receipts(_raw(spark, data_dir)), PROFILED_CATEGORIES)


def sales_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of boxes, pairs and payment."""
    return numeric_summary(clean_receipts(_raw(spark, data_dir)), NUMERIC_COLUMNS)


# ---------------------------------------------------------------- segments


def with_split(lines: DataFrame) -> DataFrame:
    """Add ``side`` from a seeded hash of receipt and product code."""
    return lines.withColumn("side", split_side(["boleta", "codigo"]))


@dataclass
class SalesSegmentation:
    features: FittedFeatures
    model: KMeansModel
    held_out: DataFrame


def _split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(with_split(clean_receipts(_raw(spark, data_dir))), "sales_lines")


def segment_lines(lines: DataFrame, spec: FeatureSpec, k: int = 5, seed: int = 1) -> SalesSegmentation:
    """Fit encoders, scaling and k-means on the training lines; assign the rest."""
    train = lines.where(F.col("side") == "train")
    test = lines.where(F.col("side") == "test")
    features = fit_features(train, spec)
    parts = kmeans_partitions(train.count())
    with persisted(stable_layout(features.transform(train), ["boleta", "codigo"], parts)) as layout:
        model = fit_kmeans(layout, k=k, seed=seed)
    assigned = model.transform(features.transform(test)).withColumn("segment", F.col("segment").cast("int"))
    held_out = materialize(assigned.select(*CLEAN_COLUMNS, "features", "segment"), "sales_held_out")
    return SalesSegmentation(features, model, held_out)


def sales_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out clean lines with the k-means segment of each.

    Their mean silhouette is published as the view ``sales_segments_silhouette``.
    """
    seg = segment_lines(_split_lines(spark, data_dir), SEGMENT_FEATURES)
    silhouette_view(seg.held_out, "sales_segments_silhouette")
    return seg.held_out.select(*CLEAN_COLUMNS, "segment")


def sales_segments_ordinal_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales segments with the customer fed as one ordinal number."""
    seg = segment_lines(_split_lines(spark, data_dir), ORDINAL_CLIENT_FEATURES)
    return seg.held_out.select(*CLEAN_COLUMNS, "segment")


def sales_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the held-out lines under their segments."""
    seg = segment_lines(_split_lines(spark, data_dir), SEGMENT_FEATURES)
    return silhouette_view(seg.held_out, "sales_segments_silhouette")


def client_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training customers by descending line count, with their ordinal index."""
    train = with_split(clean_receipts(_raw(spark, data_dir))).where(F.col("side") == "train")
    vocab = learn_vocabulary(train, "cliente")
    return vocab.table.select(
        F.col("value").alias("cliente"), F.col("n_rows").alias("n_lines"), "index"
    )


def sales_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean quantities and leading brand of each sales segment.

    Over the held-out lines of the segmentation: per segment, its lines,
    the mean boxes, pairs and payment, and the brand with the most lines
    (ties by name).  The brand counts keep only each task's leading brand
    per segment before shuffling.
    """
    held_out = segment_lines(_split_lines(spark, data_dir), SEGMENT_FEATURES).held_out
    stats = held_out.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg(F.col("total_cajas").cast("double")).alias("mean_total_cajas"),
        F.avg(F.col("pares").cast("double")).alias("mean_pares"),
        F.avg(F.col("pago").cast("double")).alias("mean_pago"),
    )
    brands = held_out.groupBy("segment", "marca").agg(F.count(F.lit(1)).alias("brand_lines"))
    first = Window.partitionBy("segment").orderBy(F.col("brand_lines").desc(), F.col("marca").asc())
    leading = (
        brands.withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .select("segment", F.col("marca").alias("top_marca"), F.col("brand_lines").alias("top_marca_lines"))
    )
    return stats.join(leading, "segment", "left")
