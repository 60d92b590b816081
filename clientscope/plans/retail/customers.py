"""Jobs about retail customers and their baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.functions.expressions import parse_money
from clientscope.operators.ranking import ordered_index
from clientscope.plans.tables import read_table
from clientscope.session import materialize

GRADES = 5


def _graded(customers: DataFrame, value: str, grade: str, n: int) -> DataFrame:
    """Add 1 + floor(5 s / n), where s customers have a strictly smaller value; NULL is the smallest."""
    numbered = ordered_index(customers.select(value, "cliente"), [F.col(value).asc_nulls_first(), F.col("cliente").asc()], "_smaller")
    first = numbered.groupBy(F.col(value).alias("_value")).agg(F.min("_smaller").alias("_smaller"))
    graded = customers.join(first, F.col(value).eqNullSafe(F.col("_value")), "left")
    return graded.withColumn(grade, (1 + F.floor(GRADES * F.col("_smaller") / F.lit(n))).cast("int")).drop("_value", "_smaller")


def retail_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's last sale, receipts and payments, each graded from 1 to 5 among all customers."""
    lines = read_table(spark, data_dir, "receipt_lines")
    sold = F.when(F.col("fecha").rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date("fecha", "dd/MM/yyyy"))
    customers = materialize(lines.groupBy("cliente").agg(
        F.max(sold).alias("last_sale"), F.count_distinct("boleta").alias("n_receipts"),
        F.coalesce(F.sum(parse_money("pago")), F.lit(0)).alias("total_paid")), "customers")
    n = customers.count()
    for value, grade in (("last_sale", "recency_grade"), ("n_receipts", "frequency_grade"), ("total_paid", "money_grade")):
        customers = _graded(customers, value, grade, n)
    return customers.withColumn("total_paid", F.col("total_paid").cast("double"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products on common receipts, and how much more often than by chance."""
    baskets = materialize(read_table(spark, data_dir, "receipt_lines").select("boleta", "codigo").distinct(), "baskets")
    n = baskets.select("boleta").distinct().count()
    times = baskets.groupBy("codigo").agg(F.count(F.lit(1)).alias("times"))
    of = lambda p: times.select(F.col("codigo").alias(f"product_{p}"), F.col("times").alias(f"times_{p}"))
    other = baskets.select("boleta", F.col("codigo").alias("product_b"))
    pairs = baskets.withColumnRenamed("codigo", "product_a").join(other, "boleta").where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_receipts")).join(of("a"), "product_a").join(of("b"), "product_b")
    both = F.col("n_receipts")
    return counted.select(
        "product_a", "product_b", "n_receipts", (both / n).alias("support"), (both / F.col("times_a")).alias("confidence_a_b"),
        (both / F.col("times_b")).alias("confidence_b_a"), (both * F.lit(n).cast("double") / (F.col("times_a") * F.col("times_b"))).alias("lift"))
