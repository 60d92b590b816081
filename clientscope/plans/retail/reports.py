"""Reports on the retailer's sales and customers over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientscope.functions.expressions import parse_money
from clientscope.operators.distinct_counts import daily_sketches, distinct_in_periods
from clientscope.operators.subtotals import subtotals
from clientscope.plans.tables import read_table
from clientscope.session import materialize

#: Periods in which customers count as active, in days: a day, a month and a year.
ACTIVE_DAYS = (1, 30, 365)


def sale_date(text: Column) -> Column:
    """The date of a ``dd/mm/yyyy`` text, NULL if there is no such day."""
    return F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(text, "dd/MM/yyyy"))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, receipts and payments by brand, store and material, with all subtotals."""
    by = ["marca", "almacen", "material"]
    lines = read_table(spark, data_dir, "receipt_lines").select(*by, "boleta", "pago")
    levels = subtotals(lines, by, {"n_lines": F.lit(1).cast("long"), "total_paid": parse_money("pago")}, {"n_receipts": "boleta"})
    return levels.select(*(f"by_{c}" for c in by), *by, F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"), "n_receipts",
                         F.coalesce(F.col("total_paid").cast("double"), F.lit(0.0)).alias("total_paid"))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many customers bought in the day, month and year up to each day with sales.

    One sketch of the customers is stored for each day, and every period is answered from these.
    """
    sold = read_table(spark, data_dir, "receipt_lines").select("cliente", sale_date(F.col("fecha")).alias("sold"))
    return distinct_in_periods(materialize(daily_sketches(sold, "sold", "cliente"), "daily_customers"), ACTIVE_DAYS, "customers")


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers bought in every later month, and for how much.

    Lines are summed by customer and month first, which leaves even the walk-in customer one
    row a month.
    """
    lines = read_table(spark, data_dir, "receipt_lines").select("cliente", "pago", F.trunc(sale_date(F.col("fecha")), "month").alias("month"))
    active = lines.where(F.col("month").isNotNull()).groupBy("cliente", "month").agg(F.sum(parse_money("pago")).alias("paid"))
    joined = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("cliente")))
    counts = joined.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n_active"), F.sum("paid").alias("paid"))
    number = lambda c: 12 * F.year(c) + F.month(c)
    everyone = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("n_customers", everyone).select(
        "cohort_month", (number("month") - number("cohort_month")).alias("months_since"), "n_customers", "n_active",
        (F.col("n_active") / F.col("n_customers")).alias("retention"), F.coalesce(F.col("paid").cast("double"), F.lit(0.0)).alias("total_paid"))
