"""Helpers for tests that build their own small input tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Column types of the input tables, as stored.
SCHEMAS = {
    "districts": "A1 bigint, " + ", ".join(f"A{i} string" for i in range(2, 17)),
    "bank_accounts": "account_id bigint, district_id bigint, frequency string, date string",
    "loans": "loan_id bigint, account_id bigint, date string, amount string, duration string, "
    "payments string, status string",
    "bank_trans": "trans_id bigint, account_id bigint, date string, type string, operation string, "
    "amount string, balance string, k_symbol string, bank string, account string, loaded_at timestamp",
    "payment_orders": "order_id bigint, account_id bigint, bank_to string, account_to string, "
    "amount string, k_symbol string",
    "subscribers": "customerID string, gender string, SeniorCitizen string, tenure string, "
    "Contract string, MonthlyCharges string, TotalCharges string, Churn string",
    "receipt_lines": "codigo string, material string, color string, item string, almacen string, "
    "boleta string, marca string, cliente string, total_cajas string, pares string, total string, "
    "descuento string, pago string, fecha_ingreso string, factura string, fecha string, hora string, "
    "vendedor string",
}


def district(a1: int, region: str = "North", a13: str = "2.5", name: str | None = None) -> tuple:
    """A district row with plausible facts; ``a13`` is its unemployment text."""
    return (a1, name or f"District {a1}", region, "50000", "10", "5", "2", "1", "3", "60.5",
            "9000", "2.1", a13, "120", "1500", "1600")


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write the given rows as Parquet tables into a new folder; return it."""
    folder = tempfile.mkdtemp(prefix="tables-", dir=os.environ.get("TMPDIR", "/tmp"))
    for name, rows in tables.items():
        frame: DataFrame = spark.createDataFrame(rows, SCHEMAS[name])
        frame.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def collect_sorted(df: DataFrame) -> list:
    """All rows, sorted by their values, NULL last in each column."""
    return sorted(df.collect(), key=lambda r: tuple((x is None, str(x)) for x in r))


def plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
