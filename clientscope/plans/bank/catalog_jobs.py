"""Bank catalog, scan, lookup and recode jobs.

These jobs register the bank files as catalog tables and read, reshape and
recode them.  They are the building blocks of the account summary, each
runnable on its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.functions.expressions import credit_grade, parse_number, usage_frequency
from clientscope.operators.lookups import frequent_keys, lookup_join
from clientscope.operators.ranking import ordered_index
from clientscope.plans.bank.summary import BankTables, current_transactions
from clientscope.plans.tables import read_table, table_path
from clientscope.session import fresh_database, run_folder
from clientscope.sources.catalog import (
    Source,
    describe_schema,
    list_tables,
    register_dataset,
)
from clientscope.sources.files import read_delimited, write_delimited

# Catalog table name of each bank file: table -> input table.
BANK_MANIFEST = {
    "account": "bank_accounts",
    "district": "districts",
    "loan": "loans",
    "orden": "payment_orders",
    "trans": "bank_trans",
}


def register_bank_tables(spark: SparkSession, data_dir: str, database: str, tables=tuple(BANK_MANIFEST)) -> list[str]:
    """Register the bank files, or only the named ``tables``, in ``database`` as external tables."""
    manifest = {t: Source(table_path(data_dir, BANK_MANIFEST[t])) for t in tables}
    return register_dataset(spark, database, manifest)


def bank_tables_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the bank files in a new database; one row count per table."""
    database = fresh_database(spark, "bank")
    names = register_bank_tables(spark, data_dir, database)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(table).alias("table_name"), F.lit(BANK_MANIFEST[table]).alias("source"), "n_rows"
        )
        for table, name in zip(BANK_MANIFEST, names)
    ]
    return reduce(DataFrame.unionByName, counts)


def bank_table_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables of a new bank database after registration."""
    database = fresh_database(spark, "bank")
    register_bank_tables(spark, data_dir, database)
    return list_tables(spark, database)


def district_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every district row as stored, read through its catalog table."""
    database = fresh_database(spark, "bank")
    register_dataset(spark, database, {"district": Source(table_path(data_dir, "districts"))})
    return spark.table(f"{database}.district")


def district_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column positions, names and types of the district table."""
    return describe_schema(read_table(spark, data_dir, "districts"))


def district_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """District id, name and region under their job names."""
    return read_table(spark, data_dir, "districts").select(
        F.col("A1").alias("district_id"), F.col("A2").alias("district_name"), F.col("A3").alias("region")
    )


def district_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """District facts A4..A16 as doubles (NULL when not a number), names kept."""
    districts = read_table(spark, data_dir, "districts")
    return districts.withColumns({f"A{i}": parse_number(f"A{i}", "double") for i in range(4, 17)})


def trans_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction log reduced to the latest-loaded version of each transaction."""
    return current_transactions(read_table(spark, data_dir, "bank_trans"))


def trans_account_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current transaction of a known account, with the account's facts.

    One corporate account owns a large share of the transactions, so the
    accounts with the most rows in the log are joined by broadcast and only
    the rest by shuffle.  The hot accounts are counted on the raw log (one
    column, partially aggregated), which needs no second shuffle of the
    transactions.
    """
    tables = BankTables.load(spark, data_dir)
    current = current_transactions(
        tables.trans.select("trans_id", "account_id", "amount", "loaded_at")
    ).drop("loaded_at")
    accounts = tables.accounts.select("account_id", "district_id", "frequency")
    hot = frequent_keys(tables.trans.select("account_id"), "account_id")
    joined = lookup_join(current, accounts, "account_id", hot_keys=hot, how="inner")
    return joined.select("trans_id", "account_id", "district_id", "frequency", "amount")


def account_loan_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account with each of its loans; accounts without a loan once, with NULLs."""
    tables = BankTables.load(spark, data_dir)
    return tables.accounts.select("account_id").join(
        tables.loans.select("account_id", "loan_id", "status"), "account_id", "left"
    )


def account_district_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's district region and average salary, NULL when unknown."""
    tables = BankTables.load(spark, data_dir)
    districts = tables.districts.select(
        F.col("A1").alias("_district"), F.col("A3").alias("region"), F.col("A11").alias("avg_salary")
    )
    return tables.accounts.join(
        districts, F.col("district_id") == F.col("_district"), "left"
    ).select("account_id", "district_id", "region", "avg_salary")


def grade_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's status with its credit grade."""
    loans = read_table(spark, data_dir, "loans")
    return loans.select("loan_id", "status", credit_grade("status").alias("credit_grade"))


def frequency_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's statement-frequency code with its usage label."""
    accounts = read_table(spark, data_dir, "bank_accounts")
    return accounts.select("account_id", "frequency", usage_frequency("frequency").alias("usage_frequency"))


def trans_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction log rows and distinct transaction ids."""
    trans = read_table(spark, data_dir, "bank_trans")
    return trans.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("trans_id").alias("n_trans_ids")
    )


def accounts_delimited_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accounts as ';'-delimited text with a header and read them back untyped."""
    accounts = read_table(spark, data_dir, "bank_accounts")
    path = write_delimited(accounts, f"{run_folder(spark, 'accounts')}/account.asc", sep=";")
    return read_delimited(spark, path, sep=";", multi_line=True)


def accounts_in_district(spark: SparkSession, data_dir: str, district: int = 1) -> DataFrame:
    """Parameterised SQL over the registered account table."""
    database = fresh_database(spark, "bank")
    register_dataset(spark, database, {"account": Source(table_path(data_dir, "bank_accounts"))})
    return spark.sql(
        f"SELECT * FROM `{database}`.account WHERE district_id = :district",
        args={"district": district},
    )


def payment_orders_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All payment orders in account order, with their 1-based position."""
    orders = read_table(spark, data_dir, "payment_orders")
    ranked = ordered_index(
        orders, [F.col("account_id").asc(), F.col("order_id").asc()], "position", start=1
    )
    return ranked.select("position", *orders.columns).orderBy("position")
