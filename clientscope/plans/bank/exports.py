"""The account summary from the bank's own delimited exports.

The bank delivers eight ``;``-delimited files with a header.  Each becomes a table over its
file, every column a text; ids are typed when they are read for the summary.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.functions.expressions import parse_number
from clientscope.plans.bank.summary import SUMMARY_VIEW, BankTables, account_summary_frame
from clientscope.sources.catalog import Source, register_dataset, replace_view

#: Tables that the exports become.
EXPORTS = ("account", "card", "client", "disp", "district", "loan", "orden", "trans")


def _typed(spark: SparkSession, table: str, ids: tuple[str, ...]) -> DataFrame:
    rows = spark.table(table)
    return rows.withColumns({c: parse_number(c, "bigint") for c in ids})


def summary_from_exports(spark: SparkSession, files: Mapping[str, str], database: str, multi_line: bool = False) -> DataFrame:
    """Register the exports (table name -> path) in ``database`` and summarise every account.

    Earlier tables of these names are replaced.  A ``trans`` export may hold every version of
    a transaction with its ``loaded_at``, or one row for each and no such column.  The summary
    is published as the view ``account_summary``.  ``multi_line`` is for files whose values
    hold line breaks; each file is then read by one task.
    """
    if missing := set(EXPORTS) - set(files):
        raise ValueError(f"no export of {', '.join(sorted(missing))}")
    register_dataset(spark, database, {t: Source.delimited(files[t], sep=";", multi_line=multi_line) for t in EXPORTS})
    trans = _typed(spark, f"{database}.trans", ("trans_id", "account_id"))
    if "loaded_at" in trans.columns:
        trans = trans.withColumn("loaded_at", F.col("loaded_at").try_cast("timestamp"))
    tables = BankTables(
        trans=trans,
        accounts=_typed(spark, f"{database}.account", ("account_id", "district_id")),
        loans=_typed(spark, f"{database}.loan", ("loan_id", "account_id")),
        districts=_typed(spark, f"{database}.district", ("A1",)),
    )
    return replace_view(spark, SUMMARY_VIEW, account_summary_frame(tables))
