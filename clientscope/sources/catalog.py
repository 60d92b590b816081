"""Catalog operations: external tables over files, managed staging tables,
positional appends, views, listings and schema descriptions.

Every function takes fully qualified names (``database.table``) so that a
job can work inside a database of its own without touching the session's
current database.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientscope.functions.expressions import typed_by_position
from clientscope.sources.files import delimited_options


@dataclass(frozen=True)
class Source:
    """A file-backed table: where it is and how to read it."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | None = None

    @staticmethod
    def delimited(
        path: str,
        sep: str = ",",
        header: bool = True,
        schema: StructType | None = None,
        multi_line: bool = False,
    ) -> "Source":
        return Source(path, "csv", delimited_options(sep, header, multi_line), schema)


def quote_name(name: str) -> str:
    """Backquote each part of a possibly qualified name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a table if it exists.  The files of an external table stay."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")


def _is_managed(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED"


def register_table(spark: SparkSession, name: str, source: Source) -> DataFrame:
    """(Re)create ``name`` as an external table over ``source``.

    An external table of the same name is dropped first, so a rerun gives
    the same table; its files stay where they are.  A managed table of that
    name is refused rather than dropped, since dropping it would delete its
    data.  The data is not copied: the table reads the file where it is.
    """
    if _is_managed(spark, name):
        raise ValueError(f"{name} is a managed table; register files under another name")
    drop_table(spark, name)
    return spark.catalog.createTable(
        name,
        path=source.path,
        source=source.format,
        schema=source.schema,
        **dict(source.options),
    )


def register_dataset(
    spark: SparkSession, database: str, manifest: Mapping[str, Source]
) -> list[str]:
    """Register every ``table name -> source`` of the manifest in ``database``.

    Table names may differ from file names (an ``order`` file can become the
    ``orden`` table).  Returns the qualified names in manifest order.
    """
    names = []
    for table, source in manifest.items():
        qualified = f"{database}.{table}"
        register_table(spark, qualified, source)
        names.append(qualified)
    return names


def create_typed_table(
    spark: SparkSession, name: str, schema: StructType, replace: bool = False
) -> DataFrame:
    """Create an empty managed (Parquet) table with a declared schema.

    With ``replace`` an existing table of that name is dropped first, which
    deletes a managed table's data: pass it only for a staging table the
    job owns.
    """
    if replace:
        drop_table(spark, name)
    return spark.catalog.createTable(name, source="parquet", schema=schema)


def append_by_position(
    df: DataFrame, table: str, strict: bool = False
) -> None:
    """Append the rows of ``df`` to ``table``, matching columns by position.

    Each column is converted to the target column's type first: a text that
    is not a number becomes NULL, or raises with ``strict=True``.  The table
    keeps its earlier rows, so appending the same rows twice doubles them.
    """
    target = df.sparkSession.table(quote_name(table)).schema
    typed_by_position(df, target, strict).write.insertInto(quote_name(table))


def replace_view(spark: SparkSession, name: str, definition: DataFrame | str) -> DataFrame:
    """Create or replace a named view and return a frame reading it.

    A frame becomes a session view; SQL text becomes a catalog view, whose
    query may only name catalog tables and views.
    """
    if isinstance(definition, str):
        spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} AS {definition}")
    else:
        definition.createOrReplaceTempView(name)
    return spark.table(quote_name(name))


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """The catalog tables of ``database`` (session views excluded)."""
    return (
        spark.sql(f"SHOW TABLES IN `{database}`")
        .where(~F.col("isTemporary"))
        .select(F.col("tableName").alias("table_name"))
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column in order: position from 1, name and type name."""
    rows = [
        (i, f.name, f.dataType.simpleString())
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string"
    )
