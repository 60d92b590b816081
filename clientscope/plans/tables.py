"""Locating the input tables of the three cases inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientscope.session import run_folder
from clientscope.sources.files import write_delimited


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, **options: str) -> DataFrame:
    """Table ``name`` as a stream of its files, for instance with ``maxFilesPerTrigger``."""
    # A stream takes a plain path for a folder; a pattern also finds a table that is one file.
    pattern = f"{table_path(data_dir, name)[:-1]}[t]"
    return spark.readStream.schema(read_table(spark, data_dir, name).schema).options(**options).parquet(pattern)


def land_delimited(spark: SparkSession, data_dir: str, name: str, sep: str = ",") -> str:
    """Write table ``name`` as a delimited extract with a header; return its path.

    The jobs of the telecom and retail cases consume delimited exports.  This
    produces one from a stored table, in the session's shared work folder,
    when no export exists yet.
    """
    path = f"{run_folder(spark, name)}/{name}.csv"
    return write_delimited(read_table(spark, data_dir, name), path, sep=sep)
