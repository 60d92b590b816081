"""Delimited text files: writing extracts and reading them back.

The reader and writer agree on one text convention so that a round trip
keeps every value: a NULL is an empty unquoted field, an empty text is a
quoted empty field (``""``), and leading or trailing spaces are written and
read as they are.  Spark's defaults trim spaces on write and read both empty
forms as NULL, which loses the difference between "unknown" and "blank".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Marker for "no content" when reading: an unquoted empty field becomes this
# character and then NULL, while a quoted empty field stays an empty text.
_READ_NULL_MARKER = "\u0000"


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = True,
    mode: str = "errorifexists",
) -> str:
    """Write ``df`` as delimited text files under ``path`` and return the path.

    Each task writes its own part file with its own header line, so the
    write is as parallel as the frame; readers treat the folder as one file.
    """
    (
        df.write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
    return path


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    schema: StructType | str | None = None,
    infer_schema: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited text.

    With no schema and no inference every column is a string named from the
    header.  A declared ``schema`` binds columns by position (the header line
    is skipped, not matched) and turns a field that does not parse into NULL
    while keeping the rest of the row.  ``infer_schema`` makes an extra pass
    over the data to choose each column's type.  ``multi_line`` allows quoted
    line breaks but makes each file a single split: use it for extracts
    written by :func:`write_delimited` (one file per task, so the read stays
    parallel) and leave it off for large single-file inputs.
    """
    reader = spark.read.options(**delimited_options(sep, header, multi_line))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    elif infer_schema:
        reader = (
            reader.option("inferSchema", True)
            .option("preferDate", False)
            .option("prefersDecimal", False)
        )
    return reader.csv(path)


def delimited_options(sep: str = ",", header: bool = True, multi_line: bool = False) -> dict[str, str]:
    """Reader options matching :func:`read_delimited`, for catalog tables and streams."""
    return {
        "header": str(header).lower(),
        "sep": sep,
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": _READ_NULL_MARKER,
        "emptyValue": "",
        "multiLine": str(multi_line).lower(),
    }
