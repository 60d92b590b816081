"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NumericType, StringType, StructType

# Loan status codes and the credit grade each one means.
CREDIT_GRADES = {
    "A": "Excelente candidato",
    "B": "Inconfiable",
    "C": "Confiable",
    "D": "Dudoso",
}
# Grade of an account with no loan, or whose loan status is not a known code.
NO_LOAN_GRADE = "No se presto"
# Grades of loans that went bad: finished unpaid, or running in debt.
BAD_LOAN_GRADES = ("Inconfiable", "Dudoso")

# Statement-frequency codes and their usage labels.
STATEMENT_FREQUENCIES = {
    "POPLATEK MESICNE": "Uso mensual",
    "POPLATEK TYDNE": "Uso semanal",
    "POPLATEK PO OBRATU": "Frecuente",
}

# Money is summed exactly in this type and converted to double at the end.
MONEY = DecimalType(38, 18)


def col(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col(f"`{name}`")


def recode(column: Column | str, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Map exact codes to labels; NULL and every other value take ``default``.

    Comparison is exact: case and surrounding spaces matter.  With no
    default, unmatched values become NULL.
    """
    c = col(column) if isinstance(column, str) else column
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(
            c == F.lit(code), F.lit(label)
        )
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def credit_grade(status: Column | str) -> Column:
    """Credit grade of a loan status; unknown or missing status is no loan."""
    return recode(status, CREDIT_GRADES, NO_LOAN_GRADE)


def usage_frequency(frequency: Column | str) -> Column:
    """Usage label of a statement-frequency code, NULL when unknown."""
    return recode(frequency, STATEMENT_FREQUENCIES)


# What counts as a number in text: digits with a '.', a sign and an exponent.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(column: Column | str, to: DataType | str, strict: bool = False) -> Column:
    """Read text as a number; text that is not one becomes NULL.

    Texts like ``1d``, ``0x1p3`` or ``NaN`` are no numbers, though a cast takes them.
    ``strict=True`` raises on bad text instead, under ANSI rules.  A decimal
    comma (``380,8``) is not a number here.
    """
    c = col(column) if isinstance(column, str) else column
    return c.cast(to) if strict else F.when(c.cast("string").rlike(NUMBER), c.try_cast(to))


def parse_money(column: Column | str) -> Column:
    """Read an amount with a '.' decimal separator as an exact decimal."""
    return parse_number(column, MONEY)


def typed_by_position(df: DataFrame, target: StructType, strict: bool = False) -> DataFrame:
    """The rows of ``df`` under the names and types of ``target``, column by column in order.

    Text becomes a number by :func:`parse_number`, so all readers agree on what a number is.
    ``strict=True`` raises on a value that doesn't fit instead of making it NULL.
    """
    if len(target.fields) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns given for the {len(target.fields)} declared")

    def typed(source, field) -> Column:
        if isinstance(source.dataType, StringType) and isinstance(field.dataType, NumericType):
            return parse_number(source.name, field.dataType, strict)
        return col(source.name).cast(field.dataType) if strict else col(source.name).try_cast(field.dataType)

    return df.select(*(typed(s, t).alias(t.name) for s, t in zip(df.schema.fields, target.fields)))


def cast_columns(
    df: DataFrame, types: Mapping[str, DataType | str], strict: bool = False
) -> DataFrame:
    """Convert the named columns in place, keeping names and column order."""
    return df.withColumns(
        {name: parse_number(name, to, strict) for name, to in types.items()}
    )


def hash_bucket(parts: Iterable[Column | str], seed: int = 42, buckets: int = 10000) -> Column:
    """A reproducible bucket in [0, buckets) for a row's key.

    The key text is ``'<seed>:' + parts joined by ':'``; its MD5 digest's
    first eight hex digits are read as an unsigned integer and reduced
    modulo ``buckets``.  The bucket depends on the key alone, never on the
    partitioning or the other rows.
    """
    texts = [
        (col(p) if isinstance(p, str) else p).cast("string") for p in parts
    ]
    key = F.concat_ws(":", F.lit(str(seed)), *texts)
    prefix = F.substring(F.md5(key), 1, 8)
    return (F.conv(prefix, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def split_side(
    parts: Iterable[Column | str],
    train_fraction: float = 0.7,
    seed: int = 42,
    buckets: int = 10000,
) -> Column:
    """``'train'`` for keys whose hash bucket falls below the fraction, else ``'test'``."""
    threshold = int(round(train_fraction * buckets))
    return F.when(hash_bucket(parts, seed, buckets) < threshold, F.lit("train")).otherwise(
        F.lit("test")
    )
