"""Incremental staging: convert delimited files into a typed table as they arrive.

Exports land in a folder over time.  A Structured Streaming query reads each
new file once (the file source remembers what it has read in its checkpoint),
types the selected columns by position with the same rule as the batch
staging append (a text that is not a number becomes NULL), and writes
Parquet files through the file sink, whose commit log makes every batch
appear exactly once in the staged folder even if the query is restarted.
Running with ``availableNow`` processes everything that has arrived and
stops, so the same code serves scheduled and continuous runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from clientscope.functions.expressions import col, typed_by_position
from clientscope.sources.files import delimited_options


def stage_arrivals(
    spark: SparkSession,
    landing_dir: str,
    columns: Sequence[str],
    select: Sequence[str],
    target: StructType,
    staged_dir: str,
    checkpoint_dir: str,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Stage the files that have arrived in ``landing_dir``; return all staged rows.

    ``columns`` are the export's header names, all read as text; the
    ``select`` columns are converted, by position, to ``target``'s types
    and names.  The query processes every file not yet staged and stops;
    files staged by an earlier run with the same checkpoint are skipped.
    """
    raw_schema = StructType([StructField(c, StringType()) for c in columns])
    arrivals = (
        spark.readStream.schema(raw_schema)
        .options(**delimited_options(sep, header=True, multi_line=multi_line))
        .csv(landing_dir)
    )
    typed = typed_by_position(arrivals.select(*map(col, select)), target)
    (
        typed.writeStream.format("parquet")
        .option("path", staged_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(target).parquet(staged_dir)
