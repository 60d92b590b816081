"""Telecom case: subscriber staging, charge distribution and churn profiles.

The subscriber and line-usage exports are delimited text files.  The jobs
below land each input table as such a file (comma-delimited, with a header)
in the shared work folder and read it the way the exports are read:

* by header, every column a string (subscribers);
* by position against a declared 21-column schema (line usage), where a
  field that is not a number becomes NULL and the row is kept;
* with type inference (an extra pass over the file).

When real exports already exist, pass their paths to the ``*_from_file``
functions and skip the landing step.

The staging table is a managed Parquet table with three declared columns,
dropped and recreated on each run and filled by position, so the monthly
charge text is converted to a 32-bit float explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from clientscope.functions.expressions import NUMBER, col, typed_by_position
from clientscope.operators.profile import group_counts, histogram, value_counts
from clientscope.operators.ranking import top_k
from clientscope.plans.tables import land_delimited, read_table, table_path
from clientscope.session import fresh_database, run_folder
from clientscope.sources.catalog import (
    Source,
    append_by_position,
    create_typed_table,
    drop_table,
    register_table,
)
from clientscope.sources.files import read_delimited
from clientscope.streaming.staging import stage_arrivals

# The staging table: subscriber id and gender as text, monthly charge as float.
STAGE_SCHEMA = StructType(
    [
        StructField("customerID", StringType()),
        StructField("gender", StringType()),
        StructField("MonthlyCharges", FloatType()),
    ]
)

_TEXT = ["state", "account", "area_code", "phone_number", "international_plan", "voice_mail_plan"]
_USAGE = [
    "number_vmail_messages",
    *[f"total_{part}_{m}" for part in ("day", "eve", "night", "intl") for m in ("minutes", "calls", "charge")],
    "number_customer_service_calls",
]
# The declared positional schema of the line-usage file: six texts, fourteen
# floats and the churn flag as text.
USAGE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in _TEXT]
    + [StructField(c, FloatType()) for c in _USAGE]
    + [StructField("churn", StringType())]
)


def stage_charges(spark: SparkSession, source_table: str, stage_table: str) -> DataFrame:
    """(Re)create the typed staging table and fill it from the subscriber table."""
    create_typed_table(spark, stage_table, STAGE_SCHEMA, replace=True)
    append_by_position(
        spark.table(source_table).select("customerID", "gender", "MonthlyCharges"), stage_table
    )
    return spark.table(stage_table)


def stage_from_file(
    spark: SparkSession, subscriber_file: str, database: str, multi_line: bool = False
) -> str:
    """Register the subscriber file by its header and stage it; return the stage name."""
    source = f"{database}.subscribers_file"
    register_table(spark, source, Source.delimited(subscriber_file, multi_line=multi_line))
    stage = f"{database}.subscriber_charges"
    stage_charges(spark, source, stage)
    return stage


def _staged(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    database = fresh_database(spark, "telco")
    subscriber_file = land_delimited(spark, data_dir, "subscribers")
    return database, stage_from_file(spark, subscriber_file, database, multi_line=True)


def subscriber_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscriber selection staged into a typed table recreated on each run."""
    _, stage = _staged(spark, data_dir)
    return spark.table(stage)


def subscriber_stage_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the subscribers, then append the same selection once more."""
    database, stage = _staged(spark, data_dir)
    append_by_position(
        spark.table(f"{database}.subscribers_file").select("customerID", "gender", "MonthlyCharges"),
        stage,
    )
    return spark.table(stage)


def charges_distribution(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of the staged monthly charges."""
    _, stage = _staged(spark, data_dir)
    return histogram(spark.table(stage), "MonthlyCharges", bins)


def churn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers by gender and by senior flag, lines by state and churn, in long form."""
    subscribers = read_table(spark, data_dir, "subscribers")
    usage = read_table(spark, data_dir, "line_usage")
    by_subscriber = group_counts(
        subscribers.select(
            F.inline(
                F.array(
                    F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("value")),
                    F.struct(F.lit("SeniorCitizen").alias("dimension"), F.col("SeniorCitizen").alias("value")),
                )
            )
        ),
        ["dimension", "value"],
    ).select("dimension", "value", F.lit(None).cast("string").alias("churn"), "n_rows")
    by_line = group_counts(usage, ["state", "churn"]).select(
        F.lit("state_churn").alias("dimension"), F.col("state").alias("value"), "churn", "n_rows"
    )
    return by_subscriber.unionByName(by_line)


def usage_from_file(
    spark: SparkSession, usage_file: str, database: str, multi_line: bool = False
) -> DataFrame:
    """The line-usage file, registered as a table of texts and bound by position to the declared schema."""
    name = f"{database}.line_usage_file"
    texts = StructType([StructField(f.name, StringType()) for f in USAGE_SCHEMA])
    register_table(spark, name, Source.delimited(usage_file, schema=texts, multi_line=multi_line))
    return typed_by_position(spark.table(name), USAGE_SCHEMA)


def usage_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line-usage export typed by its declared positional schema."""
    database = fresh_database(spark, "telco")
    return usage_from_file(spark, land_delimited(spark, data_dir, "line_usage"), database, multi_line=True)


def inferred_type_name(data_type) -> str:
    """Name of an inferred column type: int, bigint, double or string."""
    if isinstance(data_type, IntegerType):
        return "int"
    if isinstance(data_type, LongType):
        return "bigint"
    if isinstance(data_type, (DoubleType, FloatType, DecimalType)):
        return "double"
    return "string"


def inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Columns of a delimited file with the types inference gives them.

    Inference also takes texts like ``1d`` and ``NaN`` for doubles, so the fields of such
    columns are checked again; one that isn't a number keeps its column a string.
    """
    types = {f.name: inferred_type_name(f.dataType) for f in read_delimited(spark, path, infer_schema=True, multi_line=True).schema}
    if doubles := [name for name, kind in types.items() if kind == "double"]:
        fields = read_delimited(spark, path, multi_line=True)
        numbers = fields.agg(*(F.coalesce(F.bool_and((col(c) == "") | col(c).rlike(NUMBER)), F.lit(True)).alias(c) for c in doubles)).first()
        types |= {name: "string" for name in doubles if not numbers[name]}
    rows = [(i, name, kind) for i, (name, kind) in enumerate(types.items(), start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def subscriber_inferred_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types that inference gives the subscriber export."""
    return inferred_schema(spark, land_delimited(spark, data_dir, "subscribers"))


def gender_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL subscriber genders, largest first, values compared exactly."""
    return value_counts(read_table(spark, data_dir, "subscribers"), "gender")


def subscriber_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n subscribers by id, ties by every other column, NULL first."""
    subscribers = read_table(spark, data_dir, "subscribers")
    order = [F.col(c).asc_nulls_first() for c in subscribers.columns]
    return top_k(subscribers, n, order, rank="position")


def drop_table_keeps_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the subscriber file as a table, drop it, and read the file again."""
    database = fresh_database(spark, "telco")
    name = f"{database}.subscribers"
    path = table_path(data_dir, "subscribers")
    register_table(spark, name, Source(path))
    drop_table(spark, name)
    drop_table(spark, name)  # dropping a missing table is a no-op
    exists = spark.catalog.tableExists(name)
    return spark.read.parquet(path).agg(
        F.lit(exists).alias("table_exists"), F.count(F.lit(1)).alias("n_rows_in_file")
    )


def subscriber_stage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage subscriber charges incrementally from delimited files as they land.

    The subscriber export is landed as a delimited file in a folder that a
    streaming query watches; every file is staged exactly once, so the
    staged rows equal those of the batch staging job.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    landing = land_delimited(spark, data_dir, "subscribers")
    run = run_folder(spark, "subscriber_stream")
    return stage_arrivals(
        spark,
        landing,
        subscribers.columns,
        ["customerID", "gender", "MonthlyCharges"],
        STAGE_SCHEMA,
        f"{run}/staged",
        f"{run}/checkpoint",
        multi_line=True,
    )


def churn_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of churned lines per state.

    The churn flag is read without regard to case or surrounding spaces;
    lines whose flag is missing or neither true nor false are counted as
    unknown and left out of the rate.  One aggregation with conditional
    counts, partially aggregated before the shuffle.
    """
    usage = read_table(spark, data_dir, "line_usage")
    flag = F.lower(F.trim(F.col("churn")))
    known = flag.isin("true", "false")
    counts = usage.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(flag == "true").alias("n_churned"),
        F.count_if(~known | flag.isNull()).alias("n_unknown"),
    )
    decided = F.col("n_lines") - F.col("n_unknown")
    return counts.withColumn(
        "churn_rate",
        F.when(decided > 0, F.col("n_churned") / decided),
    )
