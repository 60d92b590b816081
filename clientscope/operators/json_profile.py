"""Which fields JSON texts hold, of which types and in which range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientscope.session import materialize

# What a variant's schema starts with, and the JSON type; every other schema is a number.
_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def one_json_value(text: Column) -> Column:
    """The text's JSON value as a variant, NULL unless the text is exactly one valid value.

    The parser ignores what follows a value, and a name given twice in an object is an error
    to it.  Only a single value stays valid both as an array's element and as a member.
    """
    element, member = (F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))) for a, b in (("[", "]"), ('{"v":', "}")))
    return F.when(element.isNotNull(), F.try_variant_get(member, "$.v", "variant"))


def _type(value: Column) -> Column:
    schema = F.schema_of_variant(value)
    named = F.coalesce(*(F.when(schema.startswith(start), F.lit(name)) for start, name in _TYPES.items()))
    return F.coalesce(named, F.lit("number"))


def _counts(values: DataFrame) -> DataFrame:
    number = F.when(F.col("type") == "number", F.try_variant_get("value", "$", "double"))
    return values.groupBy("path", "type").agg(F.count(F.lit(1)).alias("n_values"), F.min(number).alias("min_number"), F.max(number).alias("max_number"))


def json_profile(df: DataFrame, column: str) -> DataFrame:
    """(path, type, n_values, min_number, max_number) of the JSON texts in ``column``.

    ``path`` is a JSON Pointer.  Members of objects are followed to any depth that the parser
    takes (about 1,000), one pass for each level that the texts have.  NULL texts have the type
    ``missing`` and texts that aren't one JSON value ``broken``, both at the path ''.
    """
    spark, text = df.sparkSession, F.col(f"`{column}`")
    parsed = df.select(text.alias("text"), one_json_value(text).alias("value"))
    kind = F.when(F.col("text").isNull(), F.lit("missing")).when(F.col("value").isNull(), F.lit("broken")).otherwise(_type(F.col("value")))
    values, found = parsed.select(F.lit("").alias("path"), "value", kind.alias("type")), []
    while True:
        found.append(materialize(_counts(values), "json_profile"))
        if found[-1].where("type = 'object'").isEmpty():
            return reduce(DataFrame.unionAll, found)
        objects = values.where("type = 'object'").select("path", "value")
        if len(found) > 1:
            objects = materialize(objects, "json_objects")
        name = F.replace(F.replace(F.col("key"), F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
        members = objects.select("path", F.col("value").alias("whole")).lateralJoin(spark.tvf.variant_explode(F.col("whole").outer()))
        values = members.select(F.concat("path", F.lit("/"), name).alias("path"), "value", _type(F.col("value")).alias("type"))
