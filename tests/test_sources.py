"""Delimited files and catalog tables."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from clientscope.session import fresh_database, run_folder
from clientscope.sources.catalog import (
    Source,
    append_by_position,
    create_typed_table,
    describe_schema,
    drop_table,
    list_tables,
    register_dataset,
    register_table,
    replace_view,
)
from clientscope.sources.files import read_delimited, write_delimited


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "data.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


FIELDS = 'id,v\n1,2.5\n2,?\n3, \n4,\n5,"7"\n'


def test_header_read_keeps_text(spark):
    df = read_delimited(spark, _csv(FIELDS))
    assert [f.dataType for f in df.schema.fields] == [StringType(), StringType()]
    assert [r.v for r in df.orderBy("id").collect()] == ["2.5", "?", " ", None, "7"]


def test_other_delimiter(spark):
    df = read_delimited(spark, _csv("a;b\nx y;1\n"), sep=";")
    assert df.collect()[0].asDict() == {"a": "x y", "b": "1"}


def test_declared_schema_binds_by_position_and_nulls_bad_numbers(spark):
    schema = StructType([StructField("first", StringType()), StructField("second", FloatType())])
    df = read_delimited(spark, _csv(FIELDS), schema=schema)
    assert df.columns == ["first", "second"]
    values = [r.second for r in df.orderBy(F.col("first").cast("int")).collect()]
    assert values == [2.5, None, None, None, 7.0]


def test_inference_keeps_a_column_with_a_question_mark_as_text(spark):
    df = read_delimited(spark, _csv("n,v\n1,2.5\n2,?\n"), infer_schema=True)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types == {"n": "int", "v": "string"}


def test_round_trip_keeps_null_empty_and_spaces(spark):
    # Made-up values with a delimiter, quotes, spaces and an empty text.
    rows = [(1, "a;b"), (2, ' q"x '), (3, ""), (4, None), (5, " ")]
    df = spark.createDataFrame(rows, "id long, v string")
    path = write_delimited(df, f"{run_folder(spark, 'rt')}/t.csv", sep=";")
    back = read_delimited(spark, path, sep=";")
    got = sorted((int(r.id), r.v) for r in back.collect())
    assert got == rows


def test_register_rerun_and_drop_keeps_file(spark):
    database = fresh_database(spark, "t")
    path = _csv(FIELDS)
    name = f"{database}.raw"
    register_table(spark, name, Source.delimited(path))
    register_table(spark, name, Source.delimited(path))
    assert spark.table(name).count() == 5
    drop_table(spark, name)
    drop_table(spark, name)
    assert not spark.catalog.tableExists(name)
    assert read_delimited(spark, path).count() == 5


def test_register_dataset_and_list(spark):
    database = fresh_database(spark, "t")
    a, b = _csv("x\n1\n"), _csv("y\n2\n3\n")
    names = register_dataset(spark, database, {"one": Source.delimited(a), "orden": Source.delimited(b)})
    assert names == [f"{database}.one", f"{database}.orden"]
    spark.range(1).createOrReplaceTempView(f"temp_{uuid.uuid4().hex[:6]}")
    assert sorted(r.table_name for r in list_tables(spark, database).collect()) == ["one", "orden"]


def test_typed_table_append_twice_doubles_rows(spark):
    database = fresh_database(spark, "t")
    schema = StructType([StructField("k", StringType()), StructField("x", FloatType())])
    name = f"{database}.stage"
    create_typed_table(spark, name, schema, replace=True)
    assert spark.table(name).count() == 0
    rows = spark.createDataFrame([("a", "1.5"), ("b", "?")], "c1 string, c2 string")
    append_by_position(rows, name)
    append_by_position(rows, name)
    got = sorted((r.k, r.x) for r in spark.table(name).collect())
    assert got == [("a", 1.5), ("a", 1.5), ("b", None), ("b", None)]
    create_typed_table(spark, name, schema, replace=True)
    assert spark.table(name).count() == 0


def test_strict_append_raises_on_bad_number(spark):
    database = fresh_database(spark, "t")
    name = f"{database}.stage"
    create_typed_table(spark, name, StructType([StructField("x", FloatType())]))
    with pytest.raises(Exception):
        append_by_position(spark.createDataFrame([("?",)], "c string"), name, strict=True)


def test_append_checks_column_count(spark):
    database = fresh_database(spark, "t")
    name = f"{database}.stage"
    create_typed_table(spark, name, StructType([StructField("x", FloatType())]))
    with pytest.raises(ValueError):
        append_by_position(spark.createDataFrame([("1", "2")], "a string, b string"), name)


def test_replace_view_second_definition_wins(spark):
    view = f"v_{uuid.uuid4().hex[:8]}"
    replace_view(spark, view, spark.range(3))
    second = replace_view(spark, view, spark.range(5).withColumn("y", F.lit(1)))
    assert second.count() == 5
    assert spark.table(view).columns == ["id", "y"]


def test_describe_schema(spark):
    df = spark.createDataFrame([(1, "a", 1.0)], "A1 bigint, A2 string, x float")
    rows = [tuple(r) for r in describe_schema(df).collect()]
    assert rows == [(1, "A1", "bigint"), (2, "A2", "string"), (3, "x", "float")]


def test_rename_unknown_header_is_a_no_op(spark):
    df = read_delimited(spark, _csv("a.b,T.cajas\n1,2\n"))
    renamed = df.withColumnsRenamed({"a.b": "ab", "missing": "z"})
    assert renamed.columns == ["ab", "T.cajas"]


def test_register_refuses_to_replace_a_managed_table(spark):
    database = fresh_database(spark, "t")
    name = f"{database}.stage"
    create_typed_table(spark, name, StructType([StructField("x", FloatType())]))
    append_by_position(spark.createDataFrame([("1",)], "c string"), name)
    with pytest.raises(ValueError):
        register_table(spark, name, Source.delimited(_csv(FIELDS)))
    assert spark.table(name).count() == 1


def test_round_trip_keeps_line_breaks_in_text(spark):
    # Made-up text with line breaks inside quoted fields.
    rows = [(1, "first\nsecond"), (2, "a\r\nb"), (3, "plain")]
    df = spark.createDataFrame(rows, "id long, v string").repartition(2)
    path = write_delimited(df, f"{run_folder(spark, 'rt')}/t.csv")
    back = read_delimited(spark, path, multi_line=True)
    assert sorted((int(r.id), r.v) for r in back.collect()) == rows
