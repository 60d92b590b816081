"""Expressions, versioning, ranking, lookups and profiles on small built rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from clientscope.functions.expressions import (
    credit_grade,
    hash_bucket,
    parse_money,
    split_side,
    usage_frequency,
)
from clientscope.operators.lookups import frequent_keys, lookup_join
from clientscope.operators.profile import (
    category_profile,
    complete_row,
    group_counts,
    histogram,
    null_audit,
    numeric_summary,
    value_counts,
)
from clientscope.operators.ranking import ordered_index, top_k
from clientscope.operators.versions import latest_versions
from helpers import plan_text


def test_credit_grade_is_exact(spark):
    df = spark.createDataFrame([(s,) for s in ["A", "B", "C", "D", "a", " A", None, "E"]], "s string")
    got = [r.g for r in df.select(credit_grade("s").alias("g")).collect()]
    assert got == ["Excelente candidato", "Inconfiable", "Confiable", "Dudoso"] + ["No se presto"] * 4


def test_usage_frequency_unknown_is_null(spark):
    codes = ["POPLATEK MESICNE", "POPLATEK TYDNE", "POPLATEK PO OBRATU", "poplatek tydne",
             "POPLATEK MESICNE ", "", None, "POPLATEK PREDEM"]
    df = spark.createDataFrame([(c,) for c in codes], "f string")
    got = [r.u for r in df.select(usage_frequency("f").alias("u")).collect()]
    assert got == ["Uso mensual", "Uso semanal", "Frecuente"] + [None] * 5


def test_parse_money_ignores_bad_text(spark):
    df = spark.createDataFrame([(v,) for v in ["10.5", "?", "", None, "380,8", "3605.3999999999996"]], "a string")
    got = [r.m for r in df.select(parse_money("a").cast("string").alias("m")).collect()]
    assert got[0].startswith("10.5") and got[1:5] == [None] * 4
    assert got[5].startswith("3605.3999999999996")


def test_hash_bucket_matches_md5_rule(spark):
    keys = [7, 1, 123456789, 1000000000943]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [r.b for r in df.select(hash_bucket(["k"]).alias("b")).collect()]
    want = [int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 10000 for k in keys]
    assert got == want
    assert got[0] == 5407


def test_split_depends_on_key_only(spark):
    df = spark.range(2000).withColumn("side", split_side(["id"]))
    again = spark.range(2000).repartition(7).withColumn("side", split_side(["id"]))
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, again.collect()))
    share = df.where("side = 'train'").count() / 2000
    assert 0.65 < share < 0.75


def test_latest_versions_keeps_latest_and_collapses_copies(spark):
    t = dt.datetime
    rows = [
        (1, "10", t(2020, 1, 1)), (1, "10", t(2020, 1, 1)),  # exact repeat
        (2, "20", t(2020, 1, 1)), (2, "25", t(2021, 1, 1)),  # correction
        (3, None, t(2020, 5, 5)),
    ]
    df = spark.createDataFrame(rows, "k long, amount string, ts timestamp")
    got = sorted(tuple(r) for r in latest_versions(df, "k", "ts").collect())
    assert got == [(1, "10", t(2020, 1, 1)), (2, "25", t(2021, 1, 1)), (3, None, t(2020, 5, 5))]


def test_ordered_index_matches_sorted_positions(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 50), f"v{i:04d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "n int, v string").repartition(5)
    ranked = ordered_index(df, [F.col("n").desc(), F.col("v").asc()], "pos", start=1)
    got = sorted((r.pos, r.n, r.v) for r in ranked.collect())
    want = [(i + 1, n, v) for i, (n, v) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))]
    assert got == want


def test_top_k_orders_nan_first_and_null_last(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (2.0,)], "x double")
    got = [r.x for r in top_k(df, 4, [F.col("x").desc_nulls_last()]).collect()]
    assert math.isnan(got[0]) and got[1:3] == [2.0, 1.0] and got[3] is None


def test_top_k_plans_without_a_full_sort(spark):
    df = spark.range(1000).withColumn("x", F.rand(1))
    plan = plan_text(top_k(df, 10, [F.col("x").desc()]))
    assert "TakeOrderedAndProject" in plan


def test_lookup_join_with_hot_keys_equals_plain_join(spark):
    rows = [(1 if i % 3 == 0 else i % 40, i) for i in range(2000)]
    facts = spark.createDataFrame(rows, "k long, i long")
    lookup = spark.createDataFrame([(k, f"name{k}") for k in range(0, 35)], "k long, name string")
    split = lookup_join(facts, lookup, "k", hot_keys=frequent_keys(facts, "k", top=3))
    plain = facts.join(lookup, "k", "left")
    assert sorted(map(tuple, split.select("k", "i", "name").collect())) == sorted(
        map(tuple, plain.select("k", "i", "name").collect())
    )
    inner = lookup_join(facts, lookup, "k", hot_keys=frequent_keys(facts, "k", top=3), how="inner")
    assert inner.count() == facts.join(lookup, "k").count()


def test_group_counts_keep_null_group_and_value_counts_drop_it(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "g string")
    assert sorted(map(tuple, group_counts(df, ["g"]).collect()), key=str) == sorted([("a", 2), (None, 1)], key=str)
    assert [tuple(r) for r in value_counts(df, "g").collect()] == [(1, "a", 2)]


def test_value_counts_rank_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", "b", "a", "Z"]], "g string")
    assert [tuple(r) for r in value_counts(df, "g").orderBy("rank").collect()] == [
        (1, "a", 2), (2, "b", 2), (3, "c", 2), (4, "Z", 1)
    ]


def test_numeric_summary_sample_stddev(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, None)], "x double, y double")
    rows = {r.column_name: r for r in numeric_summary(df, ["x", "y"]).collect()}
    assert rows["x"].n_values == 2 and rows["x"].mean == 1.5
    assert rows["x"].stddev == pytest.approx(0.70710678, rel=1e-7)
    assert rows["y"].n_values == 1 and rows["y"].stddev is None and rows["y"].min == 5.0


def test_histogram_bins_and_edges(spark):
    df = spark.createDataFrame([(0.0,), (9.9,), (10.0,), (None,)], "v double")
    got = sorted((r.bin, r.n_values) for r in histogram(df, "v", bins=5).collect())
    assert got == [(1, 1), (5, 2)]
    rows = {r.bin: r for r in histogram(df, "v", bins=5).collect()}
    assert rows[5].bin_lo == pytest.approx(8.0) and rows[5].bin_hi == pytest.approx(10.0)
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [(r.bin, r.n_values) for r in histogram(const, "v").collect()] == [(1, 2)]
    empty = spark.createDataFrame([(None,)], "v double")
    assert histogram(empty, "v").count() == 0


def test_histogram_matches_brute_force(spark):
    rnd = random.Random(5)
    values = [round(rnd.uniform(-5, 50), 2) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    lo, hi = min(values), max(values)
    width = (hi - lo) / 10
    want = {}
    for v in values:
        b = min(math.floor((v - lo) / width) + 1, 10)
        want[b] = want.get(b, 0) + 1
    assert {r.bin: r.n_values for r in histogram(df, "v").collect()} == want


def test_complete_row_and_null_audit(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, None), (3.0, "d")], "x double, s string")
    assert [r.x for r in df.where(complete_row(df)).collect()] == [1.0, 3.0]
    assert tuple(null_audit(df).first()) == (5, 2)
    assert tuple(null_audit(df, ["x"]).first()) == (5, 3)


def test_category_profile_counts_per_column(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (2, None)], "a long, b string")
    got = sorted((tuple(r) for r in category_profile(df, ["a", "b"]).collect()), key=str)
    assert got == sorted([("a", "1", 2), ("a", "2", 1), ("b", "x", 1), ("b", "y", 1), ("b", None, 1)], key=str)


def test_lookup_join_over_the_broadcast_limit_splits_hot_keys(spark):
    rows = [(7 if i % 2 == 0 else i % 50, i) for i in range(1000)]
    facts = spark.createDataFrame(rows, "k long, i long")
    lookup = spark.createDataFrame([(k, k * 10) for k in range(0, 45)], "k long, v long")
    split = lookup_join(facts, lookup, "k", lookup_rows=45, hot_keys=frequent_keys(facts, "k", top=2), broadcast_rows=10)
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and "_salt" in plan  # one pass, hot keys spread by a salt
    assert sorted(map(tuple, split.select("k", "i", "v").collect())) == sorted(
        map(tuple, facts.join(lookup, "k", "left").select("k", "i", "v").collect())
    )
