"""Results that must not follow session settings, file headers or partition order."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from clientscope.functions.expressions import parse_number
from clientscope.operators.lookups import lookup_join
from clientscope.operators.models import fit_kmeans, kmeans_partitions, stable_layout
from clientscope.plans.bank import catalog_jobs, credit, prospects
from clientscope.plans.retail import jobs as retail
from conftest import data_dir


@pytest.fixture
def partitions(spark):
    """Sets the session's shuffle partitions and restores them."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    yield lambda n: [spark.conf.set(k, v) for k, v in zip(before, (n, "false"))]
    for k, v in before.items():
        spark.conf.set(k, v)


def test_segments_do_not_follow_shuffle_partitions(spark, partitions):
    rows = [(i % 50, i, Vectors.dense([float(i * 7919 % 101), float(i * 104729 % 97)])) for i in range(3000)]
    centres = []
    for n in (3, 11):
        partitions(n)
        df = spark.createDataFrame(rows, ["key", "line", "features"])
        model = fit_kmeans(stable_layout(df.repartition("line"), ["key"], partitions=4), k=4)
        centres.append([c.tolist() for c in model.clusterCenters()])
    assert centres[0] == centres[1]


def test_payment_orders_come_in_order(spark, partitions):
    partitions(8)
    rows = catalog_jobs.payment_orders_sorted(spark, data_dir("sf0.001")).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_receipt_export_headers(spark):
    # Two made-up receipt lines under the headers of a store export; the second lacks its entry date.
    names = ["Codigo", "Material", "Color", "Item", "Almacen", "Boleta", "Marca", "Cliente", "T.cajas", "Pares", "Total($)", "Desc($)",
             "Pago($)", "FECHA DE INGRESO", "Factura", "Fecha", "Hora", "Vendedor"]
    line = ["c", "m", "red", "shoe", "a", "1", "b", "k", "1", "2", "3.5", "0", "3.5", "01/02/2024", "f", "02/02/2024", "10:00:00", "v"]
    gap = [None if n == "FECHA DE INGRESO" else v for n, v in zip(names, line)]
    raw = spark.createDataFrame([line, gap], ", ".join(f"`{n}` string" for n in names))
    clean = retail.clean_receipts(raw)
    assert clean.columns == retail.CLEAN_COLUMNS and clean.count() == 2


@pytest.mark.parametrize("text, value", [("1.5", 1.5), (" -2e3 ", -2000.0), ("1d", None), ("0x1p3", None), ("NaN", None), ("Infinity", None), ("", None)])
def test_only_numbers_are_numbers(spark, text, value):
    df = spark.createDataFrame([(text,)], "x string").select(parse_number("x", "double").alias("x"))
    assert df.first().x == value


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_equals_a_plain_join(spark, how):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate([1] * 500 + [None] * 50 + [2, 3, 9, 9])], "k int, i int")
    facts = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, fact string")
    hot = spark.createDataFrame([(1,), (9,)], "k int")
    got = lookup_join(rows, facts, "k", hot_keys=hot, how=how)
    assert sorted(map(str, got.collect())) == sorted(map(str, rows.join(facts, "k", how).collect()))


def test_segment_jobs_publish_their_silhouette(spark):
    out = prospects.prospect_segments(spark, data_dir("sf0.001"))
    assert spark.table("prospect_segments_silhouette").first().n_points == out.count()


def test_credit_models_train_from_the_view(spark):
    credit.credit_model_comparison(spark, data_dir("sf0.01"))
    assert spark.table("account_features").where(F.col("credit_grade").isNotNull()).count() > 0


def test_grade_confusion_covers_every_held_out_row(spark):
    rows = credit.credit_grade_confusion(spark, data_dir("sf0.01")).groupBy("credit_grade", "model").agg(F.sum("n_rows").alias("n")).collect()
    by_grade = {}
    for r in rows:
        by_grade.setdefault(r.credit_grade, set()).add(r.n)
    assert by_grade and all(len(n) == 1 for n in by_grade.values())


def test_large_kmeans_fits_use_few_tasks():
    assert [kmeans_partitions(n) for n in (0, 70_000, 600_001, 5_000_000, 50_000_000)] == [1, 7, 61, 64, 500]
