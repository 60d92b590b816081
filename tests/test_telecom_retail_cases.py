"""Telecom staging and retail cleaning on small built tables with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clientscope.plans.retail import jobs as retail
from clientscope.plans.telecom import jobs as telecom
from helpers import collect_sorted, write_tables


def subscriber(cid, gender="Female", charge="50.5", total="100"):
    return (cid, gender, "0", "3", "Month-to-month", charge, total, "No")


def _subscribers(spark):
    # Made-up subscribers with dirty genders and charges.
    rows = [
        subscriber("0001-A"), subscriber("0001-A"), subscriber("0002-B", " Male", "?"),
        subscriber("0003-C", None, ""), subscriber("0004-D", "male", " ", " "),
        subscriber("0005-E", "Male", None), subscriber("0006-F", "Female", "20"),
    ]
    return write_tables(spark, {"subscribers": rows})


def test_stage_load_converts_and_reruns_idempotently(spark):
    folder = _subscribers(spark)
    first = collect_sorted(telecom.subscriber_stage_load(spark, folder))
    assert first == collect_sorted(telecom.subscriber_stage_load(spark, folder))
    assert len(first) == 7
    charges = {r[0]: r[2] for r in first}
    assert charges["0002-B"] is None and charges["0003-C"] is None and charges["0004-D"] is None
    assert charges["0001-A"] == pytest.approx(50.5)


def test_stage_append_doubles(spark):
    folder = _subscribers(spark)
    once = collect_sorted(telecom.subscriber_stage_load(spark, folder))
    twice = collect_sorted(telecom.subscriber_stage_append(spark, folder))
    assert twice == sorted(once * 2, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_charge_histogram(spark):
    folder = _subscribers(spark)
    rows = collect_sorted(telecom.charges_distribution(spark, folder))
    assert sum(r.n_values for r in rows) == 3
    assert rows[0].bin == 1 and rows[-1].bin == 10 and rows[-1].bin_hi == pytest.approx(50.5)


def test_gender_counts_exact_values(spark):
    folder = _subscribers(spark)
    rows = [tuple(r) for r in telecom.gender_value_counts(spark, folder).orderBy("rank").collect()]
    assert rows == [(1, "Female", 3), (2, " Male", 1), (3, "Male", 1), (4, "male", 1)]


def test_preview_orders_by_id(spark):
    folder = _subscribers(spark)
    rows = telecom.subscriber_preview(spark, folder).orderBy("position").collect()
    assert [(r.position, r.customerID) for r in rows] == [
        (1, "0001-A"), (2, "0001-A"), (3, "0002-B"), (4, "0003-C"), (5, "0004-D")
    ]


def test_inferred_types(spark):
    folder = _subscribers(spark)
    types = {r.column_name: r.data_type for r in telecom.subscriber_inferred_read(spark, folder).collect()}
    assert types["SeniorCitizen"] == "int" and types["tenure"] == "int"
    assert types["MonthlyCharges"] == "string" and types["TotalCharges"] == "string"


def test_drop_table_keeps_file(spark):
    folder = _subscribers(spark)
    row = telecom.drop_table_keeps_file(spark, folder).first()
    assert row.table_exists is False and row.n_rows_in_file == 7


def receipt(boleta, pares="2", color="NEGRO", total="100.5", vendedor="V1", codigo="P1"):
    return (codigo, "CUERO", color, "BOTA", "ALM01", boleta, "Marca", "C1", "1", pares, total,
            "10", "90.5", "01/01/2024", None, "01/01/2024", "10:00:00", vendedor)


def _receipts(spark, rows):
    return write_tables(spark, {"receipt_lines": rows})


def test_clean_keeps_null_in_dropped_column(spark):
    # Made-up receipt lines: NULL seller (dropped column), bad pairs, NULL colour.
    folder = _receipts(spark, [receipt("1", vendedor=None), receipt("2", pares="?"), receipt("3", color=None),
                               receipt("4", total="?")])
    clean = retail.sales_clean(spark, folder)
    assert clean.columns == retail.CLEAN_COLUMNS
    assert sorted(r.boleta for r in clean.collect()) == ["1", "4"]
    assert tuple(retail.sales_null_audit(spark, folder).first()) == (4, 2)


def test_top_lines_hide_total_and_put_null_last(spark):
    folder = _receipts(spark, [receipt("1", total="5"), receipt("2", total="?"), receipt("3", total="50")])
    rows = retail.sales_top_lines(spark, folder).orderBy("rank").collect()
    assert "total" not in rows[0].asDict()
    assert [(r["rank"], r.boleta) for r in rows] == [(1, "3"), (2, "1"), (3, "2")]


def test_profiles_count_clean_lines(spark):
    folder = _receipts(spark, [receipt("1"), receipt("1"), receipt("2", codigo="P2"), receipt("3", pares="?")])
    prof = retail.sales_category_profile(spark, folder)
    per_column = {r.column_name: r.n for r in prof.groupBy("column_name").agg(F.sum("n_rows").alias("n")).collect()}
    assert per_column == {c: 3 for c in retail.PROFILED_CATEGORIES}
    summary = {r.column_name: r for r in retail.sales_numeric_summary(spark, folder).collect()}
    assert summary["pares"].n_values == 3 and summary["pares"].mean == pytest.approx(2.0)


def test_staging_twice_in_one_database_recreates_the_table(spark):
    from clientscope.plans.tables import land_delimited
    from clientscope.session import fresh_database

    folder = _subscribers(spark)
    database = fresh_database(spark, "t")
    path = land_delimited(spark, folder, "subscribers")
    first = collect_sorted(spark.table(telecom.stage_from_file(spark, path, database, multi_line=True)))
    again = collect_sorted(spark.table(telecom.stage_from_file(spark, path, database, multi_line=True)))
    assert first == again and len(first) == 7
