"""Account summary decisions on small built tables with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from clientscope.plans.bank import catalog_jobs, summary
from helpers import collect_sorted, district, write_tables

T0 = dt.datetime(2024, 1, 1)


def trans(tid, account, amount, loaded=T0):
    return (tid, account, "240101", "CREDIT", None, amount, "0", " ", None, None, loaded)


def account(aid, district_id=1, frequency="POPLATEK MESICNE"):
    return (aid, district_id, frequency, "190101")


def loan(lid, aid, status):
    return (lid, aid, "200101", "1000", "12", "90", status)


def _tables(spark, loans, extra_trans=(), accounts=None):
    return write_tables(
        spark,
        {
            "districts": [district(1, "North"), district(2, "South", a13="?")],
            "bank_accounts": accounts or [account(10)],
            "loans": loans or [],
            "bank_trans": [trans(1, 10, "10"), trans(2, 10, "20"), *extra_trans],
        },
    )


def _summary(spark, folder, parity=False):
    fn = summary.account_summary_parity if parity else summary.account_summary
    return [(r.account_id, r.n_transactions, r.total_amount, r.credit_grade) for r in collect_sorted(fn(spark, folder))]


def test_no_loan(spark):
    folder = _tables(spark, [])
    assert _summary(spark, folder) == [(10, 2, 30.0, "No se presto")]


def test_two_loans_same_grade_count_once(spark):
    folder = _tables(spark, [loan(1, 10, "A"), loan(2, 10, "A")])
    assert _summary(spark, folder) == [(10, 2, 30.0, "Excelente candidato")]
    assert _summary(spark, folder, parity=True) == [(10, 4, 60.0, "Excelente candidato")]


def test_two_grades_give_two_rows(spark):
    folder = _tables(spark, [loan(1, 10, "A"), loan(2, 10, "B")])
    assert _summary(spark, folder) == [(10, 2, 30.0, "Excelente candidato"), (10, 2, 30.0, "Inconfiable")]


def test_unknown_status_counts_as_no_loan(spark):
    folder = _tables(spark, [loan(1, 10, " a"), loan(2, 10, None), loan(3, 10, "C")])
    assert _summary(spark, folder) == [(10, 2, 30.0, "Confiable"), (10, 2, 30.0, "No se presto")]
    assert _summary(spark, folder, parity=True) == [(10, 2, 30.0, "Confiable"), (10, 4, 60.0, "No se presto")]


def test_corrections_repeats_bad_amounts_and_orphans(spark):
    later = T0 + dt.timedelta(days=40)
    extra = [
        trans(2, 10, "25", later),  # a correction of transaction 2
        trans(1, 10, "10"),  # an exact repeat
        trans(3, 10, "?"), trans(4, 10, "1,5"), trans(5, 10, None), trans(6, 10, ""),
        trans(7, 99, "100"),  # an account that does not exist
    ]
    folder = _tables(spark, [], extra)
    assert _summary(spark, folder) == [(10, 6, 35.0, "No se presto")]


def test_turnover_null_when_nothing_parses(spark):
    folder = write_tables(
        spark,
        {
            "districts": [district(1)],
            "bank_accounts": [account(10)],
            "loans": [],
            "bank_trans": [trans(1, 10, "?"), trans(2, 10, None)],
        },
    )
    assert _summary(spark, folder) == [(10, 2, None, "No se presto")]


def test_unknown_district_and_quiet_account(spark):
    accounts = [account(10, district_id=78), account(11, district_id=None), account(12)]
    folder = write_tables(
        spark,
        {
            "districts": [district(1)],
            "bank_accounts": accounts,
            "loans": [loan(1, 12, "A")],
            "bank_trans": [trans(1, 10, "5"), trans(2, 11, "6")],
        },
    )
    rows = collect_sorted(summary.account_summary(spark, folder))
    assert [(r.account_id, r.region, r.avg_salary) for r in rows] == [(10, None, None), (11, None, None)]


def test_features_type_district_facts(spark):
    folder = _tables(spark, [], accounts=[account(10, district_id=2)])
    row = summary.account_features(spark, folder).first()
    assert row.n_transactions == 2.0 and row.unemployment is None and row.avg_salary == 9000.0
    assert row.region == "South"


def test_accounts_in_district_parameter(spark):
    folder = _tables(spark, [], accounts=[account(10, 1), account(11, 2), account(12, None)])
    assert [r.account_id for r in catalog_jobs.accounts_in_district(spark, folder, 2).collect()] == [11]
    assert [r.account_id for r in catalog_jobs.accounts_in_district(spark, folder, 1).collect()] == [10]


def test_register_twice_gives_same_tables(spark, small):
    first = collect_sorted(catalog_jobs.bank_tables_register(spark, small))
    second = collect_sorted(catalog_jobs.bank_tables_register(spark, small))
    assert first == second and [r.table_name for r in first] == ["account", "district", "loan", "orden", "trans"]


def test_view_replace_is_repeatable(spark, small):
    a = collect_sorted(summary.account_view_replace(spark, small))
    b = collect_sorted(summary.account_view_replace(spark, small))
    assert a == b
    assert spark.table(summary.ACCOUNT_VIEW).columns == summary.FEATURE_COLUMNS


@pytest.mark.parametrize("parity", [False, True])
def test_summary_columns(spark, small, parity):
    fn = summary.account_summary_parity if parity else summary.account_summary
    df = fn(spark, small)
    assert df.columns == summary.SUMMARY_COLUMNS
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "bigint", "bigint", "double", "string", "string", "string", "string", "string"
    ]


def test_results_do_not_depend_on_ansi_mode(spark, small):
    from clientscope.plans.retail import jobs as retail

    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = {}
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results[mode] = (
                collect_sorted(summary.account_features(spark, small)),
                collect_sorted(retail.sales_clean(spark, small)),
                collect_sorted(catalog_jobs.district_cast(spark, small)),
            )
        assert results["true"] == results["false"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
