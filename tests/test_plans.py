"""Physical plans: aggregation before joins, single scans, pushdown, no Python."""

from __future__ import annotations

import pytest

from clientscope.operators.profile import category_profile, numeric_summary
from clientscope.plans.bank import catalog_jobs, summary
from clientscope.plans.retail import jobs as retail
from clientscope.plans.tables import read_table
from clientscope.plans.telecom import jobs as telecom
from helpers import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_summary_aggregates_below_its_joins(spark, small):
    text = optimized(summary.account_summary_frame(summary.BankTables.load(spark, small)))
    above_first_join = text.split("Join")[0]
    assert "Aggregate" not in above_first_join
    assert text.count("Aggregate") == 2  # transactions per account, grades per account


def test_profiles_scan_their_input_once(spark, small):
    lines = read_table(spark, small, "receipt_lines")
    assert plan_text(category_profile(lines, ["codigo", "marca", "cliente"])).count("FileScan") == 1
    assert plan_text(numeric_summary(lines, ["pares", "pago"])).count("FileScan") == 1


def test_filter_and_columns_reach_the_scan(spark, small):
    plan = plan_text(catalog_jobs.accounts_in_district(spark, small, 1))
    assert "PushedFilters: [IsNotNull(district_id), EqualTo(district_id,1)]" in plan
    plan = plan_text(catalog_jobs.trans_row_count(spark, small))
    assert "ReadSchema: struct<trans_id:bigint>" in plan


@pytest.mark.parametrize(
    "job",
    [
        summary.account_summary, summary.account_features, catalog_jobs.trans_account_join,
        catalog_jobs.payment_orders_sorted, telecom.churn_profile, telecom.charges_distribution,
        retail.sales_clean, retail.sales_top_lines,
    ],
)
def test_no_python_in_plans(spark, small, job):
    plan = plan_text(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_capped_vocabulary_keeps_a_top_list_per_task(spark, small):
    from clientscope.operators.features import rank_values

    lines = read_table(spark, small, "receipt_lines")
    plan = plan_text(rank_values(lines, ["codigo", "boleta", "cliente"], max_values=100))
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in limits)


def test_current_transactions_keep_first_row_per_key_before_shuffle(spark, small):
    plan = plan_text(catalog_jobs.trans_current_rows(spark, small))
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in limits) and any("Final" in line for line in limits)
