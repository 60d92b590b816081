"""Every job with reference SQL returns exactly the rows the SQL states.

Run on the smallest data folder and on the folder of odd rows (NULLs,
repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from clientscope.plans.bank import catalog_jobs, clients, credit, dormancy, history, profiles, prospects, summary
from clientscope.plans.reference_sql import available, reference_sql
from clientscope.plans.retail import customers, reports
from clientscope.plans.retail import jobs as retail
from clientscope.plans.telecom import jobs as telecom
from clientscope.plans.web import jobs as web
from conftest import assert_same_rows, data_dir

MODULES = (summary, catalog_jobs, profiles, credit, prospects, telecom, retail, clients, customers, history, dormancy, reports, web)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(job(name)(spark, folder), reference_sql(name), folder)


def test_every_reference_sql_names_a_job():
    for name in available():
        assert callable(job(name))
