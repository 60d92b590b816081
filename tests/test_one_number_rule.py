"""Staging, positional reads, inference and the stream agree on what a number is."""

from __future__ import annotations

import pytest

from clientscope.plans.telecom import jobs as telecom
from helpers import SCHEMAS, collect_sorted, write_tables

# Made-up charges: a cast would take the last six for numbers.
CHARGES = ["20", "+3.5e1", " 50.5", "?", "", None, "1d", "2f", "NaN", "Infinity", "-inf", "0x1p3"]
WANT = [20.0, 35.0, 50.5] + [None] * 9


@pytest.fixture(scope="module")
def folder(spark):
    SCHEMAS["line_usage"] = ", ".join(f"{f.name} string" for f in telecom.USAGE_SCHEMA)
    usage = lambda v: ("KS", "1", "415", "1", "no", "no", *[v] * 14, "False")
    people = [(f"{i:02}-A", "Male", "0", "3", "Month-to-month", c, "1", "No") for i, c in enumerate(CHARGES)]
    return write_tables(spark, {"subscribers": people, "line_usage": [usage(c) for c in CHARGES]})


@pytest.mark.parametrize("job", [telecom.subscriber_stage_load, telecom.subscriber_stage_stream])
def test_staged_charges(spark, folder, job):
    assert [r[2] for r in collect_sorted(job(spark, folder))] == WANT


def test_histogram_of_staged_charges(spark, folder):
    bins = telecom.charges_distribution(spark, folder).collect()
    assert sum(r.n_values for r in bins) == 3 and max(r.bin_hi for r in bins) == 50.5


def test_positional_read(spark, folder):
    usage = telecom.usage_typed_load(spark, folder)
    assert usage.schema == telecom.USAGE_SCHEMA
    got = [r.total_day_minutes for r in usage.collect()]
    assert sorted(got, key=str) == sorted(WANT, key=str)


@pytest.mark.parametrize(("charges", "kind"), [(["1.5", "2", None], "double"), (["1.5", "1d"], "string"), (["1.5", "NaN"], "string"), (["1", "2"], "int")])
def test_inferred_type(spark, charges, kind):
    people = [(f"{i}-A", "Male", "0", "3", "Month-to-month", c, "1.0", "No") for i, c in enumerate(charges)]
    types = {r.column_name: r.data_type for r in telecom.subscriber_inferred_read(spark, write_tables(spark, {"subscribers": people})).collect()}
    assert types["MonthlyCharges"] == kind and types["TotalCharges"] == "double" and types["gender"] == "string"
