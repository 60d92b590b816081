"""Property checks against brute force on generated rows (hypothesis)."""

from __future__ import annotations

import datetime as dt
import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientscope.functions.expressions import hash_bucket
from clientscope.operators.versions import latest_versions

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.lists(st.integers(min_value=0, max_value=10**15), min_size=1, max_size=40)
log_rows = st.lists(
    st.tuples(st.integers(0, 8), st.integers(0, 5), st.sampled_from(["1.5", "?", "", None, "2,5", "10"])),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(keys)
def test_hash_bucket_matches_md5_of_the_key_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "k long")
    got = [r.b for r in df.select(hash_bucket(["k"]).alias("b")).collect()]
    assert got == [int(hashlib.md5(f"42:{v}".encode()).hexdigest()[:8], 16) % 10000 for v in values]


@SETTINGS
@given(log_rows)
def test_latest_versions_matches_brute_force(spark, rows):
    # Copies share key and version; a later version of a key is a correction.
    t0 = dt.datetime(2024, 1, 1)
    by_version = {}
    for key, day, amount in rows:
        by_version.setdefault((key, day), amount)
    log = [(k, by_version[(k, d)], t0 + dt.timedelta(days=d)) for k, d, _ in rows]
    df = spark.createDataFrame(log, "k long, amount string, ts timestamp").repartition(3)
    got = sorted(tuple(r) for r in latest_versions(df, "k", "ts").collect())
    latest = {}
    for k, amount, ts in log:
        if k not in latest or ts > latest[k][1]:
            latest[k] = (amount, ts)
    assert got == sorted((k, a, ts) for k, (a, ts) in latest.items())
    assert latest_versions(df, "k", "ts").agg(F.count_distinct("k")).first()[0] == len(latest)
