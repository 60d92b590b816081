"""The shared work folder: taken from the session, never invented on a cluster."""

from __future__ import annotations

import pytest

from clientscope.session import materialize, run_folder, work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _RemoteSession:
    """A stand-in for a cluster session reached without a SparkContext."""

    def __init__(self, values):
        self.conf = _Conf(values)

    @property
    def sparkContext(self):
        raise RuntimeError("no context on a remote session")


def test_cluster_session_without_folder_is_refused():
    with pytest.raises(RuntimeError):
        work_root(_RemoteSession({"spark.master": "spark://cluster:7077"}))


def test_configured_folder_is_used():
    session = _RemoteSession({"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///shared/work"})
    assert work_root(session) == "hdfs:///shared/work"
    first, second = run_folder(session, "job"), run_folder(session, "job")
    assert first.startswith("hdfs:///shared/work/job-") and first != second


def test_materialize_reads_back_the_same_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    saved = materialize(df, "t")
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, df.collect()))
    assert "FileScan parquet" in saved._jdf.queryExecution().executedPlan().toString()
