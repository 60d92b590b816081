"""Incremental staging stages every arrived file exactly once."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.types import FloatType, StringType, StructField, StructType

from clientscope.streaming.staging import stage_arrivals

TARGET = StructType([StructField("id", StringType()), StructField("charge", FloatType())])


def _drop(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_files_are_staged_once_across_runs(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    staged, checkpoint = os.path.join(root, "staged"), os.path.join(root, "checkpoint")
    _drop(landing, "a.csv", "id,other,charge\nx,1,2.5\ny,2,?\n")
    first = stage_arrivals(spark, landing, ["id", "other", "charge"], ["id", "charge"], TARGET, staged, checkpoint)
    assert sorted(tuple(r) for r in first.collect()) == [("x", 2.5), ("y", None)]
    _drop(landing, "b.csv", "id,other,charge\nz,3,4\n")
    second = stage_arrivals(spark, landing, ["id", "other", "charge"], ["id", "charge"], TARGET, staged, checkpoint)
    assert sorted(tuple(r) for r in second.collect()) == [("x", 2.5), ("y", None), ("z", 4.0)]
    third = stage_arrivals(spark, landing, ["id", "other", "charge"], ["id", "charge"], TARGET, staged, checkpoint)
    assert third.count() == 3
