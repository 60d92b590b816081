"""Session-scoped helpers: the shared work folder and per-run databases.

Jobs that write intermediate files (delimited extracts, managed staging
tables, saved intermediate results) put them under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``.  A local session without that
setting gets a fresh
temporary folder, which is only meaningful when every task runs on this
machine; a cluster session without it is refused rather than silently
writing to executor-local disks.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


_LOCAL_ROOTS: dict[int, str] = {}

#: Makes Spark delete the shuffle files of a query once it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _context(spark: SparkSession):
    """The SparkContext of a classic session, None for a remote (Connect) one."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    return str(spark.conf.get("spark.master", "")).startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate data.

    Reads the SparkContext checkpoint folder, then ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a temporary folder of its
    own (kept for the session and registered as its checkpoint folder).
    """
    sc = _context(spark)
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that stage data"
        )
    key = id(spark)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="clientscope-")
        if sc is not None:
            sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared work root for one job run."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return f"{work_root(spark).rstrip('/')}/{safe}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create an empty database whose managed tables live in the work root.

    Each run gets its own database, so lazily returned frames keep reading
    the tables they were built on while other runs proceed.
    """
    safe = re.sub(r"[^a-z0-9_]+", "_", label.lower())
    name = f"{safe}_{uuid.uuid4().hex[:10]}"
    location = run_folder(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once, save it as Parquet in the shared work root, read it back.

    This cuts the lineage of a result that several later steps read: they
    scan the saved files (reading only the columns they need) instead of
    recomputing the plan, and a lost executor costs no recomputation.  The
    shuffle files of the plan are no longer needed then and are deleted.
    """
    path = run_folder(df.sparkSession, label)
    with _shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession):
    """Delete shuffle files as soon as the query that wrote them has ended."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
