"""Serving extracts for the report site.

Each extract is written as a new version folder ``<root>/<extract>/v=<version>``.
Spark writes ``_SUCCESS`` only when the whole folder is committed, and a
reader takes the newest version that has it, so a reader never sees a
half-written extract and a rewrite replaces the extract as a whole.
Old versions stay for rollback until the operator's retention removes them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Extract name -> (mart, columns left out of the extract).
EXTRACTS = {
    "active_jobs": ("active_matches", []),
    "market_trends": ("market_trends", ["sources"]),
    "posting_lifecycle": ("posting_lifecycle", []),
    "salary_benchmarks": ("salary_benchmarks", []),
    "skill_demand": ("skill_demand", []),
}


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:6]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_extracts(marts: dict[str, DataFrame], root: str, version: str | None = None) -> list[tuple[str, int]]:
    """Write every extract as a new committed version; returns (extract, row_count) pairs."""
    version = version or new_version()
    written = []
    for name, (mart, dropped) in EXTRACTS.items():
        df = marts[mart].drop(*dropped)
        path = os.path.join(root, name, f"v={version}")
        df.write.mode("overwrite").parquet(path)
        written.append((name, df.sparkSession.read.parquet(path).count()))
    return written


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest committed version folder of one extract."""
    base, fs = _fs(spark, os.path.join(root, name))
    if not fs.exists(base):
        return None
    versions = sorted(s.getPath().getName() for s in fs.listStatus(base) if s.getPath().getName().startswith("v="))
    for v in reversed(versions):
        marker, _ = _fs(spark, os.path.join(root, name, v, "_SUCCESS"))
        if fs.exists(marker):
            return os.path.join(root, name, v)
    return None


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed extract {name} under {root}")
    return spark.read.parquet(path)
