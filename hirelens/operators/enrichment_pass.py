"""One cached enrichment pass: call a backend once per pending posting, append the successes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_log(spark: SparkSession, log_path: str, ddl: str = schemas.ENRICHMENT_DDL) -> DataFrame:
    """All rows that passes of :func:`run_pass` appended at ``log_path``; none before the first pass."""
    empty = spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(log_path).select(*empty.columns) if exists(spark, log_path) else empty


#: Postings per slice of a pass, and the most slices of one pass.
SLICE_POSTINGS = 5_000
MAX_SLICES = 200


def _slices(pending: DataFrame, path: str) -> DataFrame:
    """The pending postings as the pass first saw them, dealt into slices by their key."""
    spark = pending.sparkSession
    if not exists(spark, os.path.join(path, "_SUCCESS")):
        slices = min(MAX_SLICES, 1 + pending.count() // SLICE_POSTINGS)
        number = F.pmod(F.xxhash64("posting_key"), F.lit(slices)).cast("int")
        pending.withColumn("slice", number).hint("rebalance", "slice").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("slice").parquet(path)
    return spark.read.schema(T.StructType([*pending.schema, T.StructField("slice", T.IntegerType())])).parquet(path)


def answered(pending: DataFrame, backend, work_dir: str, pass_id: str) -> DataFrame:
    """The backend's answers for all pending postings, asked for and stored slice by slice.

    A pass that was stopped goes on with the slices that have no committed answers,
    for the postings that were pending when it began.
    """
    spark, path = pending.sparkSession, os.path.join(work_dir, f"answers-{pass_id}")
    asked = _slices(pending, os.path.join(work_dir, f"pending-{pass_id}"))
    stored, tasks = [], spark.sparkContext.defaultParallelism
    for r in asked.select("slice").distinct().orderBy("slice").collect():
        stored.append(os.path.join(path, f"part-{r.slice}"))
        if not exists(spark, os.path.join(stored[-1], "_SUCCESS")):
            postings = asked.where(F.col("slice") == r.slice).drop("slice").repartition(tasks, "posting_key")  # a slice is one small file, which one task reads
            backend.extract(postings).write.mode("overwrite").parquet(stored[-1])
    return spark.read.parquet(*stored) if stored else backend.extract(pending.limit(0))


def run_pass(pending: DataFrame, backend, log_path: str, pass_id: str, work_dir: str, now: dt.datetime,
             stamp_column: str = "extracted_at", columns: list[str] | None = None) -> tuple[DataFrame, dict]:
    """Run ``backend`` over ``pending`` and append the successes to the log at ``log_path``.

    The answers are stored under ``work_dir`` before they are split, so a restarted
    pass sends only postings of slices without stored answers. The
    successes, stamped ``now``, are the pass's single write to the log (its
    own ``pass_id=`` folder; a rerun of a committed pass writes nothing).
    Failed postings add no row and stay pending for the next pass.
    Returns (rows appended, {"done": n, "failed": n}).
    """
    spark = pending.sparkSession
    answers = answered(pending, backend, work_dir, pass_id)
    columns = columns or schemas.ENRICHMENT_COLUMNS
    stamp = F.lit(now.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    ok = answers.filter(F.col("error").isNull()).withColumn(stamp_column, stamp).select(*columns)
    target = os.path.join(log_path, f"pass_id={pass_id}")
    if not exists(spark, os.path.join(target, "_SUCCESS")):
        ok.write.mode("overwrite").parquet(target)
    counts = answers.agg(F.count_if(F.col("error").isNull()).alias("done"),
                         F.count_if(F.col("error").isNotNull()).alias("failed")).first()
    return spark.read.parquet(target), {"done": counts["done"], "failed": counts["failed"]}
