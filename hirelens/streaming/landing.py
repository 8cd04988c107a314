"""Drain the posting topic into the append-only landing table.

Each micro-batch is decoded and written to its own ``batch_id=<n>``
folder. Spark logs a batch's offsets before running it and commits them
after the write, so a restart re-runs an unfinished batch over the same
offsets and overwrites the same folder: nothing is lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.latest import latest_per_key
from hirelens.session import new_run_dir
from hirelens.sources.messages import landed_rows, read_messages, rejected_messages

LANDED_STREAM_COLUMNS = ["partition", "offset", "source", "source_posting_id", "company", "title", "location", "url",
                         "description", "remote", "salary_min", "salary_max", "salary_currency", "posted_at",
                         "ingested_at", "raw_payload"]


def offset_ranges(batch: DataFrame, max_messages: int) -> list[Column]:
    """Conditions that cut a batch into parts of at most ``max_messages`` messages, along the offsets of each partition.

    The cuts are quantiles, hence the tenth of room left in each part.
    """
    total = batch.count()
    if total <= max_messages:
        return [F.lit(True)]
    parts = -(-11 * total // (10 * max_messages))
    cuts = batch.where("`partition` IS NOT NULL AND `offset` IS NOT NULL").groupBy("partition").agg(
        F.percentile_approx("offset", F.array(*[F.lit(i / parts) for i in range(1, parts)]), 100 * parts).alias("offsets")).collect()
    ranges = []
    for i in range(parts):
        part = F.lit(False) if i else F.col("partition").isNull() | F.col("offset").isNull()
        for r in cuts:
            after = F.col("offset") > r.offsets[i - 1] if i else F.lit(True)
            part |= (F.col("partition") == r.partition) & after & (F.col("offset") <= r.offsets[i] if i < parts - 1 else F.lit(True))
        ranges.append(part)
    return ranges


def in_steps(batch: DataFrame, max_messages: int) -> list[DataFrame]:
    """The batch in parts of at most ``max_messages`` messages.

    A stream's batch is read whole whatever is asked of it, so several parts are
    stored apart first: each then reads its own messages only. A part is too small
    for several file blocks, so its messages are dealt to all tasks again.
    """
    ranges, spark = offset_ranges(batch, max_messages), batch.sparkSession
    if len(ranges) == 1:
        parts = [batch]
    else:
        path = new_run_dir(spark, "landing-steps")
        step = F.coalesce(*[F.when(part, F.lit(i)) for i, part in enumerate(ranges)])
        batch.withColumn("step", step).hint("rebalance", "step").write.partitionBy("step").parquet(path)
        filled = sorted(r.step for r in spark.read.parquet(path).select("step").distinct().collect())
        parts = [spark.read.schema(batch.schema).parquet(os.path.join(path, f"step={i}")) for i in filled]
    return [part.repartition(spark.sparkContext.defaultParallelism, "partition", "offset") for part in parts]


def land(messages: DataFrame, landing_path: str, rejects_path: str, checkpoint: str, max_messages: int = 50_000) -> None:
    """Run the landing stream until the topic is drained (``availableNow``), then stop.

    A file source hands over whole files; a micro-batch with more than ``max_messages``
    is landed in several steps. The first replaces what an interrupted run of the same
    batch left, so the landed rows do not depend on the number of steps.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        mode = "overwrite"
        for part in in_steps(batch, max_messages):
            read = read_messages(part).persist()  # written twice, read once
            try:
                landed_rows(read).write.mode(mode).parquet(os.path.join(landing_path, f"batch_id={batch_id}"))
                rejected_messages(read).write.mode(mode).parquet(os.path.join(rejects_path, f"batch_id={batch_id}"))
            finally:
                read.unpersist()
            mode = "append"

    query = (messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    """The landing table written by :func:`land` (empty folders read as no rows)."""
    return spark.read.parquet(landing_path).select(*LANDED_STREAM_COLUMNS)


def lost_messages(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Readable messages that no row of ``landed`` came from, though newer ones have landed; one row per posting and stamp.

    Messages and rows belong together if source, source_posting_id and ingested_at
    are equal; where one of them is NULL nothing can be said, so such messages are
    left out. Messages newer than all of ``landed`` are still on their way. Of
    copies, the first in the topic is taken.
    """
    key = ["source", "source_posting_id", "ingested_at"]
    read = landed_rows(read_messages(messages)).dropna(subset=key)
    due = read.where(F.col("ingested_at") <= landed.select(F.max("ingested_at")).scalar())
    lost = due.join(landed.select(*key), key, "left_anti")
    return latest_per_key(lost, key, [F.col("partition"), F.col("offset")]).select(*LANDED_STREAM_COLUMNS)
