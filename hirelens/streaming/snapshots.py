"""Folding the posting stream into the snapshot table, and incremental snapshot loads.

The stored snapshot table is Parquet partitioned by ingest date. Every
merge touches only the ingest dates present in the incoming rows: the
stored side of the anti-join on snapshot_id is pruned to those
partitions, so a load costs what it brings, not what is stored.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import history, marts, staging
from hirelens.plans.models import PARTITION_COLUMN, write_snapshots
from hirelens.sources.messages import landed_rows, read_messages, rejected_messages

EMPTY_TABLE_MARK = dt.datetime(1900, 1, 1)


def staged_stream_rows(read: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged rows with a readable ingest stamp, quarantined messages) of the messages that ``read_messages`` read."""
    landed = landed_rows(read, keep=["key", "timestamp"])
    unstamped = landed.filter(F.col("ingested_at").isNull()).select("partition", "offset", "key", "timestamp", F.lit("no ingest stamp").alias("reason"))
    staged = staging.stage_postings(landed.filter(F.col("ingested_at").isNotNull()))
    return staged, rejected_messages(read).unionByName(unstamped)


def _dates(df: DataFrame) -> list:
    """Distinct ingest dates of a bounded set of incoming rows (one value per day)."""
    return [r[0] for r in df.select(F.to_date("ingested_at").alias("d")).distinct().collect() if r[0] is not None]


def _stored_ids(stored: DataFrame, dates: list) -> DataFrame:
    return stored.filter(F.col(PARTITION_COLUMN).isin(dates)).select("snapshot_id")


def new_snapshots(incoming: DataFrame, stored: list[DataFrame]) -> DataFrame:
    """Snapshots of ``incoming`` staged rows whose ids none of the ``stored`` tables holds."""
    snaps = history.build_snapshots(incoming)
    dates = _dates(incoming)
    if not dates:
        return snaps.limit(0)
    for table in stored:
        snaps = snaps.join(_stored_ids(table, dates), "snapshot_id", "left_anti")
    return snaps


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet; any other fault is raised."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = system.exists(files) and any(not s.getPath().getName().startswith(("_", ".")) for s in system.listStatus(files))
    return spark.read.parquet(path) if written else None


class SnapshotFold:
    """Stream state: a base snapshot table plus one folder of additions per micro-batch."""

    def __init__(self, spark: SparkSession, base_path: str | None, additions_path: str, rejects_path: str):
        self.spark = spark
        self.base_path = base_path
        self.additions_path = additions_path
        self.rejects_path = rejects_path

    def _earlier_additions(self, batch_id: int) -> DataFrame | None:
        adds = read_table_or_none(self.spark, self.additions_path)
        return None if adds is None else adds.filter(F.col("batch_id") < batch_id)

    def fold_batch(self, batch: DataFrame, batch_id: int) -> list:
        """Merge one micro-batch; returns the ingest dates it added snapshots to."""
        read = read_messages(batch).persist()  # for the rejects, the dates and the snapshots
        staged, bad = staged_stream_rows(read)
        stored = [t for t in (read_table_or_none(self.spark, self.base_path) if self.base_path else None,
                              self._earlier_additions(batch_id)) if t is not None]
        folder = os.path.join(self.additions_path, f"batch_id={batch_id}")
        try:
            bad.write.mode("overwrite").parquet(os.path.join(self.rejects_path, f"batch_id={batch_id}"))
            write_snapshots(new_snapshots(staged, stored), folder)
        finally:
            read.unpersist()
        added = read_table_or_none(self.spark, folder)
        return [] if added is None else _dates(added)

    def table(self) -> DataFrame:
        """Base plus every batch's additions."""
        parts = []
        if self.base_path:
            parts.append(self.spark.read.parquet(self.base_path).select(*schemas.SNAPSHOT_COLUMNS, PARTITION_COLUMN))
        adds = read_table_or_none(self.spark, self.additions_path)
        if adds is not None:
            parts.append(adds.select(*schemas.SNAPSHOT_COLUMNS, PARTITION_COLUMN))
        return reduce(DataFrame.unionByName, parts)


def stream_snapshots(messages: DataFrame, fold: SnapshotFold, checkpoint: str) -> DataFrame:
    """Fold a message stream into the snapshot table until drained; returns the whole table.

    Redeliveries add nothing, ids already stored keep the stored row and
    late rows are kept whatever their stamp.
    """
    query = (messages.writeStream.foreachBatch(lambda df, bid: fold.fold_batch(df, bid))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return fold.table().select(*schemas.SNAPSHOT_COLUMNS)


def stream_market_trends(messages: DataFrame, fold: SnapshotFold, trends_path: str, checkpoint: str) -> DataFrame:
    """Daily market counts kept current from a message stream.

    Per micro-batch the new snapshots are merged, then only the days they
    touched are recounted from the stored snapshots of those days, and the
    recounted rows are written under the batch id. The current count of a
    day is its row from the newest batch, so replays and restarts give the
    same counts.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        days = fold.fold_batch(batch, batch_id)
        if not days:
            return
        touched = fold.table().filter(F.col(PARTITION_COLUMN).isin(days))
        marts.market_trends(touched).write.mode("overwrite").parquet(os.path.join(trends_path, f"batch_id={batch_id}"))

    query = (messages.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_trends(fold.spark, trends_path)


def current_trends(spark: SparkSession, trends_path: str) -> DataFrame:
    rows = read_table_or_none(spark, trends_path)
    if rows is None:
        return spark.createDataFrame([], "snapshot_date timestamp_ntz, active_postings bigint, remote_postings bigint, "
                                         "remote_share double, hiring_companies bigint, sources bigint")
    newest = Window.partitionBy("snapshot_date").orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_r", F.row_number().over(newest)).filter("_r = 1")
            .select("snapshot_date", "active_postings", "remote_postings", "remote_share", "hiring_companies",
                    "sources").orderBy("snapshot_date"))


def high_water_mark(stored: DataFrame | None) -> dt.datetime:
    """Newest stored ingest stamp, read once: the newest date partition first, then its maximum."""
    if stored is None:
        return EMPTY_TABLE_MARK
    last_day = stored.agg(F.max(PARTITION_COLUMN)).first()[0]
    if last_day is None:
        return EMPTY_TABLE_MARK
    mark = stored.filter(F.col(PARTITION_COLUMN) == last_day).agg(F.max("ingested_at")).first()[0]
    return mark or EMPTY_TABLE_MARK


def load_snapshots_incremental(spark: SparkSession, stored_path: str, incoming: DataFrame,
                               lateness: dt.timedelta = dt.timedelta(0)) -> dict:
    """Append incoming staged rows newer than the stored high-water mark minus ``lateness``.

    Rows stamped at or before the cutoff are skipped (at ``lateness`` 0 they
    are lost, as a strict high-water mark implies); ids already stored are
    left unchanged. A rerun finds nothing new, so it changes nothing.
    """
    stored = read_table_or_none(spark, stored_path)
    mark = high_water_mark(stored)
    cutoff = mark - lateness
    candidates = incoming.filter(F.col("ingested_at") > F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    added = new_snapshots(candidates, [stored] if stored is not None else [])
    write_snapshots(added, stored_path, mode="append")
    return {"high_water_mark": mark, "cutoff": cutoff}


def catch_up_loads(base: DataFrame, staged: DataFrame, window: str = "4 hours") -> tuple[DataFrame, DataFrame]:
    """Replay scheduled incremental loads over a backlog, one load per window of the message time.

    Each load keeps rows strictly newer than the newest stamp stored before
    it. That mark is the running maximum of the base and of every earlier
    window's newest stamp (a window whose rows are all too old leaves the
    mark where it was), so all loads are decided in one pass: per-window
    maxima (one row per window, bounded by the time span) are accumulated in
    window order and joined back to the rows. Returns (table after the last
    load, per-load report of rows taken and skipped as late).
    """
    base_mark = base.agg(F.max("ingested_at")).scalar()
    rows = staged.filter(F.col("ingested_at").isNotNull()).withColumn(
        "load_start", F.window("message_time", window)["start"].cast("timestamp_ntz"))
    per_load = rows.groupBy("load_start").agg(F.max("ingested_at").alias("load_max"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("load_start").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_load.withColumn(
        "mark_before", F.greatest(F.coalesce(base_mark, F.lit(EMPTY_TABLE_MARK.isoformat(sep=" ")).cast("timestamp_ntz")),
                                  F.coalesce(F.max("load_max").over(earlier),
                                             F.lit(EMPTY_TABLE_MARK.isoformat(sep=" ")).cast("timestamp_ntz"))))
    marks = marks.select("load_start", "mark_before", "rows", "load_max")
    window_marks = marks.select(F.col("load_start").alias("mark_start"), "mark_before")
    judged = rows.join(window_marks, F.col("load_start") == F.col("mark_start")).drop("mark_start")
    taken = judged.filter(F.col("ingested_at") > F.col("mark_before"))
    added = history.build_snapshots(taken.drop("load_start", "mark_before", "message_time"))
    base_tail = base.filter(F.col("ingested_at") >= F.coalesce(base_mark, F.current_timestamp().cast("timestamp_ntz")))
    added = added.join(base_tail.select("snapshot_id"), "snapshot_id", "left_anti")
    table = base.select(*schemas.SNAPSHOT_COLUMNS).unionByName(added.select(*schemas.SNAPSHOT_COLUMNS))
    taken_counts = taken.groupBy("load_start").agg(F.count(F.lit(1)).alias("rows_taken"))
    report = (marks.join(taken_counts, "load_start", "left")
              .select("load_start", "mark_before", "rows", F.coalesce("rows_taken", F.lit(0)).alias("rows_taken"),
                      (F.col("rows") - F.coalesce("rows_taken", F.lit(0))).alias("rows_skipped_late"))
              .orderBy("load_start"))
    return table, report


def staged_with_message_time(messages: DataFrame) -> DataFrame:
    """Staged rows of decodable messages, keeping the message timestamp as ``message_time``."""
    landed = landed_rows(read_messages(messages), keep=["timestamp"])
    return staging.stage_postings(landed.withColumnRenamed("timestamp", "message_time"), keep=["message_time"])
