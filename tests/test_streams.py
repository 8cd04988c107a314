"""Stream landing, snapshot folding and incremental loads: restarts, replays and batch sizes."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelens.operators import history, marts, staging
from hirelens.plans import jobs
from hirelens.plans.models import write_snapshots
from hirelens.sources import messages, tables
from hirelens.streaming import landing
from hirelens.streaming import snapshots as ss
from hirelens.streaming import sources as stream_sources


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _split_messages(spark, folder, out, parts=3):
    """Write the topic as ``parts`` files, oldest offsets first, one file per write."""
    msgs = tables.posting_messages(spark, folder)
    ranked = msgs.withColumn("part", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset")))
    for i in range(1, parts + 1):
        ranked.filter(F.col("part") == i).drop("part").coalesce(1).write.parquet(os.path.join(out, f"file{i}"))
    return msgs


def test_landing_survives_a_restart(spark, folder, tmp_path):
    src = str(tmp_path / "topic")
    msgs = _split_messages(spark, folder, src)
    land_dir, rej, ck = str(tmp_path / "landed"), str(tmp_path / "rejects"), str(tmp_path / "ck")
    stream = stream_sources.message_files_stream(spark, src + "/*", max_files_per_trigger=1)
    landing.land(stream, land_dir, rej, ck)
    landing.land(stream_sources.message_files_stream(spark, src + "/*", max_files_per_trigger=1), land_dir, rej, ck)
    landed = landing.read_landed(spark, land_dir)
    expected = messages.landed_rows(messages.read_messages(msgs))
    assert landed.count() == expected.count()
    assert landed.select("partition", "offset").distinct().count() == landed.count()
    assert landed.select("partition", "offset").subtract(expected.select("partition", "offset")).count() == 0


def test_one_large_file_lands_in_several_steps(spark, folder, tmp_path, monkeypatch):
    msgs = tables.posting_messages(spark, folder)
    sizes = [msgs.where(part).count() for part in landing.offset_ranges(msgs, 100)]
    assert len(sizes) > 3 and max(sizes) <= 100 and sum(sizes) == msgs.count()
    whole = jobs.land_posting_stream(spark, folder)
    steps, written = [], landing.read_messages
    monkeypatch.setattr(landing, "read_messages", lambda part: steps.append(part) or written(part))
    small = jobs.land_posting_stream(spark, folder, run_dir=str(tmp_path), max_messages=100)
    assert len(steps) == len(sizes)
    assert sorted(map(repr, small.collect())) == sorted(map(repr, whole.collect()))
    again = jobs.land_posting_stream(spark, folder, run_dir=str(tmp_path), max_messages=100)
    assert again.count() == whole.count() and len(steps) == len(sizes)


def test_each_landing_step_reads_only_its_own_messages(spark, folder, tmp_path, monkeypatch):
    read, files = landing.read_messages, []
    monkeypatch.setattr(landing, "read_messages", lambda part: files.append(set(part.inputFiles())) or read(part))
    jobs.land_posting_stream(spark, folder, run_dir=str(tmp_path), max_messages=100)
    assert len(files) > 3 and all(files) and sum(map(len, files)) == len(set.union(*files))


def test_copies_of_one_message_land_though_some_steps_stay_empty(spark, folder, tmp_path):
    one = tables.posting_messages(spark, folder).where("value LIKE '{%}'").limit(1)
    one.crossJoin(spark.range(30)).drop("id").write.parquet(str(tmp_path / "posting_messages.parquet"))
    assert jobs.land_posting_stream(spark, str(tmp_path), run_dir=str(tmp_path / "run"), max_messages=10).count() == 30


def test_fold_does_not_depend_on_batch_size(spark, folder, tmp_path):
    src = str(tmp_path / "topic")
    _split_messages(spark, folder, src)
    results = []
    for files in (1, 3):
        run = tmp_path / f"run{files}"
        fold = ss.SnapshotFold(spark, None, str(run / "adds"), str(run / "rej"))
        stream = stream_sources.message_files_stream(spark, src + "/*", max_files_per_trigger=files)
        table = ss.stream_snapshots(stream, fold, str(run / "ck"))
        results.append(sorted(r.snapshot_id for r in table.select("snapshot_id").collect()))
    assert results[0] == results[1]
    assert len(results[0]) == len(set(results[0]))


def test_stream_trends_equal_batch_trends_over_folded_snapshots(spark, folder, tmp_path):
    src = str(tmp_path / "topic")
    _split_messages(spark, folder, src)
    fold = ss.SnapshotFold(spark, None, str(tmp_path / "adds"), str(tmp_path / "rej"))
    stream = stream_sources.message_files_stream(spark, src + "/*", max_files_per_trigger=1)
    got = ss.stream_market_trends(stream, fold, str(tmp_path / "trends"), str(tmp_path / "ck")).collect()
    want = marts.market_trends(fold.table()).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_incremental_loads_in_order_equal_a_full_build_and_reruns_change_nothing(spark, folder, tmp_path):
    staged = staging.stage_postings(tables.landed_postings(spark, folder))
    cuts = [dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)]
    path = str(tmp_path / "snapshots")
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        chunk = staged
        if lo:
            chunk = chunk.filter(F.col("ingested_at") >= F.lit(lo))
        if hi:
            chunk = chunk.filter(F.col("ingested_at") < F.lit(hi))
        ss.load_snapshots_incremental(spark, path, chunk)
    ss.load_snapshots_incremental(spark, path, staged)
    loaded = sorted(r[0] for r in spark.read.parquet(path).select("snapshot_id").collect())
    full = sorted(r[0] for r in history.build_snapshots(staged).select("snapshot_id").collect())
    assert loaded == full


def test_catch_up_equals_a_load_by_load_replay(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    base = history.build_snapshots(staging.stage_postings(tables.landed_postings(spark, folder)))
    base_path = str(tmp_path / "base")
    write_snapshots(base, base_path)
    stored = spark.read.parquet(base_path)
    staged = ss.staged_with_message_time(tables.posting_messages(spark, folder))
    table, report = ss.catch_up_loads(stored, staged)
    got = sorted(r[0] for r in table.select("snapshot_id").collect())

    # Brute force: one strict high-water-mark load per 4-hour window, in order.
    rows = staged.filter(F.col("ingested_at").isNotNull()).withColumn(
        "w", F.window("message_time", "4 hours")["start"].cast("timestamp_ntz")).toPandas()
    mark = stored.agg(F.max("ingested_at")).first()[0]
    ids = {r[0] for r in stored.select("snapshot_id").collect()}
    for w in sorted(rows["w"].unique()):
        load = rows[rows["w"] == w]
        taken = load[load["ingested_at"] > mark]
        if len(taken):
            sdf = spark.createDataFrame(taken.drop(columns=["w", "message_time"]))
            ids |= {r[0] for r in history.build_snapshots(sdf).select("snapshot_id").collect()}
        mark = max(mark, load["ingested_at"].max())
    assert got == sorted(ids)
    rep = report.collect()
    assert sum(r.rows_taken + r.rows_skipped_late for r in rep) == len(rows)


def test_stream_trends_survive_a_restart(spark, folder, tmp_path):
    msgs = tables.posting_messages(spark, folder)
    ranked = msgs.withColumn("part", F.ntile(3).over(Window.orderBy("timestamp", "partition", "offset")))
    src = str(tmp_path / "topic")
    for i in (1, 2):
        ranked.filter(F.col("part") == i).drop("part").coalesce(1).write.parquet(os.path.join(src, f"file{i}"))
    fold = ss.SnapshotFold(spark, None, str(tmp_path / "adds"), str(tmp_path / "rej"))
    args = (str(tmp_path / "trends"), str(tmp_path / "ck"))
    ss.stream_market_trends(stream_sources.message_files_stream(spark, src + "/*", 1), fold, *args)
    ranked.filter(F.col("part") == 3).drop("part").coalesce(1).write.parquet(os.path.join(src, "file3"))
    resumed = ss.stream_market_trends(stream_sources.message_files_stream(spark, src + "/*", 1), fold, *args).collect()

    once = ss.SnapshotFold(spark, None, str(tmp_path / "adds1"), str(tmp_path / "rej1"))
    single = ss.stream_market_trends(stream_sources.message_files_stream(spark, src + "/*"), once,
                                     str(tmp_path / "trends1"), str(tmp_path / "ck1")).collect()
    assert [tuple(r) for r in resumed] == [tuple(r) for r in single]
    assert [tuple(r) for r in resumed] == [tuple(r) for r in marts.market_trends(fold.table()).collect()]
