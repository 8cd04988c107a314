"""Quality selection by importance resampling over hashed n-grams.

Two bag-of-n-grams models are counted, one from texts of the wanted quality and
one from the whole corpus. The log ratio of what they give a text is its
importance weight. Adding Gumbel noise to the weights and keeping the k highest
draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.llm import textbytes
from hirelens.session import new_run_dir

BUCKETS = 16_384
#: Labelled documents of the wanted quality that the target model is counted from, at most.
TARGET_DOCUMENTS = 20_000
_SAME_WORD = 0
_PAIR = np.uint64(0xA24BAED4963EE407)


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams in the texts, and the text that each belongs to.

    N-grams are words, pairs of neighbouring words and runs of four bytes. A word
    that follows itself is one n-gram of its own, whatever the word.
    """
    data, offsets = textbytes.text_bytes(texts)
    words, bounds = textbytes.word_hashes(data, offsets)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    same_text = owner[1:] == owner[:-1]
    pairs = textbytes.mix(words[:-1] * _PAIR + words[1:])
    buckets = np.where(words[:-1] == words[1:], _SAME_WORD, 1 + (pairs % np.uint64(BUCKETS - 1)).astype(np.int64))[same_text]
    byte_owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    wide = data.astype(np.uint32)
    runs = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    inside = byte_owner[3:] == byte_owner[:-3]
    runs = 1 + ((runs * np.uint32(2654435761)) >> np.uint32(8)).astype(np.int64)[inside] % (BUCKETS - 1)
    return (np.concatenate([1 + (words % np.uint64(BUCKETS - 1)).astype(np.int64), buckets, runs]),
            np.concatenate([owner, owner[:-1][same_text], byte_owner[:-3][inside]]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for part in textbytes.slices(batch):
            buckets, owner = hashed_ngrams(part.column("text"))
            wanted = part.column("wanted").to_numpy(zero_copy_only=False).astype(bool)
            counts[0] += np.bincount(buckets, minlength=BUCKETS)
            counts[1] += np.bincount(buckets[wanted[owner]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])], ["bucket", "raw", "target"])


def _weigh(ratio: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                buckets, owner = hashed_ngrams(part.column("text"))
                weights = np.bincount(owner, ratio[buckets], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(weights)], [*part.schema.names, "log_weight"])
    return run


def highest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th highest value of a column, found by narrowing its range; rows stay on the executors.

    Every pass counts the values in 4096 steps of the range and goes on inside the
    step that holds the k-th.
    """
    low, high, n = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if not n or k >= n:
        return -math.inf
    if k <= 0:
        return math.inf
    while high > low:
        width = (high - low) / 4096
        if low + width == low:
            break
        step = F.least(F.floor((F.col(column) - low) / width), F.lit(4095))
        steps = rows.where(F.col(column).between(low, high)).groupBy(step.alias("step")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("step")).collect()
        for s in steps:
            if k <= s.n:
                low, high = s.low, s.high
                break
            k -= s.n
    return low


def select_by_importance(docs: DataFrame, labels: DataFrame, keep_share: float | None = None, seed: int = 11,
                         usable: Column | None = None) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with log_weight, draw and kept.

    ``labels`` (doc_id, quality) marks documents of the wanted quality with 1; up
    to TARGET_DOCUMENTS of them, chosen by hash, form the target model. ``usable``
    may restrict the labels that are looked at. All documents are counted for the
    raw model. The rows with the highest draws are kept, ``keep_share`` of all; by
    default the share of wanted documents among the labels plus three standard
    errors, so that chance does not turn good documents away. Rows with equal draws
    stay or go together. Null and empty texts have weight 0. Without labels every row
    is kept. All columns are kept; the three new ones replace any of the same name.
    """
    judged = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    judged = judged.where(usable) if usable is not None else judged
    n, good = judged.agg(F.count("*"), F.count_if(F.col("quality") == 1)).first()
    docs = docs.drop("log_weight", "draw", "kept").withColumn("text", F.col("text").cast("string"))
    if not good:
        return docs.withColumns({"log_weight": F.lit(0.0), "draw": F.lit(0.0), "kept": F.lit(True)})
    chosen = judged.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(TARGET_DOCUMENTS)
    flagged = docs.select("doc_id", "text").join(
        F.broadcast(chosen.withColumn("wanted", F.lit(True))), "doc_id", "left").select("text", F.coalesce("wanted", F.lit(False)).alias("wanted"))
    counts = flagged.mapInArrow(_count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toArrow()
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[counts["bucket"].to_numpy()] += counts["sum(raw)"].to_numpy()
    target[counts["bucket"].to_numpy()] += counts["sum(target)"].to_numpy()
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum())

    schema = T.StructType([*docs.schema.fields, T.StructField("log_weight", T.DoubleType())])
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / 2.0**53
    drawn = docs.mapInArrow(_weigh(ratio), schema).withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
    # Only the draws are stored; weighing the texts once more is cheaper than moving them.
    path = new_run_dir(docs.sparkSession, "draws")
    drawn.select("draw").write.parquet(path)
    draws = docs.sparkSession.read.parquet(path)
    share = good / n
    share = keep_share if keep_share is not None else share + 3 * math.sqrt(share * (1 - share) / n)
    return drawn.withColumn("kept", F.col("draw") >= highest(draws, "draw", math.ceil(share * draws.count())))
