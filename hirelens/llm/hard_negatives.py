"""Hard negatives for training on embeddings, found through angles to a few reference directions.

Every vector stores its length and its angles to the reference directions. By
the triangle inequality on the sphere, the angle between two vectors lies between
the largest difference and the smallest sum of their angles to one direction. The
cosines of these ends, times both lengths and widened for rounding, bound the inner
product. Only pairs whose bounds overlap a range of scores that is still searched
are multiplied out in integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.top_products import exact_products
from hirelens.llm.vectors import matrix, usable_rows
from hirelens.session import new_run_dir

DIRECTIONS = 16
#: Rows that the reference directions are picked from; they change the speed of a search, never its result.
FIT_ROWS = 4096
#: Anchors searched for in one pass over all rows; more of them take more passes.
PASS_ANCHORS = 16_384
SLICE_ROWS = 2048
ANCHOR_ROWS = 512


def _directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors that lie far apart, each the sampled one farthest from those picked before."""
    lengths = np.linalg.norm(sample, axis=1)
    units = sample[lengths > 0] / lengths[lengths > 0, None]
    picked, nearest = [], np.full(len(units), -np.inf)
    for _ in range(min(DIRECTIONS, len(units))):
        picked.append(units[np.argmin(nearest)])
        nearest = np.maximum(nearest, units @ picked[-1])
    return np.array(picked).reshape(len(picked), sample.shape[1])


def _angles(rows: np.ndarray, lengths: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles of the rows to each direction; rows of length 0 get right angles."""
    padded = np.zeros((len(directions), rows.shape[1]))
    padded[:, :directions.shape[1]] = directions[:, :rows.shape[1]]
    return np.arccos(np.clip(padded @ (rows / np.where(lengths > 0, lengths, 1)[:, None]).T, -1, 1))


def _integers(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [None if r is None else np.floor(scale * r) for r in usable_rows(batch.column("embedding"))]
            packed = [None if r is None or not np.isfinite(r).all() else r.tobytes() for r in whole]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), batch.column("asks"), pa.array(packed, pa.binary())],
                                             ["vec_id", "label", "asks", "vector"])
    return run


def _store_angles(directions: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"))
            lengths = np.linalg.norm(rows, axis=1)
            angles = _angles(rows, lengths, directions).T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths), pa.array([a.tobytes() for a in angles], pa.binary())],
                                             [*batch.schema.names, "length", "angles"])
    return run


class Anchors:
    """A bounded number of anchors, with their lengths and angles."""

    def __init__(self, rows: list, directions: np.ndarray):
        self.ids = np.array([r.vec_id for r in rows], np.int64)
        self.codes = {label: i for i, label in enumerate(sorted({r.label for r in rows}))}
        self.labels = np.array([self.codes[r.label] for r in rows], np.int64)
        self.vectors = matrix(pa.chunked_array([pa.array([r.vector for r in rows], pa.binary())]))
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.angles = _angles(self.vectors, self.lengths, directions)

    def bounds(self, part: slice, lengths: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product that each anchor of ``part`` can have with each row."""
        least, most = np.zeros((len(self.ids[part]), len(lengths))), np.full((len(self.ids[part]), len(lengths)), np.pi)
        for mine, theirs in zip(self.angles[:, part], angles):
            np.maximum(least, np.abs(mine[:, None] - theirs), out=least)
            total = mine[:, None] + theirs
            np.minimum(most, np.minimum(total, 2 * np.pi - total), out=most)
        product = self.lengths[part, None] * lengths
        slack = 1e-6 * product + 1
        return product * np.cos(most) - slack, product * np.cos(least) + slack


def _search(anchors: Anchors, same_label: bool, ranges: list[list[tuple[int, int]]], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each anchor's ``k`` best rows in each of its ranges of scores, among rows of its own label or of all others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [[(nothing, nothing)] * len(r) for r in ranges]
        lowest = np.array([min((low for low, high in r if low <= high), default=np.inf) for r in ranges], float)
        highest = np.array([max((high for low, high in r if low <= high), default=-np.inf) for r in ranges], float)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                vectors = matrix(rows.column("vector"), anchors.vectors.shape[1])
                ids = rows.column("vec_id").to_numpy()
                labels = np.array([anchors.codes.get(x, -1) for x in rows.column("label").to_pylist()], np.int64)
                angles = np.frombuffer(b"".join(rows.column("angles").to_pylist())).reshape(len(ids), -1).T
                for first in range(0, len(anchors.ids), ANCHOR_ROWS):
                    part = slice(first, first + ANCHOR_ROWS)
                    low, high = anchors.bounds(part, rows.column("length").to_numpy(), angles)
                    open_ = (high >= lowest[part, None]) & (low <= highest[part, None]) & (ids != anchors.ids[part, None])
                    open_ &= (labels == anchors.labels[part, None]) == same_label
                    for i in np.flatnonzero(open_.any(axis=1)).tolist():
                        near, a = np.flatnonzero(open_[i]), first + i
                        asked = np.zeros(vectors.shape[1])
                        asked[:anchors.vectors.shape[1]] = anchors.vectors[a]
                        scores = exact_products(vectors[near], asked)
                        for j, (lower, upper) in enumerate(ranges[a]):
                            inside = (scores >= lower) & (scores <= upper)
                            if inside.any():
                                found, named = np.append(best[a][j][0], scores[inside]), np.append(best[a][j][1], ids[near[inside]])
                                order = np.lexsort((named, ~found))[:k]  # ~x falls as x rises and cannot overflow
                                best[a][j] = found[order], named[order]
                        lowest[a] = min(b[0][-1] if len(b[0]) == k else lower for b, (lower, upper) in zip(best[a], ranges[a]) if lower <= upper)
        flat = [(a, j, *b) for a, each in enumerate(best) for j, b in enumerate(each)]
        sizes = [len(scores) for *_, scores, _ in flat]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(anchors.ids[[a for a, *_ in flat]] if flat else nothing, sizes)), pa.array(np.repeat(np.array([j for _, j, *_ in flat], np.int32), sizes)),
            pa.array(np.concatenate([nothing, *(b[3] for b in flat)])), pa.array(np.concatenate([nothing, *(b[2] for b in flat)]))],
            ["anchor_id", "range", "vec_id", "score"])
    return run


_FOUND = "anchor_id long, range int, vec_id long, score long"
_LONG = np.iinfo(np.int64)


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: str = "vec_id % 50 = 0", positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives do.

    Every component x of ``embedding`` counts as floor(scale * x), and two rows score
    their inner product. An anchor's positives are the ``positives`` other rows of its
    label with the highest scores. For each of them come the ``negatives`` highest rows
    of other labels whose score is ``percent`` of the positive's (both ends included):
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). Ties go
    to the smaller vec_id; where there are fewer rows, fewer are returned.

    Rows with a null id or label, or with a vector that is null or holds a null or
    non-finite component, take no part. Shorter vectors count as ending in zeros. Of
    anchors that share an id, one is searched for; other repeated rows each count. Other
    columns are not read. Scores beyond 64 bits stop at its ends.

    All rows are stored once with their angles. Anchors are searched for in passes of
    ``PASS_ANCHORS``; rows stay where they are, so no pass shuffles them.
    """
    spark = embeddings.sparkSession
    named = embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.coalesce(F.expr(is_anchor), F.lit(False)).alias("asks"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = named.mapInArrow(_integers(scale), "vec_id long, label string, asks boolean, vector binary").where("vector IS NOT NULL")
    sample = matrix(pa.chunked_array([pa.array([r.vector for r in usable.select("vector").limit(FIT_ROWS).collect()], pa.binary())]))
    directions = _directions(sample)
    stored = new_run_dir(spark, "negatives") + "/angles"
    usable.mapInArrow(_store_angles(directions), "vec_id long, label string, asks boolean, vector binary, length double, angles binary").write.parquet(stored)
    rows = spark.read.parquet(stored)
    asking = rows.where("asks")
    passes = -(-asking.count() // PASS_ANCHORS)
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for i in range(passes):
        part = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).select("vec_id", "label", "vector")
        asked = list({r.vec_id: r for r in sorted(part.collect(), reverse=True)}.values())
        if not asked:
            continue
        anchors = Anchors(asked, directions)
        everything = [[(_LONG.min, _LONG.max)]] * len(asked)
        pairs = _best(rows.mapInArrow(_search(anchors, True, everything, positives), _FOUND), positives).orderBy("anchor_id", "rank").collect()
        found = {int(a): [] for a in anchors.ids}
        for pair in pairs:
            found[pair.anchor_id].append((pair.vec_id, pair.score))
        low, high = percent
        ranges = [[(-(-low * score // 100), high * score // 100) for _, score in found[int(a)]] for a in anchors.ids]
        positive = spark.createDataFrame([(a, j, p, s) for a, each in found.items() for j, (p, s) in enumerate(each)],
                                         "anchor_id long, range int, positive_id long, positive_score long")
        chosen = _best(rows.mapInArrow(_search(anchors, False, ranges, negatives), _FOUND), negatives)
        out = out.union(chosen.join(positive, ["anchor_id", "range"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return out
