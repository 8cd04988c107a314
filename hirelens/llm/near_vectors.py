"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

All vectors are projected on a few random directions and sorted along each. A
window centred on a vector's own projection holds every vector close to it; two
vectors that meet in enough of these windows are compared exactly. So that no
vector has to meet all others, the signs of further projections first deal the
vectors into regions, several times over, and windows are opened inside each.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.graph import components
from hirelens.llm.vectors import matrix, usable_rows
from hirelens.session import new_run_dir

PROJECTIONS = 16
REGION_ROWS = 4096
#: Chance to miss a pair that lies exactly at the threshold, once for the regions and once for the windows.
MISS = 0.01


def collisions_needed(half_width: float, distance: float) -> int:
    """The most windows that a pair at ``distance`` shares with probability 1 - MISS."""
    p = math.erf(half_width / distance / math.sqrt(2))
    tail = 0.0
    for k in range(PROJECTIONS + 1):
        tail += math.comb(PROJECTIONS, k) * p**k * (1 - p) ** (PROJECTIONS - k)
        if tail > MISS:
            return k
    return PROJECTIONS


def deals_needed(bits: int, cosine: float) -> int:
    """How often to deal into 2**bits regions so that a pair at ``cosine`` shares one with probability 1 - MISS."""
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return 1 if together > 1 - MISS else math.ceil(math.log(MISS) / math.log(1 - together))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for row in usable_rows(batch.column("embedding")):
            top = np.abs(row).max(initial=0) if row is not None else 0
            row = row / top if top else None
            packed.append((row / np.linalg.norm(row)).tobytes() if top else None)
        digests = [x and hashlib.blake2b(x, digest_size=16).digest() for x in packed]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(digests, pa.binary()), pa.array(packed, pa.binary())],
                                         ["vec_id", "digest", "vector"])


def _deal(bits: int, deals: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions = []
            for packed in batch.column("vector").to_pylist():
                row = np.frombuffer(packed, np.float64)
                planes = _directions(len(row), bits * deals, 1)
                signs = ((row @ planes) > 0).reshape(deals, bits)
                regions.append(signs @ (1 << np.arange(bits)) + (len(row) << bits))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(regions, pa.list_(pa.int64()))], [*batch.schema.names, "regions"])
    return run


_drawn: dict[tuple[int, int, int], np.ndarray] = {}


def _directions(dims: int, n: int, seed: int) -> np.ndarray:
    if (dims, n, seed) not in _drawn:
        _drawn[dims, n, seed] = np.random.default_rng([seed, dims]).standard_normal((dims, n))
    return _drawn[dims, n, seed]


def _link(cosine: float) -> Callable[[pa.Table], pa.Table]:
    """Links of the vectors of one region or of two of its cells: how many each has, and a member each hangs on."""
    distance = math.sqrt(2 - 2 * cosine)
    half_width = 2 * distance
    needed = collisions_needed(half_width, distance)

    def run(rows: pa.Table) -> pa.Table:
        ids, weights, cells = (rows.column(c).to_numpy() for c in ("id", "copies", "cell"))
        deal = rows.column("deal")[0].as_py()
        earlier = np.array(rows.column("regions").to_pylist())[:, :deal]
        vectors = matrix(rows.column("vector"))
        places = vectors @ _directions(vectors.shape[1], PROJECTIONS, 2)
        orders = np.argsort(places, axis=0)
        sorted_places = np.take_along_axis(places, orders, axis=0)
        low = np.array([np.searchsorted(s, p - half_width) for s, p in zip(sorted_places.T, places.T)])
        high = np.array([np.searchsorted(s, p + half_width, side="right") for s, p in zip(sorted_places.T, places.T)])
        own_cell = cells.min() == cells.max()
        degree, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for q in range(len(ids)):
            met = np.bincount(np.concatenate([orders[a:b, k] for k, (a, b) in enumerate(zip(low[:, q], high[:, q]))]), minlength=len(ids))
            near = np.flatnonzero(met >= needed)
            near = near[(near != q) & (own_cell | (cells[near] != cells[q]))]
            near = near[vectors[near] @ vectors[q] >= cosine]
            near = near[~(earlier[near] == earlier[q]).any(axis=1)]
            if len(near):
                degree[q] = weights[near].sum()
                merged = np.unique(root[np.append(near, q)])
                if len(merged) > 1:
                    root[np.isin(root, merged)] = merged[0]
        linked = degree > 0
        return pa.table({"id": ids[linked], "links": degree[linked], "hangs_on": ids[root[linked]]})
    return run


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding).

    Two vectors are linked when their cosine, in double precision, is at least
    ``cosine``. n_links counts the other rows linked directly, component_id is the
    smallest vec_id reachable over links, and only that row is kept. Vectors that
    are null, empty or zero, or hold a null or non-finite component, link with
    nothing; so do vectors of different length. Rows with a null vec_id are left
    out. Other columns are not read.

    Equal directions are compared once and counted as often as they occur. A
    region above REGION_ROWS is dealt into cells, and every pair of cells is
    compared. All reported links are exact; a pair right at the threshold is
    found with a probability of about 98%, closer pairs almost surely.
    """
    spark = embeddings.sparkSession
    rows = embeddings.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    path = new_run_dir(spark, "vectors")
    rows.mapInArrow(_describe, "vec_id long, digest binary, vector binary").write.parquet(path)
    described = spark.read.parquet(path)
    distinct = described.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))

    bits = max(0, math.ceil(math.log2(max(1, distinct.count()) / REGION_ROWS)))
    dealt = distinct.select("id", "copies", "vector").mapInArrow(
        _deal(bits, deals_needed(bits, cosine)), "id long, copies long, vector binary, regions array<long>")
    dealt = dealt.select("*", F.posexplode("regions").alias("deal", "region"))
    cells = dealt.groupBy("deal", "region").agg(F.ceil(F.count("*") / (2 * REGION_ROWS)).cast("int").alias("cells"))
    placed = dealt.join(cells, ["deal", "region"]).withColumn("cell", F.pmod(F.xxhash64("id"), F.col("cells")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    placed = placed.withColumns({"x": F.least("cell", "other"), "y": F.greatest("cell", "other")}).drop("cells", "other")
    found = placed.groupBy("deal", "region", "x", "y").applyInArrow(_link(cosine), "id long, links long, hangs_on long").checkpoint()

    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(components(found.select("id", "hangs_on")), "id", "left")
    owner = F.coalesce("component_id", "id", "vec_id")
    return described.select("vec_id", "digest").join(distinct.select("digest", "id", "copies"), "digest", "left").join(linked, "id", "left") \
        .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                owner.alias("component_id"), (F.col("vec_id") == owner).alias("kept"))
