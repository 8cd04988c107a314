"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every text becomes the set of its word shingles. The signature of a set is cut
into several labels; each label puts all documents into one sorted order, where
similar documents stand next to each other. Neighbours that share a long enough
prefix are candidates: where a region of an order is crowded, a longer common
prefix is asked for. Candidates are grouped, and links inside a group are
confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm import textbytes
from hirelens.llm.graph import components
from hirelens.session import new_run_dir

ORDERS = 12
DEPTH = 8
#: A prefix of this many values is what neighbours share at least; similar pairs at 0.8 do so in some order 998 times in 1000.
LEAST_DEPTH = 4
CROWDED = 2048
#: How far an estimate from ORDERS * DEPTH values may lie below the true similarity (over three standard deviations).
SLACK = 0.14
BLOCK_SHINGLES = 4_000_000

_FACTORS = np.random.default_rng(77).integers(1, 2**63, ORDERS * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minimum hashes for each set; an empty set has zeros."""
    out = np.zeros((len(sets), len(_FACTORS)), np.uint32)
    filled = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
    if len(filled):
        values = np.concatenate([sets[i] for i in filled])
        starts = np.cumsum([0] + [len(sets[i]) for i in filled[:-1]])
        for k, factor in enumerate(_FACTORS):
            out[filled, k] = np.minimum.reduceat((values * factor) >> np.uint64(32), starts)
    return out


def _describe(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                sets = textbytes.shingle_sets(part.column("text"), width)
                rows = signatures(sets)
                prefix = rows.reshape(len(sets), ORDERS, DEPTH)[:, :, :LEAST_DEPTH].astype(np.uint64)
                keys = textbytes.mix((prefix * _FACTORS[:LEAST_DEPTH]).sum(axis=2, dtype=np.uint64)
                                     + np.arange(ORDERS, dtype=np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "keys": pa.array(list(keys), pa.list_(pa.int64())),
                    "sketch": pa.array([r.tobytes() for r in rows.astype(np.uint8)], pa.binary())})
    return run


def _spread(ids: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links (member, first member) of the groups that ``alike`` connects.

    A member found once is never compared as a target again, so a tight group of
    any size costs about one comparison for each member.
    """
    waiting = np.arange(len(ids))
    while len(waiting):
        root, queue = waiting[0], [waiting[0]]
        waiting = waiting[1:]
        while queue and len(waiting):
            near = alike(queue.pop(), waiting)
            for found in waiting[near].tolist():
                yield int(ids[found]), int(ids[root])
                queue.append(found)
            waiting = waiting[~near]


def _link_sketches(ids: np.ndarray, sketches: np.ndarray, order: int, depth: int, least: float) -> Iterator[tuple[int, int]]:
    if len(ids) > CROWDED and depth < DEPTH:
        label = sketches[:, order * DEPTH + depth]
        for value in np.unique(label):
            own = label == value
            yield from _link_sketches(ids[own], sketches[own], order, depth + 1, least)
    elif len(ids) > 1:
        yield from _spread(ids, lambda i, others: (sketches[others] == sketches[i]).mean(axis=1) >= least)


def _neighbours(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Candidate links from one stretch of the sorted orders, region by region."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> pa.RecordBatch:
            keys, ids, order = (rows.column(c).to_numpy() for c in ("key", "doc_id", "order"))
            sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            found = [pair for a, b in zip([0, *cuts], [*cuts, len(keys)]) if b - a > 1
                     for pair in _link_sketches(ids[a:b], sketches[a:b], int(order[a]), LEAST_DEPTH, least)]
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held is not None else rows
            keys = held.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut:
                yield links(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None and held.num_rows:
            yield links(held)
    return run


class RareShingles:
    """Which sets of a block can be alike at all, found by the rarest shingles they share.

    With all shingles in one order, rarest first, the overlap that two alike sets
    need puts a common shingle among the first few of both. The smaller set needs
    fewer of them than the larger, so each set has a short and a long list. Texts
    that only share a template differ in their rarest shingles and never meet.
    """

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        sizes = np.array([len(s) for s in sets])
        _, code, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        by_count = np.argsort(counts, kind="stable")
        rank = np.empty(len(counts), np.int64)
        rank[by_count] = np.arange(len(counts))
        ordered = np.sort(np.repeat(np.arange(len(sets)), sizes) << 32 | rank[code])
        owner, code = ordered >> 32, ordered & (2**32 - 1)
        place = np.arange(len(code)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        shared = counts[by_count][code] > 1
        self._own, self._holders = [], []
        for overlap in (-(-2 * percent * sizes // (100 + percent)), -(-percent * sizes // 100)):
            listed = shared & (place <= np.repeat(sizes - overlap, sizes))
            sets_, codes = owner[listed], code[listed]
            self._own.append(np.split(codes, np.searchsorted(sets_, np.arange(1, len(sets)))))
            order = np.argsort(codes, kind="stable")
            bounds = np.searchsorted(codes[order], np.arange(len(counts) + 1))
            self._holders.append((sets_[order], bounds[:-1], bounds[1:].copy()))

    def candidates(self, i: int, waiting: np.ndarray) -> np.ndarray:
        """The sets still marked in ``waiting`` that may be alike to set ``i``; others leave the lists for good."""
        found = [np.zeros(0, np.int64)]
        for own, (holders, begins, ends) in zip(self._own, reversed(self._holders)):
            codes = own[i]
            for code in codes[ends[codes] > begins[codes]].tolist():
                held = holders[begins[code]:ends[code]]
                held = held[waiting[held]]
                ends[code] = begins[code] + len(held)
                holders[begins[code]:ends[code]] = held
                found.append(held)
        return np.unique(np.concatenate(found))


def alike_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """(member, first member) of the groups that a similarity of ``percent`` / 100 or more connects; no set is empty."""
    sizes, waiting, rare = np.array([len(s) for s in sets]), np.ones(len(sets), bool), RareShingles(sets, percent)
    for first in range(len(sets)):
        queue = [first] if waiting[first] else []
        waiting[first] = False
        while queue:
            i = queue.pop()
            others = rare.candidates(i, waiting)
            others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
            if not len(others):
                continue
            values = np.concatenate([sets[j] for j in others])
            place = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
            shared = np.add.reduceat(sets[i][place] == values, np.cumsum(np.append(0, sizes[others][:-1])), dtype=np.int64)
            near = others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]
            waiting[near] = False
            queue += near.tolist()
            yield from ((j, first) for j in near.tolist())


def _confirm(width: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Exact links between the texts of one block."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, sets = rows.column("doc_id").to_numpy(), []
        for batch in rows.to_batches():
            for part in textbytes.slices(batch):
                sets += textbytes.shingle_sets(part.column("text"), width)
        filled = [i for i, s in enumerate(sets) if len(s)]
        found = np.array(list(alike_sets([sets[i] for i in filled], percent)) if filled else [], np.int64).reshape(-1, 2)
        ids = ids[filled]
        return pa.table({"a": pa.array(ids[found[:, 0]], pa.int64()), "b": pa.array(ids[found[:, 1]], pa.int64())})
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more. component_id is the smallest
    doc_id reachable over links, and only that document is kept. Words are
    separated by ASCII white space and A-Z count as a-z. A text of fewer words is
    one shingle; null, empty and blank texts have no shingle and link with
    nothing. Rows with a null doc_id are left out. Repeated rows come back
    as often as they came. Other columns are not read.

    Texts with equal sets are represented by one of them from the start. A group of
    candidates above BLOCK_SHINGLES is dealt into cells, and every pair of cells
    meets, so no task holds a whole group. Where cells meet, only texts that share
    some of their rarest shingles are compared.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = new_run_dir(spark, "signatures")
    docs.mapInArrow(_describe(width), "doc_id long, n_shingles long, digest binary, keys array<long>, sketch binary") \
        .write.parquet(path)
    described = spark.read.parquet(path)

    distinct = described.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"),
        F.first("sketch").alias("sketch"))
    orders = distinct.select("doc_id", "sketch", F.posexplode("keys").alias("order", "key"))
    tail = F.substring("sketch", F.col("order") * DEPTH + LEAST_DEPTH + 1, F.lit(DEPTH - LEAST_DEPTH))
    candidates = components(orders.repartitionByRange("key", tail, "doc_id").sortWithinPartitions("key", tail, "doc_id")
                            .mapInArrow(_neighbours(percent / 100 - SLACK), "a long, b long"))

    sized = candidates.join(distinct.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    cells = sized.groupBy("component_id").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("cells"))
    placed = candidates.join(cells, "component_id").withColumn("cell", F.pmod(F.xxhash64("id"), F.col("cells")).cast("int"))
    placed = placed.select(F.col("id").alias("doc_id"), F.col("component_id").alias("part"), "cell",
                           F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("other"))
    placed = placed.select("doc_id", "part", F.least("cell", "other").alias("x"), F.greatest("cell", "other").alias("y"))
    links = docs.join(placed, "doc_id").groupBy("part", "x", "y").applyInArrow(_confirm(width, percent), "a long, b long")
    linked = components(links).withColumnRenamed("id", "first_id")

    firsts = distinct.select("digest", F.col("doc_id").alias("first_id"))
    owner = F.coalesce("component_id", "first_id", "doc_id")
    return described.select("doc_id", "n_shingles", "digest").join(firsts, "digest", "left").join(linked, "first_id", "left") \
        .select("doc_id", "n_shingles", owner.alias("component_id"), (F.col("doc_id") == owner).alias("kept"))
