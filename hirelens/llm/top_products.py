"""Exact top-k search by inner product over integer vectors.

Vectors are processed by descending length. They are turned so that most of
their weight lies in the first components; the product of these few components
plus the product of the remaining lengths (Cauchy-Schwarz) bounds the full
product, and only vectors whose bound reaches the k-th best score so far are
multiplied out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.vectors import matrix, usable_rows

QUERY_BLOCK = 2048
STRIPE = 8192
STEP = 512
#: Rows that the turning of the axes is fitted on; it changes the speed of a search, never its result.
FIT_ROWS = 4096
_LONG = np.iinfo(np.int64)


def _integers(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = usable_rows(batch.column("embedding"))
            whole = [None if r is None else np.floor(scale * r) for r in rows]
            packed = [None if r is None or not np.isfinite(r).all() else r.tobytes() for r in whole]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(packed, pa.binary())], ["vec_id", "vector"])
    return run


def exact_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of integers held as doubles, exact at any size; beyond 64 bits they stop at its ends."""
    if np.abs(rows).max(initial=0) * np.abs(query).max(initial=0) * len(query) < 2**53:
        return (rows @ query).astype(np.int64)
    turned = [int(x) for x in query]
    return np.array([min(max(sum(int(x) * y for x, y in zip(r, turned)), _LONG.min), _LONG.max) for r in rows], np.int64)


def _search(k: int, axes: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        vectors, ids = matrix(rows.column("vector"), len(axes)), rows.column("vec_id").to_numpy()
        asks = rows.column("asks").to_numpy(zero_copy_only=False)
        turn = np.eye(vectors.shape[1])
        turn[:len(axes), :len(axes)] = axes
        head = max(1, vectors.shape[1] // 4)
        lengths = np.linalg.norm(vectors, axis=1)
        queries, query_ids = np.flatnonzero(asks), ids[asks]
        others = np.flatnonzero(~asks)
        others = others[np.argsort(-lengths[others], kind="stable")]
        turned = vectors @ turn
        rest = np.linalg.norm(turned[:, head:], axis=1)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        floor = np.full(len(queries), -np.inf)
        for start in range(0, len(others), STEP):
            part = others[start:start + STEP]
            slack = 1e-9 * lengths[queries] * lengths[part[0]] + 1e-6
            open_ = np.flatnonzero(lengths[queries] * lengths[part[0]] + slack >= floor)
            if not len(open_):
                break
            asked = queries[open_]
            bound = turned[asked, :head] @ turned[part, :head].T + np.outer(rest[asked], rest[part]) + slack[open_, None]
            for i, reach in zip(open_.tolist(), bound >= floor[open_, None]):
                near = part[reach]
                near = near[ids[near] != query_ids[i]]
                if len(near):
                    scores = np.append(best[i][0], exact_products(vectors[near], vectors[queries[i]]))
                    found = np.append(best[i][1], ids[near])
                    order = np.lexsort((found, ~scores))[:k]  # ~x falls as x rises and cannot overflow
                    best[i] = scores[order], found[order]
                    if len(order) == k:
                        floor[i] = scores[order[-1]]
        return pa.table({"query_id": np.repeat(query_ids, [len(b[0]) for b in best]),
                         "vec_id": np.concatenate([np.zeros(0, np.int64), *(b[1] for b in best)]),
                         "score": np.concatenate([np.zeros(0, np.int64), *(b[0] for b in best)])})
    return run


def top_products(embeddings: DataFrame, is_query: str = "vec_id % 50 = 0", k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` rows with the highest integer inner product.

    Every component x counts as floor(scale * x). Queries are the rows that
    ``is_query`` selects; candidates are all rows but those with the query's own
    vec_id. Ties go to the smaller vec_id; a query has fewer rows where there are
    fewer candidates. Vectors that are null or hold a null or non-finite component
    take no part, nor do rows with a null vec_id. Shorter vectors count as ending
    in zeros. Scores beyond 64 bits stop at its ends. Other columns are not read.

    Blocks of queries meet stripes of candidates, each in a task of its own; every
    stripe has short and long vectors alike, so pruning works the same in each.
    """
    spark = embeddings.sparkSession
    rows = embeddings.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = rows.mapInArrow(_integers(scale), "vec_id long, vector binary").where("vector IS NOT NULL").withColumn("asks", F.coalesce(F.expr(is_query), F.lit(False)))
    total, asking = vectors.agg(F.count("*"), F.count_if("asks")).first()
    fitted = matrix(pa.chunked_array([pa.array([r.vector for r in vectors.select("vector").limit(FIT_ROWS).collect()], pa.binary())]))
    scaled = fitted / max(1.0, np.abs(fitted).max(initial=0))
    axes = np.linalg.svd(scaled.T @ scaled)[0] if fitted.size else np.eye(fitted.shape[1])

    blocks, stripes = max(1, -(-asking // QUERY_BLOCK)), max(1, -(-total // STRIPE))
    block, stripe = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"), F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(stripes)).cast("int")
    asked = vectors.where("asks").select("vec_id", "vector", "asks", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"))
    offered = vectors.select("vec_id", "vector", F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), stripe.alias("stripe"))
    found = asked.union(offered).groupBy("block", "stripe").applyInArrow(_search(k, axes), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
