"""Ranked word search over whole texts with the Best Position Algorithm.

For every searched term the documents that hold it form an impact list, best
first. A search reads its lists downwards; each document it meets is looked up
in all the other lists at once, which marks its positions there as seen. The
best position of a list is the end of its unbroken run of seen positions, so a
document not met so far scores at most the sum of what the lists hold just
after their best positions. A search ends once that sum is strictly below its
k-th best score, so that equal scores are all there to be ordered by id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.textbytes import mix, slices, text_bytes
from hirelens.session import new_run_dir

#: Searched text per pass over the documents; more of it takes more passes.
PASS_BYTES = 1_000_000
#: Entries in the table of list positions that a task holds, one for each pair of a term and a document.
PLACES = 1 << 24
FIRST_STEP = 32

_TERM_BYTES = np.zeros(256, dtype=bool)
_TERM_BYTES[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_STEP = 0xA0761D6478BD642F
_CODES = np.random.default_rng(41).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_CODES[~_TERM_BYTES] = 0


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term in order, A-Z read as a-z, and where the terms of each text begin and end.

    Terms are runs of ASCII letters and digits and of any characters beyond ASCII.
    """
    data, offsets = text_bytes(texts)
    inside = _TERM_BYTES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    hashes = np.add.reduceat(_CODES[data[starts[0]:]] * powers[place], starts - starts[0])
    return mix(hashes), np.searchsorted(starts, offsets)


def _count_terms(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each document its number of terms, and how often it has each term of the sorted ``vocabulary``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = term_hashes(part.column("text"))
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                owner = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                pairs, counts = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(ends, pa.array(pairs % len(vocabulary), pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])
    return run


class ImpactLists:
    """The impact lists of some documents, end to end: ``docs`` and ``impact`` by term, highest impact first.

    ``place[term, doc]`` is where a document stands in a term's list; documents
    that lack the term point behind the last list, at an impact of 0.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((-impact, term))
        self.docs, self.impact = doc[order], np.append(impact[order], 0)
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.place = np.full((n_terms, n_docs), len(doc), np.int32)
        self.place[term[order], self.docs] = np.arange(len(doc))

    def search(self, terms: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids, best first) after the documents of these lists have joined it."""
        terms = terms[self.starts[terms + 1] > self.starts[terms]]
        starts, ends = self.starts[terms].tolist(), self.starts[terms + 1].tolist()
        seen = np.zeros(self.place.shape[1], dtype=bool)
        best_places, depth, step = list(starts), 0, FIRST_STEP
        while terms.size:
            read = np.concatenate([self.docs[min(a + depth, b):min(a + depth + step, b)] for a, b in zip(starts, ends)])
            met = np.unique(read[~seen[read]])
            seen[met] = True
            scores = self.impact[self.place[np.ix_(terms, met)]].sum(axis=0)
            found = scores > 0
            scores, named = np.append(best[0], scores[found]), np.append(best[1], ids[met[found]])
            order = np.lexsort((named, -scores))[:k]
            best = scores[order], named[order]
            limit = 0
            for i, end in enumerate(ends):
                at = best_places[i]
                while at < end:
                    open_ = np.flatnonzero(~seen[self.docs[at:min(at + 2 * step, end)]])
                    if len(open_):
                        at += int(open_[0])
                        break
                    at = min(at + 2 * step, end)
                best_places[i] = at
                limit += int(self.impact[at]) if at < end else 0
            if limit < (best[0][-1] if len(order) == k else 1):
                break
            depth, step = depth + step, 2 * step
        return best


def _search(items: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, terms: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        rows = max(1, PLACES // len(weights))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids, lengths = part.column("doc_id").to_numpy(), part.column("n_terms").to_numpy()
                doc = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                term, count = part.column("terms").flatten().to_numpy(), part.column("counts").flatten().to_numpy()
                damping = 100 - 90 + (90 * lengths * documents) // terms
                impact = weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * damping[doc]))
                lists = ImpactLists(term, doc, impact, len(weights), part.num_rows)
                best = [lists.search(asked, ids, found, k) for (_, asked), found in zip(items, best)]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.array([i for i, _ in items], np.int64), [len(b[0]) for b in best])),
            pa.array(np.concatenate([b[1] for b in best])), pa.array(np.concatenate([b[0] for b in best]))], ["item_id", "doc_id", "score"])
    return run


def _one_pass(documents: DataFrame, asked: list, k: int) -> DataFrame | None:
    spark = documents.sparkSession
    hashes, bounds = term_hashes(pa.array([r.text for r in asked], pa.string()))
    vocabulary, place = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return None
    items = [(r.item_id, np.unique(place[a:b])) for r, a, b in zip(asked, bounds[:-1], bounds[1:])]
    stored = new_run_dir(spark, "lexical") + "/terms"
    documents.mapInArrow(_count_terms(vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<long>").write.parquet(stored)
    counted = spark.read.parquet(stored)
    with_terms, all_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    return counted.where(F.size("terms") > 0).mapInArrow(_search(items, weights, with_terms, all_terms, k), "item_id long, doc_id long, score long")


def lexical_search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item's text best.

    ``documents`` has doc_id and text, ``items`` has item_id and text; other columns
    are not read. A document's score sums, over the item's distinct terms, a weight
    that falls with the number of documents holding the term, times a share that
    rises with the term's count and falls with the document's length. All of it is
    integer arithmetic but for the logarithm in the weight. Only scores above 0 are
    returned; equal ones go by ascending doc_id.

    Null and empty texts have no terms: such documents are never found and do not
    count in any statistic, such items find nothing. Rows with a null id are left
    out. Items that share an id are searched as one text; repeated documents are
    found as often as they occur. Searches run in passes of ``PASS_BYTES`` of text,
    each over all documents, so the terms held by a task stay few however many
    items there are.
    """
    texts = items.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.array_sort(F.collect_list("text")), "\n").alias("text"))
    docs = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    passes = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES)
    number = F.pmod(F.xxhash64("item_id"), F.lit(max(1, passes)))
    found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for i in range(passes):
        part = _one_pass(docs, texts.where(number == i).orderBy("item_id").collect(), k)
        found = found if part is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
