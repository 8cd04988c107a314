"""Exact removal of passages that occur in an earlier document, by sorting suffixes.

A passage is any string of a fixed number of bytes. Sorting every suffix of the
corpus would move each byte dozens of times, so suffixes are taken only where the
text itself asks for it: of all places in a passage, the one whose leading bytes
have the smallest hash. Equal passages choose equal places, so whatever repeats
still meets. The chosen suffixes are dealt into ranges between sampled splitters,
each range is sorted by leading bytes, surroundings and document, and neighbours are
compared. Where the surroundings repeat on one side only, the passages in question
go through the same sort one by one.

Texts are packed into chunks once. Chunks and ranges exchange sorted keys and get
back for each whether an earlier document has it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm import textbytes
from hirelens.session import new_run_dir

#: Leading bytes that suffixes are first sorted by.
LEAD = 24
CHUNK_BYTES = 1_200_000
RANGE_BYTES = 6_000_000
#: Splitters come from one chunk in SAMPLE_EVERY, or from about SAMPLE_CHUNKS if that is more, by about SAMPLE_KEYS keys a range.
SAMPLE_EVERY, SAMPLE_CHUNKS, SAMPLE_KEYS = 16, 16, 100
#: Bytes kept of each sort key; documents of one range are told apart by both keys together.
LEAD_KEY, REST_KEY = 5, 8

_K = np.random.default_rng(31).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES = np.random.default_rng(32).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = np.uint64(2**32 - 1)
#: The second key tells what lies left and right of the leading bytes in 12 bits each, and all surroundings in the other 40.
_SIDE = np.uint64(0xFFF << 52)


def _joined(h: np.ndarray, step: int, k: int) -> np.ndarray:
    return h[:-step] * _K[k] + h[step:]


def _string_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each of the rising lengths, hashes of the strings of that many bytes that begin at each place."""
    h, size, k, out = _CODES[data], 1, 0, []
    for length in lengths:
        while 2 * size <= length:
            h, size, k = _joined(h, size, k), 2 * size, k + 1
        out.append(textbytes.mix(_joined(h, length - size, 8) if length > size else h))
    return out


class Chunk:
    """The suffixes chosen in one chunk of texts, each with the passages that chose it."""

    def __init__(self, doc_ids: np.ndarray, ends: np.ndarray, data: np.ndarray, length: int) -> None:
        self.passages = np.zeros(0, np.int64)
        room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data)) >= length
        if not room.any():
            return
        # A passage reaches beyond the leading bytes by at least half of the rest, on one side or the other.
        reach = -(-(length - LEAD) // 2)
        lead, wide, self.hashes = _string_hashes(data, (LEAD, LEAD + reach, length))
        least = (lead & ~_PLACE) | np.arange(len(lead), dtype=np.uint64)
        size, wanted = 1, length - LEAD + 1
        while 2 * size <= wanted:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < wanted:
            least = np.minimum(least[:size - wanted], least[wanted - size:])
        self.passages = np.flatnonzero(room)
        chosen = (least[self.passages] & _PLACE).astype(np.int64)
        self.first = np.flatnonzero(np.diff(chosen, prepend=-1))
        self.last = np.append(self.first[1:], len(chosen)) - 1
        place, a, b = chosen[self.first], self.passages[self.first], self.passages[self.last]
        around = textbytes.mix(self.hashes[a] * _K[10] + self.hashes[b] * _K[11] + ((b - a) * 4096 + place - a).astype(np.uint64))
        left, right = wide[np.maximum(place - reach, 0)], wide[np.minimum(place, len(wide) - 1)]
        self.docs = doc_ids[np.searchsorted(ends, a, side="right")]
        self.keys = lead[place], (left & _SIDE) | (right & _SIDE) >> np.uint64(12) | around >> np.uint64(24)

    def open_keys(self, open_: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Passages of the suffixes marked open, each with a key and document of its own."""
        counts = np.where(open_, self.last - self.first + 1, 0)
        own = np.repeat(np.arange(len(counts)), counts)
        passages = self.passages[np.repeat(self.first, counts) + np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)]
        h = self.hashes[passages]
        return passages, (h, textbytes.mix(h * _K[12])), self.docs[own]


def _distinct(keys: tuple[np.ndarray, np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by both keys, then document; and which rows of that order begin a new key."""
    order = np.lexsort((docs, keys[1], keys[0]))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(keys[0][order]) != 0) | (np.diff(keys[1][order]) != 0)
    return order, new


def _cut(values: np.ndarray, size: int) -> bytes:
    """The ``size`` high bytes of each 64-bit value, first bytes first, so that equal ones compress."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _uncut(packed: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(packed) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(packed, np.uint8).reshape(size, -1).T
    return out.view(">u8").ravel().astype(np.uint64)


def _splitters(sampled: list[np.ndarray], ranges: int) -> np.ndarray:
    """Keys that cut the sampled ones into that many ranges of about equal size."""
    keys = np.sort(np.concatenate([np.zeros(1, np.uint64), *sampled]))
    return np.unique(keys[np.linspace(0, len(keys) - 1, ranges + 1).astype(np.int64)[1:-1]])


def _steps(rising: np.ndarray) -> np.ndarray:
    """Differences of the parts that are kept of rising keys; their sums give these parts back."""
    low = np.uint64(64 - 8 * LEAD_KEY)
    return np.diff(rising >> low, prepend=np.uint64(0)) << low


def _holder_type(holders: int) -> str:
    return "u1" if holders <= 2**8 else "<u2" if holders <= 2**16 else "<u4"


def _questions(chunk: int, keys: tuple[np.ndarray, np.ndarray], docs: np.ndarray, splitters: np.ndarray) -> list[dict]:
    """For every range the chunk's distinct keys in order, each with the first document that has it.

    A range gets only the documents of its own keys, so that all questions together
    stay in proportion to the text however many ranges there are.
    """
    order, new = _distinct(keys, docs)
    head = order[new]
    lead, rest, owners = keys[0][head], keys[1][head], docs[head]
    cuts = np.searchsorted(lead, splitters, side="left")
    out = []
    for part, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(head)])):
        if b > a:
            holders, holder = np.unique(owners[a:b], return_inverse=True)
            out.append({"chunk": chunk, "part": part, "lead": _cut(_steps(lead[a:b]), LEAD_KEY), "rest": _cut(rest[a:b], REST_KEY),
                        "holder": holder.astype(_holder_type(len(holders))).tobytes(),
                        "holders": np.diff(holders, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()})
    return out


def _shared_in_part(lead: np.ndarray, part: np.ndarray, rest: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Rows whose first key and ``part`` of the second also occur in another document with another second key."""
    order = np.lexsort((rest, part, lead))
    new = (np.diff(lead[order], prepend=~lead[order[0]]) != 0) | (np.diff(part[order], prepend=~part[order[0]]) != 0)
    begins = np.flatnonzero(new)
    new_rest = new | (np.diff(rest[order], prepend=~rest[order[0]]) != 0)
    shared = (np.add.reduceat(new_rest, begins, dtype=np.int64) > 1) & (np.minimum.reduceat(docs[order], begins) < np.maximum.reduceat(docs[order], begins))
    out = np.empty(len(order), bool)
    out[order] = np.repeat(shared, np.diff(np.append(begins, len(order))))
    return out


def _answers(rows: pa.Table) -> pa.Table:
    """Sort one range and tell for each row whether an earlier document has both its keys, and whether another shares them on one side."""
    lead, rest, docs, sizes = [], [], [], []
    for row in rows.select(["lead", "rest", "holder", "holders"]).to_pylist():
        lead.append(np.cumsum(_uncut(row["lead"], LEAD_KEY), dtype=np.uint64))
        rest.append(_uncut(row["rest"], REST_KEY))
        steps = np.frombuffer(row["holders"], np.uint8).reshape(8, -1)
        holders = np.cumsum(np.ascontiguousarray(steps.T).view(np.int64).ravel())
        docs.append(holders[np.frombuffer(row["holder"], _holder_type(len(holders)))])
        sizes.append(len(docs[-1]))
    lead, rest, docs = map(np.concatenate, (lead, rest, docs))
    order, new = _distinct((lead, rest), docs)
    begins = np.flatnonzero(new)
    repeated = np.empty(len(order), bool)
    repeated[order] = np.repeat(docs[order][begins], np.diff(np.append(begins, len(order)))) < docs[order]
    varied = _shared_in_part(lead, rest & _SIDE, rest, docs) | _shared_in_part(lead, rest << np.uint64(12) & _SIDE, rest, docs)
    ends = np.cumsum(sizes)
    return pa.table({"chunk": rows["chunk"], "part": rows["part"]} | {
        name: pa.array([np.packbits(marks[b - n:b]).tobytes() for b, n in zip(ends, sizes)], pa.binary())
        for name, marks in (("repeated", repeated), ("varied", varied))})


def _told(keys: tuple[np.ndarray, np.ndarray], docs: np.ndarray, splitters: np.ndarray, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """The answers for every row of ``keys``, those from within the chunk included."""
    order, new = _distinct(keys, docs)
    sizes = np.diff(np.concatenate([[0], np.searchsorted(keys[0][order[new]], splitters, side="left"), [new.sum()]]))
    out = []
    for which in ("repeated", "varied"):
        found = [np.unpackbits(np.frombuffer(a[which], np.uint8), count=sizes[a["part"]]) for a in sorted(answers, key=lambda a: a["part"])]
        own = np.empty(len(order), bool)
        own[order] = np.concatenate([np.zeros(0, np.uint8), *found]).astype(bool)[np.cumsum(new) - 1]
        out.append(own)
    # Within the chunk, the first document with a key comes before the others.
    first_doc = np.empty_like(docs)
    first_doc[order] = docs[order[new]][np.cumsum(new) - 1]
    return out[0] | (docs > first_doc), out[1]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in textbytes.slices(batch, limit=CHUNK_BYTES):
            data, offsets = textbytes.text_bytes(part.column("text"))
            yield pa.RecordBatch.from_pylist([{
                "chunk": n, "doc_ids": part.column("doc_id").to_numpy().tobytes(), "ends": offsets[1:].tobytes(),
                "text": zstandard.compress(data.tobytes(), 5), "size": len(data)}])
            n += 1


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = zstandard.decompress(row["text"]) if row["size"] else b""
    return np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["ends"], np.int64), np.frombuffer(data, np.uint8)


_QUESTION = "chunk long, part int, lead binary, rest binary, holder binary, holders binary"
_ANSWER = "chunk long, part int, repeated binary, varied binary"
_CHUNK = "chunk long, doc_ids binary, ends binary, text binary, size long"
_SAMPLE = "lead binary, single binary"


def _rows_of(schema: str, step: Callable[[dict], list[dict]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    arrow = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist(step(batch.slice(i, 1).to_pylist()[0]), schema=arrow)
    return run


def _sampled_splitters(chunks: DataFrame, length: int, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Splitters for the chosen suffixes and for single passages, from chunks all over the corpus.

    Chosen suffixes have small hashes, single passages have any: each kind needs
    splitters of its own. A chunk asks about each key once, so it is sampled by its
    distinct keys, and copies inside it weigh no more than they will in their range.
    """
    n, total = chunks.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    every = min(SAMPLE_EVERY, max(1, n // SAMPLE_CHUNKS))
    # Chosen suffixes lie about this many bytes apart.
    apart = (length - LEAD) // 2 + 1
    step = max(1, total // (every * apart * SAMPLE_KEYS * ranges))

    def sample(row: dict) -> list[dict]:
        chunk = Chunk(*_unpack(row), length)
        if not len(chunk.passages):
            return []
        order, new = _distinct(chunk.keys, chunk.docs)
        start = int(np.random.default_rng(row["chunk"]).integers(step))
        return [{"lead": chunk.keys[0][order[new]][start::step].tobytes(),
                 "single": np.unique(chunk.hashes[chunk.passages])[start::step * apart].tobytes()}]

    picked = chunks.where((F.col("size") > 0) & (F.pmod(F.xxhash64("chunk"), F.lit(every)) == 0))
    rows = picked.mapInArrow(_rows_of(_SAMPLE, sample), _SAMPLE).collect()
    return tuple(_splitters([np.frombuffer(row[kind], np.uint64) for row in rows], ranges) for kind in ("lead", "single"))


def drop_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_text) for every row of ``docs`` (doc_id, text).

    A byte goes if it lies in a string of ``length`` UTF-8 bytes (LEAD + 1 at least)
    that also starts in a document with a smaller doc_id. Strings overlap, never
    cross documents, and are judged on the texts as given. kept_text is what remains,
    as bytes, since a cut may fall inside a character. Null reads as empty; short
    texts lose nothing. Rows that share a doc_id do not count as earlier than each
    other. Rows with a null doc_id are left out. Other columns are not read.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "passages")
    docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(_pack, _CHUNK).write.parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")
    total = chunks.agg(F.sum("size")).first()[0] or 0
    ranges = max(total // RANGE_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    splitters, single_splitters = _sampled_splitters(chunks, length, ranges)

    def ask(row: dict) -> list[dict]:
        chunk = Chunk(*_unpack(row), length)
        return _questions(row["chunk"], chunk.keys, chunk.docs, splitters) if len(chunk.passages) else []

    def answered(questions: DataFrame) -> DataFrame:
        answers = questions.groupBy("part").applyInArrow(lambda rows: _answers(rows), _ANSWER)
        return answers.groupBy(F.col("chunk").alias("asked")).agg(F.collect_list(F.struct("part", "repeated", "varied")).alias("answers"))

    def opened(row: dict) -> tuple[Chunk, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Which suffixes have all their passages in an earlier document, and the single passages still to ask about."""
        chunk = Chunk(*_unpack(row), length)
        if not len(chunk.passages):
            return chunk, np.zeros(0, bool), chunk.passages, (), chunk.passages
        gone, varied = _told(chunk.keys, chunk.docs, splitters, row["answers"] or [])
        return chunk, gone, *chunk.open_keys(varied & ~gone)

    def ask_again(row: dict) -> list[dict]:
        _, _, passages, keys, holders = opened(row)
        return _questions(row["chunk"], keys, holders, single_splitters) if len(passages) else []

    def finish(row: dict) -> list[dict]:
        doc_ids, ends, data = _unpack(row)
        chunk, gone, passages, keys, holders = opened(row)
        depth = np.zeros(len(data) + 1, np.int32)
        if len(gone):
            np.add.at(depth, chunk.passages[chunk.first[gone]], 1)
            np.add.at(depth, chunk.passages[chunk.last[gone]] + length, -1)
        if len(passages):
            single = passages[_told(keys, holders, single_splitters, row["more_answers"] or [])[0]]
            np.add.at(depth, single, 1)
            np.add.at(depth, single + length, -1)
        removed = np.cumsum(depth[:-1]) > 0
        out = []
        for doc, a, b in zip(doc_ids.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
            own = removed[a:b]
            spans = int(own[:1].sum()) + int((own[1:] & ~own[:-1]).sum())
            out.append({"doc_id": doc, "n_bytes": b - a, "n_removed": int(own.sum()), "n_spans": spans, "kept_text": data[a:b][~own].tobytes()})
        return out

    answered(chunks.mapInArrow(_rows_of(_QUESTION, ask), _QUESTION)).write.parquet(f"{path}/answers")
    answers = spark.read.parquet(f"{path}/answers")
    told = chunks.join(answers, chunks["chunk"] == answers["asked"], "left").drop("asked")
    more = answered(told.mapInArrow(_rows_of(_QUESTION, ask_again), _QUESTION)).withColumnRenamed("answers", "more_answers")
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary"
    return told.join(more, told["chunk"] == more["asked"], "left").mapInArrow(_rows_of(result, finish), result)
