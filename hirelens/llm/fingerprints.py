"""Document fingerprints that tell how two versions differ, as invertible Bloom lookup sketches.

A text is cut into paragraphs, and long paragraphs into pieces where their own
bytes say so, which keeps the cuts in place when text before them changes. Every
piece adds its digest to three cells of a small table. Two such tables subtract
cell by cell: pieces that both versions have cancel out, and a cell left with a
single piece gives it away. Taking that piece out of its other cells opens more of
them, until all pieces that differ are known. Where too many differ for the table,
the two texts are tried again with a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hirelens.llm.textbytes import mix, text_bytes

#: Cells in each of the three parts of a fingerprint, and how much larger each further try is.
PART_CELLS = 8
GROWTH = 4
#: A long paragraph is cut after about one byte in so many, looking at the last eight bytes.
PIECE_BYTES = 32
PART_BYTES = 4_000_000
_LOOK_BACK = 8

_rng = np.random.default_rng(1979)
_CUT_CODES = _rng.integers(0, 2**32, 256, dtype=np.uint32)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0xE7037ED1A0B428DB
_PARTS = _rng.integers(1, 2**63, 3, dtype=np.uint64)
_CHECK = np.uint64(0x8EBC6AF09C88C6E3)
_REPEAT = np.uint64(0x589965CC75374CC3)


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    rolled = _CUT_CODES[data]
    for width in (1, 2, 4):
        longer = rolled.copy()
        longer[width:] += rolled[:-width] << np.uint32(width)
        rolled = longer
    cut = rolled < np.uint32(2**32 // PIECE_BYTES)
    edges = offsets[:-1][offsets[:-1] < len(data)]
    early = (edges[:, None] + np.arange(_LOOK_BACK)).ravel()
    cut[early[early < len(data)]] = False  # these would look back into the text before
    cut |= data == ord("\n")
    begins = np.append(True, cut[:-1])
    begins[edges] = True
    return np.flatnonzero(begins)


def piece_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(owner, digest) of every piece of every text; repeats in one text get digests of their own."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = _piece_starts(data, offsets)
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    digests = mix(np.add.reduceat(_BYTE_CODES[data] * powers[place], starts))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    order = np.lexsort((digests, owner))
    owner, digests = owner[order], digests[order]
    fresh = np.append(True, (owner[1:] != owner[:-1]) | (digests[1:] != digests[:-1]))
    count = np.arange(len(owner))
    repeat = count - np.maximum.accumulate(np.where(fresh, count, 0))
    return owner, mix(digests + repeat.astype(np.uint64) * _REPEAT)


def _cells(digests: np.ndarray, part: int) -> np.ndarray:
    """The cell of every digest in each of the three parts."""
    spread = mix(digests[None, :] + _PARTS[:, None]) >> np.uint64(32)
    return ((spread * np.uint64(part)) >> np.uint64(32)).astype(np.int64) + np.arange(3)[:, None] * part


def sketch(owner: np.ndarray, digests: np.ndarray, rows: int, part: int) -> np.ndarray:
    """One table of ``3 * part`` cells for each of ``rows`` texts: number, sum and check sum of the digests in a cell."""
    table = np.zeros((3, rows * 3 * part), np.uint64)
    cells = (owner * 3 * part + _cells(digests, part)).ravel()
    table[0] = np.bincount(cells, minlength=table.shape[1])
    np.add.at(table[1], cells, np.tile(digests, 3))
    np.add.at(table[2], cells, np.tile(mix(digests + _CHECK), 3))
    return table


def peel(table: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What two subtracted tables tell: (owner, digest, +1 or -1) of the pieces that differ, and the rows left unsolved."""
    size, one, minus = 3 * part, np.uint64(1), np.uint64(2**64 - 1)
    look = np.flatnonzero(table[0])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for _ in range(table.shape[1]):
        look = look[(table[0, look] == one) | (table[0, look] == minus)]
        sign = table[0, look]
        digests = table[1, look] * sign
        single = mix(digests + _CHECK) * sign == table[2, look]
        owner, digests, sign = look[single] // size, digests[single], sign[single]
        if not len(owner):
            break
        order = np.lexsort((digests, owner))
        owner, digests, sign = owner[order], digests[order], sign[order]
        fresh = np.append(True, (owner[1:] != owner[:-1]) | (digests[1:] != digests[:-1]))
        owner, digests, sign = owner[fresh], digests[fresh], sign[fresh]
        cells = (owner * size + _cells(digests, part)).ravel()
        for row, value in enumerate((sign, digests * sign, mix(digests + _CHECK) * sign)):
            np.subtract.at(table[row], cells, np.tile(value, 3))
        found.append((owner, digests, sign.astype(np.int64)))
        look = np.unique(cells)
    unsolved = np.flatnonzero(table.any(axis=0).reshape(-1, size).any(axis=1))
    return *(np.concatenate(x) for x in zip(*found)), unsolved


def differences(old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray], rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, digest, sign) of every piece that only one version has: +1 for the old one, -1 for the new one."""
    open_, part = np.arange(rows), PART_CELLS
    solved = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    while len(open_):
        number = np.full(rows, -1)
        number[open_] = np.arange(len(open_))
        tables = [sketch(number[owner[kept]], digests[kept], len(open_), part) for owner, digests in (old, new) for kept in [number[owner] >= 0]]
        owner, digests, sign, unsolved = peel(tables[0] - tables[1], part)
        done = ~np.isin(owner, unsolved)
        solved.append((open_[owner[done]], digests[done], sign[done]))
        open_, part = open_[unsolved], GROWTH * part
    owner, digests, sign = (np.concatenate(x) for x in zip(*solved))
    order = np.lexsort((digests, owner))
    return owner[order], digests[order], sign[order]


def _packed(pieces: tuple[np.ndarray, np.ndarray], rows: int) -> pa.Array:
    table = sketch(*pieces, rows, PART_CELLS).reshape(3, rows, 3 * PART_CELLS)
    parts = [table[0].astype("<u4"), table[1].astype("<u8"), table[2].astype("<u8")]
    return pa.array([b"".join(row.tobytes() for row in rows_) for rows_ in zip(*parts)], pa.binary())


def _lists(owner: np.ndarray, digests: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), pa.array(digests.view(np.int64)))


def _parts(batch: pa.RecordBatch, texts: list[str]) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts, all versions together, take about ``PART_BYTES``."""
    sizes = sum(pc.binary_length(batch.column(c)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in texts)
    number = np.cumsum(sizes) // PART_BYTES
    starts = np.flatnonzero(np.append(True, np.diff(number) > 0)) if len(number) else []
    for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
        yield batch.slice(start, end - start)


def _compare(text: str, versions: list[str], kept: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, [text, *versions]):
                rows = part.num_rows
                old = piece_digests(part.column(text))
                columns = [*(part.column(c) for c in kept), _packed(old, rows)]
                for version in versions:
                    new = piece_digests(part.column(version))
                    owner, digests, sign = differences(old, new, rows)
                    total = np.bincount(old[0], minlength=rows) + np.bincount(new[0], minlength=rows)
                    likeness = 1 - np.bincount(owner, minlength=rows) / np.maximum(total, 1)
                    columns += [_packed(new, rows), pa.array(likeness), *(_lists(owner[sign == s], digests[sign == s], rows) for s in (1, -1))]
                yield pa.RecordBatch.from_arrays(columns, names)
    names = [*kept, *_new_columns(versions)]
    return run


def _new_columns(versions: list[str]) -> dict[str, T.DataType]:
    columns: dict[str, T.DataType] = {"fingerprint": T.BinaryType()}
    for v in versions:
        digests = T.ArrayType(T.LongType())
        columns |= {f"{v}_fingerprint": T.BinaryType(), f"{v}_likeness": T.DoubleType(), f"{v}_removed": digests, f"{v}_added": digests}
    return columns


def compare_versions(texts: DataFrame, versions: list[str], text: str = "text") -> DataFrame:
    """Fingerprints of a text and of other versions of it in the same row, and what sets them apart.

    Adds ``fingerprint`` and, for each column V of ``versions``, V_fingerprint,
    V_likeness (the share of both versions' pieces that they have in common, 0 to
    1), V_removed and V_added (digests of the pieces that only the text or only the
    version has). The text columns themselves go; all others stay, but for those
    with one of the new names, which are replaced.

    A fingerprint depends on its text alone and always has the same length. Null
    texts count as empty; two empty texts have a likeness of 1. Repeated pieces
    count each time. Rows are worked on by themselves, so nothing is shuffled.
    """
    added = _new_columns(versions)
    kept = [f for f in texts.schema if f.name not in (text, *versions, *added)]
    schema = T.StructType([*kept, *(T.StructField(n, t) for n, t in added.items())])
    whole = texts.select(text, *versions, *(f.name for f in kept))
    return whole.mapInArrow(_compare(text, versions, [f.name for f in kept]), schema)
