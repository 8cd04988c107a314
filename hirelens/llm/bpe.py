"""Byte-level BPE with exact ids, found by dynamic programming over prefixes.

Merging pairs by rank gives every prefix of a piece of text one encoding, and so
one last token. A token can be that last token if the prefix before it ends in a
token that the merges would keep apart from it. An automaton over the vocabulary
names the tokens that end at each byte; the last token of every prefix is stored,
and following them back from the end gives the ids.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm import textbytes

#: How texts are cut into pieces before merging; part of the vocabulary's format.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
REMEMBERED_PIECES = 600_000
REMEMBERED_PAIRS = 1_000_000
LONG_PIECE = 64


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if visible in Latin-1, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class Encoder(dict):
    """Maps a piece of text to its ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        letters = byte_letters()
        values = {x: b for b, x in enumerate(letters)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (1 + max([*vocabulary.values(), *self.added.values()]))
        for token, i in vocabulary.items():
            self.bytes_of[i] = bytes(values[x] for x in token)
        for token, i in self.added.items():
            self.bytes_of[i] = token.encode()
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

        self._rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocabulary[left], vocabulary[right]
            self._rank[pair] = rank
            self._parts.setdefault(vocabulary[left + right], pair)
        self._edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self._apart: dict[int, bool] = {}

        reached: set[int] = set()
        self._tokens = ahocorasick.Automaton()
        for token, i in sorted(vocabulary.items(), key=lambda x: self._rank.get(self._parts.get(x[1]), -1)):
            parts = self._parts.get(i)
            if parts is None or reached.issuperset(parts) and self._first_merge(*parts) == parts:
                reached.add(i)
                self._tokens.add_word(self.bytes_of[i].decode("latin-1"), (i, len(token)))
        self._tokens.make_automaton()

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge of ``token`` while it grew, each with the rank of the merge that took it up."""
        if (token, side) not in self._edges:
            grown, until = [], float("inf")
            t = token
            while True:
                grown.append((t, until))
                if t not in self._parts:
                    break
                until = self._rank[self._parts[t]]
                t = self._parts[t][side]
            self._edges[token, side] = grown[::-1]
        return self._edges[token, side]

    def _first_merge(self, left: int, right: int) -> tuple[int, int] | None:
        """The first merge across the border of two neighbouring tokens, or None if they stay apart."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self._rank.get((x, y))
            # Equal ranks are merges of equal pairs, and those go from left to right.
            if rank is not None and rank < x_until and rank <= y_until:
                return x, y
            if i == len(a) - 1 and j == len(b) - 1:
                return None
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1")
        apart = self._apart
        last, lengths = [-1] * (len(letters) + 1), [0] * (len(letters) + 1)  # of each prefix: its last token, and how long that is
        for end, (token, length) in self._tokens.iter(letters):
            end += 1
            if last[end] < 0:
                if length < end:
                    before = last[end - length]
                    if before < 0:
                        continue
                    pair = before << 32 | token
                    fits = apart.get(pair)
                    if fits is None:
                        if len(apart) > REMEMBERED_PAIRS:
                            apart.clear()
                        fits = apart[pair] = self._first_merge(before, token) is None
                    if not fits:
                        continue
                last[end], lengths[end] = token, length
        ids, at = [], len(letters)
        while at:
            ids.append(last[at])
            at -= lengths[at]
        ids.reverse()
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode_piece(piece)
        if len(piece) <= LONG_PIECE:
            if len(self) > REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text; the vocabulary's added tokens are recognised wherever they stand."""
        if self._split is None or not self._split.search(text):
            return b"".join(map(self.__getitem__, PIECES.findall(text)))
        return b"".join(struct.pack("<I", self.added[part]) if i % 2 else b"".join(map(self.__getitem__, PIECES.findall(part)))
                        for i, part in enumerate(self._split.split(text)))

    def decode(self, ids: bytes) -> str:
        """The text that packed ids stand for; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_encoders: dict[str, Encoder] = {}


def _encode(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _encoders:
            _encoders[definition] = Encoder(definition)
        encoder = _encoders[definition]
        for batch in batches:
            for part in textbytes.slices(batch):
                ids = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(map(encoder.decode, ids), pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])
    return run


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for every row of ``docs`` (doc_id, text), in any number of copies.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers;
    ``decoded`` is the text read back from them. Null reads as the empty text,
    which has no tokens. Rows with a null doc_id are encoded too. Other columns
    are not read. ``tokenizer_file`` is a byte-level BPE definition in JSON and
    defaults to byte_bpe_50k.json in the folder named by TOKENIZER_DIR; the
    calling process reads it (1.5 MB) and sends it along with the tasks.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _encode(definition), "doc_id long, n_tokens long, ids binary, decoded string")
