"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one BPE encoding, so it is enough to
store its last token: the encoding is read off by walking back from the end.
The last token of a longer prefix is the one token that ends there and can stand
behind the last token of the prefix it leaves.  Appending therefore never looks
at more than the new bytes, and an edit keeps all prefixes before it.
"""

import base64
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from prodtrack.llm.text import narrow
from prodtrack.session import ship_package

# How the vocabulary splits text into pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = regex.compile(PATTERN)
# A space before a visible character always begins a piece, so the stretches
# between such places can be split, and remembered, on their own.
STRETCHES = re.compile(r"(?<=\S)(?= \S)")
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64
# Long pieces begin with the stored tokens of their first bytes.
PREFIX = 8


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 and number on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, f))}


class ByteBpe:
    """Encodes pieces of bytes by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {r: t for t, r in ranks.items()}
        # Every ending of a token, with its own rank if it is a token itself.
        self.endings = {t[i:]: -1 for t in ranks for i in range(1, len(t))} | ranks
        self.halves: dict[int, tuple[int, int]] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) > 1:
                parts = self._last_merge(token, rank)
                if len(parts) == 2:
                    self.halves[rank] = (ranks[parts[0]], ranks[parts[1]])
        self.borders: dict[tuple[int, int], bool] = {}
        self.prefixes: dict[bytes, list[int]] = {}

    def _last_merge(self, token: bytes, rank: int) -> list[bytes]:
        """A token's parts just before its last merge."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], rank))
            if self.ranks.get(parts[best] + parts[best + 1], rank) >= rank:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _follows(self, left: int, right: int) -> bool:
        """Whether BPE keeps the border between two tokens.

        Merges are undone from the latest one on, in both tokens.  The border
        falls if the two parts beside it merge before either is merged into the
        token it came from; of equal merges the left one comes first.
        """
        until = 1 << 62
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < until:
                return False
            a, b = self.halves.get(left), self.halves.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and left > right:
                until, left = left, a[1]
            else:
                until, right = right + 1, b[0]

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``piece``, the empty one excluded.

        known: the result for a text that ``piece`` starts with; only the bytes
        behind it are worked on.
        """
        last, endings, borders = list(known or []), self.endings, self.borders
        for end in range(len(last) + 1, len(piece) + 1):
            start = end - 1
            while start >= 0:
                token = endings.get(piece[start:end])
                if token is None:
                    raise ValueError("the vocabulary has no encoding for these bytes")
                if token >= 0:
                    if not start:
                        break
                    border = (last[start - 1], token)
                    holds = borders.get(border)
                    if holds is None:
                        if len(borders) >= REMEMBERED:
                            borders.clear()
                        holds = borders[border] = self._follows(*border)
                    if holds:
                        break
                start -= 1
            last.append(token)
        return last

    def encode(self, piece: bytes) -> list[int]:
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        known = None
        if len(piece) > PREFIX and (known := self.prefixes.get(piece[:PREFIX])) is None:
            if len(self.prefixes) >= REMEMBERED:
                self.prefixes.clear()
            known = self.prefixes[piece[:PREFIX]] = self.last_tokens(piece[:PREFIX])
        last, out, end = self.last_tokens(piece, known), [], len(piece)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def edit(self, piece: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``piece[start:end]``; prefixes before ``start`` keep their tokens."""
        changed = piece[:start] + new + piece[end:]
        return changed, self.last_tokens(changed, last[:start])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class TextEncoder(dict):
    """Encodes whole texts; maps what follows a space to the ids of both and keeps a bounded number of them.

    Where blanks follow each other, a space need not begin a piece; such strings
    map to None.
    """

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, after_space: str) -> list[int] | None:
        ids = self.ids(" " + after_space) if after_space and not after_space[0].isspace() else None
        if len(after_space) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[after_space] = ids
        return ids

    def ids(self, stretch: str) -> list[int]:
        return [i for piece in PIECES.findall(stretch) for i in self.bpe.encode(piece.encode())]

    def encode(self, text: str | None) -> list[int]:
        first, *others = (text or "").split(" ")
        parts = list(map(self.__getitem__, others))
        if None in parts:
            first, *others = STRETCHES.split(text)
            parts = [self[s[1:]] for s in others]
        return self.ids(first) + list(chain.from_iterable(parts))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: doc_id, ``ids`` (array of int) and ``decoded`` (binary).

    docs: doc_id, text.  A null text counts as empty and gives no ids.  The rank
    file is read by the driver; its size does not depend on the data.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # A worker process keeps the encoder, and what it remembers, from task to task.
    shared = spark.sparkContext.broadcast(TextEncoder(ByteBpe(load_ranks(rank_file))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.slice(at, 256)
                ids = [encoder.encode(t) for t in part.column("text").to_pylist()]
                # One flat array of ids with the places where documents end.
                flat = np.fromiter(chain.from_iterable(ids), np.int32)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(ends, flat), pa.array(map(encoder.bpe.decode, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return narrow(docs, "doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
