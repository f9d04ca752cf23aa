"""Byte-level BPE encoding and decoding in linear time.

A sequence of tokens is the encoding of its bytes exactly if every two
neighbours are the encoding of their joined bytes. So a piece of text is
covered from the left with the longest vocabulary match that is compatible with
the token before it; a position from which nothing fits is marked and never
tried again. Matches come from an Aho-Corasick automaton over the bytes written
as Latin-1, and what is learnt about neighbours is remembered.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from math import inf
from typing import Any

import ahocorasick
import numpy as np
from pyspark.sql import Column
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tendero.llm.columns import column_function
from tendero.llm.memo import Memo
from tendero.llm.pretokens import pretokens

ROUND_TRIP = StructType([StructField("ids", BinaryType(), False), StructField("decoded", BinaryType(), False)])


class ByteBpe:
    """Encodes and decodes with a table of token bytes and ranks; ids are ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = np.empty(max(ranks.values()) + 1, object)
        self.histories: dict[int, list[tuple[float, bytes, bytes]]] = {}
        self.matches = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
            parts, history = self.merge(token)
            if parts == [token]:  # others never come out of merging
                self.histories[rank] = history
                self.matches.add_word(token.decode("latin-1"), (len(token), rank))
        self.matches.make_automaton()
        self.length_of = {rank: len(self.bytes_of[rank]) for rank in self.histories}
        self.shorter = {rank: prefix for rank in self.histories
                        if (prefix := self._longest_prefix(self.bytes_of[rank])) is not None}
        self.compatible = Memo(self._compatible, limit=600_000)
        self.pieces = Memo(lambda piece: array("i", self.encode_piece(piece.encode())).tobytes())

    def merge(self, piece: bytes) -> tuple[list[bytes], list[tuple[float, bytes, bytes]]]:
        """Merge by rank, lowest and leftmost first: the definition, for short pieces.

        Also gives the history: for each state the rank of the merge that ends
        it and the first and last part that it has.
        """
        parts = [piece[i:i + 1] for i in range(len(piece))]
        history = []
        while True:
            rank, at = min(((self.ranks.get(a + b, inf), at)
                            for at, (a, b) in enumerate(pairwise(parts))), default=(inf, 0))
            history.append((rank, parts[0], parts[-1]))
            if rank == inf:
                return parts, history
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _longest_prefix(self, token: bytes) -> int | None:
        """The longest shorter token that this one starts with."""
        prefixes = (self.ranks.get(token[:length]) for length in range(len(token) - 1, 0, -1))
        return next((rank for rank in prefixes if rank in self.histories), None)

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens' joined bytes merge into just these tokens.

        Each side merges as it does alone, until a merge across the border
        comes first.
        """
        left, right = iter(self.histories[pair[0]]), iter(self.histories[pair[1]])
        (left_ends, _, last), (right_ends, first, _) = next(left), next(right)
        while True:
            across = self.ranks.get(last + first, inf)
            if across < left_ends and across <= right_ends:
                return False
            if left_ends == right_ends == inf:
                return True
            if left_ends <= right_ends:
                left_ends, _, last = next(left)
            else:
                right_ends, first, _ = next(right)

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece of text."""
        longest = {last - length: token
                   for last, (length, token) in self.matches.iter(piece.decode("latin-1"))}
        chosen: list[int] = []
        closed: set[int] = set()
        at, before, end = -1, -1, len(piece) - 1
        token = longest[at] if piece else -1
        while at < end:
            after = at + self.length_of[token]
            if after not in closed and (before < 0 or self.compatible[before, token]):
                chosen.append(token)
                at, before = after, token
                token = longest[at] if at < end else -1
                continue
            token = self.shorter.get(token, -1)
            while token < 0:  # nothing fits here: give back the token before
                closed.add(at)
                given = chosen.pop()
                at -= self.length_of[given]
                before = chosen[-1] if chosen else -1
                token = self.shorter.get(given, -1)
        return chosen

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text, each pre-token encoded separately."""
        packed = b"".join(map(self.pieces.__getitem__, pretokens(text or "")))
        return np.frombuffer(packed, "<i4")

    def decode(self, ids: Any) -> bytes:
        """The bytes of a sequence of ids."""
        return b"".join(self.bytes_of[ids].tolist())


@lru_cache(maxsize=2)
def load(rank_table: bytes) -> ByteBpe:
    """The codec of a rank file's content: a line each of base64 bytes and rank.

    Kept in the Python process, so that later tasks find it ready.
    """
    lines = (line.split() for line in rank_table.splitlines() if line)
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in lines})


def _read(rank_file: str) -> bytes:
    with open(rank_file, "rb") as file:
        return file.read()


def encode(text: Column, rank_file: str) -> Column:
    """Each whole text's token ids. Null and empty texts have none."""
    table = _read(rank_file)
    return column_function(lambda: load(table).encode, ArrayType(IntegerType(), False))(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that each array of ids stands for. Null ids give null."""
    table = _read(rank_file)

    def prepare() -> Callable[[list[int] | None], bytes | None]:
        codec = load(table)
        return lambda ids: None if ids is None else codec.decode(np.array(ids, np.int64))

    return column_function(prepare, BinaryType())(ids)


def round_trip(text: Column, rank_file: str) -> Column:
    """Each whole text's `ids` and the bytes that they decode to, `decoded`.

    Ids are packed as little-endian unsigned 32-bit integers, as training files
    hold them. Null and empty texts have no ids and decode to no bytes.
    """
    table = _read(rank_file)

    def prepare() -> Callable[[str | None], tuple[bytes, bytes]]:
        codec = load(table)

        def both(text: str | None) -> tuple[bytes, bytes]:
            ids = codec.encode(text)
            return ids.astype("<u4").tobytes(), codec.decode(ids)

        return both

    return column_function(prepare, ROUND_TRIP)(text)
