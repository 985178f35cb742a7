"""Packing tokenised documents into training sequences of one length.

Best-fit decreasing: documents longer than a sequence are first cut into full
sequences; the remainders are placed from long to short, each into the open
sequence that it fills most tightly.  A segment tree over the remaining
capacities finds that sequence in logarithmic time.

Every task packs what it reads, in blocks of bounded size, so nothing is
shuffled and only the last few sequences of a block have room left.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.bpe import SPLIT_PATTERN, read_ranks

END_OF_TEXT = 0
BLOCK_BYTES = 16_000_000
# Ids pass through Python as text, since pandas would turn them into fractions beside a null.
PIECES = "doc_id string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenSequences:
    """Sequences with room left, found by the least capacity that is large enough."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, sequence: int, room: int) -> None:
        self._by_room[room].append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest sequence with room for ``length``, and its room."""
        node = self._leaves + length
        while not self._count[node]:
            while node & 1:  # a right child: nothing larger beside it
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._count[2 * node])
        room = node - self._leaves
        self._change(room, -1)
        return self._by_room[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += by
            node >>= 1


def best_fit(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """Sequence number and offset of each piece; pieces have 1 to ``size`` tokens."""
    open_sequences, places, used = OpenSequences(size), [(0, 0)] * len(lengths), 0
    for at in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        sequence, room = open_sequences.take(lengths[at]) or (used, size)
        used += room == size
        places[at] = (sequence, size - room)
        if room > lengths[at]:
            open_sequences.add(sequence, room - lengths[at])
    return places


@lru_cache(maxsize=2)
def _encoder(path: str, vocabulary: tuple[bytes, ...]) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pack_documents(docs: DataFrame, ranks_path: str, size: int = 1024) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty, and each
    document ends with token 0, so every row has at least one piece.  Returns
    one row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Repeated rows are packed
    as often as they occur, and a null id stays null.
    """
    vocabulary = tuple(read_ranks(ranks_path))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _encoder(ranks_path, vocabulary)
        sequence = TaskContext.get().partitionId() << 33
        columns = [part.split()[0] for part in PIECES.split(", ")]
        full, rest, held = [], [], 0

        def packed() -> pd.DataFrame:
            nonlocal sequence
            places = best_fit([piece[2] for piece in rest], size)
            rows = full + [(*piece, sequence + at, offset) for piece, (at, offset) in zip(rest, places)]
            sequence += max((at for at, _ in places), default=-1) + 1
            return pd.DataFrame(rows, columns=columns)

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = array("I", [*model.encode_ordinary(text), END_OF_TEXT]).tobytes()
                tokens = len(ids) // 4
                whole = tokens - tokens % size
                for start in range(0, whole, size):
                    full.append((doc_id, start, size, ids[4 * start:4 * (start + size)], tokens, sequence, 0))
                    sequence += 1
                if whole < tokens:
                    rest.append((doc_id, whole, tokens - whole, ids[4 * whole:], tokens))
                held += len(ids)
                if held >= BLOCK_BYTES:
                    yield packed()
                    full, rest, held = [], [], 0
        if held:
            yield packed()

    packed = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(pack, PIECES)
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))
