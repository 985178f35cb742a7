"""Byte-level BPE: texts to token ids and back.

The encoder is a sentencepiece BPE model serialised straight from a vocabulary
of byte strings and their ranks.  Each byte becomes one printable character,
each vocabulary entry a piece scored by its negative rank, so the pair with
the lowest rank merges first; normalisation is switched off.  Decoding looks
up the bytes of each id.

Texts repeat their words, so each worker remembers the ids of pre-tokens
across batches, and gathers those of whole batches at once.
"""

from __future__ import annotations

import base64
import struct
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Contractions, then words, numbers and other marks with one space before them, then white space.
SPLIT_PATTERN = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
MAX_REMEMBERED = 200_000
BATCH_CHARS = 4_000_000

# Printable characters stand for themselves, the other bytes for those from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_CHARS = {byte: chr(byte) if byte in _PRINTABLE else chr(256 + _OTHERS.index(byte)) for byte in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file (a base64 token and its rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [ranks[rank] for rank in range(len(ranks))]


def _number(field: int, value: int) -> bytes:
    return bytes([field << 3, value])


def _block(field: int, content: bytes) -> bytes:
    length, size = len(content), b""
    while length > 127:
        size, length = size + bytes([length & 127 | 128]), length >> 7
    return bytes([field << 3 | 2]) + size + bytes([length]) + content


def serialise_model(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece model whose piece ids are the ranks; one further id marks unknown characters."""
    def piece(text: str, score: float, unknown: bool = False) -> bytes:
        return _block(1, _block(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, 2) * unknown)

    pieces = [piece("".join(map(BYTE_CHARS.get, token)), -float(rank)) for rank, token in enumerate(vocabulary)]
    trainer = _number(3, 2)  # model type BPE
    normaliser = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)  # no prefix, no trimming, no escapes
    return b"".join(pieces) + piece("<unk>", 0.0, unknown=True) + _block(2, trainer) + _block(3, normaliser)


class _Numbers(dict):
    """Numbers for pre-tokens, in the order in which they are first seen."""

    def __missing__(self, part: str) -> int:
        number = self[part] = len(self)
        return number


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids; each distinct pre-token is encoded once while it is remembered."""

    def __init__(self, vocabulary: list[bytes]):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(vocabulary))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._whole = {token: [rank] for rank, token in enumerate(vocabulary)}
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Numbers()
        self._ids = np.empty(0, "<u4")
        self._ends = np.zeros(1, np.int64)

    def __call__(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        start = chars = 0
        for at, text in enumerate(texts):
            chars += len(text)
            if chars >= BATCH_CHARS or at == len(texts) - 1:
                out += self._batch(texts[start:at + 1])
                start, chars = at + 1, 0
        return out

    def _batch(self, texts: list[str]) -> list[bytes]:
        """Number all pre-tokens, encode those not known yet, and gather the ids of every text."""
        if len(self._numbers) > MAX_REMEMBERED:
            self._forget()
        known = len(self._numbers)
        parts = [np.fromiter(map(self._numbers.__getitem__, self._split(text)), np.int64) for text in texts]
        self._learn([part.encode() for part in islice(self._numbers, known, None)])
        numbers = np.concatenate(parts)
        lengths = np.diff(self._ends)[numbers]
        ends = np.append(0, np.cumsum(lengths))
        ids = self._ids[np.repeat(self._ends[numbers] - ends[:-1], lengths) + np.arange(ends[-1])]
        borders = ends[np.cumsum([0, *map(len, parts)])]
        return [ids[start:end].tobytes() for start, end in zip(borders, borders[1:])]

    def _learn(self, parts: list[bytes]) -> None:
        rest = [part for part in parts if part not in self._whole]
        pieces = iter(self._model.encode([part.decode("latin-1").translate(BYTE_CHARS) for part in rest], num_threads=1) if rest else [])
        found = [self._whole.get(part) or next(pieces) for part in parts]
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), "<u4")])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(list(map(len, found)), dtype=np.int64)])


@lru_cache(maxsize=2)
def _piece_text_encoder(vocabulary: tuple[bytes, ...]) -> TextEncoder:
    return TextEncoder(list(vocabulary))


def encode(text: Column, vocabulary: list[bytes]) -> Column:
    """Token ids of a text as little-endian 32-bit integers; a null text counts as empty."""
    tokens = tuple(vocabulary)

    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(_piece_text_encoder(tokens)(texts.fillna("").tolist()), dtype=object)

    return pandas_udf(ids, "binary")(text)


def decode(ids: Column, vocabulary: list[bytes]) -> Column:
    """The bytes that little-endian 32-bit token ids stand for."""
    tokens = np.array(vocabulary, dtype=object)

    def text(encoded: pd.Series) -> pd.Series:
        return encoded.map(lambda x: b"".join(tokens[np.frombuffer(x, "<u4")]))

    return pandas_udf(text, "binary")(ids)
