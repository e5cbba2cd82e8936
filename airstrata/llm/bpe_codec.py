"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The model is serialised here from the vocabulary alone: every token's bytes are written as
characters, one per byte, and scored by the negative of its rank, so sentencepiece's
best-pair merging follows the ranks. Normalisation is the identity. Texts are split by the
pattern the vocabulary was made with, and each piece is encoded on its own; decoding maps
ids back to bytes.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm.batches import limit_text_batches

#: How a text is split into pieces before merging, as the vocabulary's publishers state it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Pieces remembered by a Python worker; beyond it the memory is emptied, results don't change.
REMEMBERED_PIECES = 1 << 16
#: Byte b is written as the character with this number plus b: letters that stand for themselves.
BYTE_OFFSET = 0x100
BYTE_CHARS = {b: BYTE_OFFSET + b for b in range(256)}


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The token of each rank from a rank file (lines of base64 token and rank).

    Read on the driver: a vocabulary is a bounded, published file.
    """
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 127:
        out.append(number & 127 | 128)
        number >>= 7
    out.append(number)
    return bytes(out)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, whole number or 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def as_characters(data: bytes) -> str:
    """Bytes as a string with one character per byte."""
    return data.decode("latin-1").translate(BYTE_CHARS)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the positions in `tokens`."""
    pieces = [
        _field(1, _field(1, as_characters(token).encode()) + _field(2, float(-rank)))
        for rank, token in enumerate(tokens)
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    bpe_type = _field(2, _field(3, 2))
    identity = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + unknown + bpe_type + identity


def in_ascii(pattern: str) -> str:
    """The same split for texts of ASCII characters only, for Python's faster matcher."""
    inside = (r"\s\p{L}\p{N}", r"\t-\r A-Za-z0-9")
    classes = ((r"\p{L}", "[A-Za-z]"), (r"\p{N}", "[0-9]"), (r"\S", r"[^\t-\r ]"), (r"\s", r"[\t-\r ]"))
    for general, narrow in (inside, *classes):
        pattern = pattern.replace(general, narrow)
    return pattern


class PieceIds:
    """The ids of each piece of text seen so far, as decimals joined by one space."""

    def __init__(self, tokens: list[bytes]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        self.whole = {token: rank for rank, token in enumerate(tokens)}
        self.known: dict[str, str] = {}

    def of(self, pieces: list[str]) -> str:
        """Encode new pieces, all in one call; a piece that is itself a token is that token."""
        new = set(pieces).difference(self.known)
        if new and len(self.known) >= REMEMBERED_PIECES:
            self.known.clear()
            new = set(pieces)
        longer = []
        for piece in new:
            data = piece.encode()
            rank = self.whole.get(data)
            if rank is None:
                longer.append((piece, as_characters(data)))
            else:
                self.known[piece] = str(rank)
        if longer:
            found = self.model.encode([text for _, text in longer], num_threads=1)
            for (piece, _), ids in zip(longer, found):
                self.known[piece] = " ".join(map(str, ids))
        return " ".join(map(self.known.__getitem__, pieces))


def encoder(tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Callable[[str | None], str]:
    """A function from a text to its ids, written as decimals joined by one space."""
    ids = PieceIds(tokens)
    split, split_ascii = regex.compile(pattern).findall, re.compile(in_ascii(pattern)).findall

    def encode(text: str | None) -> str:
        if not text:
            return ""
        return ids.of(split_ascii(text) if text.isascii() else split(text))

    return encode


@lru_cache(maxsize=1)
def worker_encoder(tokens: tuple[bytes, ...], pattern: str) -> Callable[[str | None], str]:
    """A Python worker's encoder: the pieces it has learned serve its later tasks too."""
    return encoder(list(tokens), pattern)


def decoder(tokens: list[bytes]) -> Callable[[str | None], bytes]:
    """The inverse: from ids written as decimals to the bytes they stand for."""
    by_id = {str(rank): token for rank, token in enumerate(tokens)}
    return lambda ids: b"".join(map(by_id.__getitem__, ids.split(" "))) if ids else b""


def encode_texts(docs: DataFrame, tokens: list[bytes], text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add token_ids (decimal ids joined by one space) and n_tokens for each whole text.

    A null or empty text has no tokens: an empty string and 0. Existing columns with these
    names are replaced; all other columns and every row, repeated or not, are kept.
    """
    limit_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokens)  # a vocabulary: bounded

    @F.pandas_udf("string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids_of = worker_encoder(tuple(shared.value), pattern)
        for texts in batches:
            yield pd.Series([ids_of(text) for text in texts], dtype=object)

    ids = F.col("token_ids")
    spaces = F.length(ids) - F.length(F.replace(ids, F.lit(" "), F.lit("")))
    count = F.when(ids == "", F.lit(0)).otherwise(spaces + 1).cast("long")
    return docs.withColumn("token_ids", encode(F.col(text_col))).withColumn("n_tokens", count)


def decode_ids(encoded: DataFrame, tokens: list[bytes], ids_col: str = "token_ids") -> DataFrame:
    """Add decoded (binary): the bytes that each row's ids stand for; none for null or ''."""
    limit_text_batches(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bytes_of = decoder(shared.value)
        for ids in batches:
            yield pd.Series([bytes_of(row) for row in ids], dtype=object)

    return encoded.withColumn("decoded", decode(F.col(ids_col)))
