"""Exact token counts at every prefix of a text.

For a byte-level BPE vocabulary, the last token of each prefix follows from those of shorter
prefixes: it is the one token ending there that stays separate from the last token before
it. One pass therefore gives the count at every prefix. Counts are stored as steps, one
signed byte per character; their running sum answers questions such as "how many tokens has
this prefix" or "where must the text be cut to fit a budget" without encoding again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airstrata.llm.batches import limit_text_batches
from airstrata.llm.bpe_codec import in_ascii

#: A word, number or symbol run as the vocabulary's pattern splits it, with all white space before
#: it: the smallest stretches whose prefixes can be counted on their own. A blank joins a following
#: apostrophe, which then starts no contraction. No repeat is nested, so time is linear.
STRETCH_PATTERN = (
    r"""\s*(?:(?<! )'(?:s|t|re|ve|m|ll|d)|\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+"""
)
#: A word or number after at most one blank: a single piece, whatever is cut off its end.
PLAIN_STRETCH = regex.compile(r" ?(?:\p{L}+|\p{N}+)")
#: Entries remembered by a Python worker; beyond it a memory is emptied, results don't change.
REMEMBERED = 600_000


def byte_characters() -> dict[int, str]:
    """The character for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the rest follow from 256 on, in order.
    """
    visible = {b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class PrefixCounter(dict):
    """Steps of each stretch of text; a missing stretch is counted when first asked for."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokens = self.tokenizer.get_vocab(with_added_tokens=False)
        self.characters = byte_characters()
        self.separate: dict[tuple[str, str], bool] = {}
        self.split = regex.compile(STRETCH_PATTERN).findall
        self.split_ascii = re.compile(in_ascii(STRETCH_PATTERN)).findall
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cut = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def stays_separate(self, left: str, right: str) -> bool:
        """Whether the two tokens side by side are encoded as just these two."""
        if len(self.separate) >= REMEMBERED:
            self.separate.clear()
        parts = self.tokenizer.model.tokenize(left + right)
        known = self.separate[left, right] = len(parts) == 2 and parts[0].value == left
        return known

    def prefix_counts(self, piece: str) -> list[int]:
        """Token count of every prefix of one piece, given with one character per byte.

        Exactly one token can end a prefix, so the likeliest starts are tried first: that of
        the token before, which often grows by a character, then the last character alone.
        """
        tokens, separate, learn = self.tokens, self.separate.get, self.stays_separate
        counts, last, start = [0], [""], 0
        for end in range(1, len(piece) + 1):
            token = piece[start:end]
            tried = end
            while token not in tokens or start and not (
                learn(last[start], token) if (known := separate((last[start], token))) is None
                else known
            ):
                start = tried = tried - 1
                if start < 0:
                    raise ValueError(f"the vocabulary can't encode {piece[:end]!r}")
                token = piece[start:end]
            counts.append(counts[start] + 1)
            last.append(token)
        return counts

    def __missing__(self, stretch: str) -> bytes:
        if PLAIN_STRETCH.fullmatch(stretch):
            data = stretch.encode()
            counts = self.prefix_counts(data.decode("latin-1").translate(self.characters))
            if len(data) > len(stretch):  # keep the prefixes that end with a whole character
                counts = [counts[end] for end in range(1, len(counts))
                          if end == len(data) or data[end] & 0xC0 != 0x80]
            else:
                counts = counts[1:]
        else:
            counts = self.stretch_counts(stretch)
        steps = bytes([(n - m) & 255 for n, m in zip(counts, [0, *counts])])
        if len(stretch) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = steps
        return steps

    def stretch_counts(self, stretch: str) -> list[int]:
        """Token count of every prefix of a stretch with white space, symbols or contractions."""
        body = stretch.lstrip()
        blank = len(stretch) - len(body)
        # Within leading white space a prefix is one run; after it, runs split off the rest.
        run = stretch[:blank].encode()
        by_byte = self.prefix_counts(run.decode("latin-1").translate(self.characters))
        counts = [by_byte[end] for end in range(1, len(run) + 1)
                  if end == len(run) or run[end] & 0xC0 != 0x80]
        if body:
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(stretch)
            whole, at = 0, 0
            for piece, (start, stop) in pieces:
                by_byte = self.prefix_counts(piece)
                offset = 0
                for end in range(start, stop):
                    offset += len(stretch[end].encode())
                    if end >= blank:
                        counts.append(whole + by_byte[offset])
                whole, at = whole + by_byte[-1], stop
            if body[0] == "'" and body[1:].isalpha():  # a contraction's prefixes aren't one piece
                counts[blank:] = [self.encoded(stretch[:end]) for end in range(blank + 1, at + 1)]
        return counts

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def stretches(self, text: str) -> list[str]:
        return self.split_ascii(text) if text.isascii() else self.split(text)

    def steps(self, text: str) -> bytes:
        """The change of the token count at each character of `text`, one signed byte each."""
        steps, start = [], 0
        for found in self.cut.finditer(text):
            # A special token's string is one token when complete, and plain text until then.
            special, parts = found.group(), self.stretches(text[start: found.start()])
            tail = parts[-1] if parts else ""
            counts = [self.encoded(tail)]
            counts += [self.encoded(tail + special[:end]) for end in range(1, len(special) + 1)]
            steps += [*map(self.__getitem__, parts), np.diff(counts).astype(np.int8).tobytes()]
            start = found.end()
        steps += map(self.__getitem__, self.stretches(text[start:]))
        return b"".join(steps)


@lru_cache(maxsize=1)
def worker_counter(tokenizer_json: str) -> PrefixCounter:
    """A Python worker's counter: what it has learned serves the worker's later tasks too."""
    return PrefixCounter(tokenizer_json)


def count_prefixes(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """Add prefix_steps (binary, one signed byte per character) and n_tokens for whole texts.

    `tokenizer_json` is the content of a byte-level BPE tokenizer file. The sum of the first
    k steps is the exact token count of the first k characters. No tokens are added around a
    text; strings of special tokens inside it count as that token. A null text counts as
    empty: no steps, 0 tokens. Every row and all other columns are kept.
    """
    limit_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary: bounded

    @F.pandas_udf("prefix_steps binary, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = worker_counter(shared.value)
        for texts in batches:
            steps = [counter.steps(text) if text else b"" for text in texts]
            totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
            yield pd.DataFrame({"prefix_steps": steps, "n_tokens": totals})

    counted = docs.withColumn("__counted", count(F.col(text_col)))
    return (counted.withColumn("prefix_steps", F.col("__counted.prefix_steps"))
            .withColumn("n_tokens", F.col("__counted.n_tokens")).drop("__counted"))


def fitting_prefix(counted: DataFrame, budget: int) -> DataFrame:
    """Add fitting_chars: the longest prefix, in characters, of at most `budget` tokens."""

    @F.pandas_udf("long")
    def longest(rows: pd.Series) -> pd.Series:
        def cut(steps: bytes) -> int:
            fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=int) <= budget)
            return int(fits[-1]) + 1 if len(fits) else 0

        return rows.map(cut)

    return counted.withColumn("fitting_chars", longest("prefix_steps"))
