"""Alignment of two tokenizers' tokens over the same texts.

The left tokenizer is a byte-level BPE vocabulary, the right one a sentencepiece BPE model that
adds a blank in front of a text; the left one is given that blank too, so both cover the same
bytes. Each token's start is looked up among the other side's starts (an as-of join keyed by
document), which gives the token covering it. Both directions together are all overlaps; overlaps
that end at the same byte cut a text into groups: the shortest stretches that both sides can
write without splitting a token.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.batches import limit_text_batches
from airstrata.llm.bpe_codec import SPLIT_PATTERN
from airstrata.llm.token_counts import byte_characters

#: A blank with what follows it, up to the next single blank between two visible characters.
#: Neither tokenizer has tokens that reach across such a blank's left side.
STRETCH = re.compile(r" \S*(?:(?:(?<=\s)|(?! \S))\s+\S*)*")
#: Stretches remembered by a Python worker; beyond it the memory is emptied, results don't change.
REMEMBERED = 250_000
#: Bytes of text aligned at a time.
SLICE = 1 << 17
BLANK = "▁"
ALIGNED = ("n_left long, n_right long, n_overlaps long, groups string, links array<long>")


class Side:
    """One tokenizer: the bytes of its tokens, and the tokens of each stretch seen so far."""

    def __init__(self, tokens: list[bytes], encode: Callable[[list[str]], list[list[int]]]):
        self.tokens, self.encode = tokens, encode
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.forget()

    def forget(self) -> None:
        self.ids, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def learn(self, stretches: list[str]) -> np.ndarray:
        """Encode stretches; tells for each whether its tokens' bytes are its own."""
        found = self.encode(stretches)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int64, counts.sum())
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        own = [stretch.encode() for stretch in stretches]
        spelled = np.diff(np.append(0, np.cumsum(self.sizes[ids]))[np.append(0, np.cumsum(counts))])
        if (spelled == np.fromiter(map(len, own), np.int64, len(own))).all() and b"".join(
                map(self.tokens.__getitem__, ids.tolist())) == b"".join(own):
            return np.ones(len(own), bool)  # the usual case, in one comparison
        return np.fromiter((b"".join(map(self.tokens.__getitem__, part)) == text
                            for part, text in zip(found, own)), bool, len(own))

    def frame(self, stretches: np.ndarray, docs: np.ndarray) -> pd.DataFrame:
        """The tokens of numbered stretches, one row each, with their place among all bytes."""
        counts = self.ends[stretches + 1] - self.ends[stretches]
        before = np.cumsum(counts) - counts
        ids = self.ids[np.arange(counts.sum()) + np.repeat(self.ends[stretches] - before, counts)]
        end = np.cumsum(self.sizes[ids])
        return pd.DataFrame({"doc": np.repeat(docs, counts), "start": end - self.sizes[ids],
                             "end": end, "id": ids, "token": np.arange(len(ids))})


def byte_level_side(tokenizer_json: str) -> Side:
    """A side from the content of a byte-level BPE tokenizer file whose ids follow its merges.

    Texts are encoded by rank, which gives the same ids in a third of the time. Special tokens'
    strings are ordinary text.
    """
    as_byte = {character: byte for byte, character in byte_characters().items()}
    model = json.loads(tokenizer_json)["model"]
    merged = [pair if isinstance(pair, str) else " ".join(pair) for pair in model["merges"]]
    made = [model["vocab"][pair.replace(" ", "", 1)] for pair in merged]
    if made != sorted(made):
        raise ValueError("the vocabulary's ids don't follow its merges")
    ranks = {bytes(map(as_byte.__getitem__, name)): number
             for name, number in model["vocab"].items() if as_byte.keys() >= set(name)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        tokens[number] = token
    special = {t["content"] for t in json.loads(tokenizer_json)["added_tokens"]}
    encoding = tiktoken.Encoding("left", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
        token: number for token, number in ranks.items() if token.decode("latin-1") not in special})
    return Side(tokens, lambda texts: list(map(encoding.encode_ordinary, texts)))


def sentencepiece_side(model: bytes) -> Side:
    """A side from a sentencepiece BPE model that adds a blank in front of a text."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = []
    for number in range(pieces.vocab_size()):
        piece = pieces.id_to_piece(number)
        if BLANK in piece.lstrip(BLANK):
            raise ValueError(f"piece {number} reaches across a blank: {piece!r}")
        tokens.append(bytes([int(piece[3:-1], 16)]) if pieces.is_byte(number)
                      else piece.replace(BLANK, " ").encode())
    return Side(tokens, lambda texts: pieces.encode([text[1:] for text in texts], num_threads=1))


def sentencepiece_size(model: bytes) -> int:
    """The number of ids of a sentencepiece model."""
    return sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size()


def overlaps(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens that share a byte: positions in left and right, in text order.

    Both frames have doc, start and token (0, 1 ... over the frame), ascending by start.
    """
    columns = ["start", "doc", "token"]
    over_left = pd.merge_asof(left[columns], right[columns], on="start", by="doc",
                              suffixes=("_left", "_right"))
    over_right = pd.merge_asof(right[columns], left[columns], on="start", by="doc",
                               suffixes=("_right", "_left"))
    # Where both start together, both directions find the same pair.
    new = left["start"].to_numpy()[over_right["token_left"]] != over_right["start"].to_numpy()
    return pd.concat([over_left, over_right[new]]).sort_values("start", kind="stable")


class Aligner:
    """Aligns batches of texts, remembering how both sides encode the stretches in them."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.left, self.right = byte_level_side(tokenizer_json), sentencepiece_side(model)
        self.known: dict[str, int] = {}
        self.faithful = np.zeros(0, bool)
        # What each token looks like in a group: followed by another one, or last of its side.
        n_left, n_right = len(self.left.tokens), len(self.right.tokens)
        self.written = [f"{n}{after}" for size, last in ((n_left, "|"), (n_right, ";"))
                        for after in (",", last) for n in range(size)]

    def numbered(self, stretches: list[list[str]]) -> list[np.ndarray]:
        """The number under which each stretch is remembered."""
        new = list({s: None for parts in stretches for s in parts if s not in self.known})
        if new and len(self.known) + len(new) > REMEMBERED and self.known:
            self.known.clear()
            self.faithful = self.faithful[:0]
            self.left.forget()
            self.right.forget()
            return self.numbered(stretches)
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            same = self.left.learn(new) & self.right.learn(new)
            self.faithful = np.concatenate([self.faithful, same])
        return [np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
                for parts in stretches]

    def align(self, texts: list[str]) -> pd.DataFrame:
        numbers = self.numbered([STRETCH.findall(" " + text) if text else [] for text in texts])
        numbers = [part if self.faithful[part].all() else part[:0] for part in numbers]
        docs = np.repeat(np.arange(len(texts)), [len(part) for part in numbers])
        joined = np.concatenate([np.zeros(0, np.int64), *numbers])
        left, right = self.left.frame(joined, docs), self.right.frame(joined, docs)
        result = pd.DataFrame({"n_left": np.bincount(left["doc"], minlength=len(texts)),
                               "n_right": np.bincount(right["doc"], minlength=len(texts)),
                               "n_overlaps": 0, "groups": "", "links": [[]] * len(texts)})
        if len(left) == 0:
            return result
        pairs = overlaps(left, right)
        at_left, at_right = pairs["token_left"].to_numpy(), pairs["token_right"].to_numpy()
        together = left["end"].to_numpy()[at_left] == right["end"].to_numpy()[at_right]
        result["n_overlaps"] = np.bincount(left["doc"].to_numpy()[at_left], minlength=len(texts))
        at_left, at_right = at_left[together], at_right[together]
        left_ids, right_ids = left["id"].to_numpy(), right["id"].to_numpy()
        links = left_ids[at_left] * len(self.right.tokens) + right_ids[at_right]
        per_doc = np.cumsum(np.bincount(left["doc"].to_numpy()[at_left], minlength=len(texts)))
        result["links"] = np.split(links, per_doc[:-1])
        result["groups"] = self.groups(left_ids, right_ids, at_left, at_right, result)
        return result

    def groups(self, left: np.ndarray, right: np.ndarray, last_left: np.ndarray,
               last_right: np.ndarray, counts: pd.DataFrame) -> list[str]:
        """Each text's groups, written as `left ids|right ids;...` with commas between ids."""
        size = len(self.left.tokens)
        left, right = left.copy(), right + 2 * size
        left[last_left] += size
        right[last_right] += len(self.right.tokens)
        # A group's left tokens come first: shift each token by those of the other side before it.
        begin_left, begin_right = np.append(0, last_left[:-1] + 1), np.append(0, last_right[:-1] + 1)
        written = np.empty(len(left) + len(right), np.int64)
        written[np.arange(len(left)) + np.repeat(begin_right, last_left + 1 - begin_left)] = left
        written[np.arange(len(right)) + np.repeat(last_left + 1, last_right + 1 - begin_right)] = right
        parts = list(map(self.written.__getitem__, written.tolist()))
        ends = (counts["n_left"] + counts["n_right"]).cumsum().tolist()
        return ["".join(parts[begin:end])[:-1] for begin, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def worker_aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """A Python worker's aligner: the stretches it has learned serve its later tasks too."""
    return Aligner(tokenizer_json, model)


def slices(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about SLICE characters together; a longer text is one slice."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > SLICE:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def align_tokens(docs: DataFrame, tokenizer_json: str, model: bytes,
                 text_col: str = "text") -> DataFrame:
    """Add the alignment of both tokenizers' tokens for each whole text.

    n_left, n_right: tokens of each side; n_overlaps: pairs that share a byte; groups: ids between
    common ends, as `a1,a2|b1;a3|b2,b3`; links: one number per pair of tokens that end together,
    left id times the size of the right vocabulary plus right id. Special tokens' strings are
    plain text. Texts that are null or empty, or that the tokens of a side don't spell byte for
    byte, have no tokens: zeros, '' and no links. Existing columns with these names are replaced;
    all other columns and every row are kept, and an empty table stays one.
    """
    limit_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, model))  # vocabularies

    @F.pandas_udf(ALIGNED)
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = worker_aligner(*shared.value)
        for texts in batches:
            yield pd.concat([aligner.align(part) for part in slices(texts.fillna("").tolist())]
                            or [aligner.align([])], ignore_index=True)

    aligned = docs.withColumn("__aligned", align(F.col(text_col)))
    for field in ALIGNED.split(", "):
        name = field.split()[0]
        aligned = aligned.withColumn(name, F.col(f"__aligned.{name}"))
    return aligned.drop("__aligned")


def link_counts(aligned: DataFrame) -> DataFrame:
    """link and n, how often each pair of ids ends together in all texts.

    Of two tokens that end together, one's bytes end the other's. A vocabulary's token has at
    most as many such partners as bytes, so the result has fewer rows than both vocabularies
    have bytes (some 500,000), however many texts there are.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(
        F.count(F.lit(1)).alias("n"))


def weigh_links(aligned: DataFrame, counts: DataFrame, right_size: int) -> DataFrame:
    """Add n_best and count_sum over each row's links.

    n_best counts the links whose pair is, in `counts`, the most frequent one of its right id
    (ties included); count_sum adds up the links' counts. Rows without links get zeros.
    """
    table = counts.toPandas().sort_values("link")  # bounded by the vocabularies, see link_counts
    best = table.groupby(table["link"] % right_size)["n"].transform("max") == table["n"]
    shared = aligned.sparkSession.sparkContext.broadcast(
        (table["link"].to_numpy(), table["n"].to_numpy(), best.to_numpy()))

    @F.pandas_udf("n_best long, count_sum long")
    def weigh(rows: pd.Series) -> pd.DataFrame:
        links, n, is_best = shared.value
        found = [np.searchsorted(links, row) for row in rows]
        return pd.DataFrame({"n_best": [int(is_best[at].sum()) for at in found],
                             "count_sum": [int(n[at].sum()) for at in found]})

    weighed = aligned.withColumn("__weighed", weigh("links"))
    return weighed.withColumn("n_best", F.col("__weighed.n_best")).withColumn(
        "count_sum", F.col("__weighed.count_sum")).drop("__weighed")
