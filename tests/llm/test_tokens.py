"""The codec and the prefix counts against the tokenizer libraries themselves."""

import os
import time

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airstrata.llm import bpe_codec, token_counts

ODD = ["", "  ", "a  b\n\n c ", "we'll 's  's\n's x", "\x1c\x85 z", "é😀 12ab", "a" * 3000,
       "x <|endoftext|> y", "\n's \t'll  've '", "!!<|endoftext|>  <|endoftext|>'ll"]


@pytest.fixture(scope="module")
def tokens():
    return bpe_codec.read_ranks(None, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json", encoding="utf-8") as file:
        return file.read()


def test_ids_match_the_rank_based_library_and_decode_back(tokens):
    encode, decode = bpe_codec.encoder(tokens), bpe_codec.decoder(tokens)
    library = tiktoken.Encoding(
        "own", pat_str=bpe_codec.SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={token: rank for rank, token in enumerate(tokens)})

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("ab' \n\tlres!_0é你\x1c"), max_size=30) | st.text(max_size=30)
           | st.sampled_from(ODD))
    def same(text):
        assert encode(text) == " ".join(map(str, library.encode_ordinary(text)))
        assert decode(encode(text)) == text.encode()

    same()


def test_every_prefix_count_is_that_of_encoding_the_prefix(vocabulary):
    counter, library = token_counts.PrefixCounter(vocabulary), Tokenizer.from_str(vocabulary)

    @settings(max_examples=200, deadline=None)
    @given(st.text(st.sampled_from("ab' \n\tlres!<|1é你"), max_size=25)
           | st.sampled_from([text for text in ODD if len(text) < 100]))
    def same(text):
        counts = np.cumsum(np.frombuffer(counter.steps(text), np.int8), dtype=int)
        assert counts.tolist() == [
            len(library.encode(text[:end], add_special_tokens=False).ids)
            for end in range(1, len(text) + 1)]

    same()


def test_texts_may_hold_thousands_of_special_tokens(vocabulary):
    text = "one two<|endoftext|>" * 3000
    steps = np.frombuffer(token_counts.PrefixCounter(vocabulary).steps(text), np.int8)
    assert len(steps) == len(text) and steps.sum(dtype=int) == 9000


@pytest.mark.parametrize("text", [
    "word" + " " * 10_000, "a" + " \n" * 5_000 + "b", "a" + " " * 10_000 + "<|endoftext|>'s",
    "\u3000" * 3_000, "'" * 10_000 + "s"])
def test_long_runs_take_linear_time(vocabulary, text):
    counter, library = token_counts.PrefixCounter(vocabulary), Tokenizer.from_str(vocabulary)
    began = time.monotonic()
    counts = np.cumsum(np.frombuffer(counter.steps(text), np.int8), dtype=int)
    assert time.monotonic() - began < 5
    for end in (1, 2, 700, len(text) - 1, len(text)):
        assert counts[end - 1] == len(library.encode(text[:end], add_special_tokens=False).ids)


def test_frames_keep_rows_columns_and_nulls(spark, tokens, vocabulary):
    rows = [(1, None, 7), (2, "", 7), (3, "one two", 7), (3, "one two", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    encoded = bpe_codec.decode_ids(bpe_codec.encode_texts(docs, tokens), tokens).collect()
    assert [(r.doc_id, r.n_tokens, bytes(r.decoded)) for r in encoded] == [
        (1, 0, b""), (2, 0, b""), (3, 2, b"one two"), (3, 2, b"one two")]
    counted = token_counts.fitting_prefix(token_counts.count_prefixes(docs, vocabulary), 1)
    assert [(r.n_tokens, r.fitting_chars) for r in counted.collect()] == [
        (0, 0), (0, 0), (2, 3), (2, 3)]  # a blank at the end would be a token of its own
    assert bpe_codec.encode_texts(docs.limit(0), tokens).count() == 0
