"""Token alignment against both tokenizer libraries and a search over all pairs of tokens."""

import os
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airstrata.llm import token_alignment
from airstrata.llm.token_counts import byte_characters

ODD = [None, "", " ", "   ", "a  b", "a \n b\n", " lead", "tail ", "\x1c x\x1d y", "é😀 12ab 你好",
       "x <|endoftext|> </s> y", "a▁b", "word word 　 z", "don't we'll", "a" * 500]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        vocabulary = file.read()
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        return vocabulary, file.read()


@pytest.fixture(scope="module")
def by_pairs(files):
    """Counts, groups and links of one text, from the libraries and all pairs of tokens."""
    left, right = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(
        model_proto=files[1])
    left.encode_special_tokens = True
    to_byte = {character: byte for byte, character in byte_characters().items()}

    def spans(ids, parts):
        places, at = [], 0
        for number, part in zip(ids, parts):
            places.append((number, at, at + len(part)))
            at += len(part)
        return places

    def align(text):
        if not text:
            return 0, 0, 0, "", []
        found = left.encode(" " + text, add_special_tokens=False)
        a = [bytes(to_byte[c] for c in token) for token in found.tokens]
        ids = right.encode(text)
        b = [bytes([int(p[3:-1], 16)]) if right.is_byte(n) else p.replace("▁", " ").encode()
             for n, p in zip(ids, map(right.id_to_piece, ids))]
        if not b"".join(a) == b"".join(b) == (" " + text).encode():
            return 0, 0, 0, "", []
        a, b = spans(found.ids, a), spans(ids, b)
        shared = sum(x[1] < y[2] and y[1] < x[2] for x in a for y in b)
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [[[str(n) for n, start, end in side if begin <= start and end <= stop]
                   for side in (a, b)] for begin, stop in zip([0, *ends], ends)]
        links = [(x[0], y[0]) for x in a for y in b if x[2] == y[2]]
        return len(a), len(b), shared, ";".join("|".join(map(",".join, g)) for g in groups), links

    return align


def test_alignment_matches_all_pairs_of_tokens(files, by_pairs):
    aligner = token_alignment.Aligner(*files)
    size = len(aligner.right.tokens)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.text(st.sampled_from("ab' \n\tlres!_0é你\x1c▁ "), max_size=25)
                    | st.text(max_size=20) | st.sampled_from(ODD[1:]), max_size=4))
    def same(texts):
        found = aligner.align(texts)
        assert [(r.n_left, r.n_right, r.n_overlaps, r.groups, [divmod(n, size) for n in r.links])
                for r in found.itertuples()] == list(map(by_pairs, texts))

    same()


def test_forgetting_stretches_changes_nothing(files, monkeypatch):
    texts = ["one two three", "two three four five", "six one"]
    expected = token_alignment.Aligner(*files).align(texts)
    monkeypatch.setattr(token_alignment, "REMEMBERED", 3)
    aligner = token_alignment.Aligner(*files)
    for _ in range(2):
        for n, text in enumerate(texts):
            assert aligner.align([text])["groups"][0] == expected["groups"][n]


def test_frames_keep_rows_and_weigh_links_over_all_texts(spark, files, by_pairs):
    texts = ODD + ["one two one", "two one tw", "one two one"]
    docs = spark.createDataFrame([(n, text, -1) for n, text in enumerate(texts)],
                                 "doc_id long, text string, links int").repartition(3)
    aligned = token_alignment.align_tokens(docs, *files)
    size = token_alignment.sentencepiece_size(files[1])
    counts = token_alignment.link_counts(aligned)
    found = token_alignment.weigh_links(aligned, counts, size).orderBy("doc_id").collect()
    expected = [by_pairs(text)[4] for text in texts]
    n = Counter(pair for links in expected for pair in links)
    best = {b: max(n[pair] for pair in n if pair[1] == b) for _, b in n}
    assert [(r.text, r.n_best, r.count_sum) for r in found] == [
        (text, sum(n[pair] == best[pair[1]] for pair in links), sum(n[pair] for pair in links))
        for text, links in zip(texts, expected)]
    empty = token_alignment.align_tokens(docs.where(F.lit(False)), *files)
    assert token_alignment.weigh_links(empty, token_alignment.link_counts(empty), size).count() == 0
