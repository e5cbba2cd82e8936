"""Removal of repeated passages, against sets of all 100-byte strings."""

import random

import numpy as np
import pytest

from airstrata.llm import suffix_dedup


def by_brute_force(docs):
    """(id, removed flags) per document, ids ascending, from a set of all strings seen."""
    seen, flags = set(), []
    for _, text in docs:
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            string = data[at: at + 100]
            if string in seen:
                removed[at: at + 100] = True
            seen.add(string)
        flags.append(removed)
    return flags


def made_up_documents(seed, count=60):
    """Word salad made up for this test, with copied, edited, overlapping and periodic passages."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(300)]
    docs = [(0, None), (1, ""), (2, "ab" * 49), (3, "a" * 700), (4, "xyz" * 150)]
    phrase = " ".join(pick.choices(words, k=12))
    for number in range(5, count):
        text = " ".join(pick.choices(words, k=pick.randint(1, 200)))
        for _ in range(pick.randint(0, 4)):
            source = pick.choice(docs)[1] or phrase
            at = pick.randrange(len(source))
            text += source[at: at + pick.choice([90, 110, 400])] + pick.choice(["", " "])
        docs.append((number, text + phrase + pick.choice(words)))
    return docs


@pytest.mark.parametrize("frequent", [100_000, 20])
def test_removed_bytes_are_those_of_all_earlier_strings(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_dedup, "FREQUENT", frequent)
    docs = made_up_documents(frequent)
    shuffled = random.Random(1).sample(docs, len(docs))
    frame = spark.createDataFrame(shuffled, "doc_id long, text string").repartition(5)
    found = {row.doc_id: row for row in suffix_dedup.drop_repeated_passages(frame).collect()}
    assert len(found) == len(docs)
    for (number, text), removed in zip(docs, by_brute_force(docs)):
        row, data = found[number], np.frombuffer((text or "").encode(), np.uint8)
        assert bytes(row.kept) == data[~removed].tobytes(), number
        assert (row.n_bytes, row.n_removed) == (len(data), removed.sum())
        edges = np.diff(removed.astype(int), prepend=0, append=0)
        starts = np.flatnonzero(edges == 1)
        assert [tuple(run) for run in row.removed] == list(
            zip(starts, np.flatnonzero(edges == -1) - starts))
        assert row.n_spans == len(starts)


def test_long_texts_are_cut_into_overlapping_parts(monkeypatch):
    docs = made_up_documents(3, 20)
    ids = np.array([[number, 0] for number, _ in docs])
    texts = [(text or "").encode() for _, text in docs]
    windows = set()
    for piece in (1 << 18, 257):
        monkeypatch.setattr(suffix_dedup, "PIECE", piece)
        found = suffix_dedup.anchors(texts, ids, np.zeros(0, np.uint64))
        spread = [(r["id"], r["start"] + n, r["key"], int(r["offset"]) - n)
                  for r in found for n in range(r["windows"])]
        assert len(spread) == sum(max(0, len(text) - 99) for text in texts)
        windows.add(frozenset(spread))
    assert len(windows) == 1  # the same anchor for every window, wherever the cuts are


def test_colliding_hashes_are_settled_by_the_bytes(monkeypatch):
    monkeypatch.setattr(suffix_dedup.PrefixHashes, "of", lambda self, start, length: start * 0)
    segments = np.zeros(4, suffix_dedup.SEGMENT)
    segments["id"], segments["windows"] = [3, 0, 1, 2], 1
    data = b"".join(letter * 100 for letter in (b"a", b"b", b"a", b"b"))
    repeats = suffix_dedup.repeated_windows(segments, np.frombuffer(data, np.uint8))
    assert sorted(repeats["id"]) == [2, 3]


def test_odd_rows(spark):
    text, other = "0123456789" * 10 + "end", "a text of its own, " * 2
    rows = [(None, text, 1), (4, text, 2), (4, text, 2), (4, other, 3), (9, text + "!", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    found = suffix_dedup.drop_repeated_passages(docs)
    assert sorted(((row.doc_id or -1, row.n_bytes, row.n_removed) for row in found.collect())) == [
        (-1, 103, 103), (4, 38, 0), (4, 103, 0), (4, 103, 0), (9, 104, 103)]
    assert suffix_dedup.drop_repeated_passages(docs.limit(0)).count() == 0
