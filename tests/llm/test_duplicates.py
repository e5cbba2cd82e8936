"""Exact copies, repeated lines and near copies against brute-force versions."""

import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd

import corpus_pipeline
from airstrata.llm import jaccard_join, line_dedup
from airstrata.llm.exact_dedup import exact_duplicates
from airstrata.llm.jaccard_join import near_duplicate_groups
from airstrata.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, keep_id string"  # one column clashes with a result's name


def test_exact_copies_keep_the_longest_original_then_the_smallest_id(spark):
    texts = ["a b", "ab", "a  b", "a  b", None, "", " \n", "é", "É", "x" * 5000] + ["hot"] * 300
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], SCHEMA)
    groups = defaultdict(list)
    for number, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), number))
    want = {number: (min(group)[1], len(group)) for group in groups.values() for _, number in group}
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(docs).collect()}
    assert found == want
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_exact_copies_without_an_id_keep_their_rows(spark):
    rows = [(None, "a"), (None, "b"), (3, "b"), (None, "c  "), (4, "c"), (None, "a")]
    rows += [(i, "b") for i in range(10, 200)]  # some share the salt of the null id
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == {
        (None, None, 2, True), (None, 3, 192, False), (3, 3, 192, True), (None, None, 2, True),
        (4, None, 2, False), *((i, 3, 192, False) for i in range(10, 200))}


def within_one_edit(left, right):
    if len(left) > len(right):
        left, right = right, left
    same = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), len(left))
    return len(right) - len(left) < 2 and (
        left[same:] == right[same + 1:] or left[same + 1:] == right[same + 1:])


def word_edits(left, right):
    row = list(range(len(right) + 1))
    for i, word in enumerate(left, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(right, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (word != other))
    return row[-1]


def nearly_equal(left, right):
    words = left.split(), right.split()
    fewest = min(map(len, words))
    return min(len(left), len(right)) >= 20 and within_one_edit(left, right) or (
        fewest >= 10 and word_edits(*words) <= min(32, fewest // 10))


def test_lines_with_up_to_a_tenth_of_their_words_changed_go(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    lines = []
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([8, 10, 15, 19, 20, 29, 38, 41, 60, 99, 250]))
        for _ in range(6):
            line = list(base)
            for _ in range(rng.randint(0, len(base) // 9)):
                at = rng.randrange(len(line))
                line[at: at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
            lines.append(" ".join(line))
    rng.shuffle(lines)
    want = [any(line == other or nearly_equal(line, other) for other in lines[:i])
            for i, line in enumerate(lines)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc_id: r.n_dropped == 1 for r in drop_repeated_lines(docs).collect()}
    assert found == dict(enumerate(want)) and 50 < sum(want) < 220


def test_lines_within_one_edit_of_an_earlier_one_go(spark):
    rng = random.Random(5)
    base = ["".join(rng.choices("abc d", k=rng.randint(15, 40))) for _ in range(25)]

    def changed(line):
        at, kind = rng.randrange(len(line)), rng.random()
        return line if kind < 0.4 else line[:at] + rng.choice(["", "é", line[at] + "z"]) + line[at + 1:]

    rows = [(i, "\n".join(changed(rng.choice(base + [" "])) for _ in range(rng.randint(1, 5))))
            for i in range(80)] + [(900, None), (901, "")]
    seen, want = [], {}
    for number, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            content = line.strip()
            earlier = content in seen or any(nearly_equal(content, other) for other in seen)
            if not content or not earlier:
                kept.append(line)
            if content:
                seen.append(content)
        want[number] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame([(*row, "k") for row in rows], SCHEMA)
    found = drop_repeated_lines(docs)
    assert {r.doc_id: r.text for r in found.collect()} == want
    assert "keep_id" in found.columns and drop_repeated_lines(docs.limit(0)).count() == 0


def test_groups_are_those_of_all_pairs_of_shingle_sets(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one two", "One  TWO", "a b c d e", "Ä b c d e", "ä b c d e"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([8, 40, 150]))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 20)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy[: len(copy) - rng.randint(0, 3)]))

    def shingles(text):
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        parts = [p for p in re.split(r"[\x20\x09-\x0D]+", lower) if p]
        many = range(max(1, len(parts) - 4)) if parts else ()
        return {tuple(parts[i: i + 5]) for i in many}

    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_linked_sets_share_enough_of_their_prefixes():
    rng, links = np.random.default_rng(0), 0
    for _ in range(5000):
        pool = rng.permutation(200)[: rng.integers(1, 60)]
        a = np.sort(pool[: rng.integers(1, len(pool) + 1)])
        b = np.sort(pool[rng.integers(0, max(1, len(pool) // 4)):])
        both, least = len(np.intersect1d(a, b)), [jaccard_join._least(len(s)) for s in (a, b)]
        if 100 * both >= 75 * (len(a) + len(b) - both):
            links += 1
            prefixes = a[: len(a) - least[0] + 1], b[: len(b) - least[1] + 1]
            must = jaccard_join._needed(len(a), len(b)) - max(least) + 1
            assert len(np.intersect1d(*prefixes)) >= max(1, must)
    assert links > 500


def test_near_copies_without_an_id_keep_their_rows_and_links(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [(7, words), (None, words[4:]), (9, words[8:]), (None, ["alone"]), (None, []), (5, ["x"])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()]
    assert sorted(found, key=str) == sorted(
        [(7, 56, 7), (None, 52, 7), (9, 48, 7), (None, 1, None), (None, 0, None), (5, 1, 5)], key=str)


def test_a_document_delivered_twice_is_kept_once(spark):
    rows = [(1, "one two three"), (1, "one two three"), (2, "one two three"), (3, "four five")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3]


def test_line_index_has_few_entries_a_line():
    rng = np.random.default_rng(4)
    n_words = np.array([8, 19, 100, 1000])
    words = rng.integers(0, 2**63, n_words.sum(), np.uint64)
    line, _ = line_dedup._rarest_pairs(words, n_words, np.ones(len(words)))
    assert np.bincount(line, minlength=4).tolist() == [0, 3, 21, 65]


def test_pairs_of_a_long_list_are_passed_on_in_parts(monkeypatch):
    monkeypatch.setattr(jaccard_join, "HELD_PAIRS", 100)
    ids = np.arange(60)
    rows = pd.DataFrame({"key": 1, "at": 0, "id": ids, "n": 50, "linked": 0, "leader": 0, "beside": 0})
    parts = list(jaccard_join._pairs_of_lists(rows))
    assert max(map(len, parts)) < 160 and sum(part["common"].sum() for part in parts) == 60 * 59 // 2


def test_lines_of_one_pattern_are_not_compared(spark, monkeypatch):
    """A replaced word isn't a changed character, however many lines differ in one only."""
    compared, verify = [], line_dedup._nearly_equal

    def counted(docs, pairs):
        compared.append(pairs.count())
        return verify(docs, pairs)

    monkeypatch.setattr(line_dedup, "_nearly_equal", counted)
    rng = random.Random(8)
    names = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(30)]
    lines = [f"{name} sent a reply" for name in names] + [f"{names[0]}s sent a reply"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [r.doc_id for r in drop_repeated_lines(docs).where("n_dropped > 0").collect()] == [30]
    assert sum(compared) <= 4
