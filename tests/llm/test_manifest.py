"""Merkle manifests against a tree built level by level in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from airstrata.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(digests):
    """The root of some leaves and the siblings of each, level by level."""
    siblings, owners = [[] for _ in digests], [[n] for n in range(len(digests))]
    while len(digests) > 1:
        runs = [range(at, min(at + 16, len(digests))) for at in range(0, len(digests), 16)]
        for run in runs:
            for own in run:
                for leaf in owners[own]:
                    siblings[leaf].append("".join(digests[n] for n in run if n != own))
        owners = [[leaf for n in run for leaf in owners[n]] for run in runs]
        digests = [digest("".join(digests[n] for n in run)) for run in runs]
    return digests[0], siblings


@pytest.mark.parametrize("levels", [1, 3])
def test_roots_and_proofs_match_a_tree_in_memory(spark, levels):
    sizes = {None: 1, "": 17, "Z": 16, "a": 300, "é": 2} | {f"s{n:02}": 1 for n in range(14)}
    rows = [(None if source == "Z" and n == 3 else n * 7, source, digest(f"{source}{n}"), "old")
            for source, size in sizes.items() for n in range(size)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, leaf string, root string")
    found = manifest.prove_rows(frame.repartition(3), levels=levels).withColumn(
        "folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(rows)
    by_source = {source: sorted((r for r in rows if r[1] == source),
                                key=lambda r: -1 if r[0] is None else r[0]) for source in sizes}
    order = sorted(sizes, key=lambda s: b"" if s is None else b"x" + s.encode())
    trees = {source: tree([r[2] for r in by_source[source]]) for source in order}
    root, upper = tree([trees[source][0] for source in order])
    leaf_of = {row.leaf: row for row in found}
    for place, source in enumerate(order):
        subroot, proofs = trees[source]
        for row, proof in zip(by_source[source], proofs):
            got = leaf_of[row[2]]
            assert (got.doc_id, got.source, got.subroot, got.root) == (*row[:2], subroot, root)
            assert [s.left + s.right for s in got.proof] == proof + upper[place]
            assert got.folded == root


def test_a_changed_row_does_not_lead_to_the_root(spark):
    frame = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("web").alias("source"),
                                   F.concat(F.lit("Text "), "id").alias("text"))
    proved = manifest.prove_rows(frame.withColumn("leaf", manifest.digest_of("doc_id", "text")))
    changed = F.when(F.col("doc_id") == 7, F.lower("text")).otherwise(F.col("text"))
    fold = manifest.folded(manifest.digest_of("doc_id", changed), F.col("proof"))
    assert [r.doc_id for r in proved.where(fold != F.col("root")).collect()] == [7]


def test_digests_tell_nulls_empty_texts_and_borders_apart(spark):
    rows = [("", None), (None, ""), ("a", "bé"), ("ab", "é"), ("1:", "")]
    found = spark.createDataFrame(rows, "a string, b string").select(
        manifest.digest_of("a", "b")).collect()
    assert [r[0] for r in found] == [
        digest(t) for t in ("0:-", "-0:", "1:a3:bé", "2:ab2:é", "2:1:0:")]


def test_odd_tables(spark):
    x, y = digest("x"), digest("y")
    one_each = spark.createDataFrame([(1, "a", x), (2, "b", y)],
                                     "doc_id long, source string, leaf string")
    found = {r.doc_id: r for r in manifest.prove_rows(one_each).collect()}
    assert found[1].root == digest(x + y) and found[1].subroot == x
    assert [tuple(step) for step in found[2].proof] == [(x, "")]
    single = manifest.prove_rows(one_each.where("doc_id = 1")).first()
    assert (single.subroot, single.root, single.proof) == (x, x, [])
    twice = manifest.prove_rows(one_each.where("doc_id = 1").crossJoin(spark.range(2))).collect()
    assert [r.root for r in twice] == [digest(x + x)] * 2
    assert manifest.prove_rows(one_each.limit(0)).count() == 0
