"""Merkle manifests: one root hash for a whole dataset, and a proof for every row of it.

Rows are leaves of one tree per group (such as a source), and the trees' roots are the leaves of
a last tree. Trees are worked in blocks of 4,096 consecutive nodes, three levels of sixteen, so
that no task ever holds a whole tree. Within a block, nodes wait in a priority queue ordered by
their label (level, then place): taking them out in that order hands children's digests to their
parents. The same nodes in reverse order hand each proof's upper part down to the leaves. Between
blocks, Spark's shuffle by (tree, block) plays the queue's part.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.operators.ordering import positioned
from airstrata.session import ensure_checkpoint_dir

FAN_OUT = 16
#: Levels worked in one task: blocks of 4,096 nodes.
LEVELS = 3
DIGEST = 64  # characters of a digest in hex
PROOF = "array<struct<left: string, right: string>>"
PATHS = f"tree long, place long, subroot string, proof {PROOF}"


def digest_of(*columns: str | Column) -> Column:
    """SHA-256 in hex of the columns' values, each written as its length in bytes, `:`, value.

    A null is written as `-`, so that it differs from an empty text and no two rows read alike.
    """
    fields = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def climb(digests: list[str], levels: int | None) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """Digest on top of some nodes, and the runs of siblings passed on the way up, in order.

    Goes up by `levels` levels, or for None until one node is left.
    """
    queue = [(0, place, digest) for place, digest in enumerate(digests)]  # sorted: a valid heap
    runs = []
    while True:
        level, place, digest = heapq.heappop(queue)
        if level == levels or levels is None and place == 0 and not queue:
            return digest, runs
        parent, siblings = place // FAN_OUT, [digest]
        while queue and queue[0][0] == level and queue[0][1] // FAN_OUT == parent:
            siblings.append(heapq.heappop(queue)[2])
        runs.append((level, parent, siblings))
        heapq.heappush(queue, (level + 1, parent, sha256("".join(siblings).encode()).hexdigest()))


def hand_down(runs: list[tuple[int, int, list[str]]], above: list[dict]) -> list[list[dict]]:
    """The proof of each node that climb() started from, `above` being that of the top."""
    proofs = {(runs[-1][0] + 1 if runs else 0, 0): above}
    for level, parent, siblings in reversed(runs):
        rest, run = proofs.pop((level + 1, parent)), "".join(siblings)
        for place in range(len(siblings)):
            step = {"left": run[: place * DIGEST], "right": run[(place + 1) * DIGEST:]}
            proofs[level, parent * FAN_OUT + place] = [step, *rest]
    return [proofs[place] for place in sorted(proofs)]


def _climb_block(rows: pd.DataFrame, levels: int) -> tuple[str, list]:
    """Climb from a block's nodes, sorting them in place; a tree in one block ends in its root."""
    rows.sort_values("place", inplace=True)
    whole = rows["size"].iloc[0] <= FAN_OUT**levels
    return climb(rows["digest"].tolist(), None if whole else levels)


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """One node per block, with its place among the blocks of its tree."""
    block = FAN_OUT**levels

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        digest, _ = _climb_block(rows, levels)
        first = rows.iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["place"] // block],
                             "size": [-(-first["size"] // block)], "digest": [digest]})

    blocks = nodes.select("tree", "place", "size", "digest").groupBy(
        "tree", F.floor(F.col("place") / block))
    return blocks.applyInPandas(top, "tree long, place long, size long, digest string")


def _layers(nodes: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of those ... up to one node per tree."""
    layers = [nodes]
    while largest > 1:
        layers.append(_tops(layers[-1], levels).checkpoint())
        largest = -(-largest // FAN_OUT**levels)
    return layers


def _hand_down(nodes: DataFrame, paths: DataFrame, levels: int, kept: str = "") -> DataFrame:
    """Proofs of a layer's nodes from those of their blocks, with the column `kept` if named."""

    def prove(rows: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        _, runs = _climb_block(rows, levels)
        above = [dict(step) for step in top["proof"].iloc[0]]
        proved = rows[["tree", "place", *filter(None, [kept])]].copy()
        proved["subroot"] = top["subroot"].iloc[0]
        proved["proof"] = hand_down(runs, above)
        return proved

    columns = ["tree", "place", "size", "digest", *filter(None, [kept])]
    schema = PATHS + (f", {kept} {nodes.schema[kept].dataType.simpleString()}" if kept else "")
    blocks = nodes.select(*columns).groupBy("tree", F.floor(F.col("place") / FAN_OUT**levels))
    return blocks.cogroup(paths.groupBy("tree", "place")).applyInPandas(prove, schema)


def prove_rows(leaves: DataFrame, leaf_col: str = "leaf", id_col: str = "doc_id",
               group_col: str = "source", levels: int = LEVELS) -> DataFrame:
    """Add subroot, root and proof to rows that carry their digest in `leaf_col`.

    Each group's rows ascend by id; while more than one node remains, every sixteen neighbours
    become the digest of their digests. The groups' subroots, ascending by group, give the root
    in the same way. `proof` lists, from the leaf upwards, the digests to the left and right of
    the row's own node: see folded(). Nulls come first, as an id and as a group; rows with one id
    are ordered by digest, and repeated rows are leaves of their own. Existing columns named
    subroot, root or proof are replaced, all others are kept. An empty table gives an empty
    result. `levels` sets the size of a block, not the result. Needs a checkpoint folder.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    # The row travels as one column, so that its values reach and leave Python unchanged.
    rows = leaves.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"),
                         F.col(leaf_col).alias("digest"), F.struct(*kept).alias("row"))
    order = [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest")]
    ordered, _ = positioned(rows, order, "at", 0)
    groups, group_count = positioned(
        ordered.groupBy("group").agg(F.min("at").alias("begin"), F.count(F.lit(1)).alias("size")),
        [F.col("group").asc_nulls_first()], "tree", 0)
    groups = groups.withColumnRenamed("group", "named").checkpoint()
    nodes = ordered.join(groups, F.col("group").eqNullSafe(F.col("named"))).select(
        "tree", (F.col("at") - F.col("begin")).alias("place"), "size", "digest", "row")
    layers = _layers(nodes, groups.agg(F.max("size")).first()[0] or 0, levels)
    subroots = layers[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                 F.lit(group_count).cast("long").alias("size"), "digest")
    upper = _layers(subroots, group_count, levels)
    top = upper[-1].select("digest").first()
    root = F.lit(top["digest"] if top else None).cast("string")
    paths = upper[-1].select("tree", "place", F.lit("").alias("subroot"),
                             F.array().cast(PROOF).alias("proof"))
    for layer in reversed(upper[:-1]):
        paths = _hand_down(layer, paths, levels)
    paths = subroots.select("place", "digest").join(paths.drop("subroot"), "place").select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"),
        F.col("digest").alias("subroot"), "proof")
    for layer in reversed(layers[1:-1]):
        paths = _hand_down(layer, paths, levels).checkpoint()
    if len(layers) > 1:
        proved = _hand_down(nodes, paths, levels, "row")
    else:  # every group has one row, which is its tree
        proved = nodes.drop("place").join(paths, "tree")
    return proved.select("row.*", "subroot", root.alias("root"), "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof: the true root if neither changed."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(
        F.concat(step["left"], digest, step["right"]), 256))
