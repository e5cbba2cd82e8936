"""Exact duplicates of whole texts, found by sorting their content.

Texts are compared after deleting ASCII white space. Rows are dealt by sampled range
splitters over (first characters, content hash, salt), so equal texts become neighbours
after an external sort, and each row is compared in full with the row before it. The salt
lets a text with very many copies span several ranges; the pieces of such a group are
joined afterwards, one row per piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.session import ensure_checkpoint_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = 64) -> DataFrame:
    """Group the rows whose texts are equal apart from white space.

    Returns one row per input row: the id, keep_id (the row that stays: most code points in
    the original text, then smallest id), group_size, kept, text_sha256 (of the text without
    white space). A null text counts as empty, and all empty texts form one group. Repeated
    rows with one id count as copies of each other and are all marked like that id; null ids
    are one such id, which comes after all others. An empty table gives an empty result; other
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .select("id", F.char_length("text").alias("points"),
                F.regexp_replace("text", WHITE_SPACE, "").alias("content"))
        .withColumn("head", F.substring("content", 1, 16))
        .withColumn("hash", F.xxhash64("content"))
        .withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
    )
    keys = ["head", "hash", "salt"]
    ordered = Window.partitionBy(*keys).orderBy("content", F.desc("points"), F.asc_nulls_last("id"))
    before = F.lag("content").over(ordered)
    # Pieces are named by a struct, which isn't null where the id is.
    first_id = F.when(before.isNull() | (before != F.col("content")),
                      F.struct(F.col("id").isNull().alias("unnamed"), "id"))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per document without its text: which piece (run of equal neighbours) it is in.
    placed = (
        rows.repartitionByRange(*keys)
        .withColumn("first_id", first_id)
        .select("id", "points", F.sha2("content", 256).alias("text_sha256"),
                F.last("first_id", ignorenulls=True).over(so_far).alias("piece"))
        .checkpoint()
    )
    pieces = placed.groupBy("piece", "text_sha256").agg(
        F.count(F.lit(1)).alias("size"), F.max("points").alias("points"))
    groups = pieces.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("points")).alias("p"), F.col("piece"))).alias("best"),
        F.sum("size").alias("group_size"))
    kept = pieces.join(groups, "text_sha256").select(
        "piece", "text_sha256", F.col("best.piece.id").alias("keep_id"), "group_size")
    return placed.join(kept, ["piece", "text_sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
