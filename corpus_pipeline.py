"""From raw documents to a tokenised training mix, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as Parquet and
read again as the next stage's docs. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import bpe_codec, jaccard_join, language_id, line_dedup, source_mixing
from airstrata.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language; leave out texts in none of the labelled languages."""
    models = language_id.learn_languages(docs)
    found = language_id.identify_languages(docs, models).where(~F.col("rejected"))
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents that consisted of such lines only."""
    shorter = line_dedup.drop_repeated_lines(docs)
    left = (F.col("n_dropped") == 0) | F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))
    return shorter.where(left).withColumn("n_chars", F.char_length("text").cast("long")).select(
        *docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by near copies, keep the one with the smallest id, and that once."""
    groups = jaccard_join.near_duplicate_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    copies = source_mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    repeated = docs.join(copies, "doc_id").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = bpe_codec.read_ranks(spark, path)
    decoded = bpe_codec.decode_ids(bpe_codec.encode_texts(docs, tokens), tokens)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", "n_tokens", "token_ids",
                          same.alias("decodes"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
