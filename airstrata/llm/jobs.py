"""Corpus operators applied to stored tables, one job per operator.

Each job takes (spark, folder), reads the whole table it works on and returns a digest of the
operator's result that is small enough to compare and join.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import (
    bpe_codec,
    exact_dedup,
    jaccard_join,
    language_id,
    license_scan,
    line_dedup,
    manifest,
    source_mixing,
    suffix_dedup,
    token_alignment,
    token_counts,
    vector_search,
    warc,
)
from airstrata.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of each document's token ids and of the text decoded from them.

    `tokenizers` is the folder with the vocabulary files, by default that in TOKENIZER_DIR.
    """
    tokens = bpe_codec.read_ranks(spark, _tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe_codec.encode_texts(docs, tokens).drop("text")
    return bpe_codec.decode_ids(encoded, tokens).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def mix_to_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Copies and words the training mix takes of each document, sources weighing 5, 2, 1."""
    mixed = source_mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy of its text (white space aside) that stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Exact token count of each document and whether it is over `limit` tokens."""
    path = _tokenizer_file("byte_bpe_50k.json", tokenizers)
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_prefixes(docs, vocabulary)
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def archive_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write all pages as web archives, read them back and report each page's record."""
    path = out or scratch_path(spark, "warc")
    warc.write_pages(_table(spark, folder, "pages"), path)
    records = warc.read_records(spark, path)
    response = F.col("record_type") == "response"
    page = F.regexp_extract("record_id", r"(-?\d+)$", 1).try_cast("long")  # none: a null id
    return records.select(
        page.alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("http_length"))
        .cast("long").alias("payload_bytes"),
        F.when(response, warc.sha1_base32(F.col("payload"))).otherwise(F.col("digest"))
        .alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", r"(-?\d+)$", 1).cast("long").alias("refers_to"))


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k largest inner products of every hundredth embedding with all others."""
    vector = vector_search.whole_components(F.col("embedding"), 1024)
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector"))
    return vector_search.top_inner_products(vectors, vectors.where("id % 100 = 0"), k)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labels of three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    models = language_id.learn_languages(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs.drop("lang"), models).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, with family, probability and template check."""
    return license_scan.scan_licences(_table(spark, folder, "documents")).drop("notice")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return jaccard_join.near_duplicate_groups(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines that repeat an earlier one, exactly or nearly."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of earlier text, and what is left."""
    kept = suffix_dedup.drop_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a Merkle manifest, and whether a copy of it still verifies.

    The copies checked have their capitals A-Z lower-cased in a fifth of the documents, as a
    faulty step would do; those with such capitals must fail.
    """
    docs = _table(spark, folder, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate(
        "text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", manifest.digest_of(*fields, "text").alias("leaf"),
                         manifest.digest_of(*fields, altered).alias("found"))
    proved = manifest.prove_rows(leaves)
    siblings = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256)
        .alias("proof_sha256"), manifest.folded(F.col("found"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the byte-level and the sentencepiece vocabulary's tokens line up in each document."""
    with open(_tokenizer_file("byte_bpe_50k.json", tokenizers), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(_tokenizer_file("piece_bpe_32k.model", tokenizers), "rb") as file:
        model = file.read()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    path = scratch_path(spark, "token-links")  # read twice: to count the links and to weigh them
    token_alignment.align_tokens(docs, vocabulary, model).select(
        "doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_overlaps",
        F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
        .alias("groups_sha256"), "links").write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    weighed = token_alignment.weigh_links(aligned, token_alignment.link_counts(aligned),
                                          token_alignment.sentencepiece_size(model))
    n_links = F.size("links").cast("long")
    return weighed.select("doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"),
                          "n_best", "count_sum", "groups_sha256", "n_overlaps")
