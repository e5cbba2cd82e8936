"""Web archives (WARC): writing pages with repeated payloads as revisits, and reading back.

A record starts with a version line, but a payload may hold the same characters. The reader
therefore cuts files at every version line, lets each cut name the place where its successor
must start (from its own Content-Length), and keeps only what can be reached from the start
of the file. Reachability is found by pointer jumping: jumps double in length each round.

Only lengths and digests of the cuts are moved for this. Nearly every cut is a whole record,
which is parsed where it is read; only the others are looked up by digest and put together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm.storage import stored
from airstrata.session import ensure_checkpoint_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32: 40 hex digits are 8 groups of 20 bits, 4 letters each."""
    def letters(digits: Column) -> Column:
        found = []
        for group in range(8):
            bits = F.conv(F.substring(digits, 5 * group + 1, 5), 16, 10).cast("int")
            for shift in (15, 10, 5, 0):
                place = F.shiftright(bits, shift).bitwiseAND(31) + 1
                found.append(F.substring(F.lit(BASE32), place, F.lit(1)))
        return F.concat(*found)

    # Bound to a name by a one-element array, or each letter would hash the data again.
    return F.transform(F.array(F.sha1(data)), letters)[0]


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", written_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per page into new files under `path`.

    Of pages with equal payloads, the one with the largest id is a response; the others are
    revisits that refer to it and carry no payload, only its length and digest. A null html is
    an empty payload, a null url an empty one. A null id gives the record ID `urn:page:` with
    nothing after it, and counts as smaller than all others. Repeated rows with the largest id
    are all responses. An empty table writes no records.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"\s", "%20")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), url.alias("url"),
                        payload.alias("payload"), sha1_base32(payload).alias("digest"))
    repeated = stored(rows.groupBy("digest").agg(
        F.max("id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = rows.join(repeated, "digest", "left").withColumn("revisit", F.expr(
        "response is not null and not id <=> response"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.octet_length("payload"), F.lit(END))
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    refers = F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                            "identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
                      F.col("response"), F.lit(">\r\n"))  # a revisit's response has an id
    record = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.col("url"), F.lit(f"\r\nWARC-Date: {written_at}\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"), F.lit("\r\n"), F.when(F.col("revisit"), refers).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block"), F.lit(END), F.col("block"), F.lit("\r\n"))
    # The writer ends each row with a line break, the second of the two that end a record.
    rows.withColumn("block", block).select(record.alias("value")).write.option(
        "lineSep", "\r\n").text(path)


def _reachable(cuts: pd.DataFrame) -> pd.DataFrame:
    """For one file's cuts: the cut that begins the record each belongs to (0: none)."""
    cuts = cuts.sort_values(["block", "seq"], ignore_index=True)
    # The reader drops the version lines; every cut but the one before the first has one.
    ends = np.cumsum(cuts["size"].to_numpy() + len(MAGIC))
    starts = np.concatenate([[-len(MAGIC)], ends[:-1] - len(MAGIC)]) if len(cuts) else ends
    count = len(cuts)
    after = starts + len(MAGIC) + cuts["length"].to_numpy()
    place = np.searchsorted(starts, after)
    found = (cuts["length"].to_numpy() > 0) & (place < count)
    found[found] = starts[place[found]] == after[found]
    jump = np.where(found, place, count)
    jump = np.append(np.maximum(jump, 0), count)
    reached = np.zeros(count + 1, bool)
    reached[1:2] = count > 1 and starts[1] == 0
    for _ in range(max(1, count).bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    owner = np.maximum.accumulate(np.where(reached[:count], np.arange(count), 0))
    parts = np.bincount(owner, minlength=count)[owner]
    return pd.DataFrame({"file": cuts["file"], "owner": owner, "place": np.arange(count),
                         "parts": parts, "content": cuts["content"]})


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under `path`.

    Columns: record_id, record_type, url, digest (as the header states it), refers_to,
    http_length (the Content-Length of the HTTP header), payload (binary; empty for revisits).
    Version lines inside payloads don't start records. Files without records give none.
    """
    ensure_checkpoint_dir(spark)
    lines = spark.read.option("lineSep", MAGIC).text(path)
    head = F.substring_index("value", END, 1)
    length = F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length: *(\d+)", 1).try_cast("long")
    content = F.sha2("value", 256).alias("content")
    cuts = stored(lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), content,
        F.octet_length("value").cast("long").alias("size"),
        F.coalesce(F.octet_length(head) + 2 * len(END) + length, F.lit(0)).alias("length"),
    ).groupBy("file").applyInPandas(
        _reachable, "file string, owner long, place long, parts long, content string"))
    # Contents that are, somewhere, not a record of their own.
    partial = stored(cuts.where("owner = 0 or parts > 1").select("content").distinct())
    texts = lines.select("value", content)
    whole = texts.join(partial, "content", "left_anti").select("value")
    # A record with version lines in its payload was cut there: its parts are joined again.
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))),
                          lambda part: part["value"])
    joined = cuts.where("owner > 0").join(partial, "content", "left_semi").join(
        texts.join(partial, "content", "left_semi").dropDuplicates(["content"]), "content"
    ).groupBy("file", "owner").agg(F.array_join(ordered, MAGIC).alias("value")).select("value")
    return _parsed(whole.unionByName(joined))


def _parsed(records: DataFrame) -> DataFrame:
    """Header fields and payload of whole records (without their version line)."""
    def field(text: str, name: str, value: str = r"([^\r\n]*)") -> Column:
        found = F.regexp_extract(text, rf"(?i)(?:^|\r\n){name}: *{value}", 1)
        return F.when(found != "", found)

    size = F.octet_length
    data = F.col("value").cast("binary")
    split = records.withColumn("head", F.substring_index("value", END, 1)).withColumn(
        "block", F.substring(data, size("head") + len(END) + 1,
                             field("head", "Content-Length", r"(\d+)").cast("int")))
    split = split.withColumn("http", F.substring_index(F.col("block").cast("string"), END, 1))
    return split.select(
        field("head", "WARC-Record-ID", r"<([^>]*)>").alias("record_id"),
        field("head", "WARC-Type").alias("record_type"),
        field("head", "WARC-Target-URI").alias("url"),
        field("head", "WARC-Payload-Digest", r"sha1:(\w+)").alias("digest"),
        field("head", "WARC-Refers-To", r"<([^>]*)>").alias("refers_to"),
        field("http", "Content-Length", r"(\d+)").cast("long").alias("http_length"),
        F.substring("block", size("http") + len(END) + 1, size("block")).alias("payload"))
