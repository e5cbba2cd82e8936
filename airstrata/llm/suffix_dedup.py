"""Removal of passages that repeat earlier text, byte for byte.

A byte goes when it lies in a string of `length` bytes that also starts earlier: in a document
with a smaller id, or further up in the same one. Shuffling every suffix of a corpus would cost
a hundred times its size, so the work narrows down in three steps:

1. Every window of `length` bytes picks one anchor by its content alone: the 32 bytes in it with
   the smallest hash. Equal windows have equal anchors, and neighbouring windows mostly share
   theirs, so one small record per anchor stands for some thirty windows.
2. Records meet by anchor. An anchor seen once drops out; records whose windows are all equal
   leave only the earliest one. What is left are anchors with different surroundings.
3. Only there, text is moved. The suffixes at all window starts are merge-sorted; two suffixes
   are compared through prefix polynomial hashes, with a binary search for their common
   extension. Neighbours that agree over `length` bytes are compared byte by byte.

Anchors that a sample shows to be very frequent are recorded per window instead of per anchor,
so that a phrase found in a large part of all documents spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.batches import limit_text_batches
from airstrata.session import scratch_path

LENGTH = 100
ANCHOR = 32
#: Positions handled at a time, which bounds a worker's memory whatever a text's length.
PIECE = 1 << 18
POSITION_BITS = np.uint64(19)
BUCKET_BYTES = 16 << 20
#: Documents looked at to find frequent anchors, and the records of one anchor a task may hold.
SAMPLED_DOCUMENTS = 20_000
FREQUENT = 100_000

BASE = 0x9E3779B97F4A7C15  # odd, so that it can be divided by modulo 2 ** 64
RECORD = np.dtype([("key", "u8"), ("context", "u8"), ("id", "i8"), ("text", "i8"),
                   ("start", "u4"), ("windows", "u1"), ("offset", "u1")])
SEGMENT = np.dtype([("key", "u8"), ("id", "i8"), ("text", "i8"),
                    ("start", "u4"), ("windows", "u1"), ("offset", "u1")])
PLACE = ["id", "text", "start"]
MARKS = "id long, text long, start long, windows int, offset int, key long"


def powers(count: int, base: int) -> np.ndarray:
    """base ** 0, base ** 1 ... modulo 2 ** 64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class PrefixHashes:
    """Polynomial hashes of all prefixes of some bytes, giving the hash of any part of them."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers(len(data), BASE), out=self.sums[1:])
        self.shift = powers(len(data) + 1, pow(BASE, -1, 1 << 64))

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.shift[start]


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbours, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(texts: list[bytes], ids: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Anchor records of some texts, whose (id, text) are rows of `ids`.

    The windows of anchors listed as frequent get a record each.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    found = [np.zeros(0, RECORD)]
    for at in range(0, len(data) - LENGTH + 1, PIECE):
        part = data[at: at + PIECE + LENGTH - 1]
        hashes = PrefixHashes(part)
        places = np.arange(len(part) - ANCHOR + 1)
        grams = scrambled(hashes.of(places, ANCHOR))
        ranked = grams >> POSITION_BITS << POSITION_BITS | places.astype(np.uint64)
        chosen = sliding_minimum(ranked, LENGTH - ANCHOR + 1)
        chosen = (chosen & np.uint64((1 << int(POSITION_BITS)) - 1)).astype(np.int64)
        # Windows may not run into the next text.
        starts = np.arange(at, at + len(chosen))
        owner = np.searchsorted(ends, starts[[0, -1]], "right")
        near = np.arange(owner[0], owner[1] + 1)
        begins = np.maximum(ends[near] - sizes[near], at)
        owner = np.repeat(near, np.minimum(ends[near], at + len(chosen)) - begins)
        inside = starts + LENGTH <= ends[owner]
        changes = np.flatnonzero((chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])
                                 | (inside[1:] != inside[:-1])) + 1
        first = np.concatenate([[0], changes])
        last = np.concatenate([changes, [len(chosen)]]) - 1
        first, last = first[inside[first]], last[inside[first]]
        records = np.zeros(len(first), RECORD)
        records["key"] = grams[chosen[first]]
        records["context"] = hashes.of(first, last - first + LENGTH)
        records["start"] = first + at - (ends - sizes)[owner[first]]
        records["windows"] = last - first + 1
        records["offset"] = chosen[first] - first
        records["id"], records["text"] = ids[owner[first]].T
        often = np.isin(records["key"], frequent)
        if often.any():
            found.append(one_window_each(records[often], first[often], hashes))
        found.append(records[~often])
    return np.concatenate(found)


def one_window_each(records: np.ndarray, first: np.ndarray, hashes: PrefixHashes) -> np.ndarray:
    """Records of single windows, keyed by all of their bytes, in place of those of anchors.

    `first` tells where each record's first window lies in the hashed bytes.
    """
    counts = records["windows"].astype(np.int64)
    single = np.repeat(records, counts)
    step = np.arange(len(single)) - np.repeat(np.cumsum(counts) - counts, counts)
    single["start"] += step.astype(np.uint32)
    single["windows"], single["offset"] = 1, 0
    single["context"] = hashes.of(np.repeat(first, counts) + step, LENGTH)
    single["key"] = scrambled(single["key"] * np.uint64(BASE) ^ single["context"])
    return single


def in_order(records: np.ndarray, *keys: str) -> np.ndarray:
    return records[np.lexsort([records[key] for key in reversed(keys)])]


def starts_run(records: np.ndarray, *keys: str) -> np.ndarray:
    """Whether each record differs from the one before it in any of the keys."""
    new = np.ones(len(records), bool)
    if len(records):
        new[1:] = np.any([records[key][1:] != records[key][:-1] for key in keys], axis=0)
    return new


def earliest(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Records with the first of each set of equal contexts, and the repeats of those."""
    records = in_order(records, "key", "context", *PLACE)
    records = records[starts_run(records, "key", "context", *PLACE)]  # a text delivered twice
    first = starts_run(records, "key", "context")
    return records[first], records[~first]


def join_neighbours(repeats: np.ndarray) -> np.ndarray:
    """(id, text, start, windows) of repeats, those side by side in a text made one."""
    repeats = in_order(repeats, *PLACE)
    new = starts_run(repeats, "id", "text")
    new[1:] |= repeats["start"][1:] != repeats["start"][:-1] + repeats["windows"][:-1]
    first = np.flatnonzero(new)
    joined = np.zeros((len(first), 4), np.int64)
    for column, key in enumerate(PLACE):
        joined[:, column] = repeats[key][first]
    if len(first):
        joined[:, 3] = np.add.reduceat(repeats["windows"].astype(np.int64), first)
    return joined


class SuffixSorter:
    """Merge sort of suffixes that compares them through hashes of their common extensions."""

    def __init__(self, data: np.ndarray):
        self.data, self.hashes = data, PrefixHashes(data)

    def agree(self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return self.hashes.of(left, length) == self.hashes.of(right, length)

    def is_less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each left suffix comes before the right one within LENGTH bytes."""
        less = np.zeros(len(left), bool)
        differ = np.flatnonzero(~self.agree(left, right, LENGTH))
        left, right = left[differ], right[differ]
        common = np.zeros(len(differ), np.int64)
        step = 1 << (LENGTH.bit_length() - 1)
        while step:
            longer = np.minimum(common + step, LENGTH - 1)
            common = np.where(self.agree(left, right, longer), longer, common)
            step >>= 1
        less[differ] = self.data[left + common] < self.data[right + common]
        return less

    def sort(self, suffixes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Order of the suffixes within their groups (ascending numbers); equal ones keep theirs."""
        order = np.arange(len(suffixes))
        begin = np.flatnonzero(np.diff(groups, prepend=-1))
        size = np.diff(begin, append=len(groups))
        begin, size = np.repeat(begin, size), np.repeat(size, size)
        width = 1
        while len(active := np.flatnonzero(size > width)):
            local = active - begin[active]
            run = local // width
            in_left = run % 2 == 0
            other = np.where(in_left, run + 1, run - 1) * width
            low = np.minimum(other, size[active])
            high = np.minimum(other + width, size[active])
            own, floor = suffixes[order[active]], low.copy()
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                theirs = suffixes[order[begin[active[open_]] + middle]]
                mine, left = own[open_], in_left[open_]
                # The left run's suffixes come first among equals.
                before = self.is_less(np.where(left, theirs, mine), np.where(left, mine, theirs))
                before = np.where(left, before, ~before)
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            target = begin[active] + run // 2 * 2 * width + local % width + low - floor
            moved = order[active]
            order[target] = moved
            width *= 2
        return order

    def same_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        same = np.ones(len(left), bool)
        for at in range(0, len(left), 1 << 16):
            part = slice(at, at + (1 << 16))
            reach = np.arange(LENGTH)
            same[part] = (self.data[left[part, None] + reach]
                          == self.data[right[part, None] + reach]).all(axis=1)
        return same


def repeated_windows(segments: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Windows of the segments that equal an earlier one; `data` holds the segments' bytes."""
    counts = segments["windows"].astype(np.int64)
    sizes = counts + LENGTH - 1
    offsets = np.cumsum(sizes) - sizes
    windows = np.repeat(segments, counts)
    step = np.arange(len(windows)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.repeat(offsets, counts) + step
    windows["start"] += step.astype(np.uint32)
    windows["offset"] -= step.astype(np.uint8)
    windows["windows"] = 1
    sorter = SuffixSorter(data)
    # A window whose hash is the only one of its kind repeats nothing and needs no sorting.
    whole = sorter.hashes.of(suffixes, LENGTH)
    _, number, seen = np.unique(whole, return_inverse=True, return_counts=True)
    shared = seen[number] > 1
    windows, suffixes = windows[shared], suffixes[shared]
    order = np.lexsort([windows[key] for key in (*reversed(PLACE), "offset", "key")])
    order = order[starts_run(windows[order], "key", "offset", *PLACE)]  # a text delivered twice
    windows, suffixes = windows[order], suffixes[order]
    groups = np.cumsum(starts_run(windows, "key", "offset")) - 1
    order = sorter.sort(suffixes, groups)
    windows, suffixes = windows[order], suffixes[order]
    follows = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    follows = follows[sorter.agree(suffixes[follows - 1], suffixes[follows], LENGTH)]
    same = sorter.same_bytes(suffixes[follows - 1], suffixes[follows])
    if same.all():
        return windows[follows]
    # Hashes collided: decide the groups concerned by their bytes alone.
    doubtful = np.isin(groups, groups[follows[~same]])
    repeats, known = [windows[follows[~doubtful[follows]]]], set()
    for at in sorted(np.flatnonzero(doubtful), key=lambda n: (groups[n], *windows[n][PLACE])):
        content = (groups[at], data[suffixes[at]: suffixes[at] + LENGTH].tobytes())
        if content in known:
            repeats.append(windows[at: at + 1])
        known.add(content)
    return np.concatenate(repeats)


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents with id (null: after all others), a hash that tells apart texts with one id."""
    content = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.xxhash64(content, F.col(id_col).isNull()).alias("text"), content.alias("content"))


def frequent_anchors(docs: DataFrame, rows: int) -> np.ndarray:
    """Anchors with more than FREQUENT records, by a sample of the documents.

    The sample is bounded and each anchor found takes at least five of its records, so the
    result is bounded too.
    """
    share = min(1.0, SAMPLED_DOCUMENTS / max(rows, 1))
    least = max(5, round(FREQUENT * share))

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = np.zeros((len(batch), 2), np.int64)
            found = anchors(batch["content"].tolist(), ids, np.zeros(0, np.uint64))
            yield pd.DataFrame({"key": np.ascontiguousarray(found["key"]).view("i8")})

    sample = docs.sample(share, seed=7) if share < 1 else docs
    counted = sample.select("content").mapInPandas(keys, "key long").groupBy("key").count()
    found = counted.where(F.col("count") >= least).select("key").toPandas()["key"]
    return found.to_numpy(np.int64).view(np.uint64)


def _anchor_rows(docs: DataFrame, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Packed anchor records by bucket; what repeats within a batch is settled right here."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates(["id", "text"])
            ids = batch[["id", "text"]].to_numpy()
            records, repeats = earliest(anchors(batch["content"].tolist(), ids, frequent))
            bucket = (records["key"] % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort([records["start"], records["id"], bucket])
            records, bucket = records[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            parts = np.split(records, cuts) if len(records) else []
            rows = [(int(part["key"][0] % np.uint64(buckets)), part.tobytes(), b"")
                    for part in parts]
            if len(repeats):
                rows.append((int(repeats["key"][0] % np.uint64(buckets)), b"",
                             join_neighbours(repeats).tobytes()))
            yield pd.DataFrame(rows, columns=["bucket", "records", "repeats"])

    return docs.mapInPandas(pack, "bucket int, records binary, repeats binary")


def _settle_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeats of whole contexts (no key), and one record of each context that needs its text."""
    joined = np.frombuffer(b"".join(rows["repeats"]), np.int64).reshape(-1, 4)
    records, repeats = earliest(np.frombuffer(b"".join(rows["records"]), RECORD))
    joined = np.concatenate([joined, join_neighbours(repeats)])
    marks = pd.DataFrame(joined, columns=[*PLACE, "windows"]).assign(offset=0, key=None)
    alone = starts_run(records, "key")
    alone &= np.append(alone[1:], True)
    records = records[~alone]
    unclear = pd.DataFrame({
        "id": records["id"], "text": records["text"], "start": records["start"].astype(np.int64),
        "windows": records["windows"], "offset": records["offset"],
        "key": np.ascontiguousarray(records["key"]).view("i8")})
    unclear, marks = unclear.astype({"key": "Int64"}), marks.astype({"key": "Int64"})
    return pd.concat([marks, unclear], ignore_index=True)


def _segment_rows(docs: DataFrame, unclear: DataFrame, buckets: int) -> DataFrame:
    """The text around each unclear anchor, packed by bucket."""
    wanted = unclear.groupBy("id", "text").agg(
        F.collect_list(F.struct("start", "windows", "offset", "key")).alias("wanted"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            heads, contents = [], []
            for row in batch.drop_duplicates(["id", "text"]).itertuples():
                for place in row.wanted:
                    start = place["start"]
                    heads.append((place["key"] % (1 << 64), row.id, row.text, start,
                                  place["windows"], place["offset"]))
                    contents.append(row.content[start: start + place["windows"] + LENGTH - 1])
            table = pd.DataFrame({"head": heads, "content": contents})
            table["bucket"] = [head[0] % buckets for head in heads]
            rows = [(bucket, np.array(part["head"].tolist(), SEGMENT).tobytes(),
                     b"".join(part["content"])) for bucket, part in table.groupby("bucket")]
            yield pd.DataFrame(rows, columns=["bucket", "segments", "contents"])

    return docs.join(wanted, ["id", "text"]).mapInPandas(
        cut, "bucket int, segments binary, contents binary")


def _sort_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    segments = np.frombuffer(b"".join(rows["segments"]), SEGMENT)
    data = np.frombuffer(b"".join(rows["contents"]), np.uint8)
    joined = join_neighbours(repeated_windows(segments, data))
    return pd.DataFrame(joined, columns=[*PLACE, "windows"])


def without_repeats(content: bytes, starts: list[int], windows: list[int]) -> tuple:
    """The bytes outside all repeated windows, and the (start, length) of each removed run."""
    order = np.argsort(starts)
    begins = np.asarray(starts)[order]
    ends = np.maximum.accumulate(begins + np.asarray(windows)[order] + LENGTH - 1)
    new = np.append(True, begins[1:] > ends[:-1])
    begins, ends = begins[new], ends[np.append(new[1:], True)]
    kept, at = [], 0
    for begin, end in zip(begins.tolist(), ends.tolist()):
        kept.append(content[at:begin])
        at = end
    return b"".join([*kept, content[at:]]), begins, ends - begins


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Each text's UTF-8 bytes without those that repeat 100 bytes or more of earlier text.

    Returns one row per input row: the id, n_bytes, n_removed, n_spans, kept (binary: what is
    left, which may start or end within a character) and removed (start and length of each
    removed run, in bytes). What repeats is judged on the texts as they came in. Ids are whole
    numbers; null ids count as one id after all others. Rows equal in id and text are one
    document delivered more than once, so they don't repeat each other; different texts with
    one id are different documents. Null and empty texts, and those under 100 bytes, lose
    nothing. An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    limit_text_batches(spark)
    source = _identified(docs, id_col, text_col)
    rows, size = source.agg(F.count(F.lit(1)), F.sum(F.octet_length("content"))).first()
    buckets = max(8, (size or 0) // BUCKET_BYTES)
    frequent = frequent_anchors(source, rows)
    path = scratch_path(spark, "repeats")
    (_anchor_rows(source, frequent, buckets).groupBy("bucket")
     .applyInPandas(_settle_bucket, MARKS).write.parquet(path))
    settled = spark.read.parquet(path)
    segments = _segment_rows(source, settled.where("key is not null"), buckets)
    sorted_out = segments.groupBy("bucket").applyInPandas(
        _sort_bucket, "id long, text long, start long, windows long")
    marks = settled.where("key is null").select(*PLACE, F.col("windows").cast("long")).unionByName(
        sorted_out).groupBy("id", "text").agg(F.collect_list(F.struct("start", "windows")).alias("m"))

    @F.pandas_udf("kept binary, removed array<struct<start: long, length: long>>")
    def remove(content: pd.Series, starts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for data, at, count in zip(content, starts, windows):
            left, begins, lengths = without_repeats(data, at, count) if at is not None and len(
                at) else (data, [], [])
            kept.append(left)
            removed.append([{"start": int(b), "length": int(n)} for b, n in zip(begins, lengths)])
        return pd.DataFrame({"kept": kept, "removed": removed})

    named = source.join(marks, ["id", "text"], "left").withColumn(
        "result", remove("content", F.col("m.start"), F.col("m.windows")))
    n_bytes = F.octet_length("content").cast("long")
    id_type = docs.schema[id_col].dataType
    return named.select(
        F.when((F.col("id") < 2**63 - 1)
               | (F.col("text") == F.xxhash64("content", F.lit(False))), F.col("id"))
        .cast(id_type).alias(id_col),
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("result.kept")).alias("n_removed"),
        F.size("result.removed").cast("long").alias("n_spans"), "result.kept", "result.removed")
