"""Removing lines that repeat an earlier line exactly or nearly, in the same or another document.

Two lines are nearly equal if at most a tenth of the shorter one's words differ (inserted, left
out or replaced), or a single character of lines of 20 characters or more.

An edit changes at most two pairs of neighbouring words. Of lines with k edits between them, the
2k + 1 rarest pairs of each therefore have one in common, in any order that holds for all lines. The
index has these pairs only. Lines of few words are entered under the text outside their first and
their second half too, for their own length and the one below.

Lines that share an entry are compared if their lengths and sketches allow so few edits, in words or
in characters as the entry has it, by banded edit distance: first with the earliest line of each entry, which settles large
groups of variants, then those left with all earlier lines of their entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.llm.batches import limit_text_batches
from airstrata.llm.jaccard_join import PRIME, Shingler, hash_mixed
from airstrata.llm.storage import stored
from airstrata.operators.joins import broadcast_if_small

#: Shorter lines are only compared for equality or by words: one character changes too much.
MIN_CHARS = 20
#: One word in so many may differ, up to MOST_EDITS words of very long lines.
WORDS_PER_EDIT, MOST_EDITS = 10, 32
#: Words in so many lines' worth of text are counted together; rarer ones count as unseen.
COUNTED_WORDS, TEXTS_AT_ONCE = 1 << 20, 100
#: Only the order of word pairs depends on the table of frequent words, not the result, so it may
#: be cut to the most frequent ones; that bounds its broadcast.
FREQUENT_WORDS = 1 << 17
#: An entry is a word pair's weight (10 bits) and hash; lines are indexed so many at a time.
HASH_BITS, WEIGHT_BITS, LINES_AT_ONCE = 44, 10, 1 << 10
#: From this many words on, a changed character is within the words that may differ.
FEW_WORDS = 20
#: Up to this many places of lines (some 50 MB) are sent to the texts; with more, texts move.
SENT_PLACES = 1 << 20
BLANKS = " \t\r\x0b\x0c"
#: Words are compared as characters from the supplementary planes, one of about a million each.
FIRST_CODE, CODES = 0x10000, 1 << 20
LETTERS = np.arange(1, 257, dtype=np.uint64)


def _lines(docs: DataFrame) -> DataFrame:
    """id, place and content of every line that isn't blank."""
    split = docs.select("id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    content = F.btrim("line", F.lit(BLANKS))
    return split.select("id", "place", content.alias("content")).where("content <> ''")


def _words(line: str) -> Column:
    return F.split(line, f"[{BLANKS}]+")


def _joined(texts: list[str]) -> np.ndarray:
    return np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-8", "surrogatepass"), np.uint8)


def _frequent_words(docs: DataFrame) -> pd.DataFrame:
    """Hash (word) and count (n) of the most frequent words."""
    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts > 1
        return pd.DataFrame({"word": words[often].view(np.int64), "n": counts[often]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, held, size = Shingler(), [], 0
        for batch in batches:
            texts = batch["text"].tolist()
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                some = _joined(texts[start: start + TEXTS_AT_ONCE])
                held.append(hasher.words(some, LETTERS)[1])
                size += len(held[-1])
                if size >= COUNTED_WORDS:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    return docs.select("text").where("text is not null").mapInPandas(
        count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(
        F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()


def _sketch(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64 bits for the hashes from each start to the next. Each turns one bit over, so that replacing
    one changes two bits at most."""
    return np.bitwise_xor.reduceat(np.uint64(1) << (hashes & np.uint64(63)), starts)


def _around_halves(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line outside one half, as it is and as if one character longer than its partner;
    and a sketch of its characters."""
    data = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    length = np.array([len(line) for line in lines], np.int64)
    stop = np.cumsum(length)
    start = stop - length
    powers, inverses = Shingler().scales(len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * powers[: len(data)], dtype=np.uint64))
    entries = []
    for longer in (0, 1):
        own = length - longer
        half = start + own // 2
        for side, first, last in ((0, half + longer, stop), (1, start, half)):
            part = hash_mixed((sums[last] - sums[first]) * inverses[first])
            entries.append(hash_mixed(part * PRIME + (2 * own + side).astype(np.uint64)))
    return np.stack(entries, axis=1), _sketch(hash_mixed(data.astype(np.uint64)), start)


def _rarest_pairs(words: np.ndarray, n_words: np.ndarray, seen: np.ndarray) -> tuple:
    """Line and entry of each line's rarest pairs of neighbouring words, as many as it needs.

    `seen` has how often each word occurs. A pair counts as rare if its words are.
    """
    line = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    within = line[1:] == line[:-1]
    pairs = hash_mixed(words[:-1] * PRIME + words[1:])[within] >> np.uint64(64 - HASH_BITS)
    weight = np.minimum(16 * np.log2(seen[:-1] * seen[1:])[within], (1 << WEIGHT_BITS) - 1)
    entry_bits = np.uint64(HASH_BITS + WEIGHT_BITS)
    ordered = np.sort(line[1:][within] << entry_bits | weight.astype(np.uint64) << np.uint64(HASH_BITS) | pairs)
    ordered = ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]
    line = (ordered >> entry_bits).astype(np.int64)
    place = np.arange(len(line)) - np.searchsorted(line, np.arange(len(n_words)))[line]
    edits = np.minimum(n_words // WORDS_PER_EDIT, MOST_EDITS)[line]
    kept = (edits > 0) & (place <= 2 * edits)
    return line[kept], ordered[kept] & np.uint64((1 << HASH_BITS + WEIGHT_BITS) - 1)


def _entries(lines: DataFrame, frequent: pd.DataFrame) -> DataFrame:
    """One row per index entry of each line, with its place, size and sketch.

    Size and sketch are of the line's words where the entry is a pair of words. For the text around
    a half they are of its characters, and the size is negative.
    """
    frequent = frequent.assign(word=frequent["word"].to_numpy().view(np.uint64)).sort_values("word")
    shared = lines.sparkSession.sparkContext.broadcast(
        (frequent["word"].to_numpy(), frequent["n"].to_numpy(float)))

    def described(batch: pd.DataFrame, hasher: Shingler) -> pd.DataFrame:
        known, counts = shared.value
        texts = batch["content"].tolist()
        data = _joined(texts)
        starts, words = hasher.words(data, LETTERS)
        bounds = np.searchsorted(starts, np.flatnonzero(data == 10))
        n_words = np.diff(bounds)
        seen = np.ones(len(words))
        if len(known):
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            seen = np.where(known[at] == words, counts[at], 1)
        line, entry = _rarest_pairs(words, n_words, seen)
        size, sketch = n_words[line], _sketch(words, bounds[:-1])[line]
        short = np.flatnonzero([few and len(text) >= MIN_CHARS
                                for few, text in zip(n_words <= FEW_WORDS, texts)])
        if len(short):
            halves, letters = _around_halves([texts[number] for number in short])
            n_chars = np.array([len(texts[number]) for number in short])
            sides = halves.shape[1]
            line = np.append(line, np.repeat(short, sides))
            entry = np.append(entry, halves.ravel())
            size = np.append(size, np.repeat(-n_chars, sides))
            sketch = np.append(sketch, np.repeat(letters, sides))
        found = batch[["id", "place"]].iloc[line]
        return found.assign(size=size, sketch=sketch.view(np.int64), entry=entry.view(np.int64))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Shingler()
        for batch in batches:
            for start in range(0, len(batch), LINES_AT_ONCE):
                yield described(batch.iloc[start: start + LINES_AT_ONCE], hasher)

    id_type = lines.schema["id"].dataType.simpleString()
    return lines.select("id", "place", "content").mapInPandas(
        index, f"id {id_type}, place int, size int, sketch long, entry long")


def _edits(n_words: Column) -> Column:
    return F.least(F.floor(n_words / WORDS_PER_EDIT), F.lit(MOST_EDITS)).cast("int")


def _nearly_equal(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Places of the lines in `pairs` that are nearly equal to their earlier one."""
    pairs = stored(pairs.select("id", "place", "e.e_id", "e.e_place").distinct())
    ends = pairs.select("id", "place").union(pairs.select("e_id", "e_place")).distinct()
    coded = F.transform(_words("content"), lambda word: F.lpad(
        F.hex(F.pmod(F.xxhash64(word), F.lit(CODES)) + FIRST_CODE), 8, "0"))
    texts = _lines(docs).join(
        broadcast_if_small(stored(ends), SENT_PLACES), ["id", "place"], "left_semi")
    n_words = F.size(_words("content"))
    # Of lines with many words only the coded ones are compared, and their text stays where it is.
    texts = stored(texts.select(
        "id", "place", F.when(n_words <= FEW_WORDS, F.col("content")).alias("content"),
        n_words.alias("n_words"), F.decode(F.unhex(F.array_join(coded, "")), "UTF-32").alias("coded")))
    earlier = texts.select(*[F.col(name).alias(f"e_{name}") for name in texts.columns])
    both = pairs.join(texts, ["id", "place"]).join(earlier, ["e_id", "e_place"])
    long_enough = F.least(F.char_length("content"), F.char_length("e_content")) >= MIN_CHARS
    few = F.least("n_words", "e_n_words")
    near = (few >= WORDS_PER_EDIT) & F.levenshtein("coded", "e_coded", MOST_EDITS).between(
        F.lit(0), _edits(few))
    return both.where(near | (long_enough & (F.levenshtein("content", "e_content", 1) >= 0))).select(
        "id", "place").distinct()


def _near_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Places of those of the different `lines` that follow a nearly equal one."""
    line = F.struct(F.col("id").alias("e_id"), F.col("place").alias("e_place"),
                    F.col("size").alias("e_size"), F.col("sketch").alias("e_sketch"))
    edits = f"if(size < 0, 1, least({MOST_EDITS}, least(size, e.e_size) div {WORDS_PER_EDIT}))"
    alike = F.expr(f"(size < 0) = (e.e_size < 0) and abs(size - e.e_size) <= {edits} and "
                   f"bit_count(sketch ^ e.e_sketch) <= 2 * {edits}")
    group = Window.partitionBy("entry").orderBy("id", "place")
    opened = _entries(lines, _frequent_words(docs)).withColumn("e", F.first(line).over(
        group.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    later = line > F.col("e")
    first = F.when(alike, F.struct("e.e_id", "e.e_place"))
    shared = stored(opened.where(later).withColumn("e", first))
    settled = stored(_nearly_equal(docs, shared.where("e is not null")))

    # The earliest line of an entry was compared already.
    shared = shared.drop("e")
    others = shared.select("entry", line.alias("e"))
    left = shared.join(settled, ["id", "place"], "left_anti")
    return settled.union(_nearly_equal(docs, left.join(others, "entry").where(later & alike)))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places (id, place) of lines that follow an equal or nearly equal one.

    `docs` has id and text. Lines are in order of id and place; the first of each kind stays.
    Rows without an id take no part.
    """
    limit_text_batches(docs.sparkSession)
    docs = docs.where("id is not null")
    lines = stored(_lines(docs).select("id", "place", F.xxhash64("content").alias("h1"),
                                       F.xxhash64("content", F.lit(1)).alias("h2")))
    order = F.struct("id", "place")
    kinds = lines.groupBy("h1", "h2").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    equal = stored(lines.join(kinds.where("first <> last"), ["h1", "h2"]).where(
        F.col("first") != order).select("id", "place"))
    different = _lines(docs).join(
        broadcast_if_small(equal, SENT_PLACES), ["id", "place"], "left_anti")
    return equal.union(_near_lines(docs, different))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Documents without the lines that repeat an earlier one, exactly or nearly.

    Lines are compared without blanks at their ends; earlier means a smaller id, or further up
    in the same document. Blank lines stay. All columns are kept, with the shortened text, and
    n_lines and n_dropped are added (in place of columns with these names). A null text stays
    null, with 0 lines. Rows that repeat an id are treated as one document and all lose the
    same places; rows without an id keep all their lines and are compared with none. An empty table gives an empty result.
    """
    places = stored(repeated_lines(docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))))
    dropped = places.groupBy(F.col("id").alias("__id")).agg(F.collect_set("place").alias("__out"))
    if places.count() <= SENT_PLACES:
        dropped = F.broadcast(dropped)
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda line, place: ~F.array_contains("__out", place))
    counted = docs.withColumn("n_lines", F.coalesce(F.array_size(lines), F.lit(0)))
    joined = counted.join(dropped, F.col(id_col) == F.col("__id"), "left")
    return joined.withColumn(
        text_col, F.when(F.col("__out").isNull(), F.col(text_col)).otherwise(
            F.array_join(kept, "\n"))
    ).withColumn("n_dropped", F.coalesce(F.array_size("__out"), F.lit(0))).drop("__id", "__out")
