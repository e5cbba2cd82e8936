"""Documents whose sets of five-word shingles overlap: an exact Jaccard join with components.

Two sets of similarity t or more share an element among the first few of each, in any common
order, so an index of those prefixes finds every pair. Two relations between sets keep the
work far below all pairs of a list:

* Positions. Lists are ordered by set size; a set skips the blocks of partners whose size leaves
  too little room for the overlap needed. So may the places of the shared elements, or their
  number: a linked pair of about the same size shares a good part of both prefixes.
* Similar sets. Sets that agree in a band of minimum hashes are compared with the first of
  them; the first that a set resembles is its leader. Links found so make groups, within which nothing is compared again. The
  answers for two followers of one leader derive from its own: they share at most what both
  have in common with the leader and the fewer of the elements each has beside it. They are
  compared only if that can reach the threshold.

Identical sets are joined first and take part once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.batches import limit_text_batches
from airstrata.llm.components import connected_components
from airstrata.llm.storage import stored
from airstrata.session import ensure_checkpoint_dir

WORDS = 5
PERCENT = 75
BANDS, BAND_HASHES = 10, 3
#: Elements in many sets go last in the common order. Only the order depends on this table, not
#: the result, so it may be cut to its most frequent entries; that bounds its broadcast.
FREQUENT_ELEMENTS = 1 << 17
#: Pairs of ids that are sent to the texts (16 bytes each); more of them meet in a shuffled join.
BROADCAST_PAIRS = 1 << 22
#: Linked sets must share one more element at their start for each so many of their overlap.
EXTRA_PART = 40
CHUNK_BYTES = 1 << 19
COUNTED_ELEMENTS = 1 << 22  # elements of neighbouring texts that are counted together
HELD_PAIRS = 1 << 18  # pairs of an element's sets that a task holds before it passes them on
PRIME = np.uint64(0x100000001B3)
MIXER = np.uint64(0xFF51AFD7ED558CCD)

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64) + 1
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))


def hash_mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(33)) * MIXER
    return values ^ values >> np.uint64(29)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values, ascending; for short arrays this is faster than numpy's own."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


class Shingler:
    """Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

    def __init__(self):
        self.powers = np.ones(1, np.uint64)
        self.inverse = np.uint64(pow(int(PRIME), -1, 1 << 64))

    def scales(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.powers) < size:
            steps = np.full(size, PRIME)
            steps[0] = 1
            self.powers = np.multiply.accumulate(steps)
            steps[1:] = self.inverse
            self.inverses = np.multiply.accumulate(steps)
        return self.powers[:size], self.inverses

    def words(self, data: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every word in bytes that begin and end with white space.

        `letters` has the number that stands for each byte in the hash.
        """
        powers, inverses = self.scales(len(data) + 1)
        edges = np.flatnonzero(np.diff(_SPACE[data]))
        starts, stops = edges[::2] + 1, edges[1::2] + 1
        sums = np.cumsum(letters[data] * powers[: len(data)], dtype=np.uint64)
        return starts, hash_mixed((sums[stops - 1] - sums[starts - 1]) * inverses[starts])

    def sets(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The set of each text, in order: distinct hashes of its shingles, ascending."""
        waiting, size = [], 0
        for text in texts:
            waiting.append((text or "").encode("utf-8", "surrogatepass"))
            size += len(waiting[-1])
            if size >= CHUNK_BYTES:
                yield from self._sets(waiting)
                waiting, size = [], 0
        yield from self._sets(waiting)

    def _sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        starts, words = self.words(data, _LOWER)
        firsts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(starts, firsts)
        room = max(0, len(words) - WORDS + 1)
        shingles = np.full(room, WORDS, np.uint64)
        for place in range(WORDS):
            shingles = hash_mixed(shingles * PRIME + words[place: place + room])
        for start, stop in zip(bounds[:-1], bounds[1:]):
            if stop - start >= WORDS:
                yield _distinct(shingles[start: stop - WORDS + 1])
            elif stop > start:  # too short for a shingle: all words are one
                whole = np.array([stop - start], np.uint64)
                for word in words[start:stop]:
                    whole = hash_mixed(whole * PRIME + word)
                yield whole
            else:
                yield np.empty(0, np.uint64)


def _needed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest overlap of two sets of these sizes that makes a link."""
    return -(-PERCENT * (left + right) // (100 + PERCENT))


def describe_sets(docs: DataFrame) -> DataFrame:
    """Per (id, text) row: size, digest of the set, and a key for each band of minimum hashes.

    Rows with a null id list the elements that several of some COUNTED_ELEMENTS hold in common.
    """
    factors = np.random.default_rng(11).integers(0, 2**63, BANDS * BAND_HASHES, np.uint64) * 2 + 1

    def bands(elements: np.ndarray) -> np.ndarray:
        least = (elements[:, None] * factors).min(axis=0).reshape(BANDS, BAND_HASHES)
        key = np.arange(BANDS, dtype=np.uint64)
        for column in least.T:
            key = hash_mixed(key * PRIME + column)
        return key.view(np.int64)

    def common(held: list[np.ndarray]) -> tuple:
        elements, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts > 3
        return None, None, None, None, elements[often].view(np.int64), counts[often]

    def framed(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=["id", "n", "digest", "bands", "common", "counts"])
        return frame.astype({"id": "Int64", "n": "Int64"})

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, held, size = Shingler(), [], 0
        for batch in batches:
            rows = []
            for number, elements in zip(batch["id"], shingler.sets(batch["text"].tolist())):
                digest = hashlib.blake2b(elements.tobytes(), digest_size=16).hexdigest()
                keys = bands(elements) if len(elements) else None
                rows.append((number, len(elements), digest, keys, None, None))
                held.append(elements)
                size += len(elements)
                if size >= COUNTED_ELEMENTS:
                    rows.append(common(held))
                    held, size = [], 0
            yield framed(rows)
        yield framed([common(held)] if held else [])

    return docs.mapInPandas(describe, "id long, n long, digest string, bands array<long>, "
                                      "common array<long>, counts array<long>")


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) with both texts. Many pairs may share their b, whose text moves once."""
    pairs = stored(pairs.select("a", "b"))
    seconds = pairs.select("b").distinct()
    if pairs.count() <= BROADCAST_PAIRS:
        pairs, seconds = F.broadcast(pairs), F.broadcast(seconds)
    firsts = docs.withColumnsRenamed({"id": "a", "text": "text_a"}).join(pairs, "a")
    seconds = docs.withColumnsRenamed({"id": "b", "text": "text_b"}).join(seconds, "b", "left_semi")
    return firsts.join(seconds, "b")


def overlaps(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """a, b, n_a, n_b and common: the exact sizes of both sets and of what they share."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, last, kept = Shingler(), None, None
        for batch in batches:
            batch = batch.sort_values("b", ignore_index=True)
            found = []
            for b, text, left in zip(batch["b"], batch["text_b"],
                                     shingler.sets(batch["text_a"].tolist())):
                if b != last:
                    last, kept = b, next(shingler.sets([text]))
                both = len(np.intersect1d(left, kept, assume_unique=True))
                found.append((len(left), len(kept), both))
            batch[["n_a", "n_b", "common"]] = np.array(found, np.int64).reshape(-1, 3)
            yield batch[["a", "b", "n_a", "n_b", "common"]]

    return _with_texts(pairs, docs).mapInPandas(
        compare, "a long, b long, n_a long, n_b long, common long")


LINKED = f"100 * common >= {PERCENT} * (n_a + n_b - common)"


def _prefixes(docs: DataFrame, frequent: pd.DataFrame) -> DataFrame:
    """id and prefix: the rarest elements of each set, as many as the index needs."""
    frequent = frequent.assign(key=frequent["key"].to_numpy().view(np.uint64)).sort_values("key")
    shared = docs.sparkSession.sparkContext.broadcast(
        (frequent["key"].to_numpy(), frequent["n"].to_numpy()))

    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = shared.value
        shingler = Shingler()
        for batch in batches:
            parts = []
            for elements in shingler.sets(batch["text"].tolist()):
                prefix = len(elements) - _least(len(elements)) + 1
                if len(keys):
                    place = np.minimum(np.searchsorted(keys, elements), len(keys) - 1)
                    often = np.where(keys[place] == elements, counts[place], 0)
                    elements = elements[np.argsort(often, kind="stable")]
                parts.append(elements[:prefix].view(np.int64))
            yield pd.DataFrame({"id": batch["id"], "prefix": parts})

    return docs.mapInPandas(shorten, "id long, prefix array<long>")


def _postings(prefixes: DataFrame, sets: DataFrame) -> DataFrame:
    """The prefix index: for each element in a set's prefix, its place there and the set.

    `sets` has id, n, linked (its group so far), leader and shared (what it has in common with
    that). Most sets stand alone; group and leader are therefore stored as what differs from the
    id, and `beside` as what differs from the leader: zeros take no room when the index moves.
    """
    sets = sets.select(
        "id", "n", F.col("id").bitwiseXOR(F.col("linked")).alias("linked"),
        F.col("id").bitwiseXOR(F.col("leader")).alias("leader"),
        (F.col("n") - F.col("shared")).alias("beside"))
    return prefixes.join(sets, "id").select(
        F.posexplode("prefix").alias("at", "key"), "id", "n", "linked", "leader", "beside")


def _least(n: np.ndarray) -> np.ndarray:
    """Smallest overlap that a set of this size has with any partner it is linked with."""
    return -(-PERCENT * n // 100)


def _open_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From postings sorted by element and size: pairs that could be linked and aren't yet.

    Per pair: `common`, the elements found at the start of both sets, and `must`, how many a
    linked pair has there.
    """
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1]) if len(rows) else 0
        rest = rows.iloc[last:]
        yield from _pairs_of_lists(rows.iloc[:last])
    if rest is not None:
        yield from _pairs_of_lists(rest)


def _counted_pairs(found: list[np.ndarray]) -> pd.DataFrame:
    pairs, counts = np.unique(np.concatenate(found, axis=1), axis=1, return_counts=True)
    return pd.DataFrame({"a": pairs[0], "b": pairs[1], "must": pairs[2], "common": counts})


def _pairs_of_lists(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Pairs of whole lists, HELD_PAIRS or so at a time; a pair may come again in a later part."""
    key = rows["key"].to_numpy()
    bounds = np.flatnonzero(np.diff(key, prepend=key[:1] - 1, append=key[-1:] - 1))
    found, held = [np.empty((3, 0), np.int64)], 0
    at, ids, n, linked, leader, beside = (rows[name].to_numpy(np.int64) for name in (
        "at", "id", "n", "linked", "leader", "beside"))
    linked, leader, shared = ids ^ linked, ids ^ leader, n - beside
    long_lists = np.flatnonzero(np.diff(bounds) > 1)
    for start, stop in zip(bounds[long_lists], bounds[long_lists + 1]):
        if (linked[start:stop] == linked[start]).all():
            continue
        # A partner may be larger by a third at most: later blocks of the list are skipped.
        ends = start + np.searchsorted(n[start:stop], n[start:stop] * 100 // PERCENT, "right")
        for row, end in zip(range(start, stop - 1), ends):
            others = slice(row + 1, end)
            room = np.minimum(n[others] - at[others], n[row] - at[row])
            derived = np.minimum(shared[others], shared[row]) + np.minimum(
                beside[others], beside[row])
            needed = _needed(n[others], n[row])
            # Cut both sets where less than needed - more elements are left. Of the part that ends
            # first, all shared elements are in the other one too, so linked sets share 1 + more
            # there. `more` is bounded by the prefixes, which are all that the index holds.
            more = np.minimum(needed - np.maximum(_least(n[others]), _least(n[row])),
                              needed // EXTRA_PART)
            may = (room >= needed - more) & (linked[others] != linked[row]) & (
                (leader[others] != leader[row]) | (derived >= needed))
            partners = ids[others][may]
            found.append(np.stack([np.maximum(partners, ids[row]), np.minimum(partners, ids[row]),
                                   more[may] + 1]))
            held += len(partners)
            if held >= HELD_PAIRS:
                yield _counted_pairs(found)
                found, held = [], 0
    if found:
        yield _counted_pairs(found)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    Returns one row per input row: the id, n_shingles (size of its set) and component_id (the
    smallest id reachable by links, its own included). Words are separated by ASCII white
    space, with A-Z in lower case; a text of one to four words is one shingle; a null, empty or
    blank text has none and is linked with nothing. Ids are whole numbers; repeated rows of an
    id are linked with each other. Null ids come after all others: component_id is null where
    only rows without an id are linked. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    limit_text_batches(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Rows without an id get a number above all ids for the time of the join, by their text.
    top = max(0, docs.agg(F.max("id")).first()[0] or 0)
    number = F.pmod(F.xxhash64("text"), F.lit(max(1, (1 << 63) - 1 - top)))
    docs = docs.withColumn("id", F.coalesce("id", number + 1 + top))
    described = describe_sets(docs).checkpoint()
    sets = described.where("id is not null").select("id", "n", "digest", "bands")
    frequent = described.where("id is null").select(
        F.explode(F.map_from_arrays("common", "counts")).alias("key", "n")
    ).groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(
        FREQUENT_ELEMENTS).toPandas()

    # Identical sets: the smallest id stands for all of them.
    same = sets.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("first"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    distinct = same.withColumnRenamed("first", "id").checkpoint()

    # Sets that agree in a band are compared with the smallest of them.
    banded = distinct.select("id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("size"))
    alike = banded.join(leaders.where("size > 1"), "band").where("id <> b").select(
        F.col("id").alias("a"), "b").distinct().checkpoint()
    compared = overlaps(alike, docs).checkpoint()
    links = compared.where(LINKED).select("a", "b")
    groups = connected_components(links).withColumnRenamed("node", "id")

    # The prefix index finds all other links; only sets in different groups are compared.
    followed = compared.where("2 * common >= n_a").groupBy(F.col("a").alias("id")).agg(
        F.min("b").alias("leader"), F.min_by("common", "b").alias("shared"))
    open_sets = distinct.select("id", "n").join(groups, "id", "left").join(
        followed, "id", "left").select(
        "id", "n", F.coalesce("component", "id").alias("linked"),
        F.coalesce("leader", "id").alias("leader"), F.coalesce("shared", "n").alias("shared"))
    postings = _postings(_prefixes(docs, frequent), open_sets)
    lists = postings.repartition("key").sortWithinPartitions("key", "n")
    others = lists.mapInPandas(
        _open_pairs, "a long, b long, must long, common long").groupBy("a", "b").agg(
        F.sum("common").alias("common"), F.max("must").alias("must")
    ).where("common >= must")
    links = links.unionByName(overlaps(others, docs).where(LINKED).select("a", "b"))
    groups = connected_components(links.checkpoint()).withColumnRenamed("node", "first")

    named = same.select("digest", "first").join(groups, "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return sets.join(named, "digest", "left").select(
        F.when(F.col("id") <= top, F.col("id")).alias(id_col), F.col("n").alias("n_shingles"),
        F.when(component <= top, component).alias("component_id"))
