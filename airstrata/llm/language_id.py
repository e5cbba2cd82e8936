"""Language identification with interpolated Kneser-Ney character models.

A model holds, for every letter sequence of up to four symbols seen in training, its log
probability in each language. Sequences are 64-bit keys in arrays sorted by their hash. A
text's language is the one with the lowest cross-entropy per symbol. How far a text of a
language strays from its mean is measured on labelled texts outside the training sample;
texts beyond that range are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.llm.batches import limit_text_batches

ORDER = 4
SYMBOL_BITS = 16
DISCOUNT = 0.75
UNKNOWN = "und"
MIXER = np.uint64(0x9E3779B97F4A7C15)  # 2^64 over the golden ratio, odd: a one-to-one hash
CHUNK_CHARS = 1 << 18
#: Texts longer than this many symbols stray as little from the mean as texts of this length.
STEADY_SYMBOLS = 400


class HashedKeys:
    """Positions of 64-bit keys in an array sorted by hash, with a directory of hash prefixes."""

    def __init__(self, keys: np.ndarray):
        hashes = keys * MIXER
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], np.uint64(2**64 - 1))
        bits = max(1, int(len(keys)).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        starts = np.arange(1 << bits, dtype=np.uint64) << self.shift
        self.starts = np.searchsorted(self.hashes[:-1], starts).astype(np.int32)
        self.steps = int(np.diff(np.append(self.starts, len(keys))).max(initial=0))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The position of each key in the sorted array, and whether it is there."""
        hashes = keys * MIXER
        place = self.starts[(hashes >> self.shift).astype(np.int32)]
        for _ in range(self.steps):
            place = place + (self.hashes[place] < hashes)
        place = np.minimum(place, len(self.order) - 1)
        return place, self.hashes[place] == hashes


def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class Reader:
    """Turns texts into symbols: lower-case letters, and 0 for whatever lies between words."""

    def __init__(self):
        self.letter = _letters()

    def chunks(self, texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For runs of whole texts: first and last text, sequence keys, text number of each."""
        first, lowered, size = 0, [], 0
        for number, text in enumerate(texts):
            lowered.append((text or "").lower())
            size += len(lowered[-1])
            if size >= CHUNK_CHARS or number == len(texts) - 1:
                yield first, number + 1, *self.keys(lowered)
                first, lowered, size = number + 1, [], 0

    def keys(self, lowered: list[str]) -> tuple[np.ndarray, np.ndarray]:
        gap = "\0" * (ORDER - 1)
        joined = gap + gap.join(lowered) + gap
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        text_of = np.repeat(np.arange(len(lowered), dtype=np.int32),
                            [len(text) + len(gap) for text in lowered])
        text_of = np.concatenate([np.zeros(len(gap), np.int32), text_of])
        letter = self.letter[codes]
        counted = letter.copy()
        counted[1:] |= letter[:-1]  # the end of a word counts too
        kept = counted | (codes == 0)
        symbols = np.where(letter, codes & 0xFFFF, 0)[kept].astype(np.uint64)
        key = symbols.copy()
        for back in range(1, ORDER):
            key[back:] |= symbols[:-back] << np.uint64(SYMBOL_BITS * back)
        counted = counted[kept]
        return key[counted], text_of[kept][counted]


def _shorter(keys: np.ndarray, order: int) -> np.ndarray:
    return keys & np.uint64((1 << SYMBOL_BITS * order) - 1)


@dataclass
class LanguageModels:
    """Log probabilities (a column per language) of sequences of each length."""

    languages: list[str]
    sequences: list[HashedKeys] = field(default_factory=list)  # by length, from 1
    log_p: list[np.ndarray] = field(default_factory=list)
    contexts: list[HashedKeys] = field(default_factory=list)
    log_rest: list[np.ndarray] = field(default_factory=list)  # weight of the shorter sequence
    log_unseen: np.ndarray | None = None
    mean: np.ndarray | None = None
    limit: np.ndarray | None = None

    @classmethod
    def from_counts(cls, languages: list[str], language: np.ndarray, keys: np.ndarray,
                    counts: np.ndarray) -> LanguageModels:
        """Interpolated Kneser-Ney estimates from counts of the longest sequences."""
        models, by_order = cls(languages), {}
        distinct, place = np.unique(keys, return_inverse=True)
        table = np.zeros((len(distinct), len(languages)))
        np.add.at(table, (place, language), counts)
        by_order[ORDER] = distinct, table
        for order in range(ORDER - 1, 0, -1):  # shorter ones count the symbols seen before them
            longer, table = by_order[order + 1]
            distinct, place = np.unique(_shorter(longer, order), return_inverse=True)
            fewer = np.zeros((len(distinct), len(languages)))
            np.add.at(fewer, place, table > 0)
            by_order[order] = distinct, fewer
        below = np.full((1, len(languages)), 2.0**-SYMBOL_BITS)
        for order in range(1, ORDER + 1):
            distinct, table = by_order[order]
            contexts, context = np.unique(distinct >> np.uint64(SYMBOL_BITS), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, context, table)
            np.add.at(kinds, context, table > 0)
            rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            if order > 1:
                suffix = np.searchsorted(by_order[order - 1][0], _shorter(distinct, order - 1))
                lower = below[suffix]
            else:
                lower = below
                models.log_unseen = np.log(rest[0] * below[0]).astype(np.float32)
            share = np.maximum(table - DISCOUNT, 0) / np.maximum(total, 1)[context]
            below = share + rest[context] * lower
            for hashed, values, held, logs in (
                (HashedKeys(distinct), below, models.sequences, models.log_p),
                (HashedKeys(contexts), rest, models.contexts, models.log_rest),
            ):
                held.append(hashed)
                logs.append(np.log(values[hashed.order]).astype(np.float32))
        return models

    def log_probabilities(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each sequence's last symbol after the others, per language."""
        if order == 0:
            return np.broadcast_to(self.log_unseen, (len(keys), len(self.languages)))
        place, seen = self.sequences[order - 1].find(keys)
        result = self.log_p[order - 1][place]
        if not seen.all():
            missing = keys[~seen]
            lower = self.log_probabilities(_shorter(missing, order - 1), order - 1)
            if order > 1:
                place, known = self.contexts[order - 1].find(missing >> np.uint64(SYMBOL_BITS))
                lower = lower + np.where(known[:, None], self.log_rest[order - 1][place], 0)
            result[~seen] = lower
        return result

    def cross_entropies(self, reader: Reader,
                        texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: cross-entropy per symbol for each language, and the number of symbols."""
        total = np.zeros((len(texts), len(self.languages)))
        symbols = np.zeros(len(texts), np.int64)
        for first, stop, keys, text_of in reader.chunks(texts):
            if len(keys):
                starts = np.flatnonzero(np.diff(text_of, prepend=-1))
                sums = np.add.reduceat(self.log_probabilities(keys), starts, dtype=np.float64)
                total[first + text_of[starts]] = -sums
                symbols[first:stop] = np.bincount(text_of, minlength=stop - first)
        return total / np.maximum(symbols, 1)[:, None], symbols

    def predict(self, reader: Reader, texts: list[str | None]) -> pd.DataFrame:
        entropy, symbols = self.cross_entropies(reader, texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        odds = np.exp((lowest[:, None] - entropy) * np.minimum(symbols, 50)[:, None])
        readable = symbols > 0
        frame = pd.DataFrame({
            "lang_pred": np.where(readable, np.array(self.languages, object)[best], UNKNOWN),
            "score": np.where(readable, 1 / odds.sum(axis=1), 0.0),
            "cross_entropy": lowest, "symbols": symbols})
        frame["rejected"] = ~readable
        if self.limit is not None:
            frame["rejected"] |= self.strays(lowest, symbols, best) > self.limit[best]
        return frame

    def strays(self, entropy: np.ndarray, symbols: np.ndarray, language: np.ndarray) -> np.ndarray:
        return (entropy - self.mean[language]) * np.sqrt(np.minimum(symbols, STEADY_SYMBOLS))


PREDICTED = "lang_pred string, score double, cross_entropy double, symbols long, rejected boolean"


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id", sample: int = 3000) -> LanguageModels | None:
    """Models of all labels of `labelled`; rows without text or label are left out.

    Each language learns from about `sample` rows and is calibrated on about a fifth as many
    others, both chosen by a hash of the id. Returns None when there is nothing to learn from.
    """
    limit_text_batches(labelled.sparkSession)
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)).alias("draw"))
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    number = {language: place for place, language in enumerate(languages)}
    places = F.create_map(*[F.lit(x) for pair in number.items() for x in pair])
    bounds = {k: min(0.8, sample / n) * (1 << 30) for k, n in sizes.items()}
    bound = F.create_map(*[F.lit(x) for pair in bounds.items() for x in pair])[F.col("lang")]
    rows = rows.withColumn("place", places[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader()
        for batch in batches:
            for place, group in batch.groupby("place"):
                for _, _, keys, _ in reader.chunks(group["text"].tolist()):
                    distinct, counts = np.unique(keys, return_counts=True)
                    yield pd.DataFrame({"place": place, "key": distinct.view(np.int64),
                                        "n": counts})

    counted = rows.where(F.col("draw") < bound).select("text", "place").mapInPandas(
        count, "place int, key long, n long").groupBy("place", "key").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # bounded by the sample
    if not len(found):
        return None
    models = LanguageModels.from_counts(
        languages, found["place"].to_numpy(), found["key"].to_numpy().view(np.uint64),
        found["n"].to_numpy())
    others = rows.where((F.col("draw") >= bound) & (F.col("draw") < bound * 1.25))
    tested = _predictions(others, models, F.col("text")).where("symbols > 0").select(
        "place", "lang_pred", "cross_entropy", "symbols").toPandas()
    tested["pred"] = tested["lang_pred"].map(number)
    models.mean = tested.groupby("pred")["cross_entropy"].mean().reindex(
        range(len(languages))).fillna(0.0).to_numpy()
    tested["strays"] = models.strays(tested["cross_entropy"].to_numpy(),
                                     tested["symbols"].to_numpy(), tested["pred"].to_numpy(int))
    # Twice the largest deviation of known texts, and no less than half the mean itself for a
    # long text; without known texts nothing is rejected.
    widest = tested.groupby("pred")["strays"].max().reindex(range(len(languages))).fillna(np.inf)
    models.limit = np.maximum(2 * widest.to_numpy(), models.mean * np.sqrt(STEADY_SYMBOLS) / 2)
    return models


def _predictions(docs: DataFrame, models: LanguageModels, text: Column) -> DataFrame:
    limit_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)  # bounded by the training sample

    @F.pandas_udf(PREDICTED)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Reader()
        for texts in batches:
            yield shared.value.predict(reader, texts.tolist())

    names = [part.split()[0] for part in PREDICTED.split(", ")]
    predicted = docs.withColumn("__predicted", predict(text))
    return predicted.withColumns(
        {name: F.col(f"__predicted.{name}") for name in names}).drop("__predicted")


def identify_languages(docs: DataFrame, models: LanguageModels | None,
                       text_col: str = "text") -> DataFrame:
    """Add lang_pred, score (0 to 1), cross_entropy, symbols and rejected for whole texts.

    A text that is null or has no letter is 'und' and rejected; so is every text when there is
    no model. Other texts get the closest language, and are rejected if they stray from it
    further than known texts do. Columns with these names are replaced; every row is kept.
    """
    if models is None:
        return docs.withColumns({
            "lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0),
            "cross_entropy": F.lit(0.0), "symbols": F.lit(0).cast("long"),
            "rejected": F.lit(True)})
    return _predictions(docs, models, F.col(text_col))
