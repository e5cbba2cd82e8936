"""Mixing sources to target weights by entropy balancing.

Each source gets a number of words to contribute. Among all document rates that meet these
totals, entropy balancing picks those closest to the base rate: every document's rate is its
base rate times exp(lambda of its source), up to the most repeats allowed. Newton iterations
on the convex dual find the lambdas; each reads one aggregate per source. Rates are then
rounded into whole copies by running totals, and what rounding leaves over is settled with
single copies, largest documents first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.operators.ordering import positioned
from airstrata.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
UNIT = 1 << 40  # rates are rounded to this fraction, so that their sums are exact
BUCKETS = 64  # a source's documents of one size are summed in so many parts
SETTLING_PASSES = 3  # each leaves less than the smallest document it could still have used


def source_targets(sized: DataFrame, weights: Sequence[float], share: float,
                   max_repeats: int) -> DataFrame:
    """One row per source: number, source, source_size, target (words it contributes).

    Sources in code-point order, null last, take the weights in turn and split `share` times
    all words by them. No source gives more than max_repeats times its size; what is above
    goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    numbered, count = positioned(sources, order, "number", 0)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weight = F.element_at(cycle, (F.col("number") % len(weights) + 1).cast("int"))
    numbered = numbered.withColumn("weight", weight).withColumn(
        "most", F.col("source_size") * float(max_repeats)).checkpoint()
    words = numbered.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    for _ in range(count):  # each pass fills at least one more source; a few are enough
        above = F.col("weight") * level >= F.col("most")
        filled, open_weight = numbered.agg(
            F.sum(F.when(above, F.col("most"))), F.sum(F.when(~above, F.col("weight")))).first()
        higher = (share * words - (filled or 0.0)) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    target = F.least(F.col("most"), F.col("weight") * level)
    return numbered.select("number", "source", "source_size", target.alias("target"))


def balance(rows: DataFrame, sources: DataFrame, max_repeats: int) -> DataFrame:
    """Lambda per source (number, target, tilt), so that rates meet the targets.

    `rows` has number, base and size. The dual's gradient per source is the words taken minus
    the target, its curvature the words taken by documents below the most repeats.
    """
    groups = rows.groupBy("number", "base").agg(F.sum("size").alias("size")).checkpoint()
    tilts = sources.select("number", "target", F.lit(0.0).alias("tilt"))
    rate = F.col("base") * F.exp("tilt")
    for _ in range(60):
        words = F.col("size") * F.least(rate, F.lit(float(max_repeats)))
        state = groups.join(tilts, "number").groupBy("number", "target", "tilt").agg(
            F.sum(words).alias("taken"),
            F.sum(F.when(rate < max_repeats, words).otherwise(0.0)).alias("curvature"))
        gap = F.col("target") - F.col("taken")
        step = F.when(F.col("curvature") > 0, gap / F.col("curvature")).otherwise(0.0)
        state = state.withColumn("step", F.greatest(F.lit(-2.0), F.least(F.lit(2.0), step)))
        state = state.checkpoint()
        tilts = state.select("number", "target", (F.col("tilt") + F.col("step")).alias("tilt"))
        largest = state.agg(F.max(F.abs("step"))).first()[0]
        if largest is None or largest < 1e-10:
            break
    return tilts


def before_in_source(rows: DataFrame, value: Column) -> DataFrame:
    """Add `before`: the sum of `value` over the source's earlier rows, largest size first.

    Sums per (size, bucket) are accumulated first, so no task orders a whole source.
    """
    cell = ["number", "size", "bucket"]
    valued = rows.withColumn("value", value)
    up_to = Window.partitionBy("number").orderBy(F.desc("size"), "bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cells = valued.groupBy(*cell).agg(F.sum("value").alias("all"))
    cells = cells.select(*cell, (F.sum("all").over(up_to) - F.col("all")).alias("offset"))
    inside = Window.partitionBy(*cell).orderBy("id", "repeat").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return valued.withColumn("own", F.sum("value").over(inside) - F.col("value")).join(
        cells, cell).withColumn("before", F.col("own") + F.col("offset")).drop("own", "offset")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_repeats: int = 2, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", base: Column | None = None) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per input row: the id, source, size, source_size, target (its source's),
    rate (before rounding), copies (0 to max_repeats) and taken (copies times size). `base` is
    each document's rate before balancing, 1 if not given. Null sources form a source of their
    own; null and empty texts have size 0, and copies by the same rule. Repeated rows are
    rounded one by one. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
        (F.lit(1.0) if base is None else base).cast("double").alias("base"),
    ).checkpoint()
    sources = source_targets(sized, weights, share, max_repeats).checkpoint()
    rows = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "number", "id", sized["source"], "size", "base", "source_size", "target",
        F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).alias("bucket"),
        F.monotonically_increasing_id().alias("repeat"))
    rate = F.least(F.col("base") * F.exp("tilt"), F.lit(float(max_repeats)))
    rated = rows.join(balance(rows, sources, max_repeats).drop("target"), "number").withColumn(
        "rate", F.round(rate * UNIT) / UNIT).drop("tilt", "base")

    # A document gets one more copy wherever the running total of fractions passes a whole.
    fraction = ((F.col("rate") - F.floor("rate")) * UNIT).cast("decimal(38,0)")
    passed = F.floor((F.col("before") + F.col("value")) / UNIT) - F.floor(F.col("before") / UNIT)
    copies = (F.floor("rate") + passed).cast("int")
    rounded = before_in_source(rated, fraction).withColumn("copies", copies)
    rounded = rounded.drop("before", "value").checkpoint()

    for _ in range(SETTLING_PASSES):
        gaps = rounded.groupBy("number").agg(
            F.round(F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
        change = F.signum("gap").cast("int")
        after = F.col("copies") + change
        can = (F.col("size") > 0) & (F.col("size") <= F.abs("gap")) & after.between(0, max_repeats)
        open_rows = rounded.join(gaps, "number").withColumn("can", can)
        settled = before_in_source(open_rows, F.when(F.col("can"), F.col("size")).otherwise(0))
        fits = F.col("can") & (F.col("before") + F.col("size") <= F.abs("gap"))
        rounded = settled.withColumn("copies", F.when(fits, after).otherwise(F.col("copies")))
        rounded = rounded.drop("gap", "can", "before", "value").checkpoint()
    return rounded.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size",
        "target", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken"))
