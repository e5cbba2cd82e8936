"""Positions over a global order, computed without funnelling rows through one task.

A window with an ORDER BY and no PARTITION BY moves every row into a single partition.
with_position() instead sorts by range across all partitions, pins the sorted result
with a reliable checkpoint so the partitioning cannot change between the two passes,
counts rows per partition (one small row per partition), turns those counts into
starting offsets and adds each row's offset within its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.session import ensure_checkpoint_dir

_PART = "__part"
_SEQ = "__seq"


def positioned(df: DataFrame, order: Sequence[Column | str], name: str = "position",
               start: int = 1) -> tuple[DataFrame, int]:
    """Add `name` (start, start+1, ... following `order`, which should be total) and
    return the row count as well.

    The result keeps the sorted layout: partitions hold consecutive positions, in
    partition order, ascending within each partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"), F.min(_SEQ).alias("first"))
    # One row per partition: a proven size bound, so collecting and broadcasting is safe.
    per_part = counts.orderBy(_PART).collect()
    offsets, total = [], 0
    for row in per_part:
        offsets.append((row[_PART], row["first"], total))
        total += row["n"]
    table = df.sparkSession.createDataFrame(
        offsets, f"{_PART} int, first bigint, offset bigint"
    )
    joined = tagged.join(F.broadcast(table), _PART)
    position = (F.col("offset") + F.col(_SEQ) - F.col("first") + F.lit(start)).cast("bigint")
    return joined.select(*[F.col(c) for c in df.columns], position.alias(name)), total


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                  start: int = 1) -> DataFrame:
    """Add `name`: start, start+1, ... following `order` (which should be total)."""
    return positioned(df, order, name, start)[0]


def rank_within(df: DataFrame, group: Sequence[str], value: str, descending: bool = False,
                name: str = "rank") -> DataFrame:
    """SQL RANK() of `value` within each group, without a window per group.

    rank = 1 + the number of rows of the group strictly better than this one. Rows are
    range-sorted by (group, value) across all partitions, so a group with many rows is
    spread over many tasks; the first position of each group and of each run of equal
    values come from two aggregations. Rows whose value is null get a null rank.
    """
    ranked = df.where(F.col(value).isNotNull())
    direction = F.col(value).desc() if descending else F.col(value).asc()
    ordered, _ = positioned(ranked, [*[F.col(g).asc() for g in group], direction], "__p", 0)
    group_first = ordered.groupBy(*group).agg(F.min("__p").alias("__g0"))
    tie_first = ordered.groupBy(*group, value).agg(F.min("__p").alias("__t0"))
    out = ordered.join(group_first, list(group)).join(tie_first, [*group, value])
    rank = (F.col("__t0") - F.col("__g0") + 1).cast("int")
    with_rank = out.select(*[F.col(c) for c in df.columns], rank.alias(name))
    unranked = df.where(F.col(value).isNull()).withColumn(name, F.lit(None).cast("int"))
    return with_rank.unionByName(unranked)
