"""Runs of consecutive rows (gaps and islands) within each group.

Each group is one location's series, whose length is bounded by the archive's time span
rather than by the number of versions fetched, so a per-location window is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def island_id(df: DataFrame, partition: Sequence[str], order: Sequence[Column | str],
              starts_new: Column, name: str = "island") -> DataFrame:
    """Number the runs of each group: `starts_new` is true on the first row of a run.

    The id is the running count of run starts, so rows of one run share it.
    """
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn(name, F.sum(F.when(starts_new, 1).otherwise(0)).over(w))


def previous(col: str, partition: Sequence[str], order: Sequence[Column | str]) -> Column:
    """The previous row's value of `col` within the group."""
    return F.lag(col).over(Window.partitionBy(*partition).orderBy(*order))
