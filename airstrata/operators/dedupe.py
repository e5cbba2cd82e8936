"""Newest-version selection: keep one whole row per key.

Both operators are aggregations of a struct whose leading fields are the ordering, so
Spark combines map-side before the shuffle: however many versions one key has (the
flagship location is fetched far more often than the rest), each map task sends at most
one row per key it saw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WINNER = "__winner"


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per `keys`: the row greatest in `order` (compared in sequence, binary
    order for text). Rows equal in every order column must be identical copies, or the
    remaining columns, in table order, break the tie. Output keeps df's column order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in (*order, *rest)])).alias(_WINNER)
    out = df.groupBy(*keys).agg(winner)
    return out.select(*[
        F.col(c) if c in keys else F.col(f"{_WINNER}.{c}").alias(c) for c in df.columns
    ])


def latest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """One row per `key`: its row with the greatest `time_col` (unique per key)."""
    return latest_version(df, [key], [time_col])
