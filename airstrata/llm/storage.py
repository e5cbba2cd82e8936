"""Intermediate rows whose size Spark knows when it plans what follows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airstrata.session import scratch_path


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written to the shared scratch folder and read again.

    A join with them is then planned by their size: below the session's broadcast threshold
    they are sent to the texts they belong to, above it both sides move.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
