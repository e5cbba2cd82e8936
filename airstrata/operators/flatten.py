"""Flatten nested snapshots into one row per (snapshot, hour)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.schemas import ENVELOPE_FIELDS, HOURLY_TIME_FIELD, POLLUTANT_FIELDS


def project_snapshot(df: DataFrame, pollutants: Mapping[str, str] = POLLUTANT_FIELDS) -> DataFrame:
    """Keep the envelope, lineage and hourly arrays; rename payload fields to short names.

    `pollutants` maps payload field names to output column names, so adding a pollutant
    is adding an entry. Only the named nested fields are read from columnar storage.
    """
    hourly = "payload.hourly"
    return df.select(
        *ENVELOPE_FIELDS,
        "fetched_at_utc",
        "source",
        "filename",
        F.col(f"{hourly}.{HOURLY_TIME_FIELD}").alias("ts_text"),
        *[F.col(f"{hourly}.{field}").alias(name) for field, name in pollutants.items()],
    )


def explode_hourly(df: DataFrame, array_cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Zip parallel arrays by position into rows, keeping the `keep` columns.

    The row count is the length of the longest array; shorter arrays and null elements
    give nulls at that position, a null array counts as empty, and a row whose arrays
    are all empty or null gives no rows. No shuffle: the work stays in the scan's stage.
    """
    zipped = F.arrays_zip(
        *[
            F.coalesce(F.col(c), F.array().cast(df.schema[c].dataType)).alias(c)
            for c in array_cols
        ]
    )
    return df.select(*keep, F.inline(zipped))
