"""Reading the archive: Parquet tables of snapshots and logs, raw JSON files, layers.

All readers are lazy DataFrames, so Catalyst prunes columns down to the nested fields a
job uses and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.schemas import (
    ARCHIVED_SNAPSHOT_SCHEMA,
    FETCH_ATTEMPT_SCHEMA,
    LOCATION_SCHEMA,
    PALETTE_SCHEMA,
    REPLY_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from airstrata.session import limit_split_size


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """A Parquet table stored as <root>/<name>.parquet (a file or a folder of parts).

    With a declared schema the read fails on a type change instead of silently
    carrying it into the layers.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Archived snapshots: one row per fetched file, with its filename."""
    limit_split_size(spark)
    return read_table(spark, root, "air_snapshots", ARCHIVED_SNAPSHOT_SCHEMA)


def read_locations(spark: SparkSession, root: str) -> DataFrame:
    """The list of locations to fetch."""
    return read_table(spark, root, "air_locations", LOCATION_SCHEMA)


def read_fetch_attempts(spark: SparkSession, root: str) -> DataFrame:
    """The fetch log: one row per (run, location) attempt."""
    return read_table(spark, root, "fetch_attempts", FETCH_ATTEMPT_SCHEMA)


def read_replies(spark: SparkSession, root: str) -> DataFrame:
    """Recorded replies of one fetch run: one row per location asked."""
    return read_table(spark, root, "service_replies", REPLY_SCHEMA)


def read_palette(spark: SparkSession, root: str) -> DataFrame:
    """Display colour per index category."""
    return read_table(spark, root, "category_palette", PALETTE_SCHEMA)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """A published Parquet layer, on any Hadoop filesystem URI."""
    return spark.read.parquet(path)


def read_raw_json(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Raw JSON snapshots under `path`, in any depth of sub-folders.

    `multiline=True` reads one pretty-printed object per file, as the fetch job writes
    them; `multiline=False` reads JSON Lines, as the packed archive (write_raw) stores
    them. The schema is declared, malformed files fail the read, and each row carries
    the file it came from as `filename`.
    """
    df = (
        spark.read.schema(SNAPSHOT_SCHEMA)
        .option("multiLine", str(multiline).lower())
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json{,.gz}")
        .option("mode", "FAILFAST")
        .json(path)
    )
    return df.select(F.col("_metadata.file_path").alias("filename"), *SNAPSHOT_SCHEMA.fieldNames())
