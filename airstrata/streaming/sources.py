"""Streaming readers of the archive tables and a helper to run a stream to completion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from airstrata.schemas import (
    ARCHIVED_SNAPSHOT_SCHEMA,
    FETCH_ATTEMPT_SCHEMA,
    REQUEST_VARIABLES,
    SNAPSHOT_SCHEMA,
    payload_schema,
)
from airstrata.session import limit_split_size


def table_files(root: str, name: str) -> str:
    """Path pattern of a table's Parquet files (<root>/<name>.parquet, file or folder),
    usable as a streaming source: new files in it are picked up as they land. The bracket
    makes a pattern, which a single file needs, that matches this name only."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def snapshot_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Archived snapshots arriving as Parquet files under `path` (a folder or pattern)."""
    limit_split_size(spark)
    reader = spark.readStream.schema(ARCHIVED_SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def raw_json_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    packed: bool = True, variables: Sequence[str] = REQUEST_VARIABLES) -> DataFrame:
    """Raw JSON snapshots arriving under `path`: each file is read once, malformed ones fail.

    `packed` reads the archive that write_raw() appends to, whose lines name the snapshot they
    were; without it, files of one pretty-printed snapshot each, in any depth of sub-folders, and
    `filename` is the file a row came from.
    """
    schema = ARCHIVED_SNAPSHOT_SCHEMA if packed else SNAPSHOT_SCHEMA
    schema = StructType([field for field in schema if field.name != "payload"]
                        + [StructField("payload", payload_schema(variables))])
    reader = spark.readStream.schema(schema).option("mode", "FAILFAST").option(
        "recursiveFileLookup", "true").option("pathGlobFilter", "*.json{,.gz}").option(
        "multiLine", str(not packed).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.json(path)
    lineage = F.col("filename") if packed else F.col("_metadata.file_path")
    return rows.select(lineage.alias("filename"), *SNAPSHOT_SCHEMA.fieldNames())


def attempt_stream(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetch-log lines arriving as Parquet files under `path`."""
    reader = spark.readStream.schema(FETCH_ATTEMPT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source
    limits allow, then stop. Progress is in the writer's checkpoint location, so the
    next call resumes where this one ended."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
